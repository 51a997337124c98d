"""Test the shuffle volume and output of PII erasure with broadcast joins disabled. Customer data is synthetic."""

from datetime import date
from unittest.mock import patch

from starloom.plans.erasure import PII_COLUMNS, STORED_EXTRACT, erase_dormant_pii
from starloom.plans.refresh import load_tables
from starloom.sources.warehouse import Warehouse
from tests.support import item, make_raw_df, collect_sorted_rows, session_settings


def count_shuffled_items(plan):
    """Count an executed plan's shuffle records that include ``order_id``, a column the dormancy check does not need."""
    children = plan.children()
    child_total = sum(
        count_shuffled_items(children.apply(i)) for i in range(children.size())
    )
    if plan.nodeName() == "Exchange" and "order_id" in list(plan.schema().fieldNames()):
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def measure_erasure_shuffle(warehouse):
    original_stage = Warehouse.stage
    shuffle_counts = []

    def stage_with_metrics(self, table, df):
        with session_settings(self.spark, {"spark.sql.adaptive.enabled": "false"}):
            df.collect()
        shuffle_counts.append(
            count_shuffled_items(df._jdf.queryExecution().executedPlan())
        )
        return original_stage(self, table, df)

    with patch.object(Warehouse, "stage", stage_with_metrics):
        erase_dormant_pii(warehouse, date(2023, 1, 1))
    return sum(shuffle_counts)


def test_shuffles_only_erasure_candidates_exactly_once(spark, warehouse, as_if_large):
    def make_purchase(timestamp, customer_id, unique_id):
        return item(
            at=timestamp,
            customer_id=customer_id,
            customer_unique_id=unique_id,
            cust_city="town",
            price=9.5,
        )

    recent_date, old_date = "2023-01-01", "2022-12-31"
    recent = [make_purchase(recent_date, "active", "u1")] * 30 + [
        make_purchase(recent_date, None, "u2"),
        make_purchase(recent_date, "", ""),
    ]
    retained = [
        make_purchase(old_date, "active", "u3"),
        make_purchase(old_date, "related", "u2"),
        make_purchase(old_date, "related", None),
    ]
    retained += [make_purchase(old_date, None, "u1")]
    dormant = [
        make_purchase(old_date, "trade", "u3"),
        make_purchase(old_date, None, None),
    ] * 25
    dormant += [
        make_purchase(old_date, "", "u3"),
        make_purchase(None, "undated", ""),
        make_purchase("junk", "", ""),
    ]
    raw_df = warehouse.overwrite(
        STORED_EXTRACT, make_raw_df(spark, recent + retained + dormant)
    )
    load_tables(warehouse, raw_df, ["dim_customer"])
    expected = collect_sorted_rows(
        make_raw_df(
            spark,
            recent + retained + [row | dict.fromkeys(PII_COLUMNS) for row in dormant],
        )
    )

    for candidates in (retained + dormant, retained):
        shuffled_count = measure_erasure_shuffle(warehouse)
        assert collect_sorted_rows(warehouse.read(STORED_EXTRACT)) == expected
        assert shuffled_count == len(candidates)
