"""Test each audit on a few synthetic bad rows against results computed by hand from its definition."""

from datetime import date

import pytest

from starloom.plans.checks import summarize_tables
from starloom.plans.erasure import (
    STORED_EXTRACT,
    erase_dormant_pii,
    build_erasure_report,
)
from starloom.plans.nightly import run_nightly_load
from starloom.plans.refresh import read_star, rebuild_star
from starloom.plans.star import build_dimensions, build_fact_sales
from starloom.quality import (
    amounts,
    drift,
    extract,
    integrity,
    lineage,
    members,
    rejects,
    snapshots,
    towns,
)
from starloom.schemas import EXTRACT_LINES
from starloom.sources import queries as source_queries
from starloom.sources.delimited import HEADER
from starloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    item,
    make_raw_df,
    collect_sorted_rows,
    read_stored_files,
    write_tables,
)

VALID_LINE = "o1,2024-01-01,u1,c1,p1,,,s1" + "," * 15


def make_line_rows(file_name, *lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def test_line_audit_counts_errors_after_first_line(spark):
    data_lines = [
        "",
        "short",
        f"{VALID_LINE},long",
        HEADER,
        VALID_LINE.replace("s1,", "s1,n/a"),
        VALID_LINE,
    ]
    lines = make_line_rows(
        "a", f"\N{BYTE ORDER MARK}{HEADER}", *data_lines
    ) + make_line_rows("b", "short")
    expected = [("a", True, 6, 1, 1, 1, 1, 1), ("b", False, 0, 0, 0, 0, 0, 0)]
    assert (
        collect_sorted_rows(extract.audit_lines(make_df(spark, lines, EXTRACT_LINES)))
        == expected
    )


def test_quoted_comma_corrupts_its_column_and_subsequent_columns(spark):
    lines_df = make_df(
        spark,
        make_line_rows(
            "a", VALID_LINE, VALID_LINE[:-1] + '"Velmar, north",AA', "short"
        ),
        EXTRACT_LINES,
    )
    misparsed_df = extract.count_misparsed_values(lines_df)
    assert collect_sorted_rows(misparsed_df.where("misread_lines > 0")) == [
        ("seller_city", 2, 1),
        ("seller_state", 2, 1),
    ]


def test_profiling_and_duplicate_detection_distinguish_null_from_empty(spark):
    raw_df = make_raw_df(
        spark,
        [
            item(None, price=0.0),
            item(None, price=-0.0),
            item("", price=0.0),
            item("é😀", price=-2.0),
        ],
    )
    profile_df = extract.profile_columns(raw_df.select("order_id", "price"))
    assert collect_sorted_rows(profile_df) == [
        ("order_id", 4, 2, 1, 2, 2, None, None),
        ("price", 4, 0, 0, 2, None, -2, 0),
    ]
    assert collect_sorted_rows(
        extract.find_duplicate_rows(raw_df), "order_id", "copies"
    ) == [(None, 2)]


def test_order_with_null_and_non_null_values_is_inconsistent(spark):
    rows = [
        item("a", review_score=1.0),
        item("a", customer_id="c2"),
        item("b"),
        item("b", product_id="p2"),
    ]
    assert collect_sorted_rows(
        extract.find_inconsistent_orders(make_raw_df(spark, rows))
    ) == [("a", 2, "customer_id,review_score")]


def test_date_strings_map_to_calendar_attributes(spark):
    raw_df = make_raw_df(
        spark,
        [
            item(at=timestamp)
            for timestamp in (
                "2018-12-31 10:00:00",
                "2018-12-31T9",
                "2023-02-30",
                "",
                None,
            )
        ],
    )
    assert collect_sorted_rows(lineage.trace_date_parsing(raw_df)) == [
        ("2018-12-31", 2, 20181231, "2018-12-31", 2018, 4, 12, "December", 31, 2, 1),
        ("2023-02-30", 1, *[None] * 9),
    ]


def test_members_trace_to_latest_row_and_are_ambiguous_on_invalid_or_tied_timestamps(
    spark,
):
    rows = [item("old", seller_id="9"), item("junk", "not-a-date", seller_id="9")]
    rows += [
        item("x", seller_id="10", seller_city="b"),
        item("y", seller_id="10", seller_city="a"),
    ]
    raw_df = make_raw_df(spark, rows)
    seller_filter = "dimension = 'dim_seller'"
    lineage_df = lineage.trace_member_lineage(raw_df).where(seller_filter)
    assert collect_sorted_rows(lineage_df, "member_key", "natural_id", "order_id") == [
        (1, "10", "y"),
        (2, "9", "junk"),
    ]
    ambiguous_df = members.find_ambiguous_members(raw_df).where(seller_filter)
    assert collect_sorted_rows(
        ambiguous_df, "natural_id", "tied_versions", "hides_dated_row"
    ) == [("10", 2, False), ("9", 1, True)]


def test_row_is_dropped_at_first_failed_check_and_quarantined_with_all_reasons(spark):
    rows = [
        item(None, seller_id=""),
        item(at=None),
        *[item(product_id=None)] * 2,
        item("", "", customer_id=" "),
    ]
    raw_df = make_raw_df(spark, rows)
    expected = [(1, 1, 4), (2, 1, 3), (3, 0, 3), (4, 2, 1), (5, 0, 1)]
    for dimensions in (None, build_dimensions(raw_df)):
        assert (
            collect_sorted_rows(
                lineage.compute_load_funnel(raw_df, dimensions),
                "step_no",
                "rows_dropped",
                "rows_left",
            )
            == expected
        )
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(rejects.rejected_rows(raw_df), "reasons")
    ]
    assert reasons == ["no_order,no_seller", "no_product", "no_product", "no_timestamp"]


def test_new_id_shifts_surrogate_keys_and_orphans_facts_against_stale_dimension(spark):
    old_df, new_df = (
        make_raw_df(spark, [item(seller_id=seller_id) for seller_id in seller_ids])
        for seller_ids in ("acz", "abcdd")
    )
    assert collect_sorted_rows(
        integrity.compute_key_drift(old_df, new_df)
        .where("dimension = 'dim_seller'")
        .drop("dimension")
    ) == [
        ("a", 1, 1, "same"),
        ("b", None, 2, "added"),
        ("c", 2, 3, "moved"),
        ("d", None, 4, "added"),
        ("z", 3, None, "removed"),
    ]
    coverage_df = integrity.check_referential_integrity(
        build_fact_sales(new_df, build_dimensions(new_df)),
        {"stale": build_dimensions(old_df)},
    )
    assert collect_sorted_rows(coverage_df.where("dimension = 'dim_seller'")) == [
        ("stale", "dim_seller", 3, 0, 0, 2)
    ]


def test_snapshot_diff_counts_duplicate_rows(spark):
    old_rows = [item("same"), item("gone"), item("more"), item("edited", price=1.0)]
    new_rows = [
        item("same"),
        item(None),
        item("more"),
        item("more"),
        item("edited", price=2.0),
    ]
    assert collect_sorted_rows(
        snapshots.find_changed_orders(
            make_raw_df(spark, old_rows), make_raw_df(spark, new_rows)
        )
    ) == [
        (None, "inserted", 0, 1, 0, 1),
        ("edited", "changed", 1, 1, 1, 1),
        ("gone", "deleted", 1, 0, 1, 0),
        ("more", "changed", 1, 2, 0, 1),
    ]


def test_drift_compares_distributions_of_non_missing_values(spark, as_if_large):
    schema = "name string, amount double, rare double"
    old_df = make_df(
        spark,
        [("a", 0.0, None), ("a", 1.0, None), ("b", 2.0, None), ("", 3.0, None)],
        schema,
    )
    new_df = make_df(spark, [("a", -0.0, 1.0), ("c", 9.0, None)], schema)
    expected = [
        ("name", 0.25, 0.0, 0.5),
        ("amount", 0.0, 0.0, 0.5),
        ("rare", 1.0, 0.5, None),
    ]
    assert_same_rows(drift.compute_column_drift(old_df, new_df), expected)


def test_missing_translation_is_filled_with_most_frequent_value(spark):
    categories = {
        "a": ("casa", "house"),
        "b": ("casa", "home"),
        "c": ("casa", ""),
        "d": ("", None),
        "e": ("", "other"),
    }
    rows = [
        item(
            product_id=product_id,
            product_category_name=name,
            product_category_name_eng=name_eng,
        )
        for product_id, (name, name_eng) in categories.items()
    ]
    filled_df = members.fill_translations(make_raw_df(spark, [*rows, rows[0]])).where(
        "product_id BETWEEN 'b' AND 'd'"
    )
    assert collect_sorted_rows(filled_df) == [
        ("b", "casa", "home", "own"),
        ("c", "casa", "house", "lookup"),
        ("d", "", None, "none"),
    ]


def test_payment_reconciliation_has_one_cent_tolerance(spark):
    payments = {"close": 2.01, "over": 2.02, "under": 1.98, "unpaid": None}
    rows = [
        item(order_id, item_revenue=1.0, total_payment_value=payment)
        for order_id, payment in payments.items()
    ] * 2
    assert collect_sorted_rows(
        amounts.find_payment_mismatches(make_raw_df(spark, rows))
    ) == [
        ("over", 200, 202, 2, "overpaid"),
        ("under", 200, 198, -2, "underpaid"),
        ("unpaid", 200, None, None, "no_payment"),
    ]


def test_price_exactly_three_iqrs_beyond_quartile_is_not_outlier(spark):
    prices = [6.99, 7.0, 10.0, 10.5, 10.5, 10.5, 11.0, 14.0, 14.01, None]
    outliers_df = amounts.find_price_outliers(
        make_raw_df(spark, [item(price=price) for price in prices])
    )
    assert collect_sorted_rows(outliers_df, "price_cents", "q1_cents", "q3_cents") == [
        (699, 1_000, 1_100),
        (1_401, 1_000, 1_100),
    ]


def test_city_spellings_are_standardized_per_state(spark):
    locations = [
        *[("AA", "São Velmar")] * 2,
        ("AA", " sao\tVELMAR"),
        ("BB", "sao velmar"),
    ]
    raw_df = make_raw_df(
        spark,
        [item(customer_state=state, customer_city=city) for state, city in locations],
    )
    assert collect_sorted_rows(towns.standardize_spellings(raw_df)) == [
        ("AA", " sao\tVELMAR", 1, "sao velmar", "São Velmar"),
        ("AA", "São Velmar", 2, "sao velmar", "São Velmar"),
        ("BB", "sao velmar", 1, "sao velmar", "sao velmar"),
    ]


def test_table_summary_lists_raw_and_star_schema_tables(spark, warehouse):
    lines_df = make_df(
        spark, make_line_rows("a", HEADER, VALID_LINE, VALID_LINE, ""), EXTRACT_LINES
    )
    run_nightly_load(spark, lines_df, warehouse.database, warehouse.location)
    assert collect_sorted_rows(
        summarize_tables(warehouse).where(
            "table_name NOT LIKE 'dim%' OR row_count <> 1"
        )
    ) == [
        ("fact_sales", "managed", 10, 2),
        ("raw_lines", "external", 1, 4),
        ("raw_orders", "view", 23, 3),
    ]


@pytest.mark.parametrize(
    "query, table, column, expected",
    [
        (source_queries.read_extract_quoted, "malformed_lines", "line_text", '"open'),
        (source_queries.land_extract, "unlanded_rows", "order_id", "new,comma"),
    ],
)
def test_rejected_records_are_written_to_quarantine_table(
    spark, warehouse, tmp_path, monkeypatch, query, table, column, expected
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    extracts = {
        "prior_orders": [item("old,comma")],
        "raw_orders": [item(), item("new,comma")],
    }
    input_dir = write_tables(
        tmp_path,
        extract_lines=make_line_rows("a", "first", VALID_LINE, '"open'),
        **extracts,
    )
    assert collect_sorted_rows(query(spark, input_dir), "order_id") == [("o1",)]
    assert collect_sorted_rows(warehouse.read(table), column) == [(expected,)]


def test_erased_pii_is_purged_from_files_and_not_restored_by_refresh(spark, warehouse):
    active = [
        ("2023-01-01", "active", "u1"),
        ("2022-12-31", "related", "u1"),
        ("2022-12-31", None, "u1"),
    ]
    active += [("2024-01-01", "", "")]
    dormant = [
        ("2022-12-31", "dormant", "u2"),
        ("junk", "undated", ""),
        ("2022-12-31", "", "u3"),
    ]
    rows = [
        item(
            at=timestamp,
            customer_id=customer_id,
            customer_unique_id=unique_id,
            customer_city=city,
        )
        for city, group in (("kept", active), ("erased", dormant))
        for timestamp, customer_id, unique_id in group
    ]
    rebuild_star(
        warehouse, warehouse.overwrite(STORED_EXTRACT, make_raw_df(spark, rows))
    )
    facts = collect_sorted_rows(warehouse.read("fact_sales"))
    cutoff_date = date(2023, 1, 1)
    erase_dormant_pii(warehouse, cutoff_date)
    stored_cities_df = spark.read.schema("customer_city string").orc(
        list(map(str, read_stored_files(warehouse.location)))
    )
    assert collect_sorted_rows(stored_cities_df.dropna()) == [("kept",)] * 6
    assert collect_sorted_rows(
        build_erasure_report(warehouse, cutoff_date),
        "customer_key",
        "erased",
        "detail_rows",
    ) == [
        (1, False, 1),
        (2, True, 0),
        (3, False, 1),
        (4, True, 0),
    ]
    star_snapshot = {
        name: collect_sorted_rows(df) for name, df in read_star(warehouse).items()
    }
    erase_dormant_pii(warehouse, cutoff_date)
    rebuild_star(warehouse, warehouse.read(STORED_EXTRACT))
    assert {
        name: collect_sorted_rows(df) for name, df in read_star(warehouse).items()
    } == star_snapshot | {"fact_sales": facts}
