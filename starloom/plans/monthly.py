"""Tables partitioned by month, so that a correction rewrites only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starloom.functions.dates import date_key, month_key, parse_purchase_date
from starloom.functions.money import total
from starloom.plans.sales import sales
from starloom.schemas import MEASURES, TIMESTAMP
from starloom.sources.warehouse import Warehouse

MONTHLY_SALES = "sales_by_month"


def write_months(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Overwrite only the partitions present in ``df``."""
    # Rebalancing keeps the file count per month low while still splitting large months across tasks.
    warehouse.overwrite_partitions(table, df.hint("rebalance", "month_key"))


def load_monthly_sales(
    warehouse: Warehouse, raw_df: DataFrame, from_month: int | None = None
) -> None:
    """Write the sales in ``raw_df`` with their natural keys, partitioned by month.

    If ``from_month`` (``yyyyMM``) is given, all partitions from that month onward are replaced. Files for earlier
    months and undated sales are left untouched.
    """
    purchase_date = parse_purchase_date()
    df = sales(raw_df).withColumns(
        {"date_key": date_key(purchase_date), "month_key": month_key(purchase_date)}
    )
    if from_month is not None:
        # The string comparison is redundant, but it can be pushed down to the scan to skip old row groups.
        start_month = f"{from_month // 100:04d}-{from_month % 100:02d}"
        df = df.where(
            (col(TIMESTAMP) >= start_month) & (col("month_key") >= from_month)
        )
    df = df.select(
        "order_id",
        "date_key",
        "customer_id",
        "product_id",
        "seller_id",
        *MEASURES,
        "month_key",
    )
    warehouse.create_table(MONTHLY_SALES, df.schema, partition_by=["month_key"])
    stale_months = {
        partition["month_key"] for partition in warehouse.partitions(MONTHLY_SALES)
    }
    if from_month is not None:
        stale_months = {
            month for month in stale_months if month is not None and month >= from_month
        }
    if stale_months:
        stale_months -= {
            row.month_key for row in df.select("month_key").distinct().collect()
        }
    write_months(warehouse, MONTHLY_SALES, df)
    for month in stale_months:
        warehouse.drop_partition(MONTHLY_SALES, month_key=month)


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the item count and revenue for each stored month."""
    sales_df = warehouse.read(MONTHLY_SALES)
    return sales_df.groupBy("month_key").agg(
        count("*").alias("items"), total("item_revenue").alias("revenue")
    )
