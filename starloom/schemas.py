"""Explicit schemas for the extract and the star schema tables. Nothing is inferred, and every column is nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()

# Surrogate key type. Use BIGINT for dimensions with more than two billion rows.
KEY_TYPE = INT

TIMESTAMP = "order_purchase_timestamp"
MEASURES = (
    "price",
    "freight_value",
    "item_revenue",
    "total_payment_value",
    "review_score",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per item sold. Fields in delimited files map to these columns by position.
RAW_ORDERS = _build_schema(
    order_id=STRING,
    order_purchase_timestamp=STRING,
    customer_unique_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    product_category_name=STRING,
    product_category_name_eng=STRING,
    seller_id=STRING,
    price=DOUBLE,
    freight_value=DOUBLE,
    item_revenue=DOUBLE,
    total_payment_value=DOUBLE,
    review_score=DOUBLE,
    cust_lat=DOUBLE,
    cust_lng=DOUBLE,
    cust_city=STRING,
    cust_state=STRING,
    customer_city=STRING,
    customer_state=STRING,
    seller_lat=DOUBLE,
    seller_lng=DOUBLE,
    seller_city=STRING,
    seller_state=STRING,
)

EXTRACT_LINES = _build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)

ORDER_FEED = StructType(
    [*_build_schema(feed_id=BIGINT, sent_at=TimestampNTZType()), *RAW_ORDERS]
)

DIM_DATE = _build_schema(
    date_key=INT,
    full_date=STRING,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    day=INT,
    day_of_week=INT,
    week_of_year=INT,
)

FACT_SALES = _build_schema(
    date_key=INT,
    customer_key=KEY_TYPE,
    product_key=KEY_TYPE,
    seller_key=KEY_TYPE,
    order_id=STRING,
    **dict.fromkeys(MEASURES, DOUBLE),
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per natural key, holding its surrogate key and latest attributes."""

    table: str
    key: str
    natural_id: str
    attributes: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        source_fields = [
            RAW_ORDERS[name] for name in (self.natural_id, *self.attributes)
        ]
        return StructType([StructField(self.key, KEY_TYPE), *source_fields])


CUSTOMER = Dimension(
    table="dim_customer",
    key="customer_key",
    natural_id="customer_id",
    attributes=(
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "cust_lat",
        "cust_lng",
    ),
)
PRODUCT = Dimension(
    table="dim_product",
    key="product_key",
    natural_id="product_id",
    attributes=("product_category_name", "product_category_name_eng"),
)
SELLER = Dimension(
    table="dim_seller",
    key="seller_key",
    natural_id="seller_id",
    attributes=("seller_city", "seller_state", "seller_lat", "seller_lng"),
)
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)

# Listed in load and validation order: dimensions first, then the fact table.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    "fact_sales": FACT_SALES,
}
