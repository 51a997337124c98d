"""Product and category reports. Where possible, sales are pre-aggregated by product before joining."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    trunc,
    when,
)

from starloom.functions.dates import month_key, month_number
from starloom.functions.money import cents, total
from starloom.operators.ordering import OrderedGroups, group_sum, position, running_sum
from starloom.operators.relational import top_per_group
from starloom.plans.sales import (
    dated_sales,
    order_sales,
    get_product_categories,
    sales,
    with_category,
)

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def compute_category_growth(raw_df: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue with month-over-month and year-over-year growth."""
    monthly_df = (
        dated_sales(raw_df)
        .groupBy("product_id", trunc("sale_date", "month").alias("month"))
        .agg(total(cents("item_revenue")).alias("revenue_cents"))
        .join(get_product_categories(raw_df), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .withColumn("month_number", month_number("month"))
    )

    def compute_growth(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy("category")
            .orderBy("month_number")
            .rangeBetween(-lag_months, -lag_months)
        )
        prior_revenue = F.sum("revenue_cents").over(lag_window)
        return when(
            prior_revenue > 0, (col("revenue_cents") - prior_revenue) / prior_revenue
        )

    return monthly_df.select(
        "category",
        month_key("month").alias("month_key"),
        "revenue_cents",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def get_top_products(raw_df: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by revenue in each category, breaking ties by lowest product ID."""
    products_df = _compute_product_totals(raw_df).join(
        get_product_categories(raw_df), "product_id"
    )
    top_products_df = top_per_group(
        products_df, ["category"], [desc("revenue_cents"), "product_id"], places
    )
    return top_products_df.select(
        "category", "place", "product_id", "items", "revenue_cents"
    )


def classify_products_abc(raw_df: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C by cumulative revenue share."""
    products_df = (
        _compute_product_totals(raw_df).where("revenue_cents > 0").drop("items")
    )
    ranked = OrderedGroups.sort(
        products_df, [], [desc("revenue_cents"), "product_id"]
    ).with_measures(
        place=position(),
        running_cents=running_sum("revenue_cents"),
        all_cents=group_sum("revenue_cents"),
    )
    preceding_revenue = (col("running_cents") - col("revenue_cents")).cast(
        "decimal(19)"
    )
    total_revenue = col("all_cents").cast("decimal(19)")
    class_exprs = (
        when(preceding_revenue * 100 < total_revenue * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    abc_class = coalesce(*class_exprs, lit("C"))
    return ranked.rows().select(
        "product_id",
        "place",
        "revenue_cents",
        "running_cents",
        abc_class.alias("abc_class"),
    )


def compute_review_distribution(raw_df: DataFrame) -> DataFrame:
    """Count each category's orders by their minimum review score, rounded down. An order counts once per category."""
    orders_df = (
        with_category(order_sales(raw_df), raw_df)
        .groupBy("category", "order_id")
        .agg(floor(F.min("review_score")).alias("score"))
    )
    return orders_df.groupBy("category").agg(
        count("*").alias("orders"),
        *(
            count_if(col("score") == score).alias(f"score_{score}")
            for score in range(1, 6)
        ),
        (count("*") - count_if(col("score").between(1, 5))).alias("unscored"),
    )


def _compute_product_totals(raw_df: DataFrame) -> DataFrame:
    by_product = sales(raw_df).groupBy("product_id")
    return by_product.agg(
        count("*").alias("items"), total(cents("item_revenue")).alias("revenue_cents")
    )
