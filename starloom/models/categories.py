"""Predict categories for unclassified products from their sellers, price and freight cost."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    log1p,
    nanvl,
    posexplode,
    when,
    zeroifnull,
)

from starloom.functions.text import is_non_empty
from starloom.models.fitting import as_vector, log_scale
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_surrogate_key
from starloom.operators.relational import first_per_group, union_all
from starloom.plans.sales import get_product_categories
from starloom.runtime.scratch import materialize
from starloom.schemas import BIGINT

_AMOUNT_COLUMNS = ("price", "freight_value")
# Pseudo-count of products for smoothing each seller's category distribution towards the global one.
_PRIOR_PRODUCTS = 1.0


def suggest_categories(raw: DataFrame, test_every: int = 5) -> DataFrame:
    """Return a ``predicted_category`` for each unclassified (split ``missing``) or held-out (``test``) product.

    Every ``test_every``-th product by ascending id is held out for evaluation. A naive Bayes model scores each
    category from price and freight, and a score from each seller's category distribution is added to it.
    """
    listings = materialize(
        raw.where(is_non_empty("product_id"))
        .groupBy("product_id", "seller_id")
        .agg(
            *(
                avg(when(col(name) > 0, log_scale(name))).alias(name)
                for name in _AMOUNT_COLUMNS
            )
        )
    )
    products = _split_products(raw, listings, test_every)
    train = products.where("split_name = 'train'")
    to_predict = products.where("split_name <> 'train'")
    output_rows = to_predict.select("product_id", "split_name", "category")
    train_count, *means = train.agg(
        count("*"), *(zeroifnull(avg(name)) for name in _AMOUNT_COLUMNS)
    ).first()
    if not train_count:
        return output_rows.withColumn("predicted_category", lit(None).cast("string"))

    class_priors = train.groupBy("category").agg(
        (count("*") / train_count).alias("share")
    )
    classes = with_surrogate_key(class_priors, ["category"], "label", after=-1)
    labelled = materialize(lookup(train, classes, "category"))
    features = as_vector(
        [coalesce(name, lit(mean)) for name, mean in zip(_AMOUNT_COLUMNS, means)]
    )
    model = NaiveBayes(modelType="gaussian").fit(labelled.select(features, "label"))
    amount_scores = model.transform(to_predict.select("product_id", features)).select(
        "product_id",
        posexplode(vector_to_array("rawPrediction")).alias("label", "evidence"),
    )

    scores = (
        union_all(
            [amount_scores, _score_seller_categories(listings, labelled, to_predict)]
        )
        .groupBy("product_id", "label")
        .agg(F.sum(nanvl("evidence", lit(0.0))).alias("score"))
    )
    best = first_per_group(scores, ["product_id"], [desc("score"), "label"])
    class_names = classes.select("label", col("category").alias("predicted_category"))
    return output_rows.join(
        lookup(best, class_names, "label").select("product_id", "predicted_category"),
        "product_id",
    )


def _split_products(raw: DataFrame, listings: DataFrame, test_every: int) -> DataFrame:
    amounts = listings.groupBy("product_id").agg(
        *(avg(name).alias(name) for name in _AMOUNT_COLUMNS)
    )
    products = get_product_categories(raw).join(amounts, "product_id")
    numbered = with_surrogate_key(products, ["product_id"], "number", key_type=BIGINT)
    split = (
        when(~is_non_empty("category"), "missing")
        .when(col("number") % test_every == 0, "test")
        .otherwise("train")
    )
    return numbered.withColumn("split_name", split)


def _score_seller_categories(
    listings: DataFrame, labelled: DataFrame, to_predict: DataFrame
) -> DataFrame:
    """Return log category scores for each seller of a product in ``to_predict``, based on its labelled products."""
    product_sellers = listings.where(is_non_empty("seller_id")).select(
        "product_id", "seller_id"
    )
    seller_scores = (
        lookup(
            product_sellers,
            labelled.select("product_id", "label", "share"),
            "product_id",
        )
        .groupBy("seller_id", "label")
        .agg(log1p(count("*") / (_PRIOR_PRODUCTS * F.max("share"))).alias("evidence"))
    )
    return lookup(
        lookup(product_sellers, to_predict.select("product_id"), "product_id"),
        seller_scores,
        "seller_id",
    )
