"""Fit MLlib models to column expressions, and get their predictions back as column expressions.

Scoring so stays in generated code. Coefficients are rounded, so that the order in which tasks happened to add
up their floats does not show in the predictions.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
)

Centre = Sequence[float]


def clamp(value: Column | str, low: float, high: float) -> Column:
    """The value within bounds, and so always finite. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def log_scale(value: Column | str) -> Column:
    """``ln(1 + value)`` for any input; null and negative values give 0."""
    return log1p(clamp(value, 0, 1e15))


def as_vector(features: Sequence[Column | str]) -> Column:
    """The features as the column that MLlib's estimators read."""
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_probability(train: DataFrame, features: Sequence[Column], label: str) -> Column:
    """The chance of a boolean label by logistic regression; the smoothed base rate if only one class occurs."""
    count, positives = train.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    examples = train.select(
        as_vector(features), col(label).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_linear(train: DataFrame, features: Sequence[Column], target: Column) -> Column:
    """The target by ridge regression, solved in one pass; 0 if there are no training rows."""
    examples = train.select(as_vector(features), target.alias("label"))
    low, high = examples.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return lit(low or 0.0)
    return clamp(
        _linear_predictor(
            LinearRegression(solver="normal", regParam=1e-4).fit(examples), features
        ),
        low,
        high,
    )


def fit_centres(
    points: DataFrame, coordinates: Sequence[str], weight: str, count: int
) -> list[Centre]:
    """The ascending centres that weighted k-means finds for distinct points; the points, if there are no more."""
    few = points.select(*coordinates).take(count + 1)
    if len(few) <= count:
        return sorted(map(tuple, few))
    examples = points.select(as_vector(coordinates), weight)
    # A few seeding passes nearly always do, but among few points they can find too few centres.
    for seeding_passes in (3, 2 * count):
        model = KMeans(
            k=count, weightCol=weight, initSteps=seeding_passes, tol=1e-2, seed=0
        ).fit(examples)
        if len(model.clusterCenters()) == count:
            break
    return sorted(tuple(centre.tolist()) for centre in model.clusterCenters())


def nearest_centre(coordinates: Sequence[str], centres: Sequence[Centre]) -> Column:
    """The index of the centre nearest to a row's point."""
    distances = (
        " + ".join(f"pow({name} - {at!r}D, 2)" for name, at in zip(coordinates, centre))
        for centre in centres
    )
    squared = expr(f"array({', '.join(distances)})").cast("array<double>")
    return (array_position(squared, array_min(squared)) - 1).cast("int")


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    intercept, *weights = (
        round(float(value), 5) for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )
