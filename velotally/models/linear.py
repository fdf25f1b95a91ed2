"""Linear models fitted with MLlib and applied as native column expressions."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Mapping[str, Column]
) -> tuple[Column, dict[str, float]]:
    """Fit to the ``label`` column and return the linear score expression and weights by name."""
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features.values()))
    )
    model = estimator.fit(
        train_df.select(feature_vector.alias("features"), F.col("label").cast("double"))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    score = sum(
        (features[name] * weight for name, weight in weights.items()),
        F.lit(model.intercept),
    )
    return score, {**weights, "intercept": model.intercept}
