"""Predict the probability that the feed flags a report as unusable for arrival predictions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.analytics.reports import MAX_PLAUSIBLE_KPH
from buslane.functions import geo
from buslane.runtime import create_local_df, materialize

# One indicator per threshold lets the linear model fit a nonlinear effect of GPS fix age.
_AGE_THRESHOLDS_S = (0, 15, 30, 60, 90, 120, 150, 210, 300)

_FEATURE_PREDICATES = (
    *(f"secssincereport >= {seconds}" for seconds in _AGE_THRESHOLDS_S),
    "directionid IS NULL",
    "directionid = ''",
    "directionid IS NULL AND secssincereport >= 120",
    "directionid IS NULL AND (heading BETWEEN 0 AND 360) IS NOT TRUE",
    "heading IS NULL",
    "heading NOT BETWEEN 0 AND 360",
    "kph = 0",
    f"kph NOT BETWEEN 0 AND {MAX_PLAUSIBLE_KPH}",
    "leadingvehicleid IS NULL",
)
_FEATURE_COUNT = len(_FEATURE_PREDICATES) + 1


def fit(reports: DataFrame, path: str) -> None:
    """Fit and save a logistic regression on reports where ``predictable`` is not null.

    All features are binary, so reports are pre-aggregated by feature pattern and the solver
    iterates over the weighted patterns. A pseudocount of 0.5 per class is added as a prior, which
    keeps the fit well-defined when the training data is empty or contains only one class.
    """
    pattern_counts = (
        reports.where("predictable IS NOT NULL")
        .groupBy(_build_feature_bitmask(), F.expr("double(NOT predictable) AS label"))
        .agg(F.expr("double(count(*)) AS weight"))
    )
    prior = create_local_df(
        reports.sparkSession, [(0, 0.0, 0.5), (0, 1.0, 0.5)], pattern_counts.schema
    )
    train_df = materialize(pattern_counts.unionByName(prior)).withColumn(
        "features", _build_feature_vector()
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-2
    )
    regression.fit(train_df).save(path)


def score(reports: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the probability that ``predictable`` is false."""
    with_features = reports.select("*", _build_feature_bitmask()).withColumn(
        "features", _build_feature_vector()
    )
    scored = GeneralizedLinearRegressionModel.load(path).transform(with_features)
    return scored.select(*reports.columns, F.col("prediction").alias("risk"))


def _build_feature_bitmask() -> Column:
    """Encode a report's binary features as an integer bitmask."""
    bits = [
        f"if({predicate}, {2 << i}, 0)"
        for i, predicate in enumerate(_FEATURE_PREDICATES)
    ]
    invalid_position_bit = F.when(geo.is_valid_position(), 0).otherwise(1)
    return (invalid_position_bit + F.expr(" + ".join(bits))).alias("pattern")


def _build_feature_vector() -> Column:
    bits = ", ".join(f"double(getbit(pattern, {i}))" for i in range(_FEATURE_COUNT))
    return array_to_vector(F.expr(f"array({bits})"))
