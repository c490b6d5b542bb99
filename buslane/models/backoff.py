"""Hierarchical backoff regression that shrinks sparse groups toward coarser-level estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.operators.grains import aggregate_grouping_sets
from buslane.runtime import broadcast_if_small


@dataclass(frozen=True)
class BackoffModel:
    """Predicts from the aggregated target of each group that a row belongs to.

    ``levels`` lists grouping columns from coarse to fine. A group of n training rows is blended
    into the estimate with weight n / (n + prior_rows), so an unseen group has no effect. Fitting is
    a single aggregation, and the model is stored as a table so it can scale with the area covered.
    """

    levels: Sequence[tuple[str, ...]]
    prior_rows: float

    def fit(self, train_df: DataFrame, target_agg: Column, path: str) -> None:
        """Save each group's row count and ``target_agg`` value."""
        grains = {self._grain(columns): columns for columns in ((), *self.levels)}
        aggregates = F.count("*").alias("support"), target_agg.cast("double").alias(
            "value"
        )
        aggregate_grouping_sets(train_df, grains, *aggregates).write.parquet(
            path, partitionBy="grain"
        )

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add the saved model's prediction as ``output_col``, or 0 if there was no training data."""
        spark = df.sparkSession
        feature_cols = dict.fromkeys(
            column for level in self.levels for column in level
        )
        schema = df.selectExpr(
            *feature_cols, "0L AS support", "0D AS value", "'' AS grain"
        ).schema
        model = spark.read.schema(schema).parquet(path)
        aggregates = F.count("*").alias("groups"), F.avg("value").alias("mean")
        grain_stats = {
            row.grain: row for row in model.groupBy("grain").agg(*aggregates).collect()
        }
        if not grain_stats:
            return df.withColumn(output_col, F.lit(0.0))

        scored = df.withColumn(output_col, F.lit(grain_stats[self._grain(())].mean))
        adjustment_sql = (
            f"(value - {output_col}) * support / (support + {self.prior_rows}D)"
        )
        estimate_sql = f"{output_col} + coalesce({adjustment_sql}, 0)"
        for columns in self.levels:
            grain = self._grain(columns)
            groups = model.where(F.col("grain") == grain).selectExpr(
                *[f"{column} AS _{column}" for column in columns], "support", "value"
            )
            lookup_df = broadcast_if_small(
                groups, grain_stats[grain].groups * len(groups.columns)
            )
            join_condition = F.expr(
                " AND ".join(f"{column} <=> _{column}" for column in columns)
            )
            scored = scored.join(lookup_df, join_condition, "left").withColumn(
                output_col, F.expr(estimate_sql)
            )
            scored = scored.drop(*groups.columns)
        return scored

    @staticmethod
    def _grain(columns: Sequence[str]) -> str:
        return "-".join(columns) or "overall"
