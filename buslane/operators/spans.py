"""Sessionize events into activity spans that end when a gap exceeds ``max_gap``.

Events are pre-aggregated into one partial span per key and time bucket of width ``max_gap``. Each
key's window then holds at most one row per bucket, regardless of the number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.functions.clock import floor_to


def build_partial_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate events into one partial span (``first_at``, ``last_at``) per key and time bucket.

    ``time_col`` must be an integer column. Buckets are too short to contain a gap over ``max_gap``.
    """
    return (
        events.groupBy(*keys, floor_to(time_col, max_gap).alias("_bucket"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *aggregates,
        )
        .drop("_bucket")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart. The output can be merged again."""
    time_window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("first_at") - max_previous_end > max_gap)
        .withColumn("_span", F.count_if("_opens").over(time_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("_span")
    )
