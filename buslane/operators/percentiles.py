"""Exact per-group percentiles for high-cardinality values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.operators.ordered import KeyOrder
from buslane.runtime import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's ``total`` and named percentiles, interpolated at position p * (total - 1).

    Spark's ``percentile`` keeps all distinct values of a group in one task's memory, which only
    suits low-cardinality data. This derives ranks from a running sum over a distributed histogram.
    Any ``aggregates`` are evaluated over that histogram, whose counts are in ``frequency``.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )
    order = KeyOrder(histogram, keys, [value_col])
    ranked = order.with_running_sum(histogram, "at_or_below", F.col("frequency"))
    ranked = order.with_total(ranked, "total", F.col("frequency"))
    percentiles = [
        _interpolate_percentile(value_col, p).alias(name)
        for name, p in fractions.items()
    ]
    return ranked.groupBy(*keys, "total").agg(*percentiles, *aggregates)


def _interpolate_percentile(value_col: str, fraction: float) -> Column:
    position = f"({fraction}D * (total - 1))"
    lower = f"min(double({value_col})) FILTER (WHERE at_or_below > floor({position}))"
    upper = f"min(double({value_col})) FILTER (WHERE at_or_below > ceil({position}))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
