"""Deduplicate and upsert rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_max_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the maximum ``order_by`` (nulls lowest), plus any aggregates.

    Uses an aggregation rather than a ranking window: each task emits one row per key, so heavy
    keys cost no more to shuffle than others. Ties are broken by the remaining columns, which
    keeps the result deterministic when a task is recomputed.
    """
    return _keep_extreme_by_key(F.max, df, keys, order_by, aggregates)


def keep_min_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the minimum ``order_by``, plus any aggregates."""
    return _keep_extreme_by_key(F.min, df, keys, order_by, aggregates)


def _keep_extreme_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"), *aggregates
    )
    row_columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped.selectExpr(*row_columns, *grouped.columns[len(keys) + 1 :])


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and fully replace rows with matching keys. Keys must be unique."""
    unchanged = existing.join(incoming, list(keys), "left_anti")
    return unchanged.unionByName(incoming, allowMissingColumns=True)
