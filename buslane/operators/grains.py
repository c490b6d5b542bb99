"""Aggregate at multiple named grains in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by grouping sets, adding ``grain`` to distinguish subtotals from null keys."""
    finest_first = sorted(grains.values(), key=len, reverse=True)
    columns = list(dict.fromkeys(column for keys in finest_first for column in keys))
    when_clauses = []
    for name, keys in grains.items():
        grouping_bits = "".join("0" if column in keys else "1" for column in columns)
        when_clauses.append(f"WHEN {int(grouping_bits, 2)} THEN '{name}'")
    grouping_sets = [list(keys) for keys in grains.values()]
    totals = df.groupingSets(grouping_sets, *columns).agg(
        F.grouping_id().alias("_level"), *aggregates
    )
    return totals.selectExpr(
        f"CASE _level {' '.join(when_clauses)} END AS grain", "* EXCEPT (_level)"
    )
