"""An optimizer barrier that prevents Catalyst from inlining an expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression, including its subexpressions, into every filter and
    join condition that references it. It does not inline through a generator, so the value is
    wrapped in a single-element array and exploded.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(output_col))
