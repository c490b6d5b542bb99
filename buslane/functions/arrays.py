"""Binary search over sorted array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.functions.barrier import with_column_evaluated_once


def with_insertion_point(
    df: DataFrame, output_col: str, array_expr: str, value_expr: str, max_size: int
) -> DataFrame:
    """Add the number of elements in a sorted array that are less than a value; 0 for a null array.

    This is a binary search with one projection per step. Unlike ``filter`` or ``aggregate``, it
    supports code generation and does not scan every element.
    """
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        step = 1 << bit
        is_less = f"get({array_expr}, _passed + {step - 1}) < {value_expr}"
        df = df.withColumn(
            "_passed", F.expr(f"if({is_less}, _passed + {step}, _passed)")
        )
    # If inlined into a single expression, the search would triple in size with every step.
    return with_column_evaluated_once(df, output_col, F.col("_passed")).drop("_passed")
