"""Pack document pieces into as few training sequences as possible without splitting them.

Pieces of equal length are interchangeable, so the plan needs only the length histogram (see
``packing_plan``), whose size is independent of the corpus. The plan has a numbered slot for every
piece. Spark ranks the pieces of each length and joins each piece to the slot matching its rank.
Frequent lengths are salted into stripes for ranking, so they never have to fit in a single task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslane.llm.corpus import stage
from buslane.llm.packing_plan import Pattern, plan_sequences
from buslane.runtime import broadcast_if_small, create_local_df

# For a length with n pieces, each stripe holds about _STRIPE_FACTOR * sqrt(n) of them, so neither
# the stripe size nor the number of stripes grows linearly with the corpus.
_STRIPE_FACTOR = 4

# Number of rank ranges per length in the slot join. Binning keeps the rows per join key low.
_RANGES = 32

_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, first_sequence long, copies long, "
    "first_offset long, range_size long"
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Raises ``ValueError`` unless
    every length is between 1 and ``capacity``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get a slot. The result
    is independent of partitioning: the slot order of equal-length pieces is determined by their ids.
    """
    staged_df = stage(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    slots_df = _build_slot_table(pieces.sparkSession, plan_sequences(demand), histogram)
    ranked_df = _with_length_rank(
        staged_df.select(length, F.struct("*").alias("row")), histogram
    )

    slot_index = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(slots_df, ["length", "range"]).where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.select(
        "row.*",
        (F.col("first_sequence") + F.call_function("div", slot_index, "copies")).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + slot_index % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per ``sequence_id``.

    ``ids`` holds the sequence's tokens, and ``doc_ids`` and ``lengths`` give document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _range_size(n_pieces: int) -> int:
    return math.ceil(n_pieces / _RANGES)


def _with_length_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's 0-based ``rank`` within its length and the ``range`` containing that rank."""
    length_rows = [
        (length, math.ceil(math.sqrt(count) / _STRIPE_FACTOR), _range_size(count))
        for length, count in histogram.items()
    ]
    lengths_df = create_local_df(
        pieces.sparkSession, length_rows, "length long, stripes long, range_size long"
    )
    salted_df = pieces.join(F.broadcast(lengths_df), "length").withColumn(
        "stripe", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "stripes")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    counts_df = salted_df.groupBy("length", "stripe").count()
    offsets_df = counts_df.select(
        "length", "stripe", (running_total - F.col("count")).alias("before")
    )

    stripe_window = Window.partitionBy("length", "stripe").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted_df.join(offsets_df, ["length", "stripe"])
        .withColumn("rank", F.col("before") + F.row_number().over(stripe_window) - 1)
        .selectExpr("length", "row", "rank", "rank div range_size AS range")
    )


def _slot_runs(plan: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank interval and first slot position for each length in each pattern."""
    next_rank: dict[int, int] = defaultdict(int)
    sequence_id = 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            first_rank = next_rank[length]
            next_rank[length] += count * copies
            yield length, first_rank, next_rank[length], sequence_id, copies, offset
            offset += length * copies
        sequence_id += count


def _build_slot_table(
    spark: SparkSession, plan: Mapping[Pattern, int], histogram: Mapping[int, int]
) -> DataFrame:
    runs = [(*run, _range_size(histogram[run[0]])) for run in _slot_runs(plan)]
    range_ids = F.expr(
        "sequence(first_rank div range_size, (end_rank - 1) div range_size)"
    )
    slots_df = create_local_df(spark, runs, _SLOT_SCHEMA).withColumn(
        "range", F.explode(range_ids)
    )
    return broadcast_if_small(
        slots_df, (len(runs) + _RANGES * len(histogram)) * len(slots_df.columns)
    )
