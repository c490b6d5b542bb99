"""Many-to-many joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.operators.ordered import heavy_key_rows
from buslane.runtime import broadcast_if_small, materialize


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out join so that AQE does not coalesce the small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting the heavy keys of ``left`` to spread them across tasks.

    Spark detects skew from a join's input size in bytes, so it misses keys with narrow rows and
    high fan-out. Here each key gets salts in proportion to its row count, and ``right`` rows are
    replicated once per salt for heavy keys only. ``left`` is read twice.
    """
    keys = list(keys)
    required_salts = F.ceil(F.count("*") / heavy_key_rows(left.sparkSession))
    heavy_keys = materialize(
        left.groupBy(*keys).agg(required_salts.alias("_salts")).where("_salts > 1")
    )
    num_heavy_keys = heavy_keys.count()
    if not num_heavy_keys:
        return left.join(right, keys)

    heavy_keys = broadcast_if_small(
        heavy_keys, num_heavy_keys * len(heavy_keys.columns)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    hashed_salt = F.pmod(F.xxhash64(*left.columns), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_left, replicated_right = (
        side.join(heavy_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
        for side, salt in ((left, hashed_salt), (right, exploded_salts))
    )
    return (
        repartition_for_fanout(salted_left, *keys, "_salt")
        .join(replicated_right, [*keys, "_salt"])
        .drop("_salt")
    )
