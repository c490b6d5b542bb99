"""Audit a CDC topic for missing messages, schema drift, latency and late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.cdc import envelope
from buslane.functions import json_text
from buslane.functions.clock import (
    HOUR_S,
    SECOND_MS,
    epoch_millis,
    floor_to,
    from_epoch_millis,
)
from buslane.operators.keyed import keep_max_by_key
from buslane.operators.percentiles import exact_percentiles
from buslane.runtime import broadcast_if_small, materialize
from buslane.schemas import REPORT_FIELDS

LATENESS_LIMITS_S = (0, 60, 600, 3600, 86400)

# Sort offsets in blocks of this size to spread a skewed partition across many tasks.
OFFSETS_PER_BLOCK = 1 << 16


def find_offset_gaps(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges between messages in each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    offsets = messages.select(*partition_cols, "msg_offset", "msg_time").distinct()
    bucketed_offsets = offsets.withColumn("block", floor_to("msg_offset", block_size))
    current = F.struct("msg_offset", "msg_time")

    block_window = Window.partitionBy("block", *partition_cols).orderBy("msg_offset")
    within_block_pairs = bucketed_offsets.select(
        *partition_cols,
        F.lag(current).over(block_window).alias("low"),
        current.alias("high"),
    )
    block_bounds = bucketed_offsets.groupBy(*partition_cols, "block").agg(
        *[
            F.struct(
                agg_fn("msg_offset").alias("msg_offset"),
                agg_by_fn("msg_time", "msg_offset").alias("msg_time"),
            ).alias(name)
            for name, agg_fn, agg_by_fn in (
                ("high", F.min, F.min_by),
                ("last", F.max, F.max_by),
            )
        ]
    )
    partition_window = Window.partitionBy(*partition_cols).orderBy("block")
    cross_block_pairs = block_bounds.select(
        *partition_cols, F.lag("last").over(partition_window).alias("low"), "high"
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .where("high.msg_offset - 1 > low.msg_offset")
        .selectExpr(
            *partition_cols,
            "low.msg_offset + 1 AS first_missing",
            "high.msg_offset - 1 AS last_missing",
            "high.msg_offset - low.msg_offset - 1 AS missing",
            "low.msg_time AS time_before",
            "high.msg_time AS time_after",
        )
    )


def compact_by_key(messages: DataFrame) -> DataFrame:
    """Return each key's latest message with a ``superseded`` count, omitting tombstoned keys."""
    message_id_cols = ["msg_offset", "msg_partition", "topic"]
    keyed_messages = messages.where("msg_key IS NOT NULL")
    latest_offsets = keyed_messages.groupBy("topic", "msg_partition", "msg_key").agg(
        F.max("msg_offset").alias("msg_offset"),
        (F.count_distinct("msg_offset") - 1).alias("superseded"),
    )
    latest_messages = keyed_messages.where("msg_value IS NOT NULL").join(
        latest_offsets.drop("msg_key"), message_id_cols
    )
    return keep_max_by_key(latest_messages, message_id_cols, []).select(
        *messages.columns, "superseded"
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each field name and JSON type in the after images, flagging the declared fields."""
    parsed = json_text.with_parsed_json(
        messages,
        json_text.decode_utf8("msg_value"),
        "struct<payload struct<after map<string, variant>>>",
    )
    field_types = F.transform_values(
        "document.payload.after", lambda _, v: json_text.json_type_of(v)
    )
    # Most messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parsed.select(
            "msg_partition",
            "msg_offset",
            "batch_no",
            F.to_json(field_types).alias("shape"),
        )
        .distinct()
        .groupBy("shape", "batch_no")
        .count()
    )
    field_entries = F.array_distinct(
        F.map_entries(json_text.parse("shape", "map<string, string>"))
    )
    return (
        schema_counts.select(
            "batch_no",
            "count",
            F.inline(field_entries).alias("field_name", "json_type"),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("count").alias("messages"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
        .withColumn(
            "declared", F.col("field_name").isin([f.json_name for f in REPORT_FIELDS])
        )
    )


def capture_latency(messages: DataFrame) -> DataFrame:
    """Compute commit-to-publish latency statistics in milliseconds, grouped by publish hour."""
    parsed = json_text.with_parsed_json(
        messages,
        json_text.decode_utf8("msg_value"),
        "struct<payload struct<ts_ms bigint>>",
    )
    latencies = (
        parsed.select(
            "msg_partition", "msg_offset", "msg_time", "document.payload.ts_ms"
        )
        .where("ts_ms IS NOT NULL")
        .distinct()
        .withColumn("sent_ms", epoch_millis("msg_time"))
        .select(
            floor_to("sent_ms", HOUR_S * SECOND_MS).alias("hour_ms"),
            F.expr("sent_ms - ts_ms AS latency"),
        )
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    hourly_stats = exact_percentiles(
        latencies,
        ["hour_ms"],
        "latency",
        percentiles,
        F.max("latency").alias("max_ms"),
        F.expr("sum(if(latency > 60000, frequency, 0)) AS over_minute"),
    )
    return hourly_stats.select(
        from_epoch_millis("hour_ms").alias("hour_start"),
        F.col("total").alias("messages"),
        *percentiles,
        "max_ms",
        "over_minute",
    )


def lateness_profile(
    upserts: DataFrame, limits_s: Sequence[int] = LATENESS_LIMITS_S
) -> DataFrame:
    """Count the upserts per batch that a watermark would drop at each lateness limit."""
    event_time_counts = materialize(
        upserts.select(*envelope.ARRIVAL_COLUMNS, "event_time")
        .distinct()
        .groupBy("batch_no", "event_time")
        .count()
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_watermarks = materialize(
        event_time_counts.groupBy("batch_no")
        .agg(F.max("event_time").alias("newest"))
        .select(
            "batch_no", F.max("newest").over(prior_batches_window).alias("high_mark")
        )
    )
    late_counts = [
        F.struct(
            F.lit(limit).alias("limit_s"),
            F.expr(
                f"sum(if(event_time < high_mark - {limit * SECOND_MS}, count, 0)) AS late"
            ),
        )
        for limit in limits_s
    ]
    return (
        event_time_counts.join(broadcast_if_small(high_watermarks), "batch_no")
        .groupBy("batch_no", "high_mark")
        .agg(F.sum("count").alias("upserts"), F.array(*late_counts).alias("limits"))
        .selectExpr("*", "inline(limits)")
        .selectExpr(
            "batch_no", "limit_s", "high_mark", "upserts", "late AS late_upserts"
        )
    )


def find_stale_overwrites(upserts: DataFrame) -> DataFrame:
    """Find cases where a batch overwrote a lake row with one that has an older event time."""
    latest_per_batch = upserts.groupBy("batch_no", "routeid", "record_id").agg(
        F.max("event_time").alias("new_event_time")
    )
    # After aggregation, each key has at most one row per batch.
    key_window = Window.partitionBy("record_id", "routeid").orderBy("batch_no")
    return latest_per_batch.select(
        "batch_no",
        "routeid",
        "record_id",
        F.lag("batch_no").over(key_window).alias("previous_batch_no"),
        F.lag("new_event_time").over(key_window).alias("old_event_time"),
        "new_event_time",
    ).where("new_event_time < old_event_time")
