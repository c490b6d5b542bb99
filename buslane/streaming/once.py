"""Streaming deduplication: emit each row once, however often or late it is redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.cdc import envelope
from buslane.feed import answers
from buslane.functions.clock import epoch_seconds, from_epoch_seconds
from buslane.lake import BatchId, LakeTable, TableSpec
from buslane.operators.keyed import keep_min_by_key
from buslane.schemas import FEED_FIELDS, MESSAGE_SCHEMA, REPORT_COLUMNS
from buslane.streaming.job import StreamJob

FIXES_TABLE = TableSpec(
    schema="id bigint, fix_time timestamp_ntz, lat double, lon double"
)
FIRST_DELIVERIES_TABLE = TableSpec(schema=MESSAGE_SCHEMA)

_FIX_FIELDS = [
    f for f in FEED_FIELDS if f.column in ("id", "secssincereport", "lat", "lon")
]


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the first micro-batch that contains it. Requires a stateful job.

    ``dropDuplicates`` would shuffle every duplicate of a row to a single task, whereas aggregation
    combines them map-side. A row is new if its first and last batch timestamps are equal.
    There is no watermark, so state never expires and late rows are never dropped.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _new"))
        .where("_new")
        .drop("_new")
    )


def parse_inserted_reports(messages: DataFrame) -> DataFrame:
    """Parse reports from CDC insert messages without deduplicating them."""
    return (
        envelope.decode_upserts(messages).where("op = 'c'").selectExpr(*REPORT_COLUMNS)
    )


def new_fixes(polls: DataFrame, table: LakeTable, checkpoint: str) -> StreamJob:
    """Append deduplicated GPS fixes. Polls repeat a fix until the vehicle sends a new one."""
    fix_time = from_epoch_seconds(epoch_seconds("polled_at") - F.col("secssincereport"))
    fixes = (
        answers.parse_and_validate_elements(polls, _FIX_FIELDS)
        .where("bad_fields = ''")
        .withColumn("fix_time", fix_time)
        .select(*table.columns)
    )
    return StreamJob(
        "new_fixes", deduplicate_stream(fixes), table.append, checkpoint, stateful=True
    )


def first_deliveries(
    messages: DataFrame, table: LakeTable, checkpoint: str
) -> StreamJob:
    """Append the first delivery of each distinct key-value pair, preserving the raw bytes.

    The state store holds only a SHA-256 digest per message. Each micro-batch contains the delivered
    messages plus one payload-free marker row for each new digest.
    """
    key_digest = F.expr("coalesce(unhex(sha2(msg_key, 256)), unhex(repeat('0', 64)))")
    digest = F.unhex(F.sha2(F.concat(key_digest, "msg_value"), 256))
    deliveries = messages.where("msg_value IS NOT NULL").withColumn("digest", digest)
    markers = deduplicate_stream(deliveries.select("digest")).withColumn(
        "marker", F.lit(True)
    )
    combined = deliveries.withColumn("marker", F.lit(False)).unionByName(markers, True)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        deduplicated = keep_min_by_key(
            batch_df,
            ["digest"],
            ["marker", *envelope.ARRIVAL_COLUMNS],
            F.max("marker").alias("is_new"),
        )
        table.append(deduplicated.where("is_new"), batch_id)

    return StreamJob(
        "first_deliveries", combined, process_batch, checkpoint, stateful=True
    )
