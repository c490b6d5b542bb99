"""Ingestion job: append valid reports to the source table and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.feed import answers
from buslane.functions.clock import MINUTE_S, bucket_start, epoch_seconds, floor_to
from buslane.lake import LakeTable, TableSpec
from buslane.operators.ordered import KeyOrder
from buslane.runtime import broadcast_if_small, cached
from buslane.schemas import FEED_FIELDS, REPORT_COLUMNS
from buslane.sources.relational import SourceTable

# Sentinel pos for a quarantine row that represents an entire response.
WHOLE_RESPONSE_POS = -1

QUARANTINE_TABLE = TableSpec(
    schema=(
        "poll_id bigint, pos int, polled_at timestamp_ntz, problem string, bad_fields string, "
        "content string"
    ),
    cluster_by="poll_id",
    key=("poll_id", "pos"),
)


def validate_polls(polls: DataFrame) -> DataFrame:
    """Return one row per distinct element or unreadable response, with its ``problem``, if any.

    ``problem`` is failed_poll, malformed_body or bad_fields. Only invalid rows keep their
    content, so deduplication shuffles narrow rows instead of full response bodies.
    """
    items = (
        answers.with_elements(polls)
        .selectExpr(
            "poll_id",
            "polled_at",
            f"""CASE WHEN NOT http_status <=> {answers.HTTP_OK} THEN 'failed_poll'
                     WHEN elements IS NULL THEN 'malformed_body' END AS unreadable""",
            "coalesce(elements, array(body)) AS items",
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (pos, content)")
        .where("pos IS NOT NULL")
    )
    return (
        answers.with_report_fields(items)
        .selectExpr(
            "poll_id",
            f"if(unreadable IS NULL, pos, {WHOLE_RESPONSE_POS}) AS pos",
            "polled_at",
            "coalesce(unreadable, if(bad_fields = '', NULL, 'bad_fields')) AS problem",
            "if(unreadable IS NULL, nullif(bad_fields, ''), NULL) AS bad_fields",
            "if(unreadable IS NULL AND bad_fields = '', NULL, content) AS content",
            *[field.column for field in FEED_FIELDS],
        )
        .distinct()
    )


def stamp(valid_reports: DataFrame, last_record_id: int) -> DataFrame:
    """Assign each report an event_time truncated to seconds and a record_id in poll order.

    Reports are numbered within each minute and offset by the row count of all earlier minutes, so
    only the per-minute counts are sorted in a single partition. The IDs are deterministic.
    """
    timestamped_df = valid_reports.withColumns(
        {
            "minute": floor_to(epoch_seconds("polled_at"), MINUTE_S),
            "event_time": bucket_start("polled_at", 1),
        }
    )
    preceding_window = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    minute_offsets = (
        timestamped_df.groupBy("minute")
        .count()
        .select(
            "minute",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias("shift"),
        )
    )
    minute_order = KeyOrder(timestamped_df, ["minute"], ["polled_at", "poll_id", "pos"])
    return (
        minute_order.with_running_sum(timestamped_df, "place", F.lit(1))
        .join(broadcast_if_small(minute_offsets), "minute")
        .withColumn("record_id", F.col("shift") + F.col("place") + last_record_id)
        .select("poll_id", "pos", *REPORT_COLUMNS)
    )


def ingest_polls(polls: DataFrame, source: SourceTable, quarantine: LakeTable) -> None:
    """Ingest polls not yet in the source table. Idempotent, so safe to retry after any failure."""
    existing_poll_ids = source.appended_around(polls).select("poll_id").distinct()
    with cached(
        validate_polls(polls).join(existing_poll_ids, "poll_id", "left_anti")
    ) as new_records:
        quarantine.upsert(new_records.where("problem IS NOT NULL"))
        with cached(
            stamp(new_records.where("problem IS NULL"), source.last_record_id())
        ) as reports:
            source.append(reports)
