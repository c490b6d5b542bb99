"""Streaming jobs that maintain the real-time dashboard tables from the CDC topic.

Late reports are never dropped, and results are independent of micro-batch boundaries. Aggregates
that late data can still update are stored in lake tables clustered by time, so each batch rewrites
only the files that contain affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.cdc import envelope
from buslane.functions.clock import MINUTE_S, SECOND_MS, floor_to, from_epoch_millis
from buslane.lake import BatchId, LakeTable, TableSpec
from buslane.operators.keyed import keep_max_by_key
from buslane.operators.spans import build_partial_spans, merge_spans
from buslane.schemas import LAKE_SCHEMA, REPORT_COLUMNS
from buslane.streaming.job import StreamJob
from buslane.streaming.once import deduplicate_stream, parse_inserted_reports

WINDOW_STEP_MS = 5 * MINUTE_S * SECOND_MS
STEPS_PER_WINDOW = 3
SESSION_GAP_MS = 30 * MINUTE_S * SECOND_MS

POSITIONS_TABLE = TableSpec(schema=LAKE_SCHEMA, cluster_by="id", key=("id",))

SPEED_WINDOWS_TABLE = TableSpec(
    schema=(
        "routeid bigint, start_ms bigint, reports bigint, speeds bigint, kph_sum bigint, "
        "max_kph int"
    ),
    cluster_by="start_ms",
    key=("start_ms", "routeid"),
)

# route_ids is a set, so its size is bounded by the number of routes, not the number of reports.
SESSIONS_TABLE = TableSpec(
    schema="id bigint, first_at bigint, last_at bigint, reports bigint, route_ids array<bigint>",
    cluster_by="last_at",
    key=("last_at", "id"),
)


def live_positions(messages: DataFrame, table: LakeTable, checkpoint: str) -> StreamJob:
    """Upsert the latest report per vehicle. An older, late-arriving report never overwrites it."""
    reports = (
        envelope.decode_upserts(messages).where("id IS NOT NULL").drop("op", "ts_ms")
    )
    latest = keep_max_by_key(
        reports, ["id"], ["event_time", "record_id", *envelope.ARRIVAL_COLUMNS]
    )
    positions = latest.selectExpr(*REPORT_COLUMNS)
    return StreamJob(
        "live_positions", positions, table.upsert, checkpoint, stateful=True
    )


def aggregate_speed_windows(reports: DataFrame) -> DataFrame:
    """Aggregate reports by route and five-minute bucket, using the speed windows schema."""
    return reports.groupBy(
        "routeid", floor_to("event_time", WINDOW_STEP_MS).alias("start_ms")
    ).agg(
        F.expr("count(*) AS reports"),
        F.expr("count(kph) AS speeds"),
        F.expr("sum(kph) AS kph_sum"),
        F.expr("max(kph) AS max_kph"),
    )


def add_speed_totals(totals: DataFrame, *carried: str) -> DataFrame:
    """Merge partial speed aggregates by route and window start."""
    return totals.groupBy("routeid", "start_ms").agg(
        *[
            F.expr(f"sum({name}) AS {name}")
            for name in ("reports", "speeds", "kph_sum")
        ],
        *[F.expr(f"max({name}) AS {name}") for name in ("max_kph", *carried)],
    )


def speed_windows(messages: DataFrame, table: LakeTable, checkpoint: str) -> StreamJob:
    """Maintain per-route speed aggregates over 15-minute windows that slide every 5 minutes."""
    earliest_start = f"start_ms - {(STEPS_PER_WINDOW - 1) * WINDOW_STEP_MS}"
    window_starts = F.expr(
        f"explode(sequence({earliest_start}, start_ms, {WINDOW_STEP_MS}))"
    )

    def process_batch(reports: DataFrame, batch_id: BatchId) -> None:
        window_totals = aggregate_speed_windows(reports).withColumn(
            "start_ms", window_starts
        )
        table.accumulate(window_totals, add_speed_totals, batch_id)

    speeds = deduplicate_stream(parse_inserted_reports(messages)).select(
        "routeid", "event_time", "kph"
    )
    return StreamJob("speed_windows", speeds, process_batch, checkpoint, stateful=True)


def read_speed_windows(table: LakeTable) -> DataFrame:
    return table.read().select(
        "routeid",
        from_epoch_millis("start_ms").alias("window_start"),
        "reports",
        F.try_divide("kph_sum", "speeds").alias("mean_kph"),
        "max_kph",
    )


def vehicle_sessions(
    messages: DataFrame, table: LakeTable, checkpoint: str
) -> StreamJob:
    """Sessionize reports by vehicle, merging sessions when a late report closes the gap."""

    def process_batch(reports: DataFrame, batch_id: BatchId) -> None:
        min_event_time = reports.agg(F.min("event_time")).first()[0]
        if min_event_time is None:
            return
        partial_sessions = build_partial_spans(
            reports,
            ["id", "routeid"],
            "event_time",
            SESSION_GAP_MS,
            F.expr("count(*) AS reports"),
        ).selectExpr(
            "id", "first_at", "last_at", "reports", "array(routeid) AS route_ids"
        )
        merge_ranges = partial_sessions.selectExpr(
            "id AS vehicle",
            f"first_at - {SESSION_GAP_MS} AS since",
            f"last_at + {SESSION_GAP_MS} AS till",
        )
        affected_sessions = table.read_from(min_event_time - SESSION_GAP_MS).join(
            merge_ranges,
            F.expr("id = vehicle AND last_at >= since AND first_at <= till"),
            "left_semi",
        )
        merged_sessions = merge_spans(
            partial_sessions.unionByName(affected_sessions),
            ["id"],
            SESSION_GAP_MS,
            F.expr("sum(reports) AS reports"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(route_ids)))) AS route_ids"
            ),
        )
        table.revise(affected_sessions, merged_sessions, batch_id)

    new_reports = deduplicate_stream(
        parse_inserted_reports(messages).where("id IS NOT NULL")
    )
    events = new_reports.select("id", "routeid", "event_time")
    return StreamJob(
        "vehicle_sessions", events, process_batch, checkpoint, stateful=True
    )


def read_sessions(table: LakeTable) -> DataFrame:
    return table.read().select(
        "id",
        from_epoch_millis("first_at").alias("start_time"),
        from_epoch_millis("last_at").alias("end_time"),
        "reports",
        F.expr("bigint(size(route_ids)) AS routes"),
    )
