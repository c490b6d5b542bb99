"""Streaming alerts on the CDC topic. They use event time, so a replay raises the same alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslane.analytics.reports import filter_plausible_speed
from buslane.functions import geo
from buslane.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    SECOND_MS,
    floor_to,
    from_epoch_millis,
)
from buslane.lake import BatchId, LakeTable, TableSpec
from buslane.operators.joins import salted_join
from buslane.operators.spans import build_partial_spans, merge_spans
from buslane.runtime import cached, materialize
from buslane.streaming import live
from buslane.streaming.job import StreamJob
from buslane.streaming.once import deduplicate_stream, parse_inserted_reports

SILENCE_THRESHOLD_MS = 5 * MINUTE_S * SECOND_MS

CLOSE_FOLLOWING_WINDOW_MS = 15 * SECOND_MS
CLOSE_FOLLOWING_DISTANCE_M = 200

SLOWDOWN_SPEED_RATIO = 0.7
SLOWDOWN_MIN_REPORTS = 10

_NOT_RESUMED_SENTINEL = 2**63 - 1
_CUBE_SIDE_M = 1600

# One row per continuous span of a vehicle's reports. `alert` is the status of the gap after it:
# closed (reporting resumed at resumed_at), open, or null while the gap is too short for an alert.
SILENCES_TABLE = TableSpec(
    schema="id bigint, first_at bigint, last_at bigint, resumed_at bigint, alert string",
    cluster_by="resumed_at",
    key=("resumed_at", "id"),
)

CLOSE_FOLLOWING_TABLE = TableSpec(
    schema=(
        "record_id bigint, id bigint, routeid bigint, leader_record_id bigint, leader_id bigint, "
        "distance_m double"
    )
)

_OBSERVATIONS_TABLE = TableSpec(
    schema=(
        "record_id bigint, id bigint, routeid bigint, lat double, lon double, "
        "leadingvehicleid bigint, event_time bigint"
    ),
    cluster_by="event_time",
)

SLOWDOWNS_TABLE = replace(
    live.SPEED_WINDOWS_TABLE,
    schema=f"{live.SPEED_WINDOWS_TABLE.schema}, usual_kph double, alert boolean",
)


def silences(messages: DataFrame, table: LakeTable, checkpoint: str) -> StreamJob:
    """Open an alert when a vehicle stops reporting and close it when reporting resumes.

    A late report inside a gap splits or retracts the alert. Each batch re-evaluates the gaps for
    its own vehicles and all ongoing gaps, and rewrites those that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            build_partial_spans(batch_df, ["id"], "event_time", SILENCE_THRESHOLD_MS)
        ) as partial_spans_df:
            min_event_time = partial_spans_df.agg(F.min("first_at")).first()[0]
            if min_event_time is None:
                return
            start_times_df = partial_spans_df.groupBy("id").agg(
                F.min("first_at").alias("since")
            )
            recent_df = table.read_from(min_event_time).join(
                start_times_df, "id", "left"
            )
            existing_df = recent_df.where(
                f"resumed_at >= coalesce(since, {_NOT_RESUMED_SENTINEL})"
            )
            table.revise(
                existing_df, _detect_silences(partial_spans_df, existing_df), batch_id
            )

    event_times_df = (
        parse_inserted_reports(messages)
        .where("id IS NOT NULL")
        .select("id", "event_time")
    )
    return StreamJob("silences", event_times_df, process_batch, checkpoint)


def _detect_silences(partial_spans_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    combined_df = partial_spans_df.unionByName(
        existing_df.select(*partial_spans_df.columns)
    )
    max_event_time = combined_df.agg(F.max("last_at")).first()[0]
    resumed_at = F.lead("first_at", 1, _NOT_RESUMED_SENTINEL).over(
        Window.partitionBy("id").orderBy("first_at")
    )
    alert_expr = f"""CASE WHEN resumed_at < {_NOT_RESUMED_SENTINEL} THEN 'closed'
                     WHEN {max_event_time} - last_at > {SILENCE_THRESHOLD_MS} THEN 'open' END AS alert"""
    spans_df = merge_spans(combined_df, ["id"], SILENCE_THRESHOLD_MS)
    return spans_df.withColumn("resumed_at", resumed_at).selectExpr("*", alert_expr)


def read_silence_alerts(table: LakeTable) -> DataFrame:
    alerts_df = table.read().where("alert IS NOT NULL")
    return alerts_df.select(
        "id",
        from_epoch_millis("last_at").alias("silent_from"),
        from_epoch_millis(f"nullif(resumed_at, {_NOT_RESUMED_SENTINEL})").alias(
            "resumed_at"
        ),
    )


def close_following(
    messages: DataFrame, table: LakeTable, checkpoint: str
) -> StreamJob:
    """Append each pair of reports that shows a bus closely following its leading vehicle.

    A pair is emitted in the batch where its second report arrives. Previous reports are stored in
    a table under the checkpoint, and each batch reads only the time ranges around its own reports.
    """
    observations_table = LakeTable(
        table.spark, f"{checkpoint}/sightings", _OBSERVATIONS_TABLE
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if observations_table.log.has_applied(batch_id):
            return
        previous_df = observations_table.read_around(
            batch_df, CLOSE_FOLLOWING_WINDOW_MS
        ).withColumn("is_new", F.lit(False))
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            previous_df
        )
        table.append(_find_close_pairs(combined_df), batch_id)
        observations_table.append(batch_df, batch_id)

    valid_df = (
        parse_inserted_reports(messages)
        .where("id IS NOT NULL")
        .where(geo.is_valid_position())
    )
    deduplicated_df = deduplicate_stream(valid_df).select(*observations_table.columns)
    return StreamJob(
        "close_following", deduplicated_df, process_batch, checkpoint, stateful=True
    )


def _find_close_pairs(reports_df: DataFrame) -> DataFrame:
    """Match follower reports to nearby leader reports.

    Joining on vehicle, time bucket and spatial cube limits candidates even for hot leader keys.
    """
    points_df = reports_df.withColumn("point", geo.ecef_point())
    time_buckets = [
        floor_to(f"event_time + {offset_ms}", 2 * CLOSE_FOLLOWING_WINDOW_MS)
        for offset_ms in (-CLOSE_FOLLOWING_WINDOW_MS, CLOSE_FOLLOWING_WINDOW_MS)
    ]
    followers_df = (
        points_df.where("leadingvehicleid <> id")
        .withColumn(
            "cube",
            F.explode_outer(
                geo.cube_ids_within(
                    "point", CLOSE_FOLLOWING_DISTANCE_M + 1, _CUBE_SIDE_M
                )
            ),
        )
        .withColumn("slot", F.explode_outer(F.array(*time_buckets)))
    )
    leaders_df = points_df.select(
        F.col("id").alias("leadingvehicleid"),
        geo.containing_cube_id("point", _CUBE_SIDE_M).alias("cube"),
        floor_to("event_time", 2 * CLOSE_FOLLOWING_WINDOW_MS).alias("slot"),
        F.expr("struct(record_id, lat, lon, event_time, is_new) AS leader"),
    )
    return (
        salted_join(followers_df, leaders_df, ["leadingvehicleid", "cube", "slot"])
        .where(
            f"(is_new OR leader.is_new) AND abs(event_time - leader.event_time) <= {CLOSE_FOLLOWING_WINDOW_MS}"
        )
        .withColumn("distance_m", geo.distance_m("leader"))
        .where(f"distance_m <= {CLOSE_FOLLOWING_DISTANCE_M}")
        .selectExpr(
            "record_id",
            "id",
            "routeid",
            "leader.record_id AS leader_record_id",
            "leadingvehicleid AS leader_id",
            "distance_m",
        )
    )


def slowdowns(
    messages: DataFrame, table: LakeTable, checkpoint: str, history: DataFrame
) -> StreamJob:
    """Flag five-minute windows in which a route is much slower than its ``history`` baseline.

    The flag is recomputed whenever a window receives reports, so late data can retract it.
    """
    baseline_df = materialize(
        filter_plausible_speed(history)
        .where("event_time IS NOT NULL")
        .groupBy("routeid", F.hour("event_time").alias("hour"))
        .agg(F.avg("kph").alias("usual_kph"))
    )
    hour_of_day = F.expr(
        f"pmod(start_ms, {DAY_S * SECOND_MS}) DIV {HOUR_S * SECOND_MS}"
    )
    is_slowdown = F.expr(
        f"reports >= {SLOWDOWN_MIN_REPORTS} AND kph_sum / speeds < {SLOWDOWN_SPEED_RATIO}D * usual_kph"
    )

    def merge_and_flag_totals(totals_df: DataFrame) -> DataFrame:
        return live.add_speed_totals(totals_df, "usual_kph").withColumn(
            "alert", is_slowdown
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        windows_df = live.aggregate_speed_windows(batch_df).withColumn(
            "hour", hour_of_day
        )
        flagged_df = windows_df.join(
            baseline_df, ["routeid", "hour"], "left"
        ).withColumn("alert", is_slowdown)
        table.accumulate(flagged_df, merge_and_flag_totals, batch_id)

    deduplicated_df = deduplicate_stream(
        filter_plausible_speed(parse_inserted_reports(messages))
    )
    speeds_df = deduplicated_df.select("routeid", "event_time", "kph")
    return StreamJob("slowdowns", speeds_df, process_batch, checkpoint, stateful=True)


def read_slowdown_alerts(table: LakeTable) -> DataFrame:
    alerts_df = table.read().where("alert")
    return alerts_df.select(
        "routeid",
        from_epoch_millis("start_ms").alias("window_start"),
        "reports",
        F.expr("kph_sum / speeds AS mean_kph"),
        "usual_kph",
    )
