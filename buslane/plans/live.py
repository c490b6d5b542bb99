"""Jobs that build live tables and alerts from an archive replayed as a stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.cdc.capture import filter_table_changes
from buslane.lake import LakeTable, TableSpec
from buslane.runtime import create_work_folder
from buslane.sources import archive
from buslane.streaming import alerts, live, once, summary
from buslane.streaming.job import StreamJob
from buslane.streaming.replay import Replay, equal_width_bucket

JobBuilder = Callable[[DataFrame, LakeTable, str], StreamJob]


def _run_replay(
    df: DataFrame, part: Column, build: JobBuilder, spec: TableSpec
) -> LakeTable:
    work_dir = create_work_folder(df.sparkSession, "live")
    table = LakeTable(df.sparkSession, work_dir / "table", spec)
    with Replay(df, part, work_dir / "landing") as replay:
        replay.run(build(replay.stream(), table, work_dir / "checkpoint"))
    return table


def _replay_in_batches(
    df: DataFrame, order_col: str, build: JobBuilder, spec: TableSpec
) -> LakeTable:
    return _run_replay(df, equal_width_bucket(df, F.col(order_col)), build, spec)


def _replay_topic(
    spark: SparkSession, data_dir: str, build: JobBuilder, spec: TableSpec
) -> LakeTable:
    return _replay_in_batches(
        archive.read_report_messages(spark, data_dir), "batch_no", build, spec
    )


def stream_feed_new_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polled feed and deduplicate GPS fixes."""
    polls = archive.read_polls(spark, data_dir)
    return _replay_in_batches(polls, "poll_id", once.new_fixes, once.FIXES_TABLE).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once topic, keeping each message's first delivery."""
    messages = archive.read_report_messages(spark, data_dir)
    table = _run_replay(
        messages, F.col("batch_no"), once.first_deliveries, once.FIRST_DELIVERIES_TABLE
    )
    return table.read().selectExpr(
        "msg_partition",
        "msg_offset",
        "batch_no",
        "msg_time",
        "bigint(length(msg_value)) AS value_bytes",
    )


def stream_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vehicle's latest report for the real-time map."""
    return _replay_topic(
        spark, data_dir, live.live_positions, live.POSITIONS_TABLE
    ).read()


def stream_route_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain speed aggregates per route over fifteen-minute sliding windows."""
    table = _replay_topic(spark, data_dir, live.speed_windows, live.SPEED_WINDOWS_TABLE)
    return live.read_speed_windows(table)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into in-service periods."""
    table = _replay_topic(spark, data_dir, live.vehicle_sessions, live.SESSIONS_TABLE)
    return live.read_sessions(table)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a vehicle has not reported for five minutes, and record when it resumes."""
    table = _replay_topic(spark, data_dir, alerts.silences, alerts.SILENCES_TABLE)
    return alerts.read_silence_alerts(table)


def stream_close_following(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buses that are following their leading vehicle too closely."""
    return _replay_topic(
        spark, data_dir, alerts.close_following, alerts.CLOSE_FOLLOWING_TABLE
    ).read()


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a route's speed falls well below its historical baseline for the hour."""
    build = partial(alerts.slowdowns, history=archive.read_backup(spark, data_dir))
    return alerts.read_slowdown_alerts(
        _replay_topic(spark, data_dir, build, alerts.SLOWDOWNS_TABLE)
    )


def stream_route_summary_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the route summary from change log inserts, updates and deletes."""
    changes = filter_table_changes(archive.read_change_log(spark, data_dir))
    build = partial(
        summary.route_summary_upkeep, snapshot=archive.reports(spark, data_dir)
    )
    return _replay_in_batches(changes, "log_pos", build, summary.SUMMARY_TABLE).read()
