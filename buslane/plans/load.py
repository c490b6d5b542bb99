"""Streaming lake load jobs that replay the archived topic with one micro-batch per batch_no."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane import serving
from buslane.cdc.apply import (
    add_and_backfill_column,
    bootstrap,
    read_reports,
    report_table_spec,
)
from buslane.lake import BatchId, Conflict, LakeTable
from buslane.plans.scratch import create_scratch_settings
from buslane.runtime import cached, create_work_folder, create_parquet_writer
from buslane.schemas import LAKE_SCHEMA, REPORT_COLUMNS
from buslane.settings import DEV, Settings
from buslane.sources import archive, parquet
from buslane.streaming.drill import load_with_injected_crashes
from buslane.streaming.load import lake_load, create_topic_job
from buslane.streaming.replay import Replay

_LAST_DATES_SQL = "SELECT routeid, max(event_time) AS last_date FROM IDENTIFIER(:view) GROUP BY routeid"


def _create_replay(spark: SparkSession, data_dir: str, settings: Settings) -> Replay:
    landing_path = settings.broker.topic_path(settings.subscription.topic)
    return Replay(
        archive.read_report_messages(spark, data_dir), F.col("batch_no"), landing_path
    )


def _load_and_read_reports(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    with _create_replay(spark, data_dir, settings) as replay:
        replay.run(create_topic_job(spark, settings))
    return read_reports(LakeTable(spark, settings.path("table")))


def stream_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the production job, which streams the topic into the route-partitioned lake table."""
    return _load_and_read_reports(spark, data_dir, create_scratch_settings(spark))


def lake_upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table where late-arriving rows never overwrite newer ones."""
    spec = report_table_spec(conflict=Conflict.NEWEST_WINS)
    return _load_and_read_reports(
        spark, data_dir, replace(create_scratch_settings(spark), table=spec)
    )


def stream_console_preview(
    spark: SparkSession, data_dir: str, preview_rows: int | None = 20
) -> DataFrame:
    """Run the development job, which prints each micro-batch, and return all processed rows."""
    settings = replace(create_scratch_settings(spark, DEV), preview_rows=preview_rows)
    preview_job = create_topic_job(spark, settings)
    output_dir = create_work_folder(spark, "transcript")
    output_dir.make()

    def write_and_print_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            create_parquet_writer(batch_df).parquet(output_dir.path, mode="append")
            preview_job.handle(batch_df, batch_id)

    with _create_replay(spark, data_dir, settings) as replay:
        replay.run(replace(preview_job, handle=write_and_print_batch))
    return spark.read.schema(LAKE_SCHEMA).parquet(output_dir.path)


def stream_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restart drill: crash the load twice, restart it, and summarize the table per route."""
    settings = create_scratch_settings(spark)
    with _create_replay(spark, data_dir, settings) as replay:
        table = load_with_injected_crashes(
            spark, replay, settings.path("table"), settings.path("checkpoint")
        )
    commit_counts = (
        table.history().groupBy("routeid").agg(F.count("*").alias("commits"))
    )
    route_stats = (
        table.read()
        .groupBy("routeid")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("kph").alias("kph_sum"),
            F.max("event_time").alias("max_event_time"),
        )
    )
    return route_stats.join(commit_counts, "routeid")


def stream_start_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_live_batch: int = 2,
    last_before_stop: int = 3,
) -> DataFrame:
    """Start the load from the latest offsets, stop it, and resume without skipping messages."""
    settings = create_scratch_settings(spark, start_position="latest")
    with _create_replay(spark, data_dir, settings) as replay:
        replay.land(
            batch_no for batch_no in replay.waiting if batch_no < first_live_batch
        )
        first_run_batches = [
            batch_no for batch_no in replay.waiting if batch_no <= last_before_stop
        ]
        replay.run(create_topic_job(spark, settings), first_run_batches)
        replay.land(replay.waiting[:1])
        replay.run(create_topic_job(spark, settings))
    return read_reports(LakeTable(spark, settings.path("table")))


def lake_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    field: str = "occupancy",
    field_type: str = "int",
    last_batch_without: int = 4,
) -> DataFrame:
    """Pause the load, add and backfill a column for a new source field, and resume."""
    settings = create_scratch_settings(spark)
    with _create_replay(spark, data_dir, settings) as replay:
        old_schema_batches = [
            batch_no for batch_no in replay.waiting if batch_no <= last_batch_without
        ]
        replay.run(create_topic_job(spark, settings), old_schema_batches)
        table = LakeTable(spark, settings.path("table"))
        loaded_messages = archive.read_report_messages(spark, data_dir).where(
            F.col("batch_no").isin(old_schema_batches)
        )
        add_and_backfill_column(table, field, field_type, loaded_messages)
        replay.run(create_topic_job(spark, settings))
    return table.read().select(*REPORT_COLUMNS, field)


def live_lake_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the lake while it loads; another session refreshes the dashboard after each commit."""
    settings = create_scratch_settings(spark)
    extracts_dir = create_work_folder(spark, "dashboard")
    table = LakeTable(spark, settings.path("table"), settings.table)
    view_name = serving.register_live_view(table, extracts_dir.name.replace("-", "_"))
    reader_session, snapshots = spark.newSession(), []

    def refresh(*_: object) -> None:
        commit_dir = extracts_dir / f"commit-{len(snapshots)}"
        extracts = serving.refresh_dashboard(
            LakeTable(reader_session, table.path), commit_dir
        )
        last_dates = reader_session.sql(_LAST_DATES_SQL, args={"view": view_name})
        vehicle_counts = extracts["latest_positions"].groupBy("routeid").count()
        route_stats = (
            extracts["route_summary"]
            .join(last_dates, "routeid")
            .join(vehicle_counts, "routeid", "left")
        )
        metrics = route_stats.selectExpr(
            f"{len(snapshots)} AS commit_no",
            "* EXCEPT (count)",
            "coalesce(count, 0) AS live_vehicles",
        )
        saved_metrics = parquet.save(metrics, f"{commit_dir}/routes")
        snapshots.append(
            spark.read.schema(saved_metrics.schema).parquet(f"{commit_dir}/routes")
        )

    bootstrap(table, archive.read_backup(spark, data_dir))
    refresh()
    table.followers.append(refresh)
    with _create_replay(spark, data_dir, settings) as replay:
        checkpoint = settings.path("checkpoint")
        replay.run(lake_load(replay.stream(), table, checkpoint, settings.query_name))
    return reduce(DataFrame.unionByName, snapshots)
