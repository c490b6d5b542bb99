"""Ingestion and monitoring jobs for the polled feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslane import serving
from buslane.cdc import capture
from buslane.feed import health, intake
from buslane.functions.clock import epoch_seconds
from buslane.lake import LakeTable
from buslane.plans.scratch import create_scratch_settings
from buslane.runtime import create_work_folder
from buslane.settings import Settings
from buslane.sources import archive
from buslane.sources.relational import SourceTable
from buslane.streaming.load import create_topic_job
from buslane.streaming.replay import Replay, equal_width_bucket
from buslane.streaming.upstream import create_intake_job


def _open_quarantine_table(spark: SparkSession, settings: Settings) -> LakeTable:
    return LakeTable(spark, settings.path("quarantine"), intake.QUARANTINE_TABLE)


def feed_intake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid feed reports to the source table and return them with their keys."""
    settings = create_scratch_settings(spark)
    source = SourceTable(
        spark, settings.path("source"), archive.reports(spark, data_dir)
    )
    intake.ingest_polls(
        archive.read_polls(spark, data_dir),
        source,
        _open_quarantine_table(spark, settings),
    )
    return source.journal.read()


def stream_feed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polls as a time-ordered stream, auto-incrementing keys across batches."""
    settings = create_scratch_settings(spark)
    source = SourceTable(
        spark, settings.path("source"), archive.reports(spark, data_dir)
    )
    quarantine = _open_quarantine_table(spark, settings)
    checkpoint = settings.path("checkpoint")
    polls = archive.read_polls(spark, data_dir)
    batch_col = equal_width_bucket(polls, epoch_seconds("polled_at"))
    with Replay(polls, batch_col, create_work_folder(spark, "landing").path) as replay:
        replay.run(create_intake_job(replay.stream(), source, quarantine, checkpoint))
    return source.journal.read()


def feed_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that the source table would reject and list their invalid fields."""
    quarantine = _open_quarantine_table(spark, create_scratch_settings(spark))
    quarantine.upsert(
        intake.validate_polls(archive.read_polls(spark, data_dir)).where(
            "problem IS NOT NULL"
        )
    )
    return (
        quarantine.read()
        .where("bad_fields IS NOT NULL")
        .select("poll_id", "pos", "bad_fields")
    )


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, malformed and empty responses and the longest data gap per endpoint and hour."""
    return health.poll_health(archive.read_polls(spark, data_dir))


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingestion, CDC, streaming load, serving table, daily route metrics."""
    settings = create_scratch_settings(spark)
    source = SourceTable(spark, settings.path("source"))
    intake.ingest_polls(
        archive.read_polls(spark, data_dir),
        source,
        _open_quarantine_table(spark, settings),
    )

    inserts = capture.build_insert_log(source.read())
    settings.broker.publish(
        capture.build_change_messages(inserts, settings.server, settings.databases)
    )
    create_topic_job(spark, settings).start(until_caught_up=True).awaitTermination()

    serving.publish(LakeTable(spark, settings.path("table")))
    return serving.compute_daily_route_metrics(spark)
