"""Streaming ingestion and change data capture (CDC) jobs that read from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.cdc.capture import build_change_messages, build_snapshot_messages
from buslane.feed.intake import ingest_polls
from buslane.lake import BatchId, LakeTable, TableSpec
from buslane.runtime import cached
from buslane.schemas import DATABASE, TABLE
from buslane.settings import Settings
from buslane.sources.folder import Folder
from buslane.sources.relational import SourceTable
from buslane.streaming.job import StreamJob

_SNAPSHOT_FILE = "snapshot_position"
_PUBLISHED_TABLE = TableSpec(schema="log_pos bigint", cluster_by="log_pos")


def create_intake_job(
    polls: DataFrame, source: SourceTable, quarantine: LakeTable, checkpoint: str
) -> StreamJob:
    """Ingest polls as they arrive. Polls already ingested are skipped, so replay is idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        ingest_polls(batch_df, source, quarantine)

    return StreamJob("intake", polls, process_batch, checkpoint)


def publish_initial_snapshot(
    source: DataFrame, snapshot_pos: int, settings: Settings, checkpoint: str
) -> None:
    """Publish a snapshot of the report table as of a log position, unless already published.

    The position is saved in the checkpoint so that ``create_cdc_job`` can resume from it.
    """
    checkpoint_dir = Folder(source.sparkSession, checkpoint)
    if checkpoint_dir.read_line(_SNAPSHOT_FILE) is None:
        settings.broker.publish(build_snapshot_messages(source, settings.server))
        checkpoint_dir.create_line(_SNAPSHOT_FILE, str(snapshot_pos))


def create_cdc_job(
    change_log: DataFrame, settings: Settings, checkpoint: str
) -> StreamJob:
    """Publish each change once, even if log segments overlap or arrive out of order.

    Changes covered by the initial snapshot are skipped. A batch is republished only if the job
    crashes between publishing it and recording its log positions.
    """
    published = LakeTable(
        change_log.sparkSession, f"{checkpoint}/published", _PUBLISHED_TABLE
    )
    if snapshot_pos := Folder(change_log.sparkSession, checkpoint).read_line(
        _SNAPSHOT_FILE
    ):
        is_report_table = (F.col("db_name") == DATABASE) & (
            F.col("table_name") == TABLE
        )
        change_log = change_log.where(
            ~is_report_table | (F.col("log_pos") > int(snapshot_pos))
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            batch_df.join(published.read_around(batch_df), "log_pos", "left_anti")
        ) as unpublished:
            settings.broker.publish(
                build_change_messages(unpublished, settings.server, settings.databases)
            )
            published.append(unpublished.select("log_pos").distinct(), batch_id)

    return StreamJob("capture", change_log, process_batch, checkpoint)
