"""Change data capture (CDC) jobs for the source table's snapshots and change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane import schemas
from buslane.cdc import capture, envelope, history
from buslane.lake import LakeTable
from buslane.operators.ordered import KeyOrder
from buslane.plans.scratch import create_scratch_settings
from buslane.runtime import materialize, create_work_folder
from buslane.sources import archive, parquet
from buslane.sources.broker import FolderBroker
from buslane.streaming.replay import Replay, equal_width_bucket
from buslane.streaming.upstream import create_cdc_job, publish_initial_snapshot

DEFAULT_AS_OF_TIME = datetime(2024, 3, 6, 12)

_LOG_METADATA_EXPRS = (
    "shiftright(position, 1) AS log_pos",
    "msg_value IS NULL AS tombstone",
)
_DECODED_MESSAGE_EXPRS = (
    "topic",
    "string(msg_key) AS msg_key",
    "string(msg_value) AS msg_value",
    "op",
)


def _publish_and_read_back(messages: DataFrame) -> DataFrame:
    """Publish messages to a new folder broker, then read them back and decode them."""
    broker = FolderBroker(create_work_folder(messages.sparkSession, "broker").path)
    broker.publish(messages)
    return envelope.decode(broker.read(messages.sparkSession))


def _read_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.filter_table_changes(archive.read_change_log(spark, data_dir))


def change_capture_publish(
    spark: SparkSession,
    data_dir: str,
    server: str = schemas.SERVER,
    databases: Sequence[str] = (schemas.DATABASE,),
) -> DataFrame:
    """Publish change events for the given databases, one topic per table, and read them back."""
    messages = capture.build_change_messages(
        archive.read_change_log(spark, data_dir), server, databases
    )
    return _publish_and_read_back(messages).selectExpr(
        *_LOG_METADATA_EXPRS,
        *_DECODED_MESSAGE_EXPRS,
        "ts_ms",
        "before.kph AS before_kph",
        *envelope.AFTER_FIELDS,
    )


def stream_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log in batches through streaming CDC and return the published messages."""
    settings = create_scratch_settings(spark)
    change_log = archive.read_change_log(spark, data_dir)
    batch_col = equal_width_bucket(change_log, F.col("log_pos"))
    with Replay(
        change_log, batch_col, create_work_folder(spark, "landing").path
    ) as replay:
        replay.run(
            create_cdc_job(replay.stream(), settings, settings.path("checkpoint"))
        )
    published = envelope.decode(settings.broker.read(spark))
    return published.selectExpr(
        *_LOG_METADATA_EXPRS, *_DECODED_MESSAGE_EXPRS, "ts_ms"
    ).drop("msg_value")


def initial_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row as a snapshot event, as the CDC job does on its first run."""
    messages = capture.build_snapshot_messages(
        archive.reports(spark, data_dir), schemas.SERVER
    )
    return _publish_and_read_back(messages).selectExpr(
        *_DECODED_MESSAGE_EXPRS, *envelope.AFTER_FIELDS
    )


def snapshot_log_handover(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Publish a snapshot, then stream changes from its log position across a restart.

    Returns the report topic's messages with a sequence number per record.
    """
    settings = create_scratch_settings(spark)
    changes = _read_report_changes(spark, data_dir)
    checkpoint = settings.path("checkpoint")
    snapshot_position = history.get_log_position_at(changes, moment)
    snapshot_changes = changes.where(F.col("log_pos") <= snapshot_position)
    snapshot = history.replay_changes(
        archive.reports(spark, data_dir), snapshot_changes
    )

    change_log = archive.read_change_log(spark, data_dir)
    batch_col = equal_width_bucket(change_log, F.col("log_pos"))
    with Replay(
        change_log, batch_col, create_work_folder(spark, "landing").path
    ) as replay:
        for batches in (replay.waiting[:-1], replay.waiting[-1:]):
            publish_initial_snapshot(snapshot, snapshot_position, settings, checkpoint)
            replay.run(create_cdc_job(replay.stream(), settings, checkpoint), batches)

    raw_messages = settings.broker.read(spark).where(
        F.col("topic") == schemas.REPORT_TOPIC
    )
    messages = materialize(
        envelope.decode(raw_messages).selectExpr(
            "bigint(get_json_object(string(msg_key), '$.payload.record_id')) AS record_id",
            "msg_offset",
            "if(op = 'r', NULL, shiftright(position, 1)) AS log_pos",
            "op",
            *envelope.AFTER_FIELDS[1:],
        )
    )
    offset_order = KeyOrder(messages, ["record_id"], ["msg_offset"])
    return offset_order.with_running_sum(messages, "seq", F.lit(1)).selectExpr(
        "record_id", "int(seq) AS seq", "log_pos", "op", *schemas.IMAGE_COLUMNS
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the backup and the current source table."""
    diff = capture.diff_snapshots(
        archive.read_backup(spark, data_dir), archive.reports(spark, data_dir)
    )
    image_exprs = [
        f"{side}_row.{column} AS {side}_{column}"
        for side in ("before", "after")
        for column in schemas.IMAGE_COLUMNS
    ]
    return diff.selectExpr("record_id", "op", *image_exprs)


def source_point_in_time(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Restore the source table to the given point in time."""
    snapshot = archive.reports(spark, data_dir)
    restored = history.table_as_of(
        snapshot, _read_report_changes(spark, data_dir), moment
    )
    return parquet.save(restored, create_work_folder(spark, "restored").path)


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each report with its validity period (SCD Type 2)."""
    table = LakeTable(
        spark, create_work_folder(spark, "history").path, history.HISTORY_TABLE
    )
    history.initialize_history(table, archive.reports(spark, data_dir))
    history.merge_history(table, _read_report_changes(spark, data_dir))
    return table.read().drop("merged_to")


def update_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often updates change each column of each captured table."""
    return history.count_column_changes(archive.read_change_log(spark, data_dir))


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log entries with a mismatched before image, which indicates an unlogged change."""
    return history.find_before_image_mismatches(
        archive.reports(spark, data_dir), _read_report_changes(spark, data_dir)
    )
