"""Batch jobs over the archived CDC topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buslane.cdc import apply, audits, dead_letters, envelope, repair
from buslane.runtime import cached, materialize, create_work_folder
from buslane.schemas import REPORT_COLUMNS
from buslane.sources import archive, parquet


def _read_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.decode_upserts(archive.read_report_messages(spark, data_dir))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as upsert, delete, tombstone or invalid, and save the invalid ones."""
    classified = materialize(
        dead_letters.classify(archive.read_report_messages(spark, data_dir))
    )
    parquet.save(
        dead_letters.select_dead_letters(classified),
        create_work_folder(spark, "dead-letters").path,
    )
    return classified.drop("msg_key", "msg_value")


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters and save the recovered rows. Unrecoverable messages are saved unchanged."""
    work_dir = create_work_folder(spark, "recovery")
    classified = dead_letters.classify(archive.read_report_messages(spark, data_dir))
    with cached(
        dead_letters.repair(dead_letters.select_dead_letters(classified))
    ) as retried:
        parquet.save(
            dead_letters.select_dead_letters(retried), work_dir / "dead_letters"
        )
        recovered = parquet.save(
            envelope.select_upserts(retried), work_dir / "recovered"
        )
    return recovered.select("msg_partition", "msg_offset", "op", *REPORT_COLUMNS)


def batch_precombine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each micro-batch to the latest row per route and record."""
    latest_upserts = apply.precombine(
        _read_upserts(spark, data_dir).drop("op", "ts_ms")
    )
    return latest_upserts.select(
        "batch_no", *REPORT_COLUMNS, "msg_offset", "candidates"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that the consumer never received."""
    return audits.find_offset_gaps(archive.messages(spark, data_dir))


def topic_key_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive to the latest message per key and return the retained messages."""
    compacted = audits.compact_by_key(archive.messages(spark, data_dir))
    return parquet.save(
        compacted, create_work_folder(spark, "compacted").path, "topic"
    ).selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_time",
        "bigint(length(msg_value)) AS value_bytes",
        "superseded",
    )


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, misspelled and retyped fields that the fixed schema would silently drop."""
    return audits.detect_schema_drift(archive.read_report_messages(spark, data_dir))


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the latency from source commit to CDC message."""
    return audits.capture_latency(archive.read_report_messages(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upserts per micro-batch that each candidate watermark delay would drop."""
    return audits.lateness_profile(_read_upserts(spark, data_dir))


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upserts in later batches that overwrote a lake row with an older version."""
    return audits.find_stale_overwrites(_read_upserts(spark, data_dir))


def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the source table and the lake state built from the backup and topic."""
    lake_state = apply.compute_expected_state(
        archive.read_backup(spark, data_dir), _read_upserts(spark, data_dir)
    )
    return repair.reconcile(lake_state, archive.reports(spark, data_dir))
