"""Readers for the archive, which stores each pipeline stage as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane import schemas


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table, with one row per report."""
    return _read_table(spark, data_dir, "bus_status", schemas.SOURCE_SCHEMA)


def read_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source table snapshot taken before the archived messages were published."""
    return _read_table(spark, data_dir, "bus_status_backup", schemas.SOURCE_SCHEMA)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw broker messages landed by the consumer, across all topics."""
    return _read_table(spark, data_dir, "change_topic", schemas.MESSAGE_SCHEMA)


def read_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages for the report table's topic."""
    return messages(spark, data_dir).where(F.col("topic") == schemas.REPORT_TOPIC)


def read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the row changes captured from the source server's binlog, across all tables."""
    return _read_table(spark, data_dir, "binlog_rows", schemas.CHANGE_LOG_SCHEMA)


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw vehicle feed responses."""
    return _read_table(spark, data_dir, "feed_polls", schemas.POLL_SCHEMA)
