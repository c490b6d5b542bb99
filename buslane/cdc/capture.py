"""Produce CDC messages from table snapshots and change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.cdc.envelope import encode_key, encode_value
from buslane.functions.clock import from_epoch_millis
from buslane.schemas import DATABASE, IMAGE_COLUMNS, IMAGE_SCHEMA, TABLE


def to_row_images(source: DataFrame, image_col: str) -> DataFrame:
    """Convert source rows to the change log format: record_id and a struct of the other columns."""
    return source.select("record_id", F.struct(*IMAGE_COLUMNS).alias(image_col))


def filter_table_changes(
    change_log: DataFrame, database: str = DATABASE, table: str = TABLE
) -> DataFrame:
    """Filter the change log to one table without deduplicating."""
    return change_log.where(
        (F.col("db_name") == database) & (F.col("table_name") == table)
    )


def build_change_messages(
    change_log: DataFrame, server: str, databases: Sequence[str]
) -> DataFrame:
    """Build one message per distinct change in ``databases``, plus a tombstone per delete.

    Each change gets position 2 * log_pos, reserving the next position for its tombstone.
    """
    changes = change_log.where(F.col("db_name").isin(*databases)).distinct()
    with_tombstones = changes.selectExpr(
        "*", "explode(if(op = 'd', array(false, true), array(false))) AS tombstone"
    )
    with_positions = with_tombstones.withColumn(
        "position", F.expr("2 * log_pos + int(tombstone)")
    )
    return _encode_messages(with_positions, server)


def build_snapshot_messages(
    source: DataFrame, server: str, database: str = DATABASE, table: str = TABLE
) -> DataFrame:
    """Build one snapshot-read message per source row, timestamped with the scan time."""
    read_events = to_row_images(source, "after_row").withColumns(
        {
            "before_row": F.lit(None).cast(f"struct<{IMAGE_SCHEMA}>"),
            "db_name": F.lit(database),
            "table_name": F.lit(table),
            "op": F.lit("r"),
            "committed_at": from_epoch_millis(F.unix_millis(F.current_timestamp())),
            "tombstone": F.lit(False),
            "position": F.col("record_id"),
        }
    )
    return _encode_messages(read_events, server)


def _encode_messages(changes: DataFrame, server: str) -> DataFrame:
    return changes.select(
        F.concat_ws(".", F.lit(server), "db_name", "table_name").alias("topic"),
        encode_key().alias("msg_key"),
        F.when(~F.col("tombstone"), encode_value(server)).alias("msg_value"),
        F.col("committed_at").alias("msg_time"),
        "position",
    )


def build_insert_log(
    source: DataFrame, database: str = DATABASE, table: str = TABLE
) -> DataFrame:
    """Build a change log for an append-only table, using its increasing key as the log position."""
    return to_row_images(source, "after_row").select(
        F.col("record_id").alias("log_pos"),
        F.col("after_row.event_time").alias("committed_at"),
        F.lit(database).alias("db_name"),
        F.lit(table).alias("table_name"),
        F.lit("c").alias("op"),
        "record_id",
        F.lit(None).cast(f"struct<{IMAGE_SCHEMA}>").alias("before_row"),
        "after_row",
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots.

    Use this for tables without a change log. Intermediate states are not captured.
    """
    joined = to_row_images(old, "before_row").join(
        to_row_images(new, "after_row"), "record_id", "full"
    )
    return joined.where("NOT before_row <=> after_row").selectExpr(
        "record_id",
        "CASE WHEN before_row IS NULL THEN 'c' WHEN after_row IS NULL THEN 'd' ELSE 'u' END AS op",
        "before_row",
        "after_row",
    )
