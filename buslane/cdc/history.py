"""Reconstruct the source table's history from a snapshot and the subsequent change log.

``changes`` holds the change log rows of one table, which may be duplicated or out of order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.cdc.capture import to_row_images
from buslane.functions.clock import utc_literal
from buslane.lake import Commit, LakeTable, TableSpec
from buslane.operators.keyed import keep_max_by_key
from buslane.operators.ordered import KeyOrder
from buslane.schemas import IMAGE_COLUMNS, SOURCE_SCHEMA

# merged_to is the record's last log position that was merged into this version.
HISTORY_TABLE = TableSpec(
    schema=(
        f"{SOURCE_SCHEMA}, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "is_current boolean, merged_to bigint"
    ),
    cluster_by="record_id",
    key=("record_id", "version_no"),
)

_MIN_LOG_POSITION = -(2**63)


def table_as_of(snapshot: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table state after all changes committed at or before ``as_of`` (UTC)."""
    return replay_changes(
        snapshot, changes.where(F.col("committed_at") <= utc_literal(as_of))
    )


def get_log_position_at(changes: DataFrame, as_of: datetime) -> int:
    """Return the last log position committed by ``as_of`` (UTC), or the minimum position if none."""
    committed = changes.where(F.col("committed_at") <= utc_literal(as_of))
    return committed.agg(
        F.coalesce(F.max("log_pos"), F.lit(_MIN_LOG_POSITION))
    ).first()[0]


def replay_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the snapshot and return the resulting table state."""
    after_images = changes.select("record_id", "log_pos", "after_row")
    latest_changes = keep_max_by_key(after_images, ["record_id"], ["log_pos"])
    upserts = latest_changes.where("after_row IS NOT NULL").select(
        "record_id", "after_row.*"
    )
    return snapshot.join(latest_changes, "record_id", "left_anti").unionByName(upserts)


def initialize_history(table: LakeTable, snapshot: DataFrame) -> Commit | None:
    """Store each snapshot row as its record's first version, with a null (unknown) valid_from."""
    return table.append(
        snapshot.selectExpr(
            "*",
            "1 AS version_no",
            "CAST(NULL AS TIMESTAMP_NTZ) AS valid_from",
            "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to",
            "true AS is_current",
            "CAST(NULL AS BIGINT) AS merged_to",
        )
    )


def merge_history(table: LakeTable, changes: DataFrame) -> Commit | None:
    """Merge changes into the SCD Type 2 table, closing old versions and inserting new ones.

    Log ranges must be merged in order. Previously merged changes are ignored.
    """
    changes = changes.select("record_id", "log_pos", "committed_at", "after_row")
    stored_versions = table.read_around(changes).join(
        changes.select("record_id").distinct(), "record_id", "left_semi"
    )
    # Treat each record's latest stored version as its earliest change so that it sorts first.
    latest_versions = keep_max_by_key(
        stored_versions, ["record_id"], ["version_no"]
    ).selectExpr(
        "record_id",
        f"{_MIN_LOG_POSITION}L AS log_pos",
        "valid_from AS committed_at",
        f"if(is_current, struct({', '.join(IMAGE_COLUMNS)}), NULL) AS after_row",
        "version_no",
        "merged_to",
    )
    entries = latest_versions.unionByName(changes.distinct(), allowMissingColumns=True)
    is_stored = F.col("version_no").isNotNull()
    has_after_image = F.col("after_row").isNotNull()

    log_order = KeyOrder(changes, ["record_id"], ["log_pos"])
    entries = log_order.with_first(
        entries, "known", F.struct("version_no", "merged_to")
    )
    entries_to_merge = entries.where(
        is_stored | F.expr("(log_pos <= known.merged_to) IS NOT TRUE")
    )
    with_following = log_order.with_neighbours(
        entries_to_merge, following=["log_pos", "committed_at"]
    )
    numbered = log_order.with_running_sum(
        with_following, "opened", (has_after_image & ~is_stored).cast("int")
    )
    versions = numbered.where(
        has_after_image & ~(is_stored & F.col("following").isNull())
    ).selectExpr(
        "record_id",
        "after_row.*",
        "int(coalesce(known.version_no, 0) + opened) AS version_no",
        "committed_at AS valid_from",
        "following.committed_at AS valid_to",
        "following IS NULL AS is_current",
        "coalesce(following.log_pos, log_pos) AS merged_to",
    )
    return table.upsert(versions)


def find_before_image_mismatches(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes whose before image differs from the state after the snapshot and prior changes.

    Each mismatch indicates a change missing from the log.
    """
    changes = changes.select("record_id", "log_pos", "op", "before_row", "after_row")
    with_previous = KeyOrder(changes, ["record_id"], ["log_pos"]).with_neighbours(
        changes.distinct(), previous=["log_pos", "after_row"]
    )
    subsequent_changes = with_previous.where("previous IS NOT NULL").withColumn(
        "expected", F.col("previous.after_row")
    )
    first_changes = with_previous.where("previous IS NULL").join(
        to_row_images(snapshot, "expected"), "record_id", "left"
    )
    return (
        first_changes.unionByName(subsequent_changes)
        .where("NOT before_row <=> expected")
        .selectExpr(
            "log_pos",
            "record_id",
            "op",
            "previous.log_pos AS previous_log_pos",
            """CASE WHEN expected IS NULL THEN 'unknown_record'
                    WHEN before_row IS NULL THEN 'already_present'
                    ELSE 'image_mismatch' END AS problem""",
        )
    )


def count_column_changes(change_log: DataFrame) -> DataFrame:
    """Count updates per table and column that change the value, set it to null or replace a null."""
    updates = change_log.where(
        "op = 'u' AND before_row IS NOT NULL AND after_row IS NOT NULL"
    ).distinct()
    counts_by_table = updates.groupBy("db_name", "table_name").agg(
        F.array(*map(_column_change_counts, IMAGE_COLUMNS)).alias("tallies")
    )
    return counts_by_table.selectExpr("db_name", "table_name", "inline(tallies)")


def _column_change_counts(name: str) -> Column:
    old = f"before_row.{name}"
    new = f"after_row.{name}"
    return F.expr(f"""struct('{name}' AS column_name,
                   count(*) AS updates,
                   count_if(NOT {old} <=> {new}) AS changed,
                   count_if({old} IS NOT NULL AND {new} IS NULL) AS set_to_null,
                   count_if({old} IS NULL AND {new} IS NOT NULL) AS set_from_null)""")
