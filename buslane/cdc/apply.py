"""Apply CDC messages to lake tables: the report history and an exact mirror of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslane.cdc import envelope
from buslane.cdc.envelope import ARRIVAL_COLUMNS
from buslane.lake import BatchId, Commit, Conflict, LakeTable, TableSpec
from buslane.operators.keyed import keep_max_by_key, upsert_rows
from buslane.runtime import materialize
from buslane.schemas import LAKE_SCHEMA, REPORT_COLUMNS
from buslane.sources.parquet import StagedPartitions

_ARRIVAL_SCHEMA = "batch_no int, msg_offset bigint, msg_partition int"


def report_table_spec(
    record_key: str = "record_id",
    partition_by: str = "routeid",
    ordering: str = "event_time",
    conflict: Conflict | str = Conflict.LAST_COMMIT_WINS,
    **upkeep: int | None,
) -> TableSpec:
    """Build the report table spec: the twelve report fields plus source message metadata.

    Keys are unique per partition, so a record that changes route remains in both partitions.
    Within a batch, rows are ranked by ``ordering``, then by arrival order, as updates usually tie.
    ``upkeep`` accepts the retention and file size options of ``TableSpec``.
    """
    if Conflict(conflict) is Conflict.NEWEST_WINS:
        order_by = (ordering, *ARRIVAL_COLUMNS)
    else:
        order_by = ("batch_no", ordering, "msg_offset", "msg_partition")
    return TableSpec(
        schema=f"{LAKE_SCHEMA}, {_ARRIVAL_SCHEMA}",
        cluster_by=record_key,
        key=(record_key, partition_by),
        partition_by=partition_by,
        order_by=order_by,
        conflict=conflict,
        **upkeep,
    )


def mirror_table_spec(**upkeep: int | None) -> TableSpec:
    """Build the spec for an exact source mirror, keeping the latest row per record by commit time.

    Records are soft-deleted with a null route, so a redelivered older insert cannot restore them.
    """
    return TableSpec(
        schema=f"{LAKE_SCHEMA}, {_ARRIVAL_SCHEMA}, ts_ms bigint, deleted boolean",
        cluster_by="record_id",
        key=("record_id",),
        partition_by="routeid",
        order_by=("ts_ms", *ARRIVAL_COLUMNS),
        conflict=Conflict.NEWEST_WINS,
        **upkeep,
    )


REPORT_TABLE = report_table_spec()
MIRROR_TABLE = mirror_table_spec()


def read_reports(table: LakeTable, version: int | None = None) -> DataFrame:
    """Read the twelve report fields from a report or mirror table, excluding soft-deleted rows."""
    df = table.read(version)
    if _is_mirror(table):
        df = df.where("routeid IS NOT NULL AND deleted IS NOT TRUE")
    return df.selectExpr(*REPORT_COLUMNS)


def bootstrap(table: LakeTable, snapshot: DataFrame) -> Commit | None:
    """Load a source snapshot as the first commit. Any CDC message takes precedence over its rows."""
    if table.log.latest_version() >= 0:
        raise ValueError(f"{table.path} already has commits")
    return table.append(align_to_table_schema(snapshot, table.spec))


def align_to_table_schema(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert source rows to the table schema, filling message metadata columns with nulls."""
    return envelope.to_lake_types(snapshot).to(StructType.fromDDL(spec.schema))


def precombine(upserts: DataFrame) -> DataFrame:
    """Return the latest row per key and batch, with the distinct message count as ``candidates``."""
    return keep_max_by_key(
        upserts.distinct(),
        [*REPORT_TABLE.key, "batch_no"],
        ["event_time", "msg_offset", "msg_partition"],
        F.count("*").alias("candidates"),
    )


def apply_pending_batches(
    table: LakeTable, changes: DataFrame, writer: str = "catch-up"
) -> None:
    """Upsert decoded changes with one commit per batch_no, skipping already committed batches."""
    with StagedPartitions(
        table.precombine(changes, "batch_no"), F.col("batch_no")
    ) as batches:
        for batch_no in batches.numbers:
            table.upsert_precombined(batches.read(batch_no), BatchId(writer, batch_no))


def add_and_backfill_column(
    table: LakeTable, name: str, data_type: str, archived_messages: DataFrame
) -> Commit | None:
    """Add a column for a new source field and backfill it from archived messages.

    Each row gets its value from the message that produced it. The backfill is a single commit that
    rewrites only files with backfilled rows. Loads started afterwards also populate the column.
    """
    table.add_column(name, data_type)
    join_keys = [*table.spec.key, "msg_partition", "msg_offset"]
    upserts = envelope.select_upserts(
        envelope.decode(archived_messages, new_fields={name: data_type})
    )
    backfill_values = materialize(
        upserts.where(F.col(name).isNotNull()).select(*join_keys, name).distinct()
    )
    null_rows = (
        table.read_around(backfill_values).where(F.col(name).isNull()).drop(name)
    )
    return table.upsert(null_rows.join(backfill_values, join_keys))


def compute_expected_state(snapshot: DataFrame, upserts: DataFrame) -> DataFrame:
    """Compute the expected report table state from a snapshot and all batches in a single pass."""
    initial_state = align_to_table_schema(snapshot, REPORT_TABLE)
    latest_upserts = keep_max_by_key(
        upserts.select(*initial_state.columns), REPORT_TABLE.key, REPORT_TABLE.order_by
    )
    return upsert_rows(initial_state, materialize(latest_upserts), REPORT_TABLE.key)


def select_changes_for_table(table: LakeTable, decoded: DataFrame) -> DataFrame:
    """Select the rows to write from decoded messages: upserts, plus deletes for a mirror table."""
    if not _is_mirror(table):
        return envelope.select_upserts(decoded)
    return (
        decoded.where(F.col("kind").isin(envelope.UPSERT, envelope.DELETE))
        .withColumn("after", F.expr("if(op = 'd', NULL, after)"))
        .selectExpr(
            "coalesce(after.record_id, before.record_id) AS record_id",
            *envelope.AFTER_FIELDS[1:],
            *ARRIVAL_COLUMNS,
            "ts_ms",
            "op = 'd' AS deleted",
        )
    )


def _is_mirror(table: LakeTable) -> bool:
    return "deleted" in table.columns
