"""Jobs that backfill, maintain, read and serve the lake table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane import serving
from buslane.cdc import apply, envelope, repair
from buslane.cdc.apply import MIRROR_TABLE, REPORT_TABLE, read_reports
from buslane.functions.clock import DAY_S, SECOND_MS
from buslane.lake import Consumer, LakeTable, TableSpec
from buslane.runtime import create_local_df, materialize, create_work_folder
from buslane.schemas import REPORT_COLUMNS
from buslane.sources import archive
from buslane.sources.parquet import StagedPartitions

_NULL_DATE_SENTINEL = -(2**62)


def _create_scratch_table(
    spark: SparkSession, spec: TableSpec = REPORT_TABLE
) -> LakeTable:
    return LakeTable(spark, create_work_folder(spark, "lake").path, spec)


def _read_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.decode_upserts(archive.read_report_messages(spark, data_dir))


def _load_table(
    spark: SparkSession, data_dir: str, spec: TableSpec = REPORT_TABLE
) -> LakeTable:
    table = _create_scratch_table(spark, spec)
    apply.apply_pending_batches(table, _read_upserts(spark, data_dir))
    return table


def lake_bootstrap_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake from the backup, then apply the topic's upserts batch by batch."""
    table = _create_scratch_table(spark)
    apply.bootstrap(table, archive.read_backup(spark, data_dir))
    apply.apply_pending_batches(table, _read_upserts(spark, data_dir))
    return read_reports(table)


def lake_mirror_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source table exactly: one row per record, with route changes and deletes applied."""
    table = _create_scratch_table(spark, MIRROR_TABLE)
    apply.bootstrap(table, archive.read_backup(spark, data_dir))
    decoded = envelope.decode(archive.read_report_messages(spark, data_dir))
    apply.apply_pending_batches(table, apply.select_changes_for_table(table, decoded))
    return read_reports(table)


def serving_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports into the lake, publish the SQL serving table and return its contents."""
    table = _create_scratch_table(spark)
    apply.bootstrap(table, archive.reports(spark, data_dir))
    return serving.publish(table)


def lake_commit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic and return write statistics per batch and route from the commit history."""
    table = _create_scratch_table(spark)
    apply.apply_pending_batches(table, _read_upserts(spark, data_dir).distinct())
    return table.history().selectExpr(
        "int(batch_no) AS batch_no",
        "routeid",
        "offered AS messages",
        "inserted",
        "updated",
        "rows_after",
    )


def lake_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, then roll back the last commit to simulate recovery from a bad batch."""
    table = _load_table(spark, data_dir)
    table.undo_last_commit()
    return read_reports(table)


def lake_retention_clean(
    spark: SparkSession, data_dir: str, retained: int = 2
) -> DataFrame:
    """Load the topic, expire all but the last ``retained`` commits, and summarize each version."""
    table = _load_table(spark, data_dir, replace(REPORT_TABLE, retained_commits=None))
    table.clean(retained)
    readable_versions = table.log.readable_versions()
    expired_commits = [
        (table.log.commit(version).batch_no, False)
        for version in range(readable_versions.start)
    ]
    commit_stats = create_local_df(
        spark,
        expired_commits,
        "batch_no int, retained boolean, row_count bigint, routes bigint, kph_sum bigint",
    )
    for version in readable_versions:
        version_stats = table.read(version).selectExpr(
            f"{table.log.commit(version).batch_no} AS batch_no",
            "true AS retained",
            "count(*) AS row_count",
            "count(DISTINCT routeid) AS routes",
            "sum(kph) AS kph_sum",
        )
        commit_stats = commit_stats.unionByName(version_stats)
    return commit_stats


def lake_incremental_pull(
    spark: SparkSession, data_dir: str, behind: int = 2
) -> DataFrame:
    """Load the topic, then incrementally read the rows changed in the last ``behind`` commits."""
    table = _load_table(spark, data_dir)
    consumer = Consumer(table, create_work_folder(spark, "consumer").path)
    consumer.seek(max(table.log.latest_version() - behind, -1))
    with consumer.pull() as changes:
        return materialize(changes.select(*REPORT_COLUMNS, "batch_no", "is_new"))


def lake_small_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reports day by day, compact the table, and count rows and files per route."""
    table = _create_scratch_table(spark)
    day_col = F.expr(
        f"coalesce(floor(event_time / {DAY_S * SECOND_MS}), {_NULL_DATE_SENTINEL})"
    )
    with StagedPartitions(
        apply.align_to_table_schema(archive.reports(spark, data_dir), table.spec),
        day_col,
    ) as partitions:
        for day in partitions.numbers:
            table.append(partitions.read(day), tidy=False)
    files_before = table.partitions().selectExpr("routeid", "files AS files_before")
    table.compact()
    files_after = table.partitions().selectExpr("routeid", "files AS files_after")
    route_stats = (
        table.read()
        .groupBy("routeid")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("id").alias("vehicles"),
            F.sum("kph").alias("kph_sum"),
            F.min("record_id").alias("min_record_id"),
            F.max("record_id").alias("max_record_id"),
        )
    )
    return route_stats.join(files_before, "routeid").join(files_after, "routeid")


def lake_cross_route_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the stale duplicates left in old partitions when records change route."""
    table = _create_scratch_table(spark)
    upserts = materialize(_read_upserts(spark, data_dir))
    apply.bootstrap(table, archive.read_backup(spark, data_dir))
    table.upsert(upserts)
    return repair.remove_stale_route_duplicates(table, upserts)


def lake_repair_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake, then resync it with the source table.

    This corrects drift caused by unapplied deletes and by lost, invalid or late messages.
    """
    table = _create_scratch_table(spark)
    apply.bootstrap(table, archive.read_backup(spark, data_dir))
    table.upsert(_read_upserts(spark, data_dir))
    repair.resync(table, archive.reports(spark, data_dir))
    return read_reports(table)
