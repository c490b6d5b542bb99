"""Per-commit file manifests, stored as Parquet tables and queried with Spark.

Jobs filter and join a manifest like any other table, and collect only the entries for files
they will read.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslane.lake.commits import Commit, PartitionValue
from buslane.lake.spec import TableSpec
from buslane.runtime import create_local_df, create_parquet_writer
from buslane.sources.folder import Folder, OwnedFolder

# For file pruning, input cluster values are bucketed into at most this many ranges per partition.
_RANGES_PER_PARTITION = 256

_ROWS_PER_TASK = 250_000


class DataFile(NamedTuple):
    path: str
    partition: PartitionValue
    rows: int
    low: int


def collect_data_files(manifest_df: DataFrame) -> list[DataFile]:
    return [DataFile(*row) for row in manifest_df.select(*DataFile._fields).collect()]


def null_safe_isin(column: str, values: Collection[PartitionValue]) -> Column:
    """Build an ``isin`` predicate that treats null as a regular value."""
    matches_non_null = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return F.when(F.col(column).isNull(), None in values).otherwise(matches_non_null)


def has_path_in(paths: Collection[str]) -> Column:
    """Build a ``path IN (...)`` predicate.

    Spark escapes quotes and backslashes in the paths it generates, so they are safe to inline.
    """
    return F.expr("path IN ('{}')".format("', '".join(paths)))


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to suit ``row_count`` narrow rows. With one partition, no shuffle is planned."""
    return df.coalesce(1 + row_count // _ROWS_PER_TASK)


class FileManifests:
    """Reads, writes and queries a table's file manifests.

    Each entry records a file's cluster value range, the commit that wrote its newest row, the
    commit that added the file, and how many of its rows that commit inserted and updated.
    """

    def __init__(self, folder: Folder, spec: TableSpec, partition_type: str) -> None:
        self._folder = folder
        self._spec = spec
        self._partition_type = partition_type
        self._own: dict[str, OwnedFolder] = {}
        self.schema = (
            f"path string, partition {partition_type}, rows bigint, low bigint, high bigint, "
            "newest_version bigint, added_in bigint, inserted bigint, updated bigint"
        )

    def read(self, *names: str | None) -> DataFrame:
        paths = [self._folder / name for name in set(names) if name]
        if not paths:
            return create_local_df(self._folder.spark, [], self.schema)
        return self._folder.spark.read.schema(self.schema).parquet(*paths)

    def of(self, commit: Commit) -> DataFrame:
        return coalesce_by_row_count(self.read(commit.listing), commit.files)

    def write(self, manifest_df: DataFrame, estimated_entries: int) -> str:
        """Write a manifest, coalesced for its estimated entry count, and return its name."""
        output_dir = self._folder.new_child("files")
        self._own[output_dir.name] = output_dir
        create_parquet_writer(
            coalesce_by_row_count(manifest_df, estimated_entries)
        ).parquet(output_dir.path)
        return output_dir.name

    def remove_own_except(self, retained_names: Collection[str | None]) -> None:
        for name in self._own.keys() - retained_names:
            self._own.pop(name).remove()

    def with_reach(self, commit: Commit, df: DataFrame, margin: int = 0) -> DataFrame:
        """Flag the commit's files by how their ranges overlap the cluster values in ``df``.

        ``near`` means the range may be within ``margin`` of a value; ``sure`` means it definitely
        spans one.
        """
        spec, (low, high) = self._spec, commit.bounds
        by_partition = spec.partition_by and spec.keys_are_local
        scope = spec.partition_by if by_partition else 0
        bucket = F.expr(
            f"width_bucket(value, {low}D, {high + 1}D, {_RANGES_PER_PARTITION})"
        )
        ranges_df = (
            df.selectExpr(f"{scope} AS scope", f"{spec.cluster_value} AS value")
            .groupBy("scope", bucket)
            .agg(F.expr("named_struct('low', min(value), 'high', max(value)) AS span"))
            .groupBy("scope")
            .agg(F.collect_list("span").alias("spans"))
        )
        join_condition = F.expr("partition <=> scope" if by_partition else "scope = 0")
        overlaps_range = f"s.low - {margin}BD <= high AND s.high + {margin}BD >= low"
        contains_endpoint = "s.low BETWEEN low AND high OR s.high BETWEEN low AND high"
        return (
            self.of(commit)
            .join(ranges_df.hint("merge"), join_condition, "left")
            .selectExpr(
                *DataFile._fields,
                f"exists(spans, s -> {overlaps_range}) IS TRUE AS near",
                f"{spec.keys_are_local} AND exists(spans, s -> {contains_endpoint}) IS TRUE AS sure",
            )
        )

    def near_or_small(
        self, manifest_df: DataFrame, incoming_counts: Mapping[PartitionValue, int]
    ) -> DataFrame:
        """Select the ``near`` files, plus small files to compact into the incoming write.

        A small file is selected if it is no larger than the write to its partition. Compaction thus
        rewrites a row only when its file doubles, and a steady stream leaves a logarithmic number
        of small files.
        """
        rows_per_file = self._spec.rows_per_file
        schema = f"touched {self._partition_type}, incoming bigint"
        counts_df = create_local_df(self._folder.spark, incoming_counts.items(), schema)
        partition_sizes_df = coalesce_by_row_count(
            counts_df, len(incoming_counts)
        ).hint("merge")
        priority_window = Window.partitionBy("partition").orderBy(
            F.desc("near"), "rows", "path"
        )
        is_eligible = F.expr(
            f"near OR rows <= least(writing, {rows_per_file} - writing)"
        )
        return (
            manifest_df.join(
                partition_sizes_df, F.expr("partition <=> touched"), "left"
            )
            .where(f"near OR incoming IS NOT NULL AND 2 * rows <= {rows_per_file}")
            .withColumn(
                "writing",
                F.expr("incoming - rows") + F.sum("rows").over(priority_window),
            )
            .withColumn("taken", F.min(is_eligible).over(priority_window))
            .where("taken")
            .select(*manifest_df.columns)
        )
