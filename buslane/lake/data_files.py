"""Spark jobs that read, repartition, write and collect statistics for a table's Parquet files.

Each write goes to a new directory, ``write=<name>/<partition column>=<value>/``. Files are
immutable, so readers of an earlier commit are unaffected by later writes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buslane.lake.commits import PartitionValue
from buslane.lake.listings import DataFile, null_safe_isin
from buslane.lake.spec import TableSpec
from buslane.runtime import create_local_df, session_settings, create_parquet_writer
from buslane.sources.folder import Folder, OwnedFolder

# Each stored row records the commit version that inserted its key and the one that last wrote it.
CREATED_COLUMN = "_created"
WRITTEN_COLUMN = "_written"

# Below this size a partition is written by one task even if it dominates the commit.
MIN_ROWS_TO_SPLIT = 100_000

# With this many large partitions or more, the small ones are not worth a separate shuffle.
_FEW_LARGE_PARTITIONS = 64

# List up to this many paths on the driver. By default, Spark starts one task per path above 32.
_PATHS_TO_LIST_DIRECTLY = 256

# Each task reads exactly one whole file and writes without sorting by partition first.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


class DataFiles:
    """A table's data directory. The commit log determines which of its files are active."""

    def __init__(
        self, folder: Folder, spec: TableSpec, added_columns: Mapping[str, str]
    ) -> None:
        self._spark = folder.spark
        self._folder = folder
        self.spec = spec
        self.partition = F.expr(
            f"{spec.partition_by or 'CAST(NULL AS INT)'} AS partition"
        )
        self._sort_order = [
            name for name in (spec.partition_by, spec.cluster_by) if name
        ]
        self._own: dict[str, OwnedFolder] = {}
        self._dropped: dict[int, set[str]] = {}
        self.set_columns(added_columns)

    def set_columns(self, added_columns: Mapping[str, str]) -> None:
        fields = [
            *map(" ".join, added_columns.items()),
            f"{CREATED_COLUMN} bigint",
            f"{WRITTEN_COLUMN} bigint",
        ]
        self.schema = StructType.fromDDL(", ".join([self.spec.schema, *fields]))
        self.columns = self.schema.names[:-2]

    def partition_column(self) -> tuple[str, str]:
        """Return the partition column's name and type, or a placeholder if unpartitioned."""
        name = self.spec.partition_by
        return (
            (name, self.schema[name].dataType.simpleString())
            if name
            else ("partition", "int")
        )

    def scan(self, files: Sequence[DataFile]) -> DataFrame:
        """Read the given files. Filters on the partition column benefit from partition pruning."""
        if not files:
            return create_local_df(self._spark, [], self.schema)
        return self._load([self._folder / file.path for file in files])

    def paths_of(self, scanned_df: DataFrame) -> set[str]:
        """Return the source file paths of the scanned rows."""
        files_df = scanned_df.selectExpr("_metadata.file_path").distinct()
        return {row.path for row in files_df.select(self._path("file_path")).collect()}

    def distribute(
        self, df: DataFrame, row_counts: Mapping[PartitionValue, int]
    ) -> list[DataFrame]:
        """Repartition rows for writing, given the expected row count of each partition.

        Small partitions are hash-partitioned into one file each. Large ones are range-partitioned
        by the cluster column, which spreads them over many tasks and keeps file ranges narrow.
        Returns one DataFrame per partitioning strategy used.
        """
        spec = self.spec
        if not spec.cluster_by:
            return [df.hint("rebalance", *self._sort_order)]
        total_rows = sum(row_counts.values())
        rows_per_task = total_rows / self._tasks(total_rows, len(row_counts))
        split_threshold = min(
            spec.rows_per_file, max(MIN_ROWS_TO_SPLIT, rows_per_task / 2)
        )
        large_partitions = {
            partition: size
            for partition, size in row_counts.items()
            if size > split_threshold
        }
        if not spec.partition_by or len(large_partitions) >= min(
            len(row_counts), _FEW_LARGE_PARTITIONS
        ):
            return [self._by_range(df, self._tasks(total_rows, len(row_counts)))]

        large_row_count = sum(large_partitions.values())
        num_hash_tasks = self._tasks(
            total_rows - large_row_count, len(row_counts) - len(large_partitions)
        )
        if not large_partitions:
            return [df.repartition(num_hash_tasks, spec.partition_by)]
        is_large = null_safe_isin(spec.partition_by, large_partitions)
        return [
            self._by_range(
                df.where(is_large), self._tasks(large_row_count, len(large_partitions))
            ),
            df.where(~is_large).repartition(num_hash_tasks, spec.partition_by),
        ]

    def groups(self, small_files: Sequence[DataFile]) -> list[list[DataFile]]:
        """Bin-pack each partition's adjacent files into compaction groups up to the target size."""
        groups: list[list[DataFile]] = []
        remaining_capacity, partition = 0, None
        for file in sorted(
            small_files, key=lambda file: (repr(file.partition), file.low)
        ):
            if file.rows > remaining_capacity or file.partition != partition:
                groups.append([])
                remaining_capacity = self.spec.rows_per_file
                partition = file.partition
            groups[-1].append(file)
            remaining_capacity -= file.rows
        return [group for group in groups if len(group) > 1]

    def regroup(self, groups: Sequence[Sequence[DataFile]]) -> DataFrame:
        """Read the file groups and repartition so that each group is written as one file."""
        files = [file for group in groups for file in group]
        # A task writes one file per partition, so a partition's groups need different tasks.
        min_tasks = max(Counter(group[0].partition for group in groups).values())
        num_tasks = max(
            min_tasks, self._tasks(sum(file.rows for file in files), len(groups))
        )
        assignments = [
            (file.path, i % num_tasks)
            for i, group in enumerate(groups)
            for file in group
        ]
        return (
            self.scan(files)
            .withColumn("_path", self._path("_metadata.file_path"))
            .join(
                create_local_df(self._spark, assignments, "_path string, _task int"),
                "_path",
            )
            .repartitionById(num_tasks, "_task")
        )

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write repartitioned rows to a new directory and return the files' manifest entries."""
        df = df.to(self.schema)
        if self._sort_order:
            df = df.sortWithinPartitions(*self._sort_order)
        return self._store(df, version)

    def copy(self, scanned_df: DataFrame, version: int) -> DataFrame:
        """Like ``write``, for rows directly from ``scan``. Writes one file per input file."""
        with session_settings(self._spark, _ONE_FILE_PER_TASK_CONF):
            return self._store(scanned_df.to(self.schema), version)

    def _store(self, df: DataFrame, version: int) -> DataFrame:
        output_dir = self._folder.new_child(f"write=v{version}")
        self._own[output_dir.name] = output_dir
        writer = create_parquet_writer(df).option(
            "maxRecordsPerFile", 2 * self.spec.rows_per_file
        )
        writer.parquet(output_dir.path, partitionBy=self.spec.partition_by)

        cluster_expr = self.spec.cluster_value
        stats_exprs = (
            "count(*) AS rows",
            f"min({cluster_expr}) AS low",
            f"max({cluster_expr}) AS high",
            f"max({WRITTEN_COLUMN}) AS newest_version",
            f"count_if({CREATED_COLUMN} = {version}) AS inserted",
            f"count_if({CREATED_COLUMN} < {version} AND {WRITTEN_COLUMN} = {version}) AS updated",
        )
        by_file = self._load([output_dir.path]).groupBy(
            "_metadata.file_path", self.partition
        )
        stats_df = by_file.agg(*map(F.expr, stats_exprs)).withColumn(
            "added_in", F.expr(f"{version}L")
        )
        return stats_df.select(self._path("file_path"), "*").drop("file_path")

    def note_dropped(self, version: int, files: Sequence[DataFile]) -> None:
        """Record which files written by this instance were dropped by the given commit."""
        if owned_paths := {
            file.path for file in files if file.path.partition("/")[0] in self._own
        }:
            self._dropped[version] = owned_paths

    def dropped_until(self, version: int) -> tuple[int, set[str]]:
        """Pop drops recorded up to ``version``; return the earliest drop version and the paths."""
        drop_versions = [
            dropped_in for dropped_in in self._dropped if dropped_in <= version
        ]
        return min(drop_versions, default=version), set().union(
            *map(self._dropped.pop, drop_versions)
        )

    def remove_own(self, paths: Collection[str]) -> None:
        """Delete the given files written by this instance, and any directories left empty."""
        files_by_folder = defaultdict(list)
        for name, _, relative_path in (path.partition("/") for path in paths):
            files_by_folder[name].append(relative_path)
        for name, files in files_by_folder.items():
            pattern = "*/*.parquet" if self.spec.partition_by else "*.parquet"
            if self._own[name].count(pattern) > len(files):
                self._own[name].remove_all(files)
            else:
                self._own.pop(name).remove()

    def stored_except(self, referenced_df: DataFrame) -> DataFrame:
        """Return the location, size and modification time of unreferenced files in storage."""
        self._folder.make()
        listing_df = self._spark.read.load(
            self._folder.path,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        stored_files_df = listing_df.select(
            F.col("path").alias("location"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").alias("modified_at"),
            self._path("_metadata.file_path"),
        )
        return stored_files_df.join(referenced_df, "path", "left_anti").drop("path")

    def _tasks(self, num_rows: int, num_files: int) -> int:
        """Return enough write tasks to meet the target file size, or more if cores would idle."""
        max_useful_tasks = max(num_files, math.ceil(num_rows / MIN_ROWS_TO_SPLIT))
        num_cores = self._spark.sparkContext.defaultParallelism
        min_tasks = math.ceil(num_rows / self.spec.rows_per_file)
        return self.spec.write_tasks or max(
            1, min_tasks, min(num_cores, max_useful_tasks)
        )

    def _by_range(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Range-partition rows, breaking cluster value ties by key or row hash to avoid skew."""
        remaining_keys = [
            name for name in self.spec.key if name not in self._sort_order
        ]
        tiebreakers = remaining_keys if self.spec.key else [F.xxhash64(*self.columns)]
        return df.repartitionByRange(num_tasks, *self._sort_order, *tiebreakers)

    def _path(self, uri_column: str) -> Column:
        """Convert a file URI column to the relative ``path`` recorded in manifests."""
        suffix_expr = (
            f"substring_index({uri_column}, '/', -{3 if self.spec.partition_by else 2})"
        )
        return F.expr(f"url_decode(replace({suffix_expr}, '+', '%2B')) AS path")

    def _load(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        discovery_conf = {
            f"{conf_prefix}.threshold": str(_PATHS_TO_LIST_DIRECTLY),
            f"{conf_prefix}.parallelism": str(
                self._spark.sparkContext.defaultParallelism
            ),
        }
        with session_settings(self._spark, discovery_conf):
            return reader.parquet(*paths).drop("write")
