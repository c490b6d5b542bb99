"""A keyed, partitioned Parquet table and its read, write and maintenance operations."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslane.lake.change import TableTransaction, Transform
from buslane.lake.commits import (
    BatchId,
    Commit,
    CommitLog,
    PartitionFigures,
    PartitionValue,
)
from buslane.lake.data_files import CREATED_COLUMN, WRITTEN_COLUMN, DataFiles
from buslane.lake.listings import (
    DataFile,
    FileManifests,
    collect_data_files,
    has_path_in,
    null_safe_isin,
)
from buslane.lake.spec import Conflict, TableSpec
from buslane.operators.keyed import keep_max_by_key
from buslane.runtime import cached, session_settings
from buslane.sources.folder import Folder

_SPEC_FILE = "table.json"
_INCOMING_COLUMN = "_offered"

# Lets AQE coalesce a small cached batch instead of keeping every shuffle partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class LakeTable:
    """A copy-on-write table: each transaction writes new files and then publishes one commit.

    Commits are atomic, so a job can fail at any point and be retried. A write with a ``BatchId``
    is skipped if that batch has already been applied. Writes return their commit, or None for a
    no-op. The callbacks in ``followers`` are invoked with each commit that this instance
    publishes, before any older data is removed.

    With a spec, the table is created if it does not exist. Without one, it must already exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec | None = None
    ) -> None:
        folder = Folder(spark, path)
        self.spark = spark
        self.path = folder.path
        self.spec = _resolve_spec(folder, spec)
        self.log = CommitLog(Folder(spark, folder / "commits"))
        self.followers: list[Callable[[Commit], object]] = []
        self._data = DataFiles(
            Folder(spark, folder / "data"), self.spec, self.added_columns
        )
        _, partition_type = self._data.partition_column()
        self._lists = FileManifests(
            Folder(spark, folder / "listings"), self.spec, partition_type
        )

    @property
    def columns(self) -> list[str]:
        return self._data.columns

    @property
    def added_columns(self) -> dict[str, str]:
        """The names and types of the columns added after the table was created."""
        return self.log.readable().added_columns

    def files(self, version: int | None = None) -> DataFrame:
        """Return the file manifest of a commit, defaulting to the current one."""
        return self._lists.of(self.log.readable(version))

    def read(
        self,
        version: int | None = None,
        partitions: Collection[PartitionValue] | None = None,
    ) -> DataFrame:
        """Read the table as of a commit. Files outside ``partitions`` are pruned before listing."""
        manifest_df = self.files(version)
        if partitions is not None:
            manifest_df = manifest_df.where(null_safe_isin("partition", partitions))
        return self._rows_of(manifest_df)

    def read_around(self, rows: DataFrame, margin: int = 0) -> DataFrame:
        """Read the files that may contain a cluster value within ``margin`` of one in ``rows``."""
        current_commit = self.log.readable()
        if not current_commit.files:
            return self._data.scan([]).selectExpr(*self.columns)
        return self._rows_of(
            self._lists.with_reach(current_commit, rows, margin).where("near")
        )

    def read_from(self, lower_bound: int) -> DataFrame:
        """Read the rows whose cluster value is at least ``lower_bound``."""
        candidates_df = self._rows_of(self.files().where(F.col("high") >= lower_bound))
        return candidates_df.where(F.col(self.spec.cluster_by) >= lower_bound)

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Return rows written after commit ``since``; ``is_new`` flags keys inserted after it."""
        files = collect_data_files(self.files(until).where(f"newest_version > {since}"))
        changed_df = self._data.scan(files).where(f"{WRITTEN_COLUMN} > {since}")
        return changed_df.selectExpr(
            *self.columns, f"{CREATED_COLUMN} > {since} AS is_new"
        )

    def partitions(self) -> DataFrame:
        """Return the current file and row counts of each partition."""
        partition_column, _ = self._data.partition_column()
        by_partition = self.files().groupBy(F.col("partition").alias(partition_column))
        return by_partition.agg(
            F.count("*").alias("files"), F.sum("rows").alias("rows")
        )

    def history(self) -> DataFrame:
        """Return input, insert and update counts and resulting size per commit and partition."""
        log_dir = self.log.folder
        log_dir.make()
        partition_column, partition_type = self._data.partition_column()
        metrics = enumerate(PartitionFigures._fields[1:], start=1)
        schema = "version bigint, operation string, batch_no bigint, figures array<array<string>>"
        return (
            self.spark.read.json(log_dir.path, schema, pathGlobFilter="*.json")
            .where(F.col("version") <= self.log.latest_version())
            .withColumn("figures", F.explode("figures"))
            .selectExpr(
                "version",
                "operation",
                "batch_no",
                f"CAST(figures[0] AS {partition_type}) AS {partition_column}",
                *[
                    f"CAST(figures[{index}] AS BIGINT) AS {metric}"
                    for index, metric in metrics
                ],
            )
        )

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, tidy: bool = True
    ) -> Commit | None:
        """Append rows without checking keys. If ``tidy``, compact small files into the write."""
        if self.log.has_applied(batch_id):
            return None
        txn = self._begin("append", batch_id)
        if not tidy or not self.log.readable().files:
            return self._add(txn, rows)
        with nullcontext() if rows.is_cached else _adaptive_cache(rows):
            if not txn.expect(rows):
                return None
            txn.absorb_small_files()
            combined_df = txn.stamp(rows).unionByName(txn.stored_rows())
            return self._finish(txn, txn.distribute(combined_df))

    def overwrite(
        self, rows: DataFrame, batch_id: BatchId | None = None
    ) -> Commit | None:
        """Replace all rows in the table."""
        if self.log.has_applied(batch_id):
            return None
        txn = self._begin("overwrite", batch_id)
        txn.replaced = collect_data_files(self.files())
        return self._add(txn, rows)

    def upsert(self, rows: DataFrame, batch_id: BatchId | None = None) -> Commit | None:
        """Insert new keys and replace whole rows for existing ones, per the conflict policy."""
        with _adaptive_cache(self.precombine(rows)) as latest_df:
            return self.upsert_precombined(latest_df, batch_id)

    def precombine(self, rows: DataFrame, *group_columns: str) -> DataFrame:
        """Deduplicate to the latest row per key within each ``group_columns`` group."""
        return keep_max_by_key(
            rows.selectExpr(*self.columns),
            [*self._key(), *group_columns],
            [name for name in self.spec.order_by if name not in group_columns],
            F.count("*").alias(_INCOMING_COLUMN),
        )

    def upsert_precombined(
        self, latest_df: DataFrame, batch_id: BatchId | None = None
    ) -> Commit | None:
        """Upsert a materialized or cached result of ``precombine``."""
        txn = self._begin("upsert", batch_id)
        if self.log.has_applied(batch_id) or not txn.expect(
            latest_df, _INCOMING_COLUMN
        ):
            return None
        txn.replace_files_holding(latest_df)
        incoming_df = txn.stamp(latest_df)
        # Existing rows are shuffled at most once, for the write. If a key's rows share a partition,
        # that shuffle also co-locates them; otherwise key conflicts are resolved beforehand.
        if self.spec.keys_are_local:
            with txn.rows_to_settle(latest_df) as existing_df:
                combined_df = incoming_df.unionByName(existing_df)
                return self._finish(
                    txn, txn.distribute(combined_df, then=self._winners)
                )
        existing_df = txn.stored_rows()
        candidates_df = incoming_df.unionByName(
            txn.match(existing_df, latest_df, "left_semi")
        )
        with _adaptive_cache(self._winners(candidates_df)) as resolved_df:
            combined_df = resolved_df.unionByName(
                txn.match(existing_df, latest_df, "left_anti")
            )
            return self._finish(txn, txn.distribute(combined_df))

    def accumulate(
        self, rows: DataFrame, reduce_fn: Transform, batch_id: BatchId | None = None
    ) -> Commit | None:
        """Merge partial aggregates into the existing ones.

        ``reduce_fn`` receives the union of incoming and existing rows and returns at most one row
        per key. Every row it returns counts as newly inserted.
        """
        txn = self._begin("accumulate", batch_id)
        with _adaptive_cache(rows.selectExpr(*self.columns)) as incoming_df:
            if self.log.has_applied(batch_id) or not txn.expect(incoming_df):
                return None
            txn.replace_files_holding(incoming_df)
            combined_df = incoming_df.unionByName(
                txn.stored_rows().drop(CREATED_COLUMN, WRITTEN_COLUMN)
            )
            return self._finish(txn, txn.distribute(txn.stamp(reduce_fn(combined_df))))

    def revise(
        self, before_df: DataFrame, after_df: DataFrame, batch_id: BatchId | None = None
    ) -> Commit | None:
        """Replace the ``before_df`` rows with ``after_df``. Rows in both trigger no rewrite."""
        if self.log.has_applied(batch_id):
            return None
        txn = self._begin("revise", batch_id)
        retractions_df, additions_df = (
            df.selectExpr(*self.columns, f"{sign} AS _sign")
            for df, sign in ((before_df, -1), (after_df, 1))
        )
        net_df = (
            additions_df.unionByName(retractions_df)
            .groupBy(*self.columns)
            .agg(F.sum("_sign").alias("_sign"))
        )
        with _adaptive_cache(net_df.where("_sign <> 0")) as changed_df:
            if not txn.expect(changed_df):
                return None
            txn.replace_files_holding(changed_df)
            unchanged_df = txn.match(txn.stored_rows(), changed_df, "left_anti")
            combined_df = txn.stamp(changed_df.where("_sign > 0")).unionByName(
                unchanged_df
            )
            return self._finish(txn, txn.distribute(combined_df))

    def delete(self, keys_df: DataFrame) -> Commit | None:
        """Delete the rows with the given keys."""
        txn = self._begin("delete")
        with _adaptive_cache(
            keys_df.select(*self._key()).distinct().to(self._data.schema)
        ) as deletes_df:
            txn.expect(deletes_df)
            txn.replace_files_holding(deletes_df)
            if not txn.replaced:
                return None
            remaining_df = txn.match(txn.stored_rows(), deletes_df, "left_anti")
            return self._finish(txn, txn.distribute(remaining_df))

    def compact(self) -> Commit | None:
        """Merge each partition's small files into files near the target size; data is unchanged."""
        txn = self._begin("compact")
        small_files_df = self.files().where(f"2 * rows < {self.spec.rows_per_file}")
        file_count = F.count("*").over(Window.partitionBy("partition"))
        groups = self._data.groups(
            collect_data_files(
                small_files_df.withColumn("n", file_count).where("n > 1")
            )
        )
        txn.replaced = [file for group in groups for file in group]
        return self._finish(txn, self._data.regroup(groups)) if groups else None

    def add_column(self, name: str, data_type: str) -> Commit | None:
        """Add a column without rewriting data files. It is null for existing rows."""
        current_commit = self.log.readable()
        if current_commit.added_columns.get(name) == data_type:
            return None
        if not name.isidentifier() or name.lower() in map(
            str.lower, self._data.schema.names
        ):
            raise ValueError(f"{self.path} cannot gain a column named {name!r}")
        commit = current_commit.then(
            "add_column", added_columns=current_commit.added_columns | {name: data_type}
        )
        self._data.set_columns(commit.added_columns)
        return self._publish(commit, [])

    def restore(self, version: int) -> Commit:
        """Restore an earlier commit without copying data; version -1 is the empty table.

        Rolled-back batches stay marked as applied and are not applied a second time.
        """
        target_fields = vars(self.log.readable(version))
        state = {
            name: target_fields[name]
            for name in ("undo_to", "listing", "files", "bounds")
        }
        dropped_files = collect_data_files(
            self.files().join(self.files(version), "path", "left_anti")
        )
        return self._publish(
            self.log.readable().then("restore", **state), dropped_files
        )

    def undo_last_commit(self) -> Commit | None:
        """Roll back one commit, after checking the target version's row count against its manifest.

        Repeated calls roll back further, and fail once the target commit has expired.
        """
        version = self.log.readable().undo_to
        if version is None:
            return None
        if self.read(version).count() != (
            self.files(version).agg(F.sum("rows")).first()[0] or 0
        ):
            raise RuntimeError(f"commit {version} of {self.path} is damaged")
        return self.restore(version)

    def clean(self, retained_commits: int) -> int:
        """Expire all but the last ``retained_commits`` commits and delete unreferenced files.

        Only files written by this instance are deleted; orphan files from earlier runs are listed
        by ``unneeded_files``. Returns the number of data files deleted.
        """
        self.log.expire(retained_commits)
        readable_versions = self.log.readable_versions()
        manifest_names = self._readable_listings()
        first_drop_version, expired_paths = self._data.dropped_until(
            readable_versions.start
        )
        later_commits = map(
            self.log.commit, range(first_drop_version + 1, readable_versions.stop)
        )
        if expired_paths and any(
            commit.operation == "restore" for commit in later_commits
        ):
            restored_df = self._lists.read(*manifest_names).where(
                has_path_in(expired_paths)
            )
            expired_paths -= {file.path for file in collect_data_files(restored_df)}
        self._data.remove_own(expired_paths)
        self._lists.remove_own_except(manifest_names)
        return len(expired_paths)

    def unneeded_files(self) -> DataFrame:
        """List data files that no readable commit references, including in-progress writes."""
        return self._data.stored_except(self._lists.read(*self._readable_listings()))

    def _readable_listings(self) -> set[str | None]:
        return {
            self.log.commit(version).listing for version in self.log.readable_versions()
        }

    def _rows_of(self, manifest_df: DataFrame) -> DataFrame:
        return self._data.scan(collect_data_files(manifest_df)).selectExpr(
            *self.columns
        )

    def _key(self) -> tuple[str, ...]:
        if not self.spec.key:
            raise ValueError(f"{self.path} has no key")
        return self.spec.key

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Resolve conflicts for keys that have both an existing and an incoming row."""
        order_columns = (
            self.spec.order_by if self.spec.conflict is Conflict.NEWEST_WINS else ()
        )
        key_window = Window.partitionBy(*self.spec.key).orderBy(
            *order_columns, WRITTEN_COLUMN
        )
        resolution_columns = {
            "_beaten": F.lead(WRITTEN_COLUMN).over(key_window).isNotNull(),
            CREATED_COLUMN: F.least(
                CREATED_COLUMN, F.lag(CREATED_COLUMN).over(key_window)
            ),
        }
        return rows.withColumns(resolution_columns).where("NOT _beaten").drop("_beaten")

    def _begin(
        self, operation: str, batch_id: BatchId | None = None
    ) -> TableTransaction:
        return TableTransaction(
            self.log.readable(), self._data, self._lists, operation, batch_id
        )

    def _add(self, txn: TableTransaction, rows: DataFrame) -> Commit | None:
        if self.spec.cluster_by and not txn.expect(rows) and not txn.replaced:
            return None
        return self._finish(txn, txn.distribute(txn.stamp(rows)))

    def _finish(
        self, txn: TableTransaction, repartitioned_df: DataFrame
    ) -> Commit | None:
        commit = txn.write(repartitioned_df)
        if commit:
            self._publish(commit, txn.replaced)
        if self.spec.retained_commits:
            self.clean(self.spec.retained_commits)
        return commit

    def _publish(self, commit: Commit, dropped_files: list[DataFile]) -> Commit:
        self.log.publish(commit)
        self._data.note_dropped(commit.version, dropped_files)
        for callback in self.followers:
            callback(commit)
        return commit


@contextmanager
def _adaptive_cache(rows: DataFrame) -> Iterator[DataFrame]:
    with session_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF), cached(rows):
        yield rows


def _resolve_spec(folder: Folder, spec: TableSpec | None) -> TableSpec:
    spec_json = folder.read_line(_SPEC_FILE)
    if spec_json is None:
        if spec is None:
            raise FileNotFoundError(f"{folder.path} is not a lake table")
        folder.create_line(_SPEC_FILE, json.dumps(asdict(spec)))
        return spec
    stored_spec = TableSpec(**json.loads(spec_json))
    if spec and spec.meaning != stored_spec.meaning:
        raise ValueError(f"{folder.path} was created with other options: {stored_spec}")
    return spec or stored_spec
