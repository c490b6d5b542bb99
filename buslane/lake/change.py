"""One commit in the making: which files it replaces, and writing the files that follow them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.lake.commits import BatchId, Commit, PartitionFigures
from buslane.lake.data_files import CREATED_COLUMN, WRITTEN_COLUMN, DataFiles
from buslane.lake.listings import (
    DataFile,
    FileManifests,
    collect_data_files,
    has_path_in,
    coalesce_by_row_count,
    null_safe_isin,
)
from buslane.lake.spec import Conflict
from buslane.runtime import broadcast_if_small, cached, fits_broadcast

Transform = Callable[[DataFrame], DataFrame]

# Copying files apart from the shuffle pays for its extra jobs from this many rows on.
_MIN_ROWS_TO_COPY = 250_000

# A file under half the target size is copied, and so not merged, only if it has this many rows and
# at least one in so many of those that its partition has in the commit.
_MIN_COPIED_FILE_ROWS = 5_000
_COPIED_FILES_PER_PARTITION = 32


class TableTransaction:
    """Builds on one commit. Its own can only be published while that one is still current."""

    def __init__(
        self,
        base: Commit,
        data: DataFiles,
        lists: FileManifests,
        operation: str,
        batch: BatchId | None,
    ) -> None:
        self._base = base
        self._data = data
        self._lists = lists
        self._spec = data.spec
        self._operation = operation
        self._batch = batch
        self._version = base.version + 1
        self._incoming: Counter = Counter()
        self._offered: Counter = Counter()
        self._near: set[DataFile] = set()
        self._copied: set[DataFile] = set()
        self._untouched: DataFrame | None = None
        self.replaced: list[DataFile] = []

    def expect(self, rows: DataFrame, offered: str = "1") -> bool:
        """Count the incoming rows of each partition; false if there are none."""
        counted = rows.groupBy(self._data.partition).agg(
            F.count("*"), F.expr(f"sum({offered})")
        )
        for partition, incoming, offers in counted.collect():
            self._incoming[partition], self._offered[partition] = incoming, offers
        return bool(self._incoming)

    def replace_files_holding(self, keys: DataFrame) -> None:
        """Pick files by their ranges, and small ones. Where much is in doubt, keys are read."""
        if not self._base.files:
            return
        keys = coalesce_by_row_count(keys, self._incoming.total())
        reached = self._lists.with_reach(self._base, keys)
        doubtful = []
        for *file, near, sure in self._lists.near_or_small(
            reached, self._incoming
        ).collect():
            (doubtful if near and not sure else self.replaced).append(DataFile(*file))
            if near:
                self._near.add(DataFile(*file))
        if sum(file.rows for file in doubtful) > self._spec.rows_per_file:
            paths = self._data.paths_of(
                self.match(self._data.scan(doubtful), keys, "left_semi")
            )
            doubtful = [file for file in doubtful if file.path in paths]
        self.replaced += doubtful

    def absorb_small_files(self) -> None:
        """Pick the small files of the partitions that the expected rows go to."""
        entries = self._lists.of(self._base).withColumn("near", F.lit(False))
        self.replaced = collect_data_files(
            self._lists.near_or_small(entries, self._incoming)
        )

    def match(
        self, stored: DataFrame, incoming: DataFrame, how: str, count: int | None = None
    ) -> DataFrame:
        """A semi or anti join on the key, in which null equals null.

        ``incoming`` has the expected rows, unless another ``count`` is given.
        """
        key = self._spec.key
        keys = incoming.selectExpr(*[f"{name} AS _key_{name}" for name in key])
        same = F.expr(" AND ".join(f"{name} <=> _key_{name}" for name in key))
        count = self._incoming.total() if count is None else count
        return stored.join(broadcast_if_small(keys, len(key) * count), same, how)

    def stored_rows(self) -> DataFrame:
        """The rows of replaced files that are not copied. Those not written again are gone."""
        return self._data.scan(
            [file for file in self.replaced if file not in self._copied]
        )

    @contextmanager
    def rows_to_settle(self, incoming: DataFrame) -> Iterator[DataFrame]:
        """The stored rows that have to be shuffled with the expected ones.

        A few scattered updates touch every file of a table. Large files then give up only the rows
        with those keys. ``write`` copies the rest from file to file, in the order that they have.
        Where the last commit wins, a row that is given up is sure to lose and needs no values.
        """
        if large := self._worth_copying():
            spec, stored = self._spec, self._data.scan(large)
            in_range = incoming.where(
                F.expr(spec.cluster_value).between(*self._base.bounds)
            )
            keys = stored.select(*spec.key, CREATED_COLUMN, WRITTEN_COLUMN)
            with cached(
                self.match(keys, in_range, "left_semi", in_range.count())
            ) as found:
                count = found.count()
                if fits_broadcast(found.sparkSession, len(spec.key) * count):
                    self._copied = set(large)
                    self._untouched = self.match(stored, found, "left_anti", count)
                    whole = self.match(stored, found, "left_semi", count)
                    contested = (
                        whole if spec.conflict is Conflict.NEWEST_WINS else found
                    )
                    yield self.stored_rows().unionByName(
                        contested, allowMissingColumns=True
                    )
                    return
        yield self.stored_rows()

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Mark rows as first written by this commit."""
        marks = [
            f"{self._version}L AS {name}" for name in (CREATED_COLUMN, WRITTEN_COLUMN)
        ]
        return rows.selectExpr(*self._data.columns, *marks)

    def distribute(
        self, rows: DataFrame, then: Transform = lambda rows: rows
    ) -> DataFrame:
        """Shuffle rows for writing. ``then`` can group by a local key without another shuffle."""
        return reduce(
            DataFrame.unionByName, map(then, self._data.distribute(rows, self._sizes()))
        )

    def write(self, distributed: DataFrame) -> Commit | None:
        """Write the rows and the new file list. There is no commit if nothing would change."""
        base, version = self._base, self._version
        entries = self._data.write(distributed, version)
        if self._copied:
            entries = entries.unionByName(self._data.copy(self._untouched, version))
        if len(self.replaced) < base.files:
            gone = has_path_in([file.path for file in self.replaced])
            entries = entries.unionByName(self._lists.read(base.listing).where(~gone))
        listing = self._lists.write(entries, base.files)

        figures = {
            file.partition: PartitionFigures(file.partition) for file in self.replaced
        }
        of_new = [
            f"sum(if(added_in = {version}, {n}, 0)) AS {n}"
            for n in ("inserted", "updated")
        ]
        totals = [
            "sum(rows)",
            f"count_if(added_in = {version}) AS added",
            "min(low)",
            "max(high)",
        ]
        only_grows = (
            self._operation in ("append", "upsert") and self._spec.keys_are_local
        )
        touched = (
            coalesce_by_row_count(self._lists.read(listing), base.files)
            .groupBy("partition")
            .agg(*map(F.expr, [*of_new, *totals]))
            .where(
                (F.col("added") > 0)
                | null_safe_isin("partition", () if only_grows else figures)
            )
        )
        files = base.files - len(self.replaced)
        bounds = base.bounds
        for partition, inserted, updated, rows, added, low, high in touched.collect():
            offered = self._offered[partition] if self._offered else inserted
            figures[partition] = PartitionFigures(
                partition, offered, inserted, updated, rows
            )
            files = files + added
            bounds = [min([low, *bounds]), max([high, *bounds])]
        if not figures:
            return None
        state = {"listing": listing, "files": files, "bounds": bounds}
        return base.then(
            self._operation, self._batch, figures=list(figures.values()), **state
        )

    def _sizes(self) -> Counter:
        """The rows that each partition has to shuffle."""
        sizes = self._incoming.copy()
        for file in self.replaced:
            if file not in self._copied:
                sizes[file.partition] += file.rows
        return sizes

    def _worth_copying(self) -> list[DataFile]:
        sizes = self._sizes()

        def is_large(file: DataFile) -> bool:
            share = sizes[file.partition] / _COPIED_FILES_PER_PARTITION
            return file.rows >= max(
                _MIN_COPIED_FILE_ROWS, min(share, self._spec.rows_per_file / 2)
            )

        large = [
            file for file in self.replaced if file in self._near and is_large(file)
        ]
        return large if sum(file.rows for file in large) >= _MIN_ROWS_TO_COPY else []
