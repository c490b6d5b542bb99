"""Helpers for managing small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_PARALLEL_REMOVALS = 16


class Folder:
    """A folder that supports reading and creating files, but not deleting them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        hadoop_path = self._hadoop_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._at("")).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._at(""))
        )

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        return len(
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or ()
        )

    def read_line(self, name: str) -> str | None:
        """Read a ``create_line`` file. Return None if it is missing or has no trailing newline."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._at(name))
        try:
            text = self._text.toString(stream, "UTF-8")
        finally:
            stream.close()
        return text[:-1] if text.endswith("\n") else None

    def create_line(self, name: str, line: str) -> None:
        """Write a single-line file that is ignored until complete and never overwritten afterward.

        This avoids a rename, which is not atomic on object stores.
        """
        if self.read_line(name) is not None:
            raise FileExistsError(
                f"cannot create {self / name}: another writer was there first"
            )
        stream = self._system.create(self._at(name), self.exists(name))
        try:
            self._text.write(f"{line}\n", stream, "UTF-8")
        finally:
            stream.close()

    def new_child(self, prefix: str) -> OwnedFolder:
        return OwnedFolder(self, prefix)


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only owned folders support deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, parent / self.name)

    def hand_over(self, name: str, target: str) -> None:
        """Atomically rename an entry to its final path."""
        destination = self._hadoop_path(target)
        if self._system.exists(destination) or not self._system.rename(
            self._at(name), destination
        ):
            raise FileExistsError(
                f"cannot create {target}: another writer was there first"
            )

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry, or the folder itself if no name is given."""
        if ".." in name.split("/"):
            raise ValueError(f"{name} does not lie inside {self.path}")
        self._system.delete(self._at(name), True)

    def remove_all(self, names: Sequence[str]) -> None:
        """Delete entries concurrently, since deletion is I/O-bound."""
        with ThreadPoolExecutor(
            min(_MAX_PARALLEL_REMOVALS, 1 + len(names) // 32)
        ) as pool:
            list(pool.map(self.remove, names))


class NumberedFiles:
    """Files numbered consecutively from 0, counted by exponential search to avoid a listing."""

    def __init__(self, folder: Folder, suffix: str) -> None:
        self._folder = folder
        self._suffix = suffix
        self._known = 0

    def __len__(self) -> int:
        verified_count, step = self._known, 1
        while step:
            if self._folder.exists(self._name(self._known + step - 1)):
                self._known += step
                step *= 2
            else:
                step //= 2
        if self._known > verified_count and self.read(self._known - 1) is None:
            self._known -= 1
        return self._known

    def read(self, index: int) -> str | None:
        return self._folder.read_line(self._name(index))

    def create(self, index: int, text: str = "") -> None:
        self._folder.create_line(self._name(index), text)

    def _name(self, index: int) -> str:
        return f"{index:012d}.{self._suffix}"


class ProgressCheckpoint:
    """A job's position, persisted so that the job can resume after a restart."""

    def __init__(self, folder: Folder, start: int) -> None:
        self._saved = NumberedFiles(folder, "position")
        self._start = start

    @property
    def position(self) -> int:
        num_checkpoints = len(self._saved)
        return (
            int(self._saved.read(num_checkpoints - 1))
            if num_checkpoints
            else self._start
        )

    def move_to(self, position: int) -> None:
        if position != self.position:
            self._saved.create(len(self._saved), str(position))
