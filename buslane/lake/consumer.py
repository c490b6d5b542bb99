"""Incremental reads of a lake table for downstream jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from buslane.lake.table import LakeTable
from buslane.sources.folder import ProgressCheckpoint, Folder


class Consumer:
    """An incremental reader that checkpoints its last consumed commit in a dedicated directory.

    A pull returns inserted and updated rows. After a delete or restore, reload the full table.
    """

    def __init__(self, table: LakeTable, checkpoint_path: str) -> None:
        self._table = table
        self._bookmark = ProgressCheckpoint(
            Folder(table.spark, checkpoint_path), start=-1
        )

    def seek(self, version: int) -> None:
        """Mark all commits up to and including ``version`` as consumed."""
        self._bookmark.move_to(version)

    @contextmanager
    def pull(self) -> Iterator[DataFrame]:
        """Yield rows written since the last pull; advance the checkpoint if the block succeeds."""
        latest_version = self._table.log.latest_version()
        yield self._table.changes(
            self._bookmark.position, latest_version if latest_version >= 0 else None
        )
        self.seek(latest_version)
