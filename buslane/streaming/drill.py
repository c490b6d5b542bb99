"""A restart drill, which proves on a deployment's own storage that the load survives a crash."""

from __future__ import annotations

from enum import Enum, auto

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from buslane.cdc.apply import REPORT_TABLE
from buslane.lake import Commit, LakeTable
from buslane.lake.commits import CommitLog
from buslane.sources.folder import Folder
from buslane.streaming.load import lake_load
from buslane.streaming.replay import Replay


class CrashPoint(Enum):
    """The two points at which a crash could lose or duplicate a batch."""

    BEFORE_COMMIT = auto()
    AFTER_COMMIT = auto()


# The first batch fails after writing its data but before committing. The second fails after
# committing but before checkpointing, so it is redelivered.
DEFAULT_CRASHES = ((0, CrashPoint.BEFORE_COMMIT), (1, CrashPoint.AFTER_COMMIT))


class InjectedCrashError(RuntimeError):
    pass


class FaultInjectingCommitLog(CommitLog):
    """A commit log that fails once at each configured (version, crash point)."""

    def __init__(
        self, folder: Folder, planned_crashes: set[tuple[int, CrashPoint]]
    ) -> None:
        super().__init__(folder)
        self._planned = planned_crashes
        self.crashed = False

    def publish(self, commit: Commit) -> None:
        self._crash_if_planned(commit.version, CrashPoint.BEFORE_COMMIT)
        super().publish(commit)
        self._crash_if_planned(commit.version, CrashPoint.AFTER_COMMIT)

    def _crash_if_planned(self, version: int, crash_point: CrashPoint) -> None:
        if (version, crash_point) in self._planned:
            self._planned.remove((version, crash_point))
            self.crashed = True
            raise InjectedCrashError(
                f"restart drill: {crash_point.name} of version {version}"
            )


def load_with_injected_crashes(
    spark: SparkSession,
    replay: Replay,
    table_path: str,
    checkpoint: str,
    crashes: tuple[tuple[int, CrashPoint], ...] = DEFAULT_CRASHES,
) -> LakeTable:
    """Load a replayed topic, restarting from persisted state alone after each injected crash."""
    planned_crashes = set(crashes)
    while True:
        table = LakeTable(spark, table_path, REPORT_TABLE)
        table.log = log = FaultInjectingCommitLog(table.log.folder, planned_crashes)
        try:
            replay.run(lake_load(replay.stream(), table, checkpoint, "restart_drill"))
        except StreamingQueryException:
            if not log.crashed:
                raise
        else:
            return table
