"""Replay archived rows through a streaming job to backfill a table or test a change safely."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.runtime import session_settings
from buslane.sources.folder import Folder
from buslane.sources.parquet import StagedPartitions, read_file_stream
from buslane.streaming.job import StreamJob

BYTES_PER_STATE_PARTITION = 64 << 20

# Jobs whose results are independent of micro-batch boundaries are replayed in a few large batches.
REPLAY_STEPS = 3


class Replay:
    """Delivers archived rows to a landing directory, one partition per micro-batch.

    The number of files in a partition scales with its size. Use as a context manager.
    """

    def __init__(self, df: DataFrame, part: Column, landing: str) -> None:
        self._spark = df.sparkSession
        self._landing = Folder(self._spark, landing)
        self._landing.make()
        self._parts = StagedPartitions(df, part)
        self._bytes = self._parts.folder.size_in_bytes()
        self.waiting = list(self._parts.numbers)

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info) -> None:
        self._parts.__exit__(*exc_info)

    def stream(self) -> DataFrame:
        return read_file_stream(self._spark, self._landing.path, self._parts.schema)

    def land(self, partition_ids: Iterable[int]) -> None:
        """Deliver staged partitions to the landing directory, whether or not a job is running."""
        for partition_id in list(partition_ids):
            self._parts.hand_over(partition_id, self._landing.path)
            self.waiting.remove(partition_id)

    def run(self, job: StreamJob, partition_ids: Iterable[int] | None = None) -> None:
        """Start the job, process its backlog, replay partitions one at a time, then stop it.

        All pending partitions are replayed by default.
        """
        with session_settings(
            self._spark, {"spark.sql.shuffle.partitions": self._partitions()}
        ):
            query = job.start()
        try:
            query.processAllAvailable()
            for partition_id in list(
                self.waiting if partition_ids is None else partition_ids
            ):
                self.land([partition_id])
                query.processAllAvailable()
        finally:
            query.stop()

    def _partitions(self) -> str:
        """Choose the shuffle partition count based on the archive size.

        State cannot be repartitioned later, so avoid over-partitioning small archives.
        """
        required = math.ceil(self._bytes / BYTES_PER_STATE_PARTITION)
        configured = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return str(
            min(configured, max(required, self._spark.sparkContext.defaultParallelism))
        )


def equal_width_bucket(
    df: DataFrame, column: Column, num_buckets: int = REPLAY_STEPS
) -> Column:
    """Return a bucket index that splits an integer column's range into equal-width intervals."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bounds = (
        []
        if low is None
        else [low + (high + 1 - low) * i // num_buckets for i in range(1, num_buckets)]
    )
    return sum(((column >= bound).cast("int") for bound in bounds), F.lit(0))
