"""A named, checkpointed streaming query that passes each micro-batch to a handler."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from buslane.lake import BatchId
from buslane.runtime import cached, session_settings, temporary_stages
from buslane.sources.folder import Folder

# State can grow with the stream, so store it on disk in RocksDB rather than on the heap. Explicit
# session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables adaptive query execution (AQE) for a stream and for the batch jobs it starts.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}

_WRITER_FILE = "writer"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    Spark may redeliver a batch after a failure. ``handle`` gets the same ``BatchId`` each time,
    which makes lake table writes idempotent. If it raises, the job fails and the checkpoint does
    not advance. A ``stateful`` stream ends in an aggregation and emits only the updated groups.
    """

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, BatchId], object]
    checkpoint: str
    stateful: bool = False

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        """Resume from the checkpoint and run indefinitely, or until the backlog is processed."""
        spark = self.rows.sparkSession
        writer_name = self._writer_name()

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            if not self.stateful:
                self._handle(batch_df, BatchId(writer_name, batch_number))
                return
            # State is saved as the batch is evaluated, so evaluate it fully and exactly once,
            # even if the handler reads it twice or skips it.
            with cached(batch_df):
                batch_df.write.format("noop").mode("append").save()
                self._handle(batch_df, BatchId(writer_name, batch_number))

        stream_writer = self.rows.writeStream.queryName(self.name).foreachBatch(
            process_batch
        )
        stream_writer = stream_writer.outputMode(
            "update" if self.stateful else "append"
        )
        if until_caught_up:
            stream_writer = stream_writer.trigger(availableNow=True)
        state_store_conf = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        with session_settings(spark, state_store_conf if self.stateful else {}):
            return stream_writer.start(checkpointLocation=self.checkpoint)

    def _handle(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with session_settings(batch_df.sparkSession, _AQE_CONF), temporary_stages():
            self.handle(batch_df, batch_id)

    def _writer_name(self) -> str:
        """Get or create a writer name unique to this checkpoint, as new ones reset batch numbers."""
        folder = Folder(self.rows.sparkSession, self.checkpoint)
        if folder.read_line(_WRITER_FILE) is None:
            folder.create_line(_WRITER_FILE, f"{self.name}-{uuid.uuid4().hex}")
        return folder.read_line(_WRITER_FILE)
