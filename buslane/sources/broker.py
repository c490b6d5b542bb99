"""Message brokers connecting CDC to the lake load: Kafka and a file-based substitute.

Both return rows matching ``MESSAGE_SCHEMA``. Both publish rows with topic, msg_key, msg_value,
msg_time and ``position``, a bigint that orders messages within a key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.functions.clock import from_epoch_millis
from buslane.runtime import session_settings, create_parquet_writer
from buslane.schemas import MESSAGE_SCHEMA
from buslane.sources.folder import ProgressCheckpoint, Folder
from buslane.sources.parquet import read_file_stream

START_POSITIONS = ("earliest", "latest")

# Let each task keep one file open per topic, to avoid buffering and sorting its messages by topic.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class Subscription:
    """The topic, initial start position and micro-batch size limit for a consumer.

    ``max_per_batch`` counts messages for Kafka and files for a folder.
    """

    topic: str
    start_position: str = "latest"
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start_position not in START_POSITIONS:
            raise ValueError(
                f"start position {self.start_position!r} is not in {START_POSITIONS}"
            )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package."""

    address: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.address, **self.options}

    def read_options(self, subscription: Subscription) -> dict[str, str]:
        options = self.connection_options()
        options.update(
            subscribe=subscription.topic, startingOffsets=subscription.start_position
        )
        if subscription.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(subscription.max_per_batch)
        return options

    def subscribe(
        self, spark: SparkSession, subscription: Subscription, checkpoint: str
    ) -> DataFrame:
        """Read the topic as a stream. The connector resumes from checkpointed offsets, if any."""
        records_df = spark.readStream.load(
            format="kafka", **self.read_options(subscription)
        )
        return self.from_records(records_df)

    def publish(self, messages: DataFrame) -> None:
        self.to_records(messages).write.save(
            format="kafka", **self.connection_options()
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            from_epoch_millis(F.unix_millis("timestamp")).alias("msg_time"),
            F.col("timestampType").alias("msg_time_type"),
            F.lit(None).cast("int").alias("batch_no"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Build records partitioned by key and sorted, as Kafka only keeps per-producer order."""
        return (
            messages.repartition("topic", "msg_key")
            .sortWithinPartitions("position")
            .selectExpr("topic", "msg_key AS key", "msg_value AS value")
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as Parquet files under ``<address>/topic=<name>``.

    A key always maps to the same partition, and offsets increase with position but may have gaps.
    Because ordering is encoded in the rows, writes need no shuffle or sort, regardless of message
    volume or key skew.
    """

    address: str
    partitions: int = 6

    def topic_path(self, topic: str) -> str:
        return f"{self.address}/topic={topic}"

    def subscribe(
        self, spark: SparkSession, subscription: Subscription, checkpoint: str
    ) -> DataFrame:
        """Read the topic as a stream. The start position applies only to a new checkpoint."""
        path = self.topic_path(subscription.topic)
        Folder(spark, path).make()
        checkpoint_folder = Folder(spark, checkpoint)
        if checkpoint_folder.read_line("subscribed") is None:
            if subscription.start_position == "latest":
                _mark_as_read(read_file_stream(spark, path, MESSAGE_SCHEMA), checkpoint)
            checkpoint_folder.create_line("subscribed", subscription.start_position)
        stream_df = read_file_stream(
            spark, path, MESSAGE_SCHEMA, subscription.max_per_batch
        )
        return stream_df.withColumn("topic", F.lit(subscription.topic))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, including their ``position`` column."""
        Folder(spark, self.address).make()
        return spark.read.schema(f"{MESSAGE_SCHEMA}, position bigint").parquet(
            self.address
        )

    def publish(self, messages: DataFrame) -> None:
        """Reserve the next offset range, then append the messages without reading existing ones."""
        min_position, max_position = messages.agg(
            F.min("position"), F.max("position")
        ).first()
        if min_position is None:
            return
        offset_checkpoint = ProgressCheckpoint(
            Folder(messages.sparkSession, f"{self.address}/_offsets"), start=0
        )
        offset_delta = offset_checkpoint.position - min_position
        offset_checkpoint.move_to(max_position + offset_delta + 1)
        output_df = messages.withColumns(
            {
                "msg_partition": F.pmod(F.hash("msg_key"), F.lit(self.partitions)),
                "msg_offset": F.col("position") + offset_delta,
                "msg_time_type": F.lit(0),
            }
        )
        with session_settings(messages.sparkSession, _CONCURRENT_WRITERS_CONF):
            create_parquet_writer(output_df).parquet(
                self.address, mode="append", partitionBy="topic"
            )


def _mark_as_read(backlog_df: DataFrame, checkpoint: str) -> None:
    """Mark existing files as processed in the checkpoint without opening them."""
    noop_writer = backlog_df.writeStream.foreachBatch(lambda batch_df, batch_id: None)
    noop_writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


Broker = KafkaBroker | FolderBroker
