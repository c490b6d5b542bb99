"""Parquet I/O for write-once outputs, landing zones and staged partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from buslane.runtime import create_work_folder, create_parquet_writer

_PART_COLUMN = "part"


def save(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    create_parquet_writer(df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Recursively read the Parquet files under a path as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class StagedPartitions:
    """A DataFrame staged as numbered partitions in one parallel pass, for sequential processing.

    This avoids rescanning the input for each partition. Use as a context manager; any remaining
    staged data is deleted on exit.
    """

    def __init__(self, df: DataFrame, partition_expr: Column) -> None:
        self._spark = df.sparkSession
        self.schema = df.schema
        self.folder = create_work_folder(self._spark, "parts")
        create_parquet_writer(df.withColumn(_PART_COLUMN, partition_expr)).parquet(
            self.folder.path, partitionBy=_PART_COLUMN
        )
        entries = (name.partition("=") for name in self.folder.names())
        self.numbers = sorted(
            int(value) for prefix, _, value in entries if prefix == _PART_COLUMN
        )

    def __enter__(self) -> StagedPartitions:
        return self

    def __exit__(self, *exc_info) -> None:
        self.folder.remove()

    def read(self, partition_id: int) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(
            self.folder / f"{_PART_COLUMN}={partition_id}"
        )

    def hand_over(self, partition_id: int, landing_path: str) -> None:
        """Atomically move a partition's files into a landing folder."""
        self.folder.hand_over(
            f"{_PART_COLUMN}={partition_id}",
            f"{landing_path}/{self.folder.name}-{partition_id}",
        )
