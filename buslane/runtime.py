"""Spark session helpers: shared scratch storage, materialization and size-checked broadcasts."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buslane.sources.folder import Folder, OwnedFolder

# Broadcast threshold in values (rows x columns): about 100 MB for numbers and short strings.
BROADCAST_VALUES_SETTING = "spark.buslane.broadcastValues"
MAX_BROADCAST_VALUES = 2_000_000

# On a mounted disk, Hadoop writes a checksum file for every data file, doubling the cost of file
# creation. Parquet pages already have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_open_stages: ContextVar[list[OwnedFolder]] = ContextVar("open_stages")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="buslane-")
        sc.setCheckpointDir(root)
    return root


def create_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new, uniquely named folder in shared scratch storage."""
    return Folder(spark, get_shared_root(spark)).new_child(f"buslane-{purpose}")


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips local checksum files, unless the cluster sets ``fs.file.impl``."""
    fs_impl = rows.sparkSession._jsc.hadoopConfiguration().get("fs.file.impl")
    return rows.write if fs_impl else rows.write.options(**_NO_CHECKSUM_OPTIONS)


def materialize(rows: DataFrame, persistent: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss.

    This truncates the lineage and lets Spark plan later joins from the actual table size. If
    ``persistent`` is set, the enclosing ``temporary_stages`` context does not delete the data.
    """
    stage = create_work_folder(rows.sparkSession, "stage")
    if not persistent:
        _open_stages.get([]).append(stage)
    create_parquet_writer(rows).parquet(stage.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(stage.path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete this context's ``materialize`` output on exit. Consume the results before then."""
    stages: list[OwnedFolder] = []
    token = _open_stages.set(stages)
    try:
        yield
    finally:
        _open_stages.reset(token)
        for stage in stages:
            stage.remove()


def broadcast_if_small(rows: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the size threshold.

    ``num_values`` (rows x columns) is counted if omitted. Larger DataFrames are returned without
    a hint and use a shuffle join, where Spark splits skewed partitions.
    """
    if num_values is None:
        num_values = rows.count() * len(rows.columns)
    return F.broadcast(rows) if fits_broadcast(rows.sparkSession, num_values) else rows


def fits_broadcast(spark: SparkSession, num_values: int) -> bool:
    return num_values <= int(
        spark.conf.get(BROADCAST_VALUES_SETTING, str(MAX_BROADCAST_VALUES))
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
