"""Helpers for running NumPy code over texts in chunks sized independently of Spark's batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that a chunk's per-word arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Fixed per-row overhead, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]
Item = TypeVar("Item")


def iter_chunks(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    limit: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Yield consecutive items in chunks of about ``limit`` bytes. Items are never split."""
    chunk: list[Item] = []
    total_bytes = 0
    for item in items:
        chunk.append(item)
        total_bytes += size_fn(item) + _ROW_BYTES
        if total_bytes >= limit:
            yield chunk
            chunk, total_bytes = [], 0
    if chunk:
        yield chunk


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate lazily over a column's Python values without copying the whole column."""
    return (value.as_py() for value in column)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(func: Callable[[list[bytes]], Columns], schema: str) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF. Only ``text`` is sent to Python.

    ``func`` takes a chunk of texts and returns one value per text for each field of ``schema``.
    """
    arrow_schema = _parse_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(func(chunk), arrow_schema).to_struct_array()
            for chunk in iter_chunks(values_of(texts))
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not rerun it in every filter on its result.
    return text_udf.asNondeterministic()(to_utf8_bytes())


def map_chunks(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows in ``df``, whose last column must be binary.

    ``func`` takes one list per column and may return any number of rows.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row for batch in batches for row in zip(*map(values_of, batch.columns))
        )
        for chunk in iter_chunks(records, lambda row: len(row[-1]), chunk_bytes):
            yield pa.RecordBatch.from_pydict(
                func(*map(list, zip(*chunk))), arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of ``values``, sliced at element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def flatten_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a NumPy array, in row order."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def rows_to_arrow_table(rows: Sequence[tuple], **types: pa.DataType) -> pa.Table:
    """Convert Python rows to an Arrow table, preserving the schema even if there are no rows."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(types)}
    return pa.table(columns, pa.schema(types))
