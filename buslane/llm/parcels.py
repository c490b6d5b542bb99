"""Batch billions of small records for shuffling into parcels: one row per chunk and bucket.

With one row per shingle or suffix, row overhead would exceed the size of the record itself. A
parcel stores each field as a single binary value, which Spark copies in bulk, whereas arrays are
converted element by element. The bucket count scales with the data volume, so the group that each
task receives has a bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from buslane.llm.arrays import mix64, run_offsets, run_start_mask
from buslane.llm.tasks import Columns, to_binary_array

# Frame-of-reference encoded document ids: each is a ``width``-byte delta from ``least``.
PACKED_IDS_TYPE = "struct<least long, width byte, distances binary>"

# Modulus and multiplier of the Park-Miller generator, which can also be computed in Spark SQL.
_MODULUS = 2**31 - 1
_MULTIPLIER = 48271


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return enough buckets to meet the target ``bucket_size`` and keep every core busy."""
    return max(
        math.ceil(total_size / bucket_size), 3 * spark.sparkContext.defaultParallelism
    )


def hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_buckets)).astype(np.int32)


def doc_id_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash document ids to buckets so that all records for a document are co-located."""
    return (doc_ids % _MODULUS * _MULTIPLIER % _MODULUS % n_buckets).astype(np.int32)


def doc_id_bucket_column(n_buckets: int) -> Column:
    """Return the Spark SQL equivalent of ``doc_id_buckets`` for the ``doc_id`` column."""
    hashed_id = F.pmod("doc_id", F.lit(_MODULUS)) * _MULTIPLIER % _MODULUS
    return (hashed_id % n_buckets).cast("int").alias("bucket")


def pack_by_bucket(
    buckets: np.ndarray, doc_ids: np.ndarray, **fields: np.ndarray
) -> Columns:
    """Pack ``doc_ids`` and ``fields`` into one row per ``bucket``, preserving record order."""
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    offsets = run_offsets(run_start_mask(downcast_buckets[order]))
    packed_fields = {
        name: to_binary_array(values[order], offsets) for name, values in fields.items()
    }
    packed_ids = pack_ids(doc_ids[order], offsets)
    return {
        "bucket": buckets[order[offsets[:-1]]],
        "doc_ids": packed_ids,
        **packed_fields,
    }


def pack_ids(doc_ids: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode ``doc_ids`` as a ``PACKED_IDS_TYPE`` column, split into rows at ``offsets``."""
    min_id = doc_ids.min() if len(doc_ids) else 0
    deltas = (doc_ids - min_id).view(np.uint64)
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    n_rows = len(offsets) - 1
    header = np.full(n_rows, min_id, np.int64), np.full(
        n_rows, deltas.itemsize, np.int8
    )
    arrays = [*header, to_binary_array(deltas, offsets)]
    return pa.StructArray.from_arrays(arrays, ["least", "width", "distances"])


def unpack_ids(table: pa.Table, column: str = "doc_ids") -> np.ndarray:
    """Decode a ``PACKED_IDS_TYPE`` column into a flat array of ids, in row order."""
    min_ids, widths, deltas = table[column].combine_chunks().flatten()
    widths = widths.to_numpy()
    counts = pc.binary_length(deltas).to_numpy() // widths
    doc_ids = np.empty(counts.sum(), np.uint64)
    for width in np.unique(widths):
        mask = widths == width
        doc_ids[mask.repeat(counts)] = _binary_to_numpy(
            deltas.filter(mask), f"u{width}"
        )
    return doc_ids.view(np.int64) + min_ids.to_numpy().repeat(counts)


def unpack_field(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Decode a packed field into a flat array in row order. ``dtype`` must match the packed type."""
    return _binary_to_numpy(table[column].combine_chunks(), dtype)


def _binary_to_numpy(array: pa.BinaryArray, dtype: type | str) -> np.ndarray:
    if not pc.sum(pc.binary_length(array)).as_py():
        return np.empty(0, dtype)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[start:end], dtype)
