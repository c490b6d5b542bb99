"""Find keys, such as shingles, that occur in more than one document.

Most keys in a corpus occur once and cannot produce a match. Filtering them out first greatly
reduces the input to downstream joins and sorts without affecting the result.

The first pass counts each document's keys and detects hot (very common) keys. The second shuffles
keys into hash buckets, counts them, and routes the shared ones to their documents' buckets. Hot
keys are salted across all buckets to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
)
from buslane.llm.corpus import stage
from buslane.llm.parcels import (
    PACKED_IDS_TYPE,
    bucket_count,
    hash_to_buckets,
    pack_by_bucket,
    doc_id_buckets,
    unpack_field,
    unpack_ids,
)
from buslane.llm.tasks import Columns, iter_chunks, map_chunks

# A key is hot if it occurs in at least this many documents and makes up at least 1/MAX_COMMON_KEYS
# of all keys. The second condition bounds the size of the lookup table sent to tasks.
COMMON_KEY_THRESHOLD = 256
MAX_COMMON_KEYS = 2_000_000

KEYS_PER_BUCKET = 1_000_000
_SHUFFLE_CHUNK_BYTES = 6 << 20
_PREFILTER_BITS = 20

# Returns the key count of each text in a chunk, and the 64-bit key hashes concatenated in text order.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SharedKeys:
    """Per-document key counts and the keys shared between documents.

    ``sizes`` holds each ``doc_id`` and the ``size`` of its key set. ``parcels`` holds the packed
    ``doc_ids``, ``keys`` and ``counts`` of the shared keys by document ``bucket``, and ``homes`` is
    the number of buckets. A count is the key's document frequency; for the hot keys in the index of
    ``common`` it is a lower bound, identical for all documents. Keys are packed as 64-bit integers
    and counts as 32-bit integers.
    """

    sizes: DataFrame
    parcels: DataFrame
    homes: int
    common: pd.Series


def find_shared_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    hot_key_threshold: int = COMMON_KEY_THRESHOLD,
) -> SharedKeys:
    """Find the shared keys in ``texts``, which must have a unique ``doc_id`` and a binary column."""
    chunk_counts_df = stage(_count_keys_per_chunk(texts, extract_keys))
    sizes_df = chunk_counts_df.select(F.inline(F.arrays_zip("doc_id", "size")))
    total = sizes_df.agg(F.sum(F.col("size") + 1)).first()[0] or 0
    hot_keys = _find_common_keys(
        chunk_counts_df, max(hot_key_threshold, total // MAX_COMMON_KEYS + 1)
    )
    n_buckets = bucket_count(texts.sparkSession, total, KEYS_PER_BUCKET)

    def partition_keys(ids: list[int], chunk: list[bytes]) -> Columns:
        counts, keys = _extract_distinct_keys(chunk, extract_keys)
        doc_ids = np.repeat(np.array(ids, np.int64), counts)
        key_buckets, (salted_idx, _) = hash_to_buckets(keys, n_buckets), lookup_keys(
            keys, hot_keys.index
        )
        key_buckets[salted_idx] = hash_to_buckets(
            keys[salted_idx] + doc_ids[salted_idx], n_buckets
        )
        return pack_by_bucket(key_buckets, doc_ids, keys=keys)

    def count_shared_keys(packed: pa.Table) -> pa.Table:
        keys = unpack_field(packed, "keys", np.int64)
        counts, (salted_idx, lookup_idx) = _count_occurrences(keys), lookup_keys(
            keys, hot_keys.index
        )
        counts[salted_idx] = np.minimum(
            hot_keys.to_numpy()[lookup_idx], np.iinfo(np.int32).max
        )
        shared_idx = np.flatnonzero(counts > 1)
        doc_ids = unpack_ids(packed)[shared_idx]
        doc_buckets = doc_id_buckets(doc_ids, n_buckets)
        return pa.table(
            pack_by_bucket(
                doc_buckets, doc_ids, keys=keys[shared_idx], counts=counts[shared_idx]
            )
        )

    keys_schema = f"bucket int, doc_ids {PACKED_IDS_TYPE}, keys binary"
    keys_df = map_chunks(texts, partition_keys, keys_schema, _SHUFFLE_CHUNK_BYTES)
    shared_df = keys_df.groupBy("bucket").applyInArrow(
        count_shared_keys, f"{keys_schema}, counts binary"
    )
    return SharedKeys(sizes_df, stage(shared_df), n_buckets, hot_keys)


def lookup_keys(keys: np.ndarray, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching keys in ``keys`` and in ``index``.

    A hash prefilter rejects most non-matching keys at a fraction of the cost of an index lookup.
    """

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _PREFILTER_BITS)
        ).view(np.int64)

    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hash_to_slots(index.to_numpy(np.int64))] = True
    candidate_idx = np.flatnonzero(prefilter[hash_to_slots(keys)])
    lookup_idx = index.get_indexer(keys[candidate_idx])
    return candidate_idx[lookup_idx >= 0], lookup_idx[lookup_idx >= 0]


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key. Only keys that share a hash prefix need counting."""
    # Store each key's index in the low bits of its hash so a plain sort can replace an argsort.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = keys.view(np.uint64) * GOLDEN_GAMMA
    tagged &= ~index_mask
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    same_prefix = np.zeros(len(keys) + 1, bool)
    same_prefix[1:-1] = tagged[1:] ^ tagged[:-1] <= index_mask
    candidate_idx = (tagged[same_prefix[1:] | same_prefix[:-1]] & index_mask).view(
        np.int64
    )
    codes, _ = pd.factorize(keys[candidate_idx])
    counts = np.ones(len(keys), np.int32)
    counts[candidate_idx] = np.bincount(codes)[codes]
    return counts


def _extract_distinct_keys(
    texts: list[bytes], extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    def deduplicate_keys(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts, keys = extract_keys(chunk)
        keys = keys.view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            keys[start:end].sort()
        is_first = run_start_mask(keys)
        is_first[offsets[:-1][counts > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return np.diff(np.searchsorted(distinct_idx, offsets)), keys[distinct_idx]

    return tuple(map(np.concatenate, zip(*map(deduplicate_keys, iter_chunks(texts)))))


def _count_keys_per_chunk(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return one row per chunk with its documents' key set sizes and its repeated keys' counts."""

    def count_keys(ids: list[int], chunk: list[bytes]) -> Columns:
        sizes, keys = _extract_distinct_keys(chunk, extract_keys)
        keys.sort()
        bounds = run_offsets(run_start_mask(keys))
        counts = np.diff(bounds)
        repeated_keys = keys[bounds[:-1][counts > 1]]
        return {
            "doc_id": [ids],
            "size": [sizes],
            "key": [repeated_keys],
            "seen": [counts[counts > 1]],
        }

    schema = "doc_id array<long>, size array<long>, key array<long>, seen array<long>"
    return map_chunks(texts, count_keys, schema, _SHUFFLE_CHUNK_BYTES)


def _find_common_keys(chunk_counts_df: DataFrame, min_count: int) -> pd.Series:
    counts_df = chunk_counts_df.select(F.inline(F.arrays_zip("key", "seen")))
    totals_df = counts_df.groupBy("key").agg(F.sum("seen").alias("seen"))
    hot_keys = totals_df.where(F.col("seen") >= min_count).toArrow()
    return pd.Series(hot_keys["seen"].to_numpy(), hot_keys["key"].to_numpy())
