"""Remove substrings that also occur in an earlier document, using a distributed suffix array.

The suffix array is built by a merge sort that tracks longest common prefixes (LCP). Each task sorts
the suffixes of a chunk of text and front-codes them as one run per bucket. Spark shuffles the runs,
and each bucket merges its runs into one partition of the suffix array and its LCP array. Comparing
adjacent suffixes then identifies the windows that occur in multiple documents.

Shuffling every suffix would move about forty times the corpus size. Two optimizations avoid that
without changing the result:

* Only the suffixes at ``anchors`` are sorted. Each includes a few bytes of preceding context, so
  every window it represents is still compared byte for byte.
* Anchors whose seed occurs in no other document cannot match and are dropped before the shuffle.

Identical suffixes are deduplicated within each chunk and shuffled once. A hot seed occurs in many
different contexts and would still skew one bucket, so each of its windows is emitted as a separate
suffix and these are distributed across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm import shared_keys
from buslane.llm.anchors import Anchors, find_anchors, seed_length
from buslane.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from buslane.llm.corpus import doc_id, deduplicate_by_doc_id, stage
from buslane.llm.parcels import (
    PACKED_IDS_TYPE,
    bucket_count,
    hash_to_buckets,
    pack_by_bucket,
    doc_id_bucket_column,
    doc_id_buckets,
    pack_ids,
    unpack_field,
    unpack_ids,
)
from buslane.llm.suffix_runs import (
    compute_common_prefix_lengths,
    decode_run,
    merge_runs,
    argsort_rows,
    within,
)
from buslane.llm.tasks import (
    Columns,
    to_binary_array,
    iter_chunks,
    to_list_array,
    map_chunks,
    rows_to_arrow_table,
    to_utf8_bytes,
    values_of,
)
from buslane.llm.words import hash_spans
from buslane.runtime import temporary_stages

MAX_LENGTH = 10_000

# Maximum text size per passage, per chunk (which produces one set of runs), and per bucket.
_PASSAGE_BYTES = 1 << 16
_RUN_BYTES = 3 << 20
_BUCKET_BYTES = 4 << 20

_PASSAGES_SCHEMA = "doc_id long, start int, bytes binary"
_DUPLICATES_SCHEMA = (
    f"bucket int, doc_ids {PACKED_IDS_TYPE}, starts binary, ends binary"
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary"
)

# A sorted run, plus the duplicates already found within its chunk. ``tails`` holds each suffix's
# bytes after the shared prefix, and ``contexts`` holds the ``reach`` bytes before it, reversed.
# Each suffix occurs at ``uses`` positions in the document given by ``owners``.
_RUNS_SCHEMA = (
    f"{_DUPLICATES_SCHEMA}, shared binary, lengths binary, tails binary, reach binary, contexts binary, "
    f"owners {PACKED_IDS_TYPE}, uses binary, places binary"
)


def dedup_substrings(
    docs: DataFrame,
    length: int = 50,
    hot_key_threshold: int = shared_keys.COMMON_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes before any removal, with null treated as empty. Repeats within
    a single document are kept. Returns each document's ``doc_id``, its size ``n_bytes``, the maximal
    removed ``spans`` (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes, which may
    contain partial characters. ``hot_key_threshold`` is the minimum document frequency of a hot seed.

    Null and duplicate ids are handled by ``corpus.deduplicate_by_doc_id``. Other columns are ignored.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH}")
    texts = deduplicate_by_doc_id(docs.select(doc_id(), "text")).select(
        "doc_id", to_utf8_bytes().alias("text")
    )

    def cogroup_with_texts(
        parcels: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        grouped_texts = texts.select(doc_id_bucket_column(n_doc_buckets), "*").groupBy(
            "bucket"
        )
        return grouped_texts.cogroup(parcels.groupBy("bucket")).applyInArrow(
            func, schema
        )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _find_bucket_duplicates(length, n_doc_buckets, bucket)

    with temporary_stages():
        seeds = shared_keys.find_shared_keys(
            texts, partial(_compute_seed_keys, length), hot_key_threshold
        )
        n_doc_buckets = seeds.homes
        passages_df = stage(
            cogroup_with_texts(
                seeds.parcels,
                partial(_extract_candidate_passages, length),
                _PASSAGES_SCHEMA,
            )
        )
        total_bytes = passages_df.agg(F.sum(F.length("bytes"))).first()[0] or 0
        n_suffix_buckets = bucket_count(docs.sparkSession, total_bytes, _BUCKET_BYTES)

        build_runs = partial(
            _build_sorted_runs, length, n_suffix_buckets, seeds.common.index
        )
        runs_df = map_chunks(passages_df, build_runs, _RUNS_SCHEMA, _RUN_BYTES)
        duplicates_df = stage(
            runs_df.groupBy("bucket").applyInArrow(merge_bucket, _DUPLICATES_SCHEMA),
            lasting=True,
        )
    return cogroup_with_texts(duplicates_df, _remove_duplicate_spans, _RESULT_SCHEMA)


def _compute_seed_keys(
    length: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(texts), np.int64)
    keys = [np.empty(0, np.int64)]
    for segments, anchors in _split_anchored_segments(enumerate(texts), length):
        anchor_counts = np.bincount(anchors.text, minlength=len(segments))
        np.add.at(counts, [segment.document for segment in segments], anchor_counts)
        keys.append(anchors.key)
    return counts, np.concatenate(keys)


class _TextSegment(NamedTuple):
    document: int
    start: int
    text: bytes


def _split_anchored_segments(
    documents: Iterable[tuple[int, bytes]], length: int
) -> Iterator[tuple[list[_TextSegment], Anchors]]:
    """Yield bounded-size segments and their anchors, overlapping so each window is in exactly one."""
    segments = (
        _TextSegment(document, start, text[start : start + _PASSAGE_BYTES + length - 1])
        for document, text in documents
        for start in range(0, len(text) - length + 1, _PASSAGE_BYTES)
    )
    for chunk in iter_chunks(
        segments, lambda segment: len(segment.text), _PASSAGE_BYTES
    ):
        yield chunk, find_anchors([segment.text for segment in chunk], length)


def _extract_candidate_passages(
    length: int, texts: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Extract the passages covered by windows whose seed also occurs in another document."""
    shared_seeds = pd.Index(pd.unique(unpack_field(parcels, "keys", np.int64)))
    passages = []
    documents = zip(values_of(texts["doc_id"]), values_of(texts["text"]))
    for segments, anchors in _split_anchored_segments(documents, length):
        anchors = anchors.where(shared_seeds.get_indexer(anchors.key) >= 0)

        # Pad each segment by one byte so that intervals from adjacent segments are not merged.
        offsets = lengths_to_offsets([len(segment.text) + 1 for segment in segments])
        first_windows = anchors.first + anchors.text
        last_windows = anchors.last + anchors.text
        starts, ends = merge_intervals(first_windows, last_windows + 1)
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        intervals = np.column_stack(
            [segment_ids, starts - offsets[segment_ids], ends - offsets[segment_ids]]
        )
        for segment_id, start, end in intervals.tolist():
            document, segment_start, text = segments[segment_id]
            passages.append(
                (document, segment_start + start, text[start : end + length - 1])
            )
    return rows_to_arrow_table(
        passages, doc_id=pa.int64(), start=pa.int32(), bytes=pa.binary()
    )


class _Suffixes(NamedTuple):
    """Suffixes of ``lengths`` bytes stored in ``rows``, each with ``reach`` bytes of preceding context."""

    buckets: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray
    reach: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> _Suffixes:
        return _Suffixes(*(column.take(indices, axis=0) for column in self))

    def sort_keys(self) -> np.ndarray:
        def to_big_endian(values: np.ndarray, size: int) -> np.ndarray:
            return values.astype(f">u{size}").view(np.uint8).reshape(-1, size)

        sizes = to_big_endian(self.lengths, 2), to_big_endian(self.reach, 2)
        return np.hstack(
            [to_big_endian(self.buckets, 4), self.rows, *sizes, self.contexts]
        )


def _extract_suffixes(
    length: int, buckets: int, common: pd.Index, passages: list[tuple]
) -> _Suffixes:
    """Extract the suffixes that represent all windows in ``passages``, ordered by document."""
    doc_ids, starts, texts = zip(*sorted(passages))
    anchors = find_anchors(texts, length)
    is_hot = common.get_indexer(anchors.key) >= 0
    width = length - seed_length(length) + 1
    data = b"".join([bytes(width), *texts, bytes(length + 8)])

    hot_windows = anchors.where(is_hot).one_per_window()
    window_hashes = hash_spans(
        data, width + hot_windows.place, np.full(len(hot_windows.place), length)
    )
    field_pairs = zip(
        anchors.where(~is_hot), hot_windows._replace(key=window_hashes.view(np.int64))
    )
    anchors = Anchors(*map(np.concatenate, field_pairs))
    anchors = anchors.where(np.argsort(anchors.text, kind="stable"))

    buffer = np.frombuffer(data, np.uint8)
    lengths = (anchors.last + length - anchors.place).astype(np.int16)
    context_lengths = (anchors.place - anchors.first).astype(np.int16)
    rows = sliding_window_view(buffer, length)[width + anchors.place] * within(
        0, lengths, length
    )
    contexts = sliding_window_view(buffer, width)[anchors.place][:, ::-1] * within(
        0, context_lengths, width
    )
    shifts = np.array(starts) - lengths_to_offsets([len(text) for text in texts])[:-1]
    positions = (anchors.place + shifts[anchors.text]).astype(np.int32)
    suffix_doc_ids = np.array(doc_ids, np.int64)[anchors.text]
    bucket_ids = hash_to_buckets(anchors.key, buckets)
    return _Suffixes(
        bucket_ids, rows, lengths, contexts, context_lengths, suffix_doc_ids, positions
    )


def _build_sorted_runs(
    length: int, buckets: int, common: pd.Index, *passages: list
) -> Columns:
    """Sort and deduplicate a chunk's suffixes into one front-coded run per bucket."""
    suffixes = _extract_suffixes(length, buckets, common, list(zip(*passages)))
    keys = suffixes.sort_keys()
    order = argsort_rows(keys)
    is_first = compute_common_prefix_lengths(keys.take(order, axis=0)) < keys.shape[1]

    # Among identical suffixes, keep those with the smallest doc_id. The rest are known duplicates.
    distinct = suffixes.take(order[is_first])
    group_ids = np.cumsum(is_first) - 1
    is_duplicate = suffixes.doc_ids[order] > distinct.doc_ids[group_ids]
    dup_idx = order[is_duplicate]
    counts = np.bincount(group_ids[~is_duplicate]).astype(np.int32)

    bounds = run_offsets(run_start_mask(distinct.buckets))
    lcp = compute_common_prefix_lengths(distinct.rows).astype(np.int16)
    lcp[bounds[:-1]] = 0
    tails = distinct.rows[within(lcp, distinct.lengths, length)]
    contexts = distinct.contexts[within(0, distinct.reach, distinct.contexts.shape[1])]
    dup_bounds = np.searchsorted(group_ids[is_duplicate], bounds)
    return {
        "bucket": distinct.buckets[bounds[:-1]],
        "doc_ids": pack_ids(suffixes.doc_ids[dup_idx], dup_bounds),
        "starts": to_binary_array(
            suffixes.places[dup_idx] - suffixes.reach[dup_idx], dup_bounds
        ),
        "ends": to_binary_array(
            suffixes.places[dup_idx] + suffixes.lengths[dup_idx], dup_bounds
        ),
        "shared": to_binary_array(lcp, bounds),
        "lengths": to_binary_array(distinct.lengths, bounds),
        "tails": to_binary_array(
            tails, lengths_to_offsets(np.maximum(distinct.lengths - lcp, 0))[bounds]
        ),
        "reach": to_binary_array(distinct.reach, bounds),
        "contexts": to_binary_array(
            contexts, lengths_to_offsets(distinct.reach)[bounds]
        ),
        "owners": pack_ids(distinct.doc_ids, bounds),
        "uses": to_binary_array(counts, bounds),
        "places": to_binary_array(
            suffixes.places[order[~is_duplicate]], lengths_to_offsets(counts)[bounds]
        ),
    }


def _find_bucket_duplicates(length: int, homes: int, runs: pa.Table) -> pa.Table:
    """Merge a bucket's runs and partition the duplicate spans into ``homes`` document buckets."""
    run_lcp, lengths, context_lengths = (
        unpack_field(runs, n, np.int16) for n in ("shared", "lengths", "reach")
    )
    suffix_doc_ids = unpack_ids(runs, "owners")
    counts = unpack_field(runs, "uses", np.int32)
    tails = unpack_field(runs, "tails", np.uint8).data
    order, lcp = merge_runs([decode_run(run_lcp, lengths, tails, length)], length)

    width = length - seed_length(length) + 1
    contexts = np.zeros((len(context_lengths), width), np.uint8)
    contexts[within(0, context_lengths, width)] = unpack_field(
        runs, "contexts", np.uint8
    )
    min_offsets, max_offsets = _find_duplicate_offsets(
        length,
        lcp,
        lengths[order],
        contexts.take(order, axis=0),
        context_lengths[order],
        suffix_doc_ids[order],
    )

    matches = np.flatnonzero(max_offsets >= 0)
    dup_idx = order[matches]
    positions = unpack_field(runs, "places", np.int32)[
        concat_ranges(lengths_to_offsets(counts)[dup_idx], counts[dup_idx])
    ]
    matches = matches.repeat(counts[dup_idx])
    doc_ids = np.append(unpack_ids(runs), suffix_doc_ids[order[matches]])
    starts = np.append(
        unpack_field(runs, "starts", np.int32), positions - max_offsets[matches]
    )
    ends = np.append(
        unpack_field(runs, "ends", np.int32), positions - min_offsets[matches] + length
    )
    return pa.table(
        pack_by_bucket(
            doc_id_buckets(doc_ids, homes), doc_ids, starts=starts, ends=ends
        )
    )


def _find_duplicate_offsets(
    length: int,
    common: np.ndarray,
    lengths: np.ndarray,
    contexts: np.ndarray,
    context_lengths: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Return the min and max backward offsets of each sorted suffix's duplicate windows, or -1.

    When adjacent suffixes are identical, including context, all but those with the smallest doc_id
    are full duplicates. One representative per group is compared window by window, and only if
    another suffix shares its seed. ``common`` is the LCP array.
    """
    is_first = (
        (common < length) | run_start_mask(lengths) | run_start_mask(context_lengths)
    )
    is_first |= compute_common_prefix_lengths(contexts) < contexts.shape[1]
    first_idx = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids, first_idx)

    same_seed = np.append(common[first_idx] >= seed_length(length), False)
    candidates = np.flatnonzero(same_seed[:-1] | same_seed[1:])
    columns = (
        column[first_idx[candidates]]
        for column in (common, lengths, contexts, context_lengths)
    )
    offsets = np.full((2, len(first_idx)), -1, np.int32)
    offsets[:, candidates] = _compare_windows(length, *columns, min_doc_ids[candidates])
    return np.where(
        doc_ids > min_doc_ids[group_ids],
        [length - lengths, context_lengths],
        offsets.take(group_ids, axis=1),
    )


def _compare_windows(
    length: int,
    common: np.ndarray,
    lengths: np.ndarray,
    contexts: np.ndarray,
    context_lengths: np.ndarray,
    doc_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare windows at each offset and return the min and max duplicate offsets per suffix.

    Two windows that start ``offset`` bytes before their suffixes are equal if the suffixes match
    on ``length - offset`` bytes and the contexts on ``offset`` bytes. All windows of a suffix
    overlap, so the two outermost duplicate windows determine the whole duplicate span.
    """
    context_order = argsort_rows(contexts)
    context_lcp = compute_common_prefix_lengths(contexts[context_order])
    context_rank = np.argsort(context_order)
    min_offsets, max_offsets = np.full((2, len(doc_ids)), -1, np.int32)
    for offset in range(contexts.shape[1]):
        valid_idx = np.flatnonzero(
            (offset <= context_lengths) & (length - offset <= lengths)
        )
        suffix_groups = np.cumsum(common < length - offset)[valid_idx]
        context_groups = np.cumsum(context_lcp < offset)[context_rank[valid_idx]]
        window_keys = suffix_groups * (len(doc_ids) + 1) + context_groups
        window_order = np.argsort(window_keys, kind="stable")
        valid_idx = valid_idx[window_order]
        bounds = run_offsets(run_start_mask(window_keys[window_order]))
        min_doc_ids = np.minimum.reduceat(doc_ids[valid_idx], bounds[:-1])
        dup_idx = valid_idx[
            doc_ids[valid_idx] > min_doc_ids[lengths_to_segment_ids(np.diff(bounds))]
        ]
        min_offsets[dup_idx[min_offsets[dup_idx] < 0]] = offset
        max_offsets[dup_idx] = offset
    return min_offsets, max_offsets


def _remove_duplicate_spans(texts: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge each document's duplicate intervals into maximal spans and remove them from the text."""
    doc_ids = texts["doc_id"].to_numpy()
    sizes = np.fromiter(map(len, values_of(texts["text"])), np.int64, len(texts))
    offsets = lengths_to_offsets(sizes + 1)
    shifts = offsets[pd.Index(doc_ids).get_indexer(unpack_ids(repeats))]
    starts, ends = (
        unpack_field(repeats, name, np.int32) + shifts for name in ("starts", "ends")
    )
    starts, ends = merge_intervals(starts, ends)
    bounds = np.searchsorted(starts, offsets)
    shifts = offsets[:-1].repeat(np.diff(bounds))
    starts, ends = (starts - shifts).astype(np.int32), (ends - shifts).astype(np.int32)

    def remove_spans(text: bytes, first_span: int, end_span: int) -> bytes:
        gaps = zip(
            [0, *ends[first_span:end_span].tolist()],
            [*starts[first_span:end_span].tolist(), len(text)],
        )
        return b"".join(text[start:stop] for start, stop in gaps)

    deduplicated = pa.array(
        map(remove_spans, values_of(texts["text"]), bounds, bounds[1:]), pa.binary()
    )
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )
    return pa.table(
        {"doc_id": doc_ids, "n_bytes": sizes, "spans": spans, "kept": deduplicated}
    )
