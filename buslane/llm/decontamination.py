"""Detect benchmark contamination in documents.

A sliding window of roughly an item's length is taken at every word of every text and fingerprinted
with a SimHash of its bigrams. A multi-index returns all items whose fingerprint is within a Hamming
radius. Each candidate is then verified by the exact weighted Jaccard similarity between the item's
shingles and those of the best nearby window of exactly the item's length.

Item lengths are rounded down to three significant bits, so that a few window sizes cover all items,
and every window of that size within an item is indexed. An exact copy is therefore always found.
An edited copy is found if its fingerprint stays within the radius, which holds for nearly all that
meet the similarity threshold. Case and punctuation are ignored.

The corpus is never shuffled. The benchmark is sent to the tasks in shards of bounded size, and the
corpus is scanned once per shard. Rows that share a ``doc_id`` (including null) are treated as one
document, with the leaks of all its texts. Null and empty texts are clean. An item shorter than one
shingle never matches, since any match could be coincidental. Other columns are never read.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm.arrays import mix64, lengths_to_offsets
from buslane.llm.corpus import doc_id, stage
from buslane.llm.simhash import HammingIndex, WindowFingerprints
from buslane.llm.tasks import Columns, map_chunks, to_utf8_bytes
from buslane.llm.words import LETTERS_AND_DIGITS, WordSpans, casefold_texts, hash_ngrams
from buslane.runtime import broadcast_if_small

_LEAK_FIELDS = {
    "doc_id": "long",
    "item_id": "long",
    "first_word": "long",
    "n_words": "long",
    "similarity": "double",
}

# Windows fingerprinted per tile, small enough for their counters to fit in the CPU cache.
_TILE_SIZE = 1 << 14

# Typographic spaces, quotes and dashes, which separate words like their ASCII equivalents.
_UNICODE_PUNCTUATION = "\N{NO-BREAK SPACE}«»–—‘’“”„…"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for candidate search and for matching a window to a benchmark item.

    Each occurrence of a shingle is weighted by the byte length of its words, so that a run of short
    function words is weaker evidence than a run of long words. Lookup time per window grows with
    ``radius`` and with the number of items in a shard of ``shard_bytes``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    radius: int = 11
    shard_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.threshold <= 1 or self.radius < 0:
            raise ValueError(
                f"{self} needs two words, a threshold in (0, 1] and a radius from 0"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per text and matching benchmark item, with the most similar window.

    The columns are ``doc_id``, ``item_id``, the window's ``first_word`` (0-based) and ``n_words``,
    and its ``similarity``.
    """
    texts = docs.select(doc_id(), to_utf8_bytes().alias("text"))
    items = items.select(
        F.col("item_id").cast("long"), to_utf8_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / config.shard_bytes)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _LEAK_FIELDS.items())

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        item_ids, item_texts = shard_items.toArrow().to_pydict().values()
        return stage(
            map_chunks(texts, _LeakScanner(item_ids, item_texts, config).leaks, schema)
        )

    return reduce(DataFrame.unionByName, map(find_shard_leaks, range(n_shards)))


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and match count (``n_items``).

    ``item_id`` and ``similarity`` describe the best match, with ties broken by lowest item id. They
    are null and 0 for a clean document.
    """
    leaks = find_leaks(docs, items, config)
    docs_and_leaks = docs.select(doc_id()).unionByName(leaks, allowMissingColumns=True)
    per_item = docs_and_leaks.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity")
    )
    sort_key = F.when(
        F.col("similarity").isNotNull(), F.struct(-F.col("similarity"), "item_id")
    )
    return per_item.groupBy("doc_id").agg(
        (F.count("similarity") > 0).alias("contaminated"),
        F.count("similarity").alias("n_items"),
        F.min_by("item_id", sort_key).alias("item_id"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("similarity"),
    )


def filter_uncontaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of documents that contain no benchmark item, unchanged."""
    leaked_ids = broadcast_if_small(find_leaks(docs, items, config).select("doc_id"))
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def window_size(n_features: int) -> int:
    """Round ``n_features`` down to three significant bits."""
    shift = max(n_features.bit_length() - 3, 0)
    return n_features >> shift << shift


class _TextFeatures:
    """Hashed bigrams and weighted shingles at each word position in a batch of texts."""

    def __init__(self, texts: Sequence[bytes], shingle_words: int) -> None:
        normalized = [
            reduce(
                lambda text, char: text.replace(char, " "), _UNICODE_PUNCTUATION, text
            ).encode()
            for text in casefold_texts(texts)
        ]
        self.words = WordSpans(normalized, LETTERS_AND_DIGITS)
        hashes = self.words.hashes()
        self.pairs = mix64(hash_ngrams(hashes, 2))
        self.shingles = hash_ngrams(hashes, shingle_words)
        cum_bytes = lengths_to_offsets(self.words.ends - self.words.starts)
        self.weights = cum_bytes[shingle_words:] - cum_bytes[:-shingle_words]

    def bounds(self, text_idx: int) -> tuple[int, int]:
        return int(self.words.first[text_idx]), int(self.words.first[text_idx + 1])

    def prints(self, text_idx: int, size: int) -> np.ndarray:
        start, end = self.bounds(text_idx)
        return WindowFingerprints(self.pairs[start : end - 1], size).of_size(size)

    def bag(self, start: int, count: int) -> Counter:
        """Sum the weights by shingle over ``count`` consecutive shingles from ``start``."""
        bag: Counter = Counter()
        span = slice(start, start + count)
        for shingle, weight in zip(
            self.shingles[span].tolist(), self.weights[span].tolist()
        ):
            bag[shingle] += weight
        return bag


@dataclass(frozen=True)
class _WindowIndex:
    """Hamming index of the item windows of one size, with each window's item and word offset."""

    size: int
    index: HammingIndex
    items: np.ndarray
    offsets: np.ndarray


class _LeakScanner:
    """Scans texts for the items of one shard. Indexes are built lazily within each task."""

    def __init__(
        self, item_ids: list[int], item_texts: list[bytes], config: MatchConfig
    ) -> None:
        self._item_ids = item_ids
        self._item_texts = item_texts
        self._matching = config

    @cached_property
    def _items(self) -> _TextFeatures:
        return _TextFeatures(self._item_texts, self._matching.shingle_words)

    @cached_property
    def _rungs(self) -> list[_WindowIndex]:
        by_size = defaultdict(list)
        for item_idx, n_words in enumerate(self._items.words.counts.tolist()):
            if n_words >= self._matching.shingle_words:
                size = window_size(n_words - 1)
                hashes = self._items.prints(item_idx, size)
                by_size[size].append(
                    (hashes, np.full(len(hashes), item_idx), np.arange(len(hashes)))
                )
        indexes = []
        for size, windows in sorted(by_size.items()):
            hashes, item_indices, offsets = map(np.concatenate, zip(*windows))
            indexes.append(
                _WindowIndex(
                    size,
                    HammingIndex(hashes, self._matching.radius),
                    item_indices,
                    offsets,
                )
            )
        return indexes

    def leaks(self, doc_ids: list[int], chunk: list[bytes]) -> Columns:
        features = _TextFeatures(chunk, self._matching.shingle_words)
        best: dict[tuple[int, int], tuple] = {}
        for text_idx, item_idx, region in sorted(self._candidates(features)):
            for first_word, n_words, similarity in self._verified(
                features, text_idx, item_idx, region
            ):
                if similarity > best.get((text_idx, item_idx), (0,))[-1]:
                    leak = (
                        doc_ids[text_idx],
                        self._item_ids[item_idx],
                        first_word,
                        n_words,
                        similarity,
                    )
                    best[text_idx, item_idx] = leak
        return {
            name: [leak[i] for leak in best.values()]
            for i, name in enumerate(_LEAK_FIELDS)
        }

    def _candidates(self, features: _TextFeatures) -> set[tuple[int, int, int]]:
        """Return (text index, item index, item-sized region where the match would start) tuples."""
        candidates: set[tuple[int, int, int]] = set()
        if not self._rungs:
            return candidates
        for window_index, starts, entries in (
            *self._window_hits(features),
            *self._short_text_hits(features),
        ):
            text_indices = features.words.owner[starts]
            item_indices = window_index.items[entries]
            match_starts = np.maximum(
                starts
                - window_index.offsets[entries]
                - features.words.first[text_indices],
                0,
            )
            regions = match_starts // self._items.words.counts[item_indices]
            candidates.update(
                zip(text_indices.tolist(), item_indices.tolist(), regions.tolist())
            )
        return candidates

    def _window_hits(
        self, features: _TextFeatures
    ) -> Iterator[tuple[_WindowIndex, np.ndarray, np.ndarray]]:
        max_size = self._rungs[-1].size
        remaining = features.words.remaining()
        for offset in range(0, len(features.pairs), _TILE_SIZE):
            windows = WindowFingerprints(
                features.pairs[offset : offset + _TILE_SIZE + max_size], max_size
            )
            for window_index in self._rungs:
                starts, entries = window_index.index.search(
                    windows.of_size(window_index.size)[:_TILE_SIZE]
                )
                within_text = remaining[offset + starts] > window_index.size
                yield window_index, offset + starts[within_text], entries[within_text]

    def _short_text_hits(
        self, features: _TextFeatures
    ) -> Iterator[tuple[_WindowIndex, np.ndarray, np.ndarray]]:
        """Look up whole texts shorter than a window, as they may still contain most of an item."""
        counts = features.words.counts
        short_texts = (counts >= self._matching.shingle_words) & (
            counts <= self._rungs[-1].size
        )
        short_texts = np.flatnonzero(short_texts)
        hashes = [features.prints(i, int(counts[i]) - 1)[0] for i in short_texts]
        for window_index in self._rungs:
            query_indices, entries = window_index.index.search(
                np.array(hashes, np.uint64)
            )
            yield window_index, features.words.first[
                short_texts[query_indices]
            ], entries

    def _verified(
        self, features: _TextFeatures, text_idx: int, item_idx: int, region: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the windows that start in or next to ``region`` and meet the threshold."""
        (text_start, text_end), (item_start, item_end) = features.bounds(
            text_idx
        ), self._items.bounds(item_idx)
        item_size = item_end - item_start
        overlap = self._matching.shingle_words - 1
        n_words = min(item_size, text_end - text_start)
        min_start = text_start + max(0, (region - 1) * item_size)
        max_start = min(text_start + (region + 2) * item_size, text_end - n_words)
        item_bag = self._items.bag(item_start, item_size - overlap)
        n_shingles = n_words - overlap

        span = slice(min_start, max_start + n_shingles)
        cum_weights = lengths_to_offsets(
            features.weights[span] * _membership_mask(features.shingles[span], item_bag)
        )
        upper_bounds = (
            cum_weights[n_shingles:] - cum_weights[: len(cum_weights) - n_shingles]
        ) / item_bag.total()
        for start in (
            min_start + np.flatnonzero(upper_bounds >= self._matching.threshold)
        ).tolist():
            window_bag = features.bag(start, n_shingles)
            similarity = (window_bag & item_bag).total() / (
                window_bag | item_bag
            ).total()
            if similarity >= self._matching.threshold:
                yield start - text_start, n_words, similarity


def _membership_mask(shingles: np.ndarray, bag: Counter) -> np.ndarray:
    return np.fromiter(map(bag.__contains__, shingles.tolist()), bool, len(shingles))
