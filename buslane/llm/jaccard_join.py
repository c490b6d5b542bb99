"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles unique to one document are counted and dropped. A document's remaining shingles form its
   *set*, ordered rarest first. Documents with the same set and size are merged, so exact
   duplicates, or texts that differ only in unique words, become a single row.
2. Similar sets share two prefix elements. Light sets use their pairs of prefix elements as join
   keys, and heavy sets use the elements' posting lists. The size boundary between the two is chosen
   to minimize estimated cost (see ``overlap_join``).
3. The lowest set id in a key's posting list is its leader, and each set is sent once to each of its
   leaders. Near-duplicates share most keys, so they mostly end up under one leader. A large group
   is split into blocks, which are compared pairwise in tiles of bounded size.
4. Each tile finds and verifies its pairs, and returns only link counts and a spanning forest.
   The connected components of the forests are the near-duplicate groups.

Shingles are identified by a 64-bit hash. See ``corpus.deduplicate_by_doc_id`` for how null and
duplicate ids are handled.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm import shared_keys
from buslane.llm.arrays import lengths_to_offsets, concat_ranges, stable_argsort
from buslane.llm.corpus import doc_id, deduplicate_by_doc_id, stage
from buslane.llm.overlap_join import (
    ENTRIES_PER_STEP,
    MIN_OVERLAP,
    choose_size_boundary,
    link_tile,
)
from buslane.llm.parcels import doc_id_bucket_column, unpack_field, unpack_ids
from buslane.llm.tasks import to_list_array, to_utf8_bytes
from buslane.llm.words import WordSpans, hash_ngrams
from buslane.operators.graph import connected_components
from buslane.runtime import broadcast_if_small, temporary_stages

# Sentinel treated as the last element of every set. At a low threshold, sets can be similar with
# only one shingle in common; this supplies the second element that their prefixes must share.
_PAD_TOKEN = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings. Partitioning never affects the result.

    A document's set is its distinct n-grams of ``shingle_words`` words, after lowercasing A-Z and
    splitting on ASCII whitespace. A shorter text is one shingle, and a null text or one without
    words matches nothing. A block is capped at roughly ``block_sets`` sets and ``block_elements``
    elements. ``boundary`` overrides the maximum prefix size of a light set.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    block_sets: int = 512
    block_elements: int = 500_000
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.share <= 1:
            raise ValueError(
                f"{self} needs at least one word and a threshold in (0, 1]"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors when a similarity equals it."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

    ``component_id`` is the lowest id in the document's connected component, including its own, and
    ``n_links`` is the number of other documents it matches directly. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    return _compute_groups(deduplicate_by_doc_id(docs.select(doc_id(), "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each group, preserving the columns of ``docs``."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = (
        _compute_groups(docs, config).where("component_id <> doc_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(doc_id(), to_utf8_bytes().alias("text"))
    with temporary_stages():
        shingles = shared_keys.find_shared_keys(
            texts, partial(_extract_shingles, config.shingle_words)
        )
        candidates = stage(_find_candidate_docs(shingles, config.share))
        merged = stage(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("set_id"), F.count("*").alias("weight")
            )
        )
        doc_sets = candidates.withColumnRenamed("doc_id", "set_id").drop("digest")
        sets = stage(doc_sets.join(merged.drop("digest"), "set_id"))
        forests = stage(
            _link_similar_sets(_with_subsets(sets, config.boundary), config)
        )

        link_counts = forests.groupBy(F.col("set_id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components = connected_components(
            link_counts, forests.selectExpr("set_id AS a", "root AS b")
        )
        set_components = merged.join(
            components, F.col("set_id") == F.col("node"), "left"
        ).select(
            "digest",
            F.coalesce("component", "set_id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
        )
        doc_components = candidates.select("doc_id", "digest").join(
            set_components, "digest"
        )
        groups = shingles.sizes.join(doc_components, "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
        )
        return stage(groups, lasting=True)


def _extract_shingles(size: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle counts and hashes, padding short texts to one shingle with a sentinel word."""
    words = WordSpans([text.lower() for text in texts])
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
    offsets = lengths_to_offsets(padded_lengths)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - size + 1, 0)
    return counts, hash_ngrams(hashes, size)[concat_ranges(offsets[:-1], counts)]


def _find_candidate_docs(
    shingles: shared_keys.SharedKeys, share: Fraction
) -> DataFrame:
    """Return the documents with enough shared shingles to possibly match another document."""
    schema = "doc_id long, size long, elements array<long>, prefix_size int, scans long, digest binary"
    by_bucket = shingles.sizes.select(
        doc_id_bucket_column(shingles.homes), "*"
    ).groupBy("bucket")
    cogrouped = by_bucket.cogroup(shingles.parcels.groupBy("bucket"))
    return cogrouped.applyInArrow(partial(_build_shingle_sets, share), schema)


def _build_shingle_sets(
    share: Fraction, documents: pa.Table, parcels: pa.Table
) -> pa.Table:
    doc_ids, sizes = documents["doc_id"].to_numpy(), documents["size"].to_numpy()
    doc_indices = pd.Index(doc_ids).get_indexer(unpack_ids(parcels))
    n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
    n_required = -(-sizes * share.numerator // share.denominator)
    is_candidate = (n_shared >= n_required) & (sizes > 0)

    selected = np.flatnonzero(is_candidate[doc_indices])
    elements = unpack_field(parcels, "keys", np.int64)[selected]
    counts = unpack_field(parcels, "counts", np.int32)[selected]
    order = np.argsort(elements)
    for sort_key in (counts, doc_indices[selected]):
        order = order[stable_argsort(sort_key[order])]
    elements, cum_counts = elements[order], lengths_to_offsets(counts[order])
    doc_ids, sizes, n_shared, n_required = (
        a[is_candidate] for a in (doc_ids, sizes, n_shared, n_required)
    )
    offsets = lengths_to_offsets(n_shared)
    prefix_sizes = n_shared - n_required + MIN_OVERLAP
    prefix_ends = offsets[:-1] + np.minimum(prefix_sizes, n_shared)

    # Merge documents with the same set only if they match each other; otherwise salt with the id.
    mergeable = n_shared * share.denominator >= (2 * sizes - n_shared) * share.numerator
    headers = np.column_stack([sizes, np.where(mergeable, 0, doc_ids)])
    digests = [
        hashlib.blake2b(
            header.tobytes() + elements[start:end].tobytes(), digest_size=16
        ).digest()
        for header, start, end in zip(headers, offsets, offsets[1:])
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "elements": to_list_array(elements, offsets),
            "prefix_size": prefix_sizes.astype(np.int32),
            "scans": cum_counts[prefix_ends] - cum_counts[offsets[:-1]],
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _with_subsets(sets: DataFrame, boundary: int | None) -> DataFrame:
    """Add each set's ``prefix``, a ``light`` flag, and hashed ``subsets`` for light sets."""
    if boundary is None:
        scan_cost = F.sum(F.col("scans").cast("double")) / ENTRIES_PER_STEP
        costs = sets.groupBy("prefix_size").agg(F.count("*"), scan_cost)
        columns = costs.toArrow().sort_by("prefix_size").columns
        boundary = choose_size_boundary(*(column.to_numpy() for column in columns))

    def hash_pairs_ending_at(second: Column, index: Column) -> Column:
        return F.transform(
            F.slice("prefix", 1, index), lambda first: F.xxhash64(first, second)
        )

    prefix = F.slice(
        F.array_append("elements", F.lit(_PAD_TOKEN).cast("long")), 1, "prefix_size"
    )
    with_prefix = sets.withColumns(
        {"prefix": prefix, "light": F.col("prefix_size") <= boundary}
    )
    subsets = F.flatten(F.transform("prefix", hash_pairs_ending_at))
    return with_prefix.withColumn(
        "subsets", F.when(F.col("light"), subsets).otherwise(F.array())
    )


def _build_candidate_lists(sets: DataFrame) -> DataFrame:
    """Return, per ``set_id``, the sorted ``leaders`` of its keys that can yield a candidate pair.

    Light sets are indexed by element but never probe those lists, so each also needs a heavy set.
    """

    def build_postings(df: DataFrame, column: str, is_probe: Column) -> DataFrame:
        key = F.explode(column).alias("key")
        return df.select("set_id", "size", is_probe.alias("searching"), key)

    subset_postings = build_postings(sets.where("light"), "subsets", F.lit(True))
    postings = build_postings(sets, "prefix", ~F.col("light")).unionByName(
        subset_postings
    )

    # Materialize the leaders first. That leaves a plain join, in which Spark can split skewed keys.
    has_pairs = (F.count("*") > 1) & F.bool_or("searching")
    leaders = postings.groupBy("key").agg(
        F.min("set_id").alias("leader"), has_pairs.alias("useful")
    )
    with_leader = postings.join(stage(leaders.where("useful").drop("useful")), "key")
    return with_leader.groupBy("set_id", "size").agg(
        F.sort_array(F.collect_set("leader")).alias("leaders")
    )


def _link_similar_sets(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    exploded_leaders = F.posexplode("leaders").alias("rank", "leader")
    members = stage(_build_candidate_lists(sets)).select("*", exploded_leaders)
    load = F.greatest(
        F.count("*") / config.block_sets, F.sum("size") / config.block_elements
    )
    n_blocks = F.least(F.ceil(load), F.count("*")).cast("int")
    block_counts = stage(members.groupBy("leader").agg(n_blocks.alias("blocks")))
    tile_assignments = (
        members.select(
            "set_id", "leader", F.slice("leaders", 1, "rank").alias("earlier")
        )
        .join(block_counts, "leader")
        .join(sets, "set_id")
        .withColumn("block", F.pmod(F.hash("set_id"), "blocks"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other_block"))
        .withColumn("high_block", F.greatest("block", "other_block"))
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return link_tile(config.share, tile)

    tiles = tile_assignments.groupBy("leader", "low_block", "high_block")
    return tiles.applyInArrow(process_tile, "set_id long, root long, links long")
