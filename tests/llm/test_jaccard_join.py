from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from buslane.llm import jaccard_join, overlap_join
from buslane.llm.jaccard_join import SimilarityConfig
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    collect_by_doc_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def reference_clusters(texts: dict, config: SimilarityConfig) -> dict:
    shingle_size, shingles = config.shingle_words, {}
    for doc_id, text in texts.items():
        words = ascii_words(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    link_counts = Counter()
    threshold = config.share
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update([left, right])
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))
    return {i: (i, len(shingles[i]), min(clusters[i]), link_counts[i]) for i in texts}


def test_large_clusters_and_edge_cases_match_brute_force(spark):
    base = generate_text(1, 90)
    threshold_words = corpora.words(2, 9)
    near_duplicates = [
        corpora.with_changed_words(base, seed, 1 + seed % 5) for seed in range(300)
    ]
    suffixed = [f"{generate_text(3, 8)} own{n}" for n in range(3)] + [
        f"{base} own{n}" for n in range(3)
    ]
    at_threshold = [
        " ".join(threshold_words[:7]),
        " ".join(threshold_words[:8]),
        " ".join(threshold_words[:6]),
    ]
    chain = [
        " ".join(corpora.words(4, 200)[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *[base.upper()] * 40,
            *suffixed,
            *at_threshold,
            *chain,
        ]
    )

    config = SimilarityConfig(block_sets=60)
    result = jaccard_join.find_near_duplicate_groups(
        corpora.make_edge_case_df(spark, texts), config
    )
    assert collect_by_doc_id(result) == reference_clusters(texts, config)


@pytest.mark.parametrize("boundary, threshold", [(0, 0.5), (3, 0.6), (100, 0.5)])
def test_result_is_independent_of_size_boundary(spark, boundary, threshold):
    rng = random.Random(boundary)
    samples = [
        rng.choices("abcdefghijklmnopqrstuvwx", k=rng.randint(1, 9)) for _ in range(200)
    ]
    texts = assign_doc_ids([" ".join(letters) for letters in samples])
    config = SimilarityConfig(1, threshold, block_sets=25, boundary=boundary)
    result = jaccard_join.find_near_duplicate_groups(
        make_docs_df(spark, texts.items()), config
    )
    assert collect_by_doc_id(result) == reference_clusters(texts, config)


def test_size_boundary_increases_with_inverted_list_cost():
    sizes = np.array([2, 5, 400])
    set_counts = np.array([10, 10, 10])
    assert (
        overlap_join.choose_size_boundary(sizes, set_counts, 2.0 * sizes * set_counts)
        == 0
    )
    assert (
        overlap_join.choose_size_boundary(sizes, set_counts, 100.0 * sizes * set_counts)
        == 5
    )
    assert (
        overlap_join.choose_size_boundary(sizes, set_counts, 1e6 * sizes * set_counts)
        == 400
    )


def make_near_duplicate_tile(num_sets: int) -> tuple[list[set[int]], pa.Table]:
    rng = random.Random(num_sets)
    sets = [
        {*rng.sample(range(60), 55), *rng.sample(range(60, 900), 4)}
        for _ in range(num_sets)
    ]
    common_fields = {
        "weight": 2,
        "light": False,
        "block": 0,
        "low_block": 0,
        "high_block": 0,
    }
    rows = [
        {
            "set_id": n,
            "size": 59,
            "elements": [*elements],
            "prefix": [*elements],
            "earlier": [n],
            **common_fields,
        }
        for n, elements in enumerate(sets)
    ]
    return sets, pa.Table.from_pylist(rows)


def test_link_tile_is_exact_and_vectorized_for_near_duplicates():
    threshold, (sets, tile) = SimilarityConfig().share, make_near_duplicate_tile(400)
    expected_links = Counter()
    for (left_id, left_set), (right_id, right_set) in combinations(enumerate(sets), 2):
        if 4 * len(left_set & right_set) >= 3 * len(left_set | right_set):
            expected_links.update({left_id: 2, right_id: 2})
    actual = overlap_join.link_tile(threshold, tile).to_pydict()
    assert dict(zip(actual["set_id"], actual["links"])) == expected_links

    small_tile_calls = corpora.count_function_calls(
        overlap_join.link_tile, threshold, make_near_duplicate_tile(40)[1]
    )
    assert (
        corpora.count_function_calls(overlap_join.link_tile, threshold, tile)
        < 2 * small_tile_calls
    )
