from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from buslane.llm import decontamination, simhash
from buslane.llm.decontamination import MatchConfig
from buslane.runtime import create_local_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def best_similarity(text: str, item: str) -> float:
    def compute_shingle_weights(words: list[str]) -> Counter:
        counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        return Counter(
            {
                shingle: n * len("".join(shingle).encode())
                for shingle, n in counts.items()
            }
        )

    doc_words, item_words = (
        re.findall(r"\w+", passage.casefold()) for passage in (text, item)
    )
    starts = range(max(1, len(doc_words) - len(item_words) + 1))
    target = compute_shingle_weights(item_words)
    windows = (
        compute_shingle_weights(doc_words[i : i + len(item_words)]) for i in starts
    )
    return max(
        (window & target).total() / (window | target).total() for window in windows
    )


@pytest.mark.parametrize("size", [1, 14, 255, 300])
def test_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(size).integers(0, 2**64, 900, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(901 - size)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert (simhash.WindowFingerprints(features, size).of_size(size) == expected).all()


@pytest.mark.parametrize("radius", [0, 2, 7, 9, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = rng.permuted(
        np.arange(64) < rng.integers(0, radius + 3, (3000, 1)), axis=1
    )
    queries = rng.choice(fingerprints, 3000) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        simhash.HammingIndex(fingerprints, radius).search(queries), expected
    )


def test_find_leaks_precision_and_recall_against_brute_force(spark):
    items = [generate_text(seed, 14 + seed) for seed in range(60)]
    edited_items = [
        corpora.with_changed_words(items[n % 60], n, n % 7 // 2) for n in range(420)
    ]
    texts = [
        f"{generate_text(1000 + n, n % 20)} {edited_items[n]} {generate_text(2000 + n, n % 13)}"
        for n in range(420)
    ]
    leaks = decontamination.find_leaks(
        make_docs_df(spark, enumerate(texts)),
        create_local_df(spark, enumerate(items), ITEMS_SCHEMA),
        MatchConfig(shard_bytes=12_000),
    )

    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks.collect()}
    ground_truth = {
        (n, n % 60): best_similarity(text, items[n % 60])
        for n, text in enumerate(texts)
    }
    expected_matches = {
        pair for pair, similarity in ground_truth.items() if similarity >= 0.75
    }
    exact_matches = {pair for pair in expected_matches if ground_truth[pair] == 1}
    assert exact_matches <= set(actual) <= expected_matches
    assert actual == pytest.approx({pair: ground_truth[pair] for pair in actual})
    assert (
        len(set(actual) - exact_matches)
        >= 0.9 * len(expected_matches - exact_matches)
        > 50
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 40)
    long_item = generate_text(2, 700)
    contaminated = {
        100: item.upper().replace(" ", ",  "),
        101: f"{generate_text(3, 20_000)} “{item}” {long_item}",
        102: item.rsplit(" ", 3)[0],
        None: item,
    }
    split_item_rows = [(103, item[: len(item) // 2]), (104, item[len(item) // 2 :])]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *contaminated.items(),
        (100, contaminated[100]),
        *split_item_rows,
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows, partitions=1))
    item_rows = [
        (7, item),
        (7, item),
        (8, long_item),
        (9, None),
        (None, ""),
        (10, "two words"),
    ]
    items = create_local_df(spark, item_rows, ITEMS_SCHEMA)

    flags = collect_by_doc_id(decontamination.flag_contaminated(docs, items))
    assert set(flags) == {doc_id for doc_id, _ in rows}
    assert {doc_id for doc_id, row in flags.items() if row.contaminated} == set(
        contaminated
    )
    assert flags[101][2:] == (2, 7, 1.0) and flags[100][2:] == (1, 7, 1.0)
    clean_docs = decontamination.filter_uncontaminated(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(
        EDGE_CASE_TEXTS
    ) + len(split_item_rows)
