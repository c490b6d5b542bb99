from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from buslane.llm import language_model
from buslane.llm.hmm import HiddenMarkovModel, PackedSequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    make_edge_case_df,
    collect_by_doc_id,
    assign_doc_ids,
    generate_text,
)

SEQUENCES = [
    np.array(symbols) for symbols in ([2], [0, 3, 3, 1, 2], [1, 0], [3, 1, 0, 0, 2])
]


def random_model() -> HiddenMarkovModel:
    counts = 20 * np.random.default_rng(0).random((8, 3))
    return HiddenMarkovModel.from_counts(counts, np.zeros(4))


def test_forward_backward_matches_sum_over_all_paths():
    model = random_model()
    likelihoods = []
    counts = np.zeros((8, 3))
    for symbols in SEQUENCES:
        sequence_counts = np.zeros_like(counts)
        for path in product(range(3), repeat=len(symbols)):
            path_prob = model.start[path[0]] * model.emission[symbols, path].prod()
            path_prob *= math.prod(
                model.transition[state_pair] for state_pair in pairwise(path)
            )
            rows = [0, *(1 + state for state in path[:-1]), *(4 + symbols)]
            np.add.at(sequence_counts, (rows, path * 2), path_prob)
        likelihoods.append(sequence_counts[0].sum())
        counts += sequence_counts / sequence_counts[0].sum()
    assert model.log_likelihoods(PackedSequences(SEQUENCES)) == pytest.approx(
        np.log(likelihoods)
    )
    assert model.expected_counts(PackedSequences(SEQUENCES)) == pytest.approx(counts)


def test_training_increases_likelihood_without_underflow_on_long_sequences():
    model = random_model()
    sequences = PackedSequences([np.tile([0, 1, 2, 3], 500)] * 9)
    history = []
    for _ in range(5):
        history.append(model.log_likelihoods(sequences).sum())
        model = HiddenMarkovModel.from_counts(
            model.expected_counts(sequences), np.zeros(4)
        )
    assert np.isfinite(history).all() and history == sorted(history)


def test_token_counts_are_exact_and_model_beats_unigram_baseline(spark):
    rng = random.Random(0)
    vocabularies = ["The of and to in is".split(), "der die und zu den mit".split()]
    monolingual_texts = [
        " ".join(rng.choices(words, [6, 3, 2, 1, 1, 1], k=90))
        for words in vocabularies * 100
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS[:-1],
            *monolingual_texts,
            *(generate_text(n, 40) for n in range(20)),
        ]
    )
    scored = collect_by_doc_id(
        language_model.score_texts(
            make_edge_case_df(spark, texts), F.col("doc_id") % 5 == 0
        )
    )

    tokens = {i: [*ascii_words(ascii_lower(text)), None] for i, text in texts.items()}
    counts = Counter(token for i in texts if i % 5 for token in tokens[i])
    total = counts.total()
    assert set(scored) == set(texts)
    for i, row in scored.items():
        unigram_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i]
        )
        assert row[1:5] == (
            i % 5 == 0,
            len(tokens[i]),
            sum(t in counts for t in tokens[i]),
            total,
        )
        assert (
            row.base_score == pytest.approx(unigram_score) and -math.inf < row.score < 0
        )
        if texts[i] in monolingual_texts:
            assert row.score > row.base_score + 10
