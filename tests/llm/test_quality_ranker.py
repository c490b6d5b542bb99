from __future__ import annotations

import numpy as np
import pytest

from buslane.llm import corpus, quality_ranker
from buslane.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_doc_text(doc_id: int) -> str:
    """Generate document text, deliberately corrupting every fourth one in one of three ways."""
    text = generate_text(doc_id, 60 + doc_id)
    corrupted_variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text[:40] * 20,
    ]
    return text if doc_id % 4 else corrupted_variants[doc_id % 3]


def test_bradley_terry_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = np.array([2.0, -1.0, 0.0]), rng.normal(
        size=(2, 20_000, 3)
    )
    left_wins = (rng.logistic(size=20_000) < (left - right) @ true_weights)[:, None]
    fitted_weights = quality_ranker.fit_bradley_terry(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_unlabelled_and_edge_case_rows_are_scored_from_text(spark):
    rows = [
        *((i, make_doc_text(i)) for i in range(200)),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, rows[1], (None, make_doc_text(1))])
    )
    label_rows = [(i, int(i % 4 > 0)) for i in range(100)] + [
        (None, 1),
        (150, None),
        (999, 0),
    ]
    scored = quality_ranker.score_quality(
        docs, create_local_df(spark, label_rows, LABELS_SCHEMA), 0.3
    ).collect()

    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) + 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all((scores[i] >= 0.3) == (i % 4 > 0) for i in range(100, 200))
    assert scores[None] == scores[1] and scores[200] == scores[201]


def test_rejects_requested_share_of_corpus(spark):
    docs = make_docs_df(spark, [(i, make_doc_text(i)) for i in range(200)])
    labels = create_local_df(
        spark, [(i, int(i % 4 > 0)) for i in range(100)], LABELS_SCHEMA
    )
    scored = quality_ranker.score_quality(docs, labels, reject_share=0.6)
    assert scored.where("predicted = 0").count() == pytest.approx(120, abs=6)


def test_single_label_yields_constant_score(spark):
    docs = make_docs_df(spark, enumerate(["a", "b b", None]))
    labels = create_local_df(spark, [(0, 1)], LABELS_SCHEMA)
    scored = collect_by_doc_id(quality_ranker.score_quality(docs, labels))
    assert [row.score for row in scored.values()] == pytest.approx([2 / 3] * 3)


def test_sample_is_capped_per_label_and_skips_conflicting_labels(spark):
    label_rows = [(i, i % 2) for i in range(1, 40)] + [(0, 0), (0, 1), (1, 1), (2, 7)]
    docs = make_docs_df(spark, [(i, "") for i in (0, 2, 4, *range(1, 40, 2))])
    sample = corpus.sample_by_label(
        create_local_df(spark, label_rows, LABELS_SCHEMA), docs, 5
    ).collect()
    assert sorted(row.doc_id for row in sample if row.label == 0) == [2, 4]
    assert sum(row.label for row in sample) == 5
