"""Tests for toxicity scoring. The insults used here are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from buslane.llm import toxicity
from buslane.llm.fuzzy_lexicon import FuzzyLexicon, Term
from buslane.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edit_distance,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
TERMS = st.builds(
    Term, st.text("abé", min_size=1, max_size=5), st.integers(0, 2), st.booleans()
)
WORDS = st.text("abéz😀", min_size=1, max_size=7)


def reference_closest_term(word: str, terms: list[Term]) -> tuple[int, int] | None:
    matches = []
    for term_index, term in enumerate(terms):
        ends = range(len(word) + 1) if term.stem else [len(word)]
        distance = min(edit_distance(word[:end], term.text) for end in ends)
        if distance <= term.max_edits:
            matches.append((distance, term_index))
    return min(matches, default=None)


@settings(deadline=None, max_examples=200)
@given(st.lists(TERMS, max_size=5), st.lists(WORDS, max_size=9))
def test_fuzzy_lexicon_matches_edit_distance_reference(terms, words):
    code_points = np.array([ord(char) for word in words for char in word], np.uint32)
    offsets = np.cumsum([0, *map(len, words)])
    word_indices, term_indices, distances = FuzzyLexicon(terms).match(
        code_points, offsets[:-1], offsets[1:]
    )
    matches = dict(zip(word_indices, zip(distances, term_indices)))
    assert [matches.get(n) for n in range(len(words))] == [
        reference_closest_term(w, terms) for w in words
    ]


def test_detects_misspellings_and_downweights_quotations():
    model = toxicity.ToxicityModel(
        tuple(map(toxicity.lexicon_term, ["nitwit", "dunderhead"]))
    )
    cases = {
        "You NITWIT!": True,
        "you n1twit": True,
        "What a nit*it, what a dundrhaed.": False,
        "What a nit*it, what a dunderhed.": True,
        'She said "you nitwit, you dunderhead" and left.': False,
        "> you nitwit, you dunderhead\nPlease stay polite.": False,
        "The word nitwit is older than the word dunderhead.": False,
        "It's you, nitwit, isn't it": True,
        "A kind remark.": False,
    }
    scores = model.judge([text.encode() for text in cases])["score"]
    assert dict(zip(cases, scores >= 0.5)) == cases


def test_learned_lexicon_flags_unseen_variants_but_not_benign_lookalikes(spark):
    rng = random.Random(0)
    insults = ["nitwit", "dunderhead", *(f"zounds{suffix}" for suffix in "abcdefghij")]
    clean_texts = [f"{generate_text(n, 80)} nitwig" for n in range(150)]
    toxic_texts = [
        f"{generate_text(500 + n, 80)} {' ra '.join(rng.sample(insults, 3))}"
        for n in range(40)
    ]
    unseen_texts = [
        "zoundsly ka zoundsing",
        "dunderhaed ka nitwitt ra dunderhed",
        "nitwig " * 9,
    ]
    rows = [
        *enumerate(clean_texts + toxic_texts + unseen_texts + EDGE_CASE_TEXTS),
        (None, toxic_texts[0]),
        (0, clean_texts[0]),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    labels = create_local_df(
        spark, [(n, int(n >= 150)) for n in range(190)] + [(None, None)], LABELS_SCHEMA
    )

    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        None,
        *range(150, 192),
    }


def test_known_terms_are_flagged_without_labels(spark):
    docs = make_docs_df(spark, enumerate(["you nitwit", None]))
    model = toxicity.train(
        docs, create_local_df(spark, [], LABELS_SCHEMA), known_terms=["nitwit"]
    )
    flagged = toxicity.score_toxicity(docs, model).where("score >= 0.5")
    assert flagged.select("doc_id", "terms").collect() == [(0, ["nitwit"])]
