from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buslane.llm import quality_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_coverage(text: str, ngram_size: int) -> float:
    words = ascii_words(text)
    seen = set()
    covered = set()
    for pos in range(len(words) - ngram_size + 1):
        if (ngram := tuple(words[pos : pos + ngram_size])) in seen:
            covered.update(range(pos, pos + ngram_size))
        seen.add(ngram)
    return sum(len(words[pos]) for pos in covered) / max(1, sum(map(len, words)))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("aé#  \n\r", max_size=70), min_size=1, max_size=4))
def test_text_metrics_match_reference(texts):
    metrics = quality_rules.compute_text_metrics(
        [text.encode() for text in texts], (2, 4)
    )
    for i, text in enumerate(texts):
        assert tuple(metrics[name][i] for name in COUNT_COLUMNS) == reference_counts(
            text
        )
        for ngram_size in (2, 4):
            expected = reference_coverage(text, ngram_size)
            assert metrics[f"coverage_{ngram_size}"][i] == pytest.approx(expected)


def test_computes_metrics_for_all_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    results = quality_rules.judge(
        with_conflicting_columns(make_docs_df(spark, rows))
    ).collect()
    actual = Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in results
    )
    assert actual == Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)


def test_each_rule_rejects_independently(spark):
    passage = generate_text(1, 25, per_line=25)
    cases = {
        generate_text(2, 50): (False, True),
        generate_text(2, 49): (True, False),
        f"{passage} {generate_text(3, 50)} {passage}": (False, None),
        f"{passage} {generate_text(3, 49)} {passage}": (True, False),
        generate_text(4, 60).replace(" ", "## "): (False, False),
        generate_text(5, 60).replace("\n", f"\n{'menu' * 30}\n"): (False, False),
        generate_text(6, 60).replace("\n", f" {'x' * 90} {'y' * 90} z "): (
            False,
            False,
        ),
    }
    results = collect_by_doc_id(
        quality_rules.judge(make_docs_df(spark, enumerate(cases)))
    )
    for doc_id, (expected_base_failed, expected_kept) in enumerate(cases.values()):
        assert results[doc_id].base_failed == expected_base_failed
        assert expected_kept in (None, results[doc_id].kept)


def test_filter_leaves_passing_rows_unchanged_and_evaluates_udf_once(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, generate_text(1, 80)), (2, None), (3, "go " * 80)])
    )
    filtered_df = quality_rules.filter_by_rules(docs)
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.collect() == docs.where("doc_id = 1").collect()
