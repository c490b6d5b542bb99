from __future__ import annotations

import os
import random

import pytest

from buslane.llm import line_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    collect_by_doc_id,
    edit_distance,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def is_near_duplicate(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    for _ in range(2):
        prefix_length = len(os.path.commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return len(left) < 200 and edit_distance(left, right) <= max_edits


def reference_line_dedup(texts: dict, max_edits: int, min_length: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        n_lines = 0
        n_exact_removed = 0
        n_near_removed = 0
        for line in (text or "").split("\n"):
            candidates = (
                other for other in seen if min(len(other), len(line)) >= min_length
            )
            if not line.strip(" \t\v\f\r"):
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact_removed += 1
            elif any(is_near_duplicate(line, other, max_edits) for other in candidates):
                n_near_removed += 1
            else:
                retained_lines.append(line)
            n_lines += 1
            seen.add(line)
        result[doc_id] = (
            text and "\n".join(retained_lines),
            n_lines,
            n_exact_removed,
            n_near_removed,
        )
    return result


def collect_dedup_results(df) -> dict:
    return {
        doc_id: (row.text, row.n_lines, row.n_exact_removed, row.n_near_removed)
        for doc_id, row in collect_by_doc_id(df).items()
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_short_line_dedup_matches_pairwise_reference(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("abé ", k=rng.randint(0, 11))) for _ in range(360)]
    texts = assign_doc_ids(["\n".join(lines[start::40]) for start in range(40)])
    result = line_dedup.dedup_lines(
        make_docs_df(spark, texts.items()), max_edits, min_near_length=1
    )
    assert collect_dedup_results(result) == reference_line_dedup(texts, max_edits, 1)


def test_handles_edits_at_any_position_and_edge_cases_without_python_udfs(spark):
    edited_texts = []
    for pos in range(61):
        line = generate_text(pos, 30, per_line=30)[:60]
        prefix, suffix = line[:pos], line[pos:]
        variants = [
            prefix + tail
            for tail in (f"😀{suffix}", f"😀{suffix[1:]}", suffix[1:], f"qq{suffix}")
        ]
        edited_texts += [
            line + "\nshared footer",
            variants[pos % 4],
            variants[(pos + 1) % 4],
        ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *edited_texts, "nineteen characters", "nineteen characters!"]
    )

    result = line_dedup.dedup_lines(make_edge_case_df(spark, texts))
    assert collect_dedup_results(result) == reference_line_dedup(texts, 1, 20)
    assert result.select("line", "row", "`a.b`").distinct().collect() == [("mine",) * 3]
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_drops_only_documents_with_all_lines_removed(spark):
    docs = make_docs_df(spark, enumerate(["a\nb", "b\n\na", "a\nc", "", None]))
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    assert sorted(deduped_df.collect()) == [(0, "a\nb"), (2, "c"), (3, ""), (4, None)]
