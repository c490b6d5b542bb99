from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buslane.llm import parcels, substring_dedup, suffix_runs
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def reference_substring_dedup(texts: dict, length: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                removal_mask[pos : pos + length] = b"x" * length
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            doc_id,
            len(data),
            [m.span() for m in re.finditer(b"x+", removal_mask)],
            retained_bytes,
        )
    return result


def front_coding_round_trip(run: list[bytes], width: int, start_index: int):
    padded = [text.ljust(width, b"\0") for text in run]
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *padded], padded)
    ]
    tails = b"".join(
        text[prefix_length:] for text, prefix_length in zip(run, prefix_lengths)
    )
    return suffix_runs.decode_run(
        prefix_lengths, [len(text) for text in run], tails, width, start_index
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=5).map(str.encode), max_size=8), max_size=7
    )
)
def test_merge_runs_returns_sort_order_and_common_prefix_lengths(runs):
    runs = [sorted(run) for run in runs]
    start_indices = np.cumsum([0, *map(len, runs)]).tolist()
    decoded = [
        front_coding_round_trip(run, 5, start)
        for run, start in zip(runs, start_indices)
    ]
    order, prefix_lengths = suffix_runs.merge_runs(decoded, 5)

    padded = [text.ljust(5, b"\0") for run in runs for text in run]
    merged = [padded[i] for i in order]
    assert sorted(order) == list(range(len(padded))) and merged == sorted(padded)
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *merged], merged)
    ]


def test_repeated_passages_and_edge_cases_match_reference(spark):
    passage = generate_text(1, 60)
    digits = "".join(f"{n:03d}" for n in range(200))
    excerpt_texts = [
        f"{generate_text(n, n % 9)} {passage[n % 40 : 100 + n]} {generate_text(-n, 5)}"
        for n in range(300)
    ]
    near_duplicates = [
        corpora.with_changed_words(generate_text(500, 300), seed, 12)
        for seed in range(6)
    ]
    boundary_cases = [
        digits,
        f"<{digits[30:79]}>",
        f"<{digits[300:350]}>",
        digits[400:450],
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *excerpt_texts,
            *near_duplicates,
            *boundary_cases,
            generate_text(501, 40) * 3,
        ]
    )

    result = substring_dedup.dedup_substrings(corpora.make_edge_case_df(spark, texts))
    assert collect_by_doc_id(result) == reference_substring_dedup(texts, 50)


@pytest.mark.parametrize(
    "length, common_from", [(1, 256), (11, 256), (11, 40), (20, 2)]
)
def test_matches_reference_across_lengths_and_seed_frequency_thresholds(
    spark, length, common_from
):
    rng = random.Random(length)
    sampled_parts = [
        rng.choices(["a", "\0", "ba", "aaaa"], k=rng.randint(0, 90)) for _ in range(80)
    ]
    texts = assign_doc_ids(["".join(parts) for parts in sampled_parts])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = substring_dedup.dedup_substrings(
        make_docs_df(spark, texts.items()), length, common_from
    )
    assert collect_by_doc_id(result) == reference_substring_dedup(texts, length)


def test_bucket_merge_avoids_python_calls_per_run_or_suffix():
    def count_merge_calls(n_chunks: int) -> int:
        texts = [
            f"{generate_text(n, 80)} {generate_text(-1, 20)}".encode()
            for n in range(n_chunks)
        ]
        runs = [
            pa.table(
                substring_dedup._build_sorted_runs(
                    50, 1, pd.Index([0]), [doc_id], [0], [text]
                )
            )
            for doc_id, text in enumerate(texts)
        ]
        return corpora.count_function_calls(
            substring_dedup._find_bucket_duplicates, 50, 1, pa.concat_tables(runs)
        )

    assert count_merge_calls(400) < 2 * count_merge_calls(20)


def test_long_run_is_fully_decoded():
    run = [f"{n // 3:04d}".encode() for n in range(5000)]
    assert [bytes(row) for row in front_coding_round_trip(run, 4, 0).rows] == run


def test_bucket_packing_round_trips_ids_across_int64_range():
    groups = [
        [7, 9],
        [],
        [-300, 300],
        [2**40, 2**40 + 70_000],
        [2**63 - 1, -(2**63), 0],
        [5],
    ]
    id_arrays = [np.array(group, np.int64) for group in groups]
    packed = [
        parcels.pack_by_bucket(np.zeros(len(ids), np.int32), ids, keys=~ids)
        for ids in id_arrays
    ]
    bucket = pa.concat_tables(map(pa.table, packed))
    assert parcels.unpack_ids(bucket).tolist() == sum(groups, [])
    assert (~parcels.unpack_field(bucket.slice(1), "keys", np.int64)).tolist() == sum(
        groups[1:], []
    )
