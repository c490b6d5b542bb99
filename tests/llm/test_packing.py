from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buslane.llm import packing, packing_plan, tokenization
from buslane.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    assign_doc_ids,
    generate_text,
)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pattern, n_sequences in packing_plan.plan_sequences(
        np.array([0, *counts])
    ).items():
        assert n_sequences > 0 and sum(length * n for length, n in pattern) <= len(
            counts
        )
        assigned_counts.update({length: n * n_sequences for length, n in pattern})
    assert [assigned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_knapsack_finds_max_value_pattern():
    rng = np.random.default_rng(0)
    lengths = np.arange(8)
    for _ in range(20):
        weights, available_counts = rng.random(8), rng.integers(0, 3, 8) * (lengths > 0)
        candidates = np.array(
            list(product(*(range(count + 1) for count in available_counts)))
        )
        max_value = (candidates[candidates @ lengths <= 7] @ (lengths * weights)).max()
        pattern = packing_plan.find_max_value_pattern(weights, available_counts)
        assert sum(
            weights[length] * length * n for length, n in pattern
        ) == pytest.approx(max_value)


def test_linear_program_avoids_best_fit_eleven_ninths_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert packing_plan.plan_sequences(demand).total() <= 9001


def test_realistic_document_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(4.5, 1, 50_000).astype(int) % 512 + 1
    plan = packing_plan.plan_sequences(np.bincount(lengths, minlength=513))
    assert plan.total() <= 1.002 * lengths.sum() / 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer_ids(name):
    tokenizer_json = tokenization.get_tokenizer_path(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenization.CachingEncoder(tokenizer_json)
    latin_text = " ".join(
        f"A{chr(code)} {chr(code)}b. Ab{chr(code)}!!" for code in range(400)
    )
    for batch in (
        [""],
        [text or latin_text for text in EDGE_CASE_TEXTS[:-1]],
        ["it's 'S ́x\x1c\x85y one"],
    ):
        ids, offsets = encoder.encode([text.encode() for text in batch])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packed_sequences_round_trip_all_documents(spark):
    path = tokenization.get_tokenizer_path("word_bpe_49k.json")
    short_texts = [generate_text(n, n % 40) for n in range(200)]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS[:-1], "a " * 63, "a " * 64, *short_texts])
    pieces = tokenization.tokenize_and_split(
        make_edge_case_df(spark, texts), path, end_id=0, limit=64
    )
    packed = packing.pack(pieces, 64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }

    restored_tokens = defaultdict(list)
    sequence_lengths = Counter()
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    for row in sorted(packed.collect(), key=lambda row: row.piece):
        assert row.start == 64 * row.piece == len(restored_tokens[row.doc_id])
        ids = np.frombuffer(sequences[row.sequence_id].ids, tokenization.TOKEN_ID_DTYPE)
        restored_tokens[row.doc_id] += ids[
            row.offset : row.offset + row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(str(path))
    assert restored_tokens == {
        i: [*tokenizer.encode(text or "").ids, 0] for i, text in texts.items()
    }
    assert (
        max(sequence_lengths.values()) == 64
        and len(sequence_lengths) <= sequence_lengths.total() / 64 + 5
    )


def test_pack_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = "doc_id long, piece int, length int, rank string, offset string"
    pieces = create_local_df(spark, [(None, 0, 4, "mine", "old")] * 4, schema)
    packed = packing.pack(pieces, 8).select("rank", "sequence_id", "offset")
    assert sorted(packed.collect()) == [("mine", n // 2, n % 2 * 4) for n in range(4)]
    with pytest.raises(ValueError, match="4 pieces"):
        packing.pack(pieces, 3)
