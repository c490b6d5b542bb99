"""Score texts with a hidden Markov language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, plus one end token. States emit frequent words
directly and every other word as its *shape*: its length bucket and last byte. Words of the same
shape are weighted by their corpus counts, which stay in a distributed table. The model thus covers
the whole vocabulary, while the part sent to tasks is bounded in size.

Training runs Baum-Welch over all training texts: each partition accumulates expected counts, Spark
sums them, and the totals give the next model. The scaled forward algorithm then computes the exact
probability of each text, regardless of length. Words are identified by a 64-bit hash.

A null text is treated as empty, i.e. a single end token. See ``corpus.deduplicate_by_doc_id`` for
null and duplicate ids. Columns other than ``doc_id`` and ``text`` are read only by ``held_out``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.arrays import lengths_to_offsets
from buslane.llm.corpus import doc_id, deduplicate_by_doc_id, stage
from buslane.llm.hmm import HiddenMarkovModel, PackedSequences
from buslane.llm.tasks import (
    Columns,
    to_binary_array,
    iter_chunks,
    to_list_array,
    map_chunks,
    to_utf8_bytes,
    values_of,
)
from buslane.llm.words import WordSpans
from buslane.runtime import temporary_stages

# Symbol 0 is the end token, followed by the shapes and then the frequent words.
_END_SYMBOL = 0
_SHAPE_LENGTHS = 8
_FIRST_WORD_SYMBOL = 1 + _SHAPE_LENGTHS * 256

_MIN_FREQUENT_COUNT = 5

# Total pseudocount of each state's emission prior, which follows the overall corpus distribution.
_PRIOR_TOKENS = 500

_COUNT_BYTES = 6 << 20
_SEQUENCE_BYTES = 2 << 20


@dataclass(frozen=True)
class _Alphabet:
    """The ``frequent`` words and per-symbol counts of training ``tokens`` and distinct ``words``."""

    frequent: pd.Index
    tokens: np.ndarray
    words: np.ndarray

    def encode(
        self, doc_ids: list[int], held_out: list[bool], texts: list[bytes]
    ) -> Columns:
        """Return each text's symbols, rare words, and score terms that need no rare-word lookup."""
        words, hashes, shapes = _tokenize(texts)
        ranks = self.frequent.get_indexer(hashes)
        is_rare = ranks < 0
        symbols = np.insert(
            np.where(is_rare, shapes, _FIRST_WORD_SYMBOL + ranks),
            words.first[1:],
            _END_SYMBOL,
        )
        offsets = lengths_to_offsets(words.counts + 1)

        is_shape = np.zeros(len(self.tokens), bool)
        is_shape[_END_SYMBOL + 1 : _FIRST_WORD_SYMBOL] = True
        symbol_stats = {
            "known": (~is_shape & (self.tokens > 0)).astype(np.int64),
            "log_counts": ~is_shape * np.log10(self.tokens + 1),
            "log_shape_totals": is_shape * np.log10(self.tokens + self.words + 1),
        }
        return {
            "doc_id": doc_ids,
            "held_out": held_out,
            "n_tokens": words.counts + 1,
            **{
                name: np.add.reduceat(values[symbols], offsets[:-1])
                for name, values in symbol_stats.items()
            },
            "rare": to_list_array(
                hashes[is_rare], lengths_to_offsets(words.total(is_rare))
            ),
            "symbols": to_binary_array(symbols.astype(np.int32), offsets),
        }


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    n_states: int = 8,
    n_iterations: int = 3,
    max_frequent_words: int = 200_000,
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, then score every document.

    The columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total tokens in the training texts), ``base_score`` (log10 probability under
    an add-one unigram model), ``score`` (the same under the HMM) and per-token ``perplexity``.

    A frequent word must account for more than ``1 / max_frequent_words`` of the training tokens.
    Without training texts, all symbols are equally likely.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = deduplicate_by_doc_id(docs).select(
        doc_id(), is_held_out.alias("held_out"), to_utf8_bytes().alias("text")
    )
    with temporary_stages():
        train_texts = texts.where("NOT held_out").select("text")
        vocabulary = stage(_count_words(train_texts))
        alphabet = _build_alphabet(vocabulary, train_texts.count(), max_frequent_words)
        encoded = stage(_encode(texts, alphabet))
        sequences = encoded.where("NOT held_out").select("symbols")
        model = _train(sequences, alphabet, n_states, n_iterations)
        return stage(
            _compute_scores(encoded, vocabulary, alphabet, model), lasting=True
        )


def _tokenize(texts: Sequence[bytes]) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Split texts into words and return their spans, hashes and shapes."""
    words = WordSpans([text.lower() for text in texts])
    last_bytes = np.frombuffer(words.data, np.uint8)[words.ends - 1]
    length_buckets = np.minimum((words.ends - words.starts) // 3, _SHAPE_LENGTHS - 1)
    return (
        words,
        words.hashes().view(np.int64),
        (1 + 256 * length_buckets + last_bytes).astype(np.int32),
    )


def _count_words(train_texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its ``shape`` and ``count``, pre-aggregating per chunk."""

    def count_chunk(texts: list[bytes]) -> Columns:
        hashes, shapes = map(
            np.concatenate, zip(*(_tokenize(part)[1:] for part in iter_chunks(texts)))
        )
        codes, unique_hashes = pd.factorize(hashes)
        word_shapes = np.empty(len(unique_hashes), np.int32)
        word_shapes[codes] = shapes
        return {
            "word": unique_hashes,
            "shape": word_shapes,
            "count": np.bincount(codes),
        }

    chunk_counts = map_chunks(
        train_texts, count_chunk, "word long, shape int, count long", _COUNT_BYTES
    )
    return chunk_counts.groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")
    )


def _build_alphabet(
    vocabulary: DataFrame, n_texts: int, max_frequent_words: int
) -> _Alphabet:
    total = vocabulary.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") >= max(
        _MIN_FREQUENT_COUNT, total // max_frequent_words + 1
    )
    frequent = vocabulary.where(is_frequent).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    by_shape = (
        vocabulary.where(~is_frequent)
        .groupBy("shape")
        .agg(F.sum("count"), F.count("*"))
    )

    token_counts, word_counts = np.zeros(
        (2, _FIRST_WORD_SYMBOL + len(frequent)), np.int64
    )
    token_counts[_END_SYMBOL], word_counts[_END_SYMBOL] = n_texts, min(n_texts, 1)
    token_counts[_FIRST_WORD_SYMBOL:], word_counts[_FIRST_WORD_SYMBOL:] = (
        frequent["count"].to_numpy(),
        1,
    )
    for shape, n_tokens, n_distinct in by_shape.collect():
        token_counts[shape], word_counts[shape] = n_tokens, n_distinct
    return _Alphabet(pd.Index(frequent["word"].to_numpy()), token_counts, word_counts)


def _encode(texts: DataFrame, alphabet: _Alphabet) -> DataFrame:
    """Encode texts and sort partitions by length, as a chunk's longest sequence sets its runtime."""
    schema = (
        "doc_id long, held_out boolean, n_tokens long, known long, log_counts double, "
        "log_shape_totals double, rare array<long>, symbols binary"
    )
    return map_chunks(texts, alphabet.encode, schema).sortWithinPartitions("n_tokens")


def _to_packed_sequences(chunk: Sequence[bytes]) -> PackedSequences:
    return PackedSequences([np.frombuffer(symbols, np.int32) for symbols in chunk])


def _train(
    sequences: DataFrame, alphabet: _Alphabet, n_states: int, n_iterations: int
) -> HiddenMarkovModel:
    shape = (1 + n_states + len(alphabet.tokens), n_states)
    prior = _PRIOR_TOKENS * (alphabet.tokens + 0.1) / (alphabet.tokens + 0.1).sum()
    count_fn = partial(_initial_counts, shape)
    for _ in range(1 + n_iterations):
        model = HiddenMarkovModel.from_counts(
            _aggregate_counts(sequences, count_fn, shape), prior
        )
        count_fn = model.expected_counts
    return model


def _initial_counts(shape: tuple[int, int], sequences: PackedSequences) -> np.ndarray:
    """Initialize counts by assigning each text to one state, based on its most used frequent word.

    Texts of the same language or style then start in the same state, which speeds up convergence.
    """
    n_states = shape[1]
    n_symbols = shape[0] - shape[1] - 1
    is_word = sequences.symbols >= _FIRST_WORD_SYMBOL
    pairs = sequences.owners[is_word] * n_symbols + sequences.symbols[is_word]
    pairs, counts = np.unique(pairs, return_counts=True)
    top_word_keys = np.zeros(sequences.count, np.int64)
    np.maximum.at(
        top_word_keys,
        pairs // n_symbols,
        counts * n_symbols + n_symbols - 1 - pairs % n_symbols,
    )
    text_states = top_word_keys % n_symbols % n_states

    token_states = text_states[sequences.owners]
    starts = np.bincount(text_states, minlength=n_states)
    self_loops = np.diag(np.bincount(token_states, minlength=n_states) - starts)
    emissions = np.bincount(
        sequences.symbols * n_states + token_states, minlength=n_symbols * n_states
    )
    transitions = (
        0.99 * self_loops + 0.01 * self_loops.sum(axis=1, keepdims=True) / n_states
    )
    return np.vstack([starts, transitions, emissions.reshape(n_symbols, n_states)])


def _aggregate_counts(
    sequences: DataFrame,
    count_fn: Callable[[PackedSequences], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Accumulate a count matrix within each partition, then sum by row across partitions."""
    columns = [f"state_{state}" for state in range(shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        serialized = (
            symbols for batch in batches for symbols in values_of(batch["symbols"])
        )
        for chunk in iter_chunks(serialized, limit=_SEQUENCE_BYTES):
            counts += count_fn(_to_packed_sequences(chunk))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, **dict(zip(columns, counts[nonzero_rows].T))}
        )

    schema = ", ".join(["row long", *(f"{column} double" for column in columns)])
    sums = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*columns)
        .toArrow()
    )
    rows, *totals = (column.to_numpy() for column in sums.columns)
    counts = np.zeros(shape)
    counts[rows] = np.column_stack(totals)
    return counts


def _compute_scores(
    encoded: DataFrame,
    vocabulary: DataFrame,
    alphabet: _Alphabet,
    model: HiddenMarkovModel,
) -> DataFrame:
    """Score texts, add-one smoothing rare words per shape with one pseudocount for unseen words."""

    def score_chunk(doc_ids: list[int], chunk: list[bytes]) -> Columns:
        log_probs = model.log_likelihoods(_to_packed_sequences(chunk))
        return {"doc_id": doc_ids, "log_symbols": log_probs / math.log(10)}

    sequences = encoded.select("doc_id", "symbols")
    hmm_scores = map_chunks(
        sequences, score_chunk, "doc_id long, log_symbols double", _SEQUENCE_BYTES
    )

    # This join has no skewed keys: frequent words are looked up in the alphabet instead.
    rare_stats = (
        encoded.select("doc_id", F.explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    score_terms = (
        encoded.drop("rare", "symbols")
        .join(hmm_scores, "doc_id")
        .join(rare_stats, "doc_id", "left")
    )

    train_tokens = int(alphabet.tokens.sum())
    vocab_size = int(alphabet.words.sum())
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    n_tokens = F.col("n_tokens")
    base_score = (
        F.col("log_counts")
        + log_rare
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    score = F.col("log_symbols") + log_rare - F.col("log_shape_totals")
    return score_terms.select(
        "doc_id",
        "held_out",
        n_tokens,
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
