"""Rule-based quality filtering by repetition coverage.

Texts are evaluated by the fraction of their characters in repeated word n-grams and lines. One
rolling hash finds n-grams of all lengths: an n-gram can only repeat where its first n - 1 words do,
so each length only checks the positions that repeated at the previous length. No shuffle is needed.

Rows are evaluated independently, so duplicate rows and null ids each get a result. A null text
has no words and is rejected. Columns other than ``doc_id`` and ``text`` are never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame

from buslane.llm.arrays import mix64, safe_ratio, run_offsets, run_start_mask
from buslane.llm.corpus import doc_id
from buslane.llm.tasks import apply_text_udf
from buslane.llm.words import NOT_NEWLINE, WordSpans, extend_rolling_hashes

# Characters that indicate leftover markup or decoration.
SYMBOLS = b"#*$%&|<>"

# The n-gram length used to compute ``n_repeat_words``.
_WINDOW_SIZE_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. The first two are the base rules.

    ``max_ngram_coverage`` maps each n-gram length to the maximum fraction of word characters in
    repeated n-grams, excluding first occurrences. Short n-grams repeat in any long text, so their
    limits are looser.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.70, 3: 0.45, 4: 0.35, 5: 0.30, 7: 0.28, 10: 0.25}
    )
    max_line_coverage: float = 0.30
    max_symbols_per_word: float = 0.25


def judge(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_metrics`` output, ``base_failed`` and ``kept`` per row."""
    checked_df = docs.select(doc_id(), _build_rule_check_column(rules).alias("verdict"))
    return checked_df.select("doc_id", "verdict.*")


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged."""
    return docs.where(_build_rule_check_column(rules)["kept"])


def compute_text_metrics(
    texts: Sequence[bytes], ngram_lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute quality metrics for each text in a chunk. Words are split on ASCII whitespace.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts
    ``SYMBOLS``. ``n_repeat_words`` counts the words inside any occurrence of a repeated three-word
    window. ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line, and
    ``line_coverage`` is the fraction of word characters in those lines. ``coverage_<n>`` is the
    same fraction for repeated n-grams, excluding first occurrences.
    """
    words = WordSpans(texts)
    char_counts = words.characters()
    word_chars = words.total(char_counts)
    dup_line_counts, in_dup_line = _find_repeated_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": dup_line_counts,
        "line_coverage": safe_ratio(words.total(char_counts * in_dup_line), word_chars),
    }
    for length, starts, is_duplicate in _find_repeated_ngrams(
        words, max([_WINDOW_SIZE_WORDS, *ngram_lengths])
    ):
        if length == _WINDOW_SIZE_WORDS:
            metrics["n_repeat_words"] = words.total(
                _build_coverage_mask(starts, length, len(words))
            )
        if length in ngram_lengths:
            covered = _build_coverage_mask(starts[is_duplicate], length, len(words))
            metrics[f"coverage_{length}"] = safe_ratio(
                words.total(char_counts * covered), word_chars
            )
    return metrics


def _build_rule_check_column(rules: QualityRules) -> Column:
    if min(rules.max_ngram_coverage, default=2) < 2:
        raise ValueError("n-grams have at least two words")
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = [
        *(f"{name} long" for name in count_fields),
        "base_failed boolean, kept boolean, line_coverage double",
        *(f"coverage_{length} double" for length in sorted(rules.max_ngram_coverage)),
    ]
    return apply_text_udf(partial(_apply, rules), ", ".join(fields))


def _apply(rules: QualityRules, texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    metrics = compute_text_metrics(texts, list(rules.max_ngram_coverage))
    n_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    violations = [
        base_failed,
        metrics["line_coverage"] > rules.max_line_coverage,
        metrics["n_symbols"] > rules.max_symbols_per_word * n_words,
        *(
            metrics[f"coverage_{n}"] > limit
            for n, limit in rules.max_ngram_coverage.items()
        ),
    ]
    return {
        **metrics,
        "base_failed": base_failed,
        "kept": ~reduce(np.logical_or, violations),
    }


def _find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of repeated keys: all occurrences, and all occurrences but the first."""
    order = np.argsort(keys)
    bounds = run_offsets(run_start_mask(keys[order]))
    is_duplicate = np.ones(len(keys), bool)
    first_idx = np.minimum.reduceat(order, bounds[:-1])
    is_duplicate[first_idx] = False
    is_non_unique = is_duplicate.copy()
    is_non_unique[first_idx[np.diff(bounds) > 1]] = True
    return is_non_unique, is_duplicate


def _find_repeated_ngrams(
    words: WordSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length from 2, its repeated n-gram starts, and a mask of non-first occurrences."""
    word_hashes = words.hashes()
    remaining = words.remaining()
    starts = np.arange(len(words))
    hashes = extend_rolling_hashes(mix64(words.owner), word_hashes)
    for length in range(2, max_length + 1):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        hashes = extend_rolling_hashes(
            hashes[in_bounds], word_hashes[starts + length - 1]
        )
        is_non_unique, is_duplicate = _find_duplicates(hashes)
        starts = starts[is_non_unique]
        hashes = hashes[is_non_unique]
        yield length, starts, is_duplicate[is_non_unique]


def _find_repeated_lines(
    texts: Sequence[bytes], words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate line count per text and a mask of the words in those lines."""
    lines = WordSpans(texts, NOT_NEWLINE)
    words_per_line = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    _, is_duplicate = _find_duplicates(
        extend_rolling_hashes(mix64(lines.owner), lines.hashes())
    )
    return lines.total(is_duplicate & (words_per_line > 0)), np.repeat(
        is_duplicate, words_per_line
    )


def _build_coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered
