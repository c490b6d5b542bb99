"""Toxicity scoring with fuzzy lexicon matching and context-aware weighting.

The lexicon is learned from labelled documents in any language. It holds words and stems that occur
in toxic documents and rarely in clean ones. Every word of a text is matched against it using
Levenshtein automata. A hit's weight decays with edit distance, decreases in quotations or reported
speech, and increases when it addresses the reader. A fitted logistic function maps the summed
weights to a score. Only the bounded training sample is shuffled.

Rows are scored independently, so duplicate rows and rows with null ids each get a result. A null
text scores the same as a text with no hits. Only the ``doc_id`` and ``text`` columns are read.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.llm import logistic
from buslane.llm.corpus import doc_id, sample_by_label, stage
from buslane.llm.fuzzy_lexicon import FuzzyLexicon, Term
from buslane.llm.tasks import Columns, map_chunks, apply_text_udf, to_utf8_bytes
from buslane.llm.words import casefold_texts
from buslane.runtime import temporary_stages

# English, German, French and Spanish cue words for reported speech and second-person address.
REPORTING_CUES = frozenset(
    "called quote quoted said says slur term word wrote "
    "nannte sagte schrieb wort zitat citation dit mot terme écrit "
    "dijo escribió llamó palabra término".split()
)
SECOND_PERSON_CUES = frozenset(
    "you your yourself dein deine dich dir toi tu vous eres tú usted".split()
)

# Matches a single-line span in straight, curly, low or angle quotes, or a line quoted with ">".
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“\n]{1,400}“|«[^»\n]{1,400}»'
    r"|(?<!\w)['‘][^'’\n]{1,400}['’](?!\w)|^[ \t]*>.*",
    re.MULTILINE,
)

# Masking characters are treated as letters when they appear between letters, as in "id*ot".
_MASK_CHARS = "*@$!"
_LETTER, _MASK = 1, 2

_STEM_LENGTHS = range(4, 10)
_ROOT_LENGTH = 5
_MAX_TERM_LENGTH = 40

# Minimum term lengths for allowing an edit distance of 1 and 2, respectively.
_EDIT_LENGTHS = (5, 9)

_L2_PENALTY = 0.05


@dataclass(frozen=True)
class WeightingConfig:
    """Weight multipliers for a hit. Cue words apply within ``window`` words on either side."""

    window: int = 4
    per_edit: float = 0.7
    quoted: float = 0.15
    reported: float = 0.5
    addressed: float = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Limits and thresholds for learning the lexicon.

    At most ``max_examples`` documents are used per label. A candidate must occur in at least
    ``min_support`` toxic examples with a precision of at least ``min_precision``. Terms are then
    selected from the ``max_candidates`` most frequent candidates until each toxic example is
    covered by ``terms_per_example`` of them.
    """

    max_examples: int = 10_000
    min_support: int = 2
    min_precision: float = 0.9
    max_candidates: int = 5_000
    terms_per_example: int = 3
    max_innocent_words: int = 100_000


class LexiconHit(NamedTuple):
    text: int
    word: str
    term: str
    edits: int
    quoted: bool
    weight: float


class _WordTokenizer:
    """Splits texts in any script into case-folded alphanumeric words."""

    @cached_property
    def _kinds(self) -> np.ndarray:
        char_classes = np.array(
            [_LETTER * chr(code).isalnum() for code in range(1 << 16)], np.uint8
        )
        char_classes[[ord(char) for char in _MASK_CHARS]] = _MASK
        return char_classes

    def read(self, chunk: Sequence[bytes]) -> _TextBatch:
        texts = casefold_texts(chunk)
        joined = "\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds.take(code_points, mode="clip")
        in_word = char_classes == _LETTER
        mask_positions = np.flatnonzero(char_classes == _MASK)
        in_word[mask_positions] = (
            in_word[mask_positions - 1] & in_word[mask_positions + 1]
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return _TextBatch(
            joined, code_points, starts, ends, offsets, np.searchsorted(starts, offsets)
        )


class _TextBatch(NamedTuple):
    """Concatenated texts. Text ``t`` starts at character ``offsets[t]`` and word ``first[t]``."""

    joined: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def words(self, start: int, end: int) -> list[str]:
        slices = map(
            slice, self.starts[start:end].tolist(), self.ends[start:end].tolist()
        )
        return list(map(self.joined.__getitem__, slices))

    def around(self, text_index: int, word_index: int, window: int) -> set[str]:
        start, end = self.first[text_index : text_index + 2]
        return set(
            self.words(
                max(start, word_index - window), min(end, word_index + window + 1)
            )
        )

    def quotation_edges(self, text_index: int) -> np.ndarray:
        matches = _QUOTATION_PATTERN.finditer(
            self.joined, *self.offsets[text_index : text_index + 2]
        )
        return np.array(
            [offset for match in matches for offset in match.span()], np.int64
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with an allowlist for fuzzy-match false positives and a logistic calibration.

    ``innocent`` is the allowlist of words excluded from fuzzy matching. ``lookalikes`` maps each
    term to the number of its allowlisted words seen only once. This estimates how likely unseen
    false positives are, and the term's fuzzy matches are down-weighted accordingly. With the
    default calibration, a single exact hit without context cues scores just below 0.5.
    """

    terms: tuple[Term, ...]
    innocent: frozenset[str] = frozenset()
    lookalikes: Mapping[str, int] = field(default_factory=dict)
    weighting: WeightingConfig = WeightingConfig()
    slope: float = 6.0
    intercept: float = -4.5

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.terms)

    @cached_property
    def _reader(self) -> _WordTokenizer:
        return _WordTokenizer()

    def hits(self, texts: Sequence[bytes]) -> Iterator[LexiconHit]:
        batch = self._reader.read(texts)
        weighting = self.weighting
        word_indices, term_indices, edits = self._lexicon.match(
            batch.codes, batch.starts, batch.ends
        )
        text_indices = np.searchsorted(batch.first, word_indices, "right") - 1
        quote_boundaries: dict[int, np.ndarray] = {}
        for text_index, word_index, term_index, edit_count in np.column_stack(
            [text_indices, word_indices, term_indices, edits]
        ).tolist():
            word = batch.joined[batch.starts[word_index] : batch.ends[word_index]]
            if edit_count and word in self.innocent:
                continue
            if text_index not in quote_boundaries:
                quote_boundaries[text_index] = batch.quotation_edges(text_index)
            is_quoted = bool(
                np.searchsorted(
                    quote_boundaries[text_index], batch.starts[word_index], "right"
                )
                % 2
            )
            context_words = batch.around(text_index, word_index, weighting.window)
            term, weight = self.terms[term_index].text, 1.0
            if edit_count:
                weight = weighting.per_edit**edit_count / (
                    1 + self.lookalikes.get(term, 0)
                )
            if is_quoted:
                weight *= weighting.quoted
            elif context_words & SECOND_PERSON_CUES:
                weight *= weighting.addressed
            if context_words & REPORTING_CUES:
                weight *= weighting.reported
            yield LexiconHit(text_index, word, term, edit_count, is_quoted, weight)

    def judge(self, texts: Sequence[bytes]) -> Columns:
        hits_per_text: list[list[LexiconHit]] = [[] for _ in texts]
        for hit in self.hits(texts):
            hits_per_text[hit.text].append(hit)
        abuse = np.array(
            [sum(hit.weight for hit in hits) for hits in hits_per_text], float
        )
        return {
            "score": logistic.sigmoid(self.slope * np.log1p(abuse) + self.intercept),
            "abuse": abuse,
            "n_hits": [len(hits) for hits in hits_per_text],
            "n_misspelled": [
                sum(hit.edits > 0 for hit in hits) for hits in hits_per_text
            ],
            "n_quoted": [sum(hit.quoted for hit in hits) for hits in hits_per_text],
            "terms": [sorted({hit.term for hit in hits}) for hits in hits_per_text],
        }


def lexicon_term(entry: str) -> Term:
    """Parse ``entry`` into a ``Term``. A trailing hyphen marks a stem rather than a whole word.

    A stem already matches many words, so it must be one character longer to allow an edit.
    """
    text = entry.casefold().removesuffix("-")
    is_stem = entry.endswith("-")
    return Term(
        text, sum(len(text) - is_stem >= length for length in _EDIT_LENGTHS), is_stem
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id``, a toxicity ``score`` from 0 to 1, and match details for each row.

    ``abuse`` is the weighted sum of the ``n_hits`` hits, of which ``n_misspelled`` are fuzzy
    matches and ``n_quoted`` are in quotations. ``terms`` lists the matched terms.
    """
    schema = (
        "score double, abuse double, n_hits long, n_misspelled long, n_quoted long, "
        "terms array<string>"
    )
    scored = docs.select(doc_id(), apply_text_udf(model.judge, schema).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
    weighting: WeightingConfig = WeightingConfig(),
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and ``label`` (1 for toxic) columns.

    ``known_terms`` are added to the learned terms. Examples are deduplicated by label and text. If
    either class is missing, the model uses only the known terms and the default calibration.
    """
    with temporary_stages():
        sample = sample_by_label(labels, docs, config.max_examples)
        texts = docs.select(doc_id(), to_utf8_bytes().alias("text"))
        labelled_texts = texts.join(F.broadcast(sample), "doc_id").select(
            "label", "text"
        )
        examples = stage(labelled_texts.distinct())
        if examples.select("label").distinct().count() < 2:
            return ToxicityModel(
                tuple(map(lexicon_term, known_terms)), weighting=weighting
            )

        entries = [
            *known_terms,
            *_select_terms(examples, _candidates(examples, config), config),
        ]
        model = ToxicityModel(tuple(map(lexicon_term, entries)), weighting=weighting)
        return _calibrate_model(examples, _add_allowlist_words(examples, model, config))


def _entries(
    tokenizer: _WordTokenizer, texts: Sequence[bytes]
) -> Iterator[list[tuple[str, str]]]:
    """Yield a list of ``(entry, word)`` pairs per text, for its distinct words and their stems."""
    batch = tokenizer.read(texts)
    for start, end in zip(batch.first, batch.first[1:]):
        words = {
            word for word in batch.words(start, end) if len(word) <= _MAX_TERM_LENGTH
        }
        pairs = [(word, word) for word in words]
        for length in _STEM_LENGTHS:
            pairs += [
                (f"{word[:length]}-", word) for word in words if len(word) >= length
            ]
        yield pairs


def _candidates(examples: DataFrame, config: TrainingConfig) -> dict[str, int]:
    """Return candidate toxic entries, each mapped to its document frequency in clean examples."""
    tokenizer = _WordTokenizer()

    def count_entries(labels: list[int], texts: list[bytes]) -> Columns:
        clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
        for label, pairs in zip(labels, _entries(tokenizer, texts)):
            counts_by_label[label].update(dict(pairs).keys())
        entries = list(clean_counts.keys() | toxic_counts.keys())
        return {
            "entry": entries,
            "clean": [clean_counts.get(entry, 0) for entry in entries],
            "toxic": [toxic_counts.get(entry, 0) for entry in entries],
        }

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    top_candidates = (
        map_chunks(
            examples, count_entries, "entry string, clean long, toxic long", 2 << 20
        )
        .groupBy("entry")
        .agg(F.sum(clean_count).alias("clean"), F.sum(toxic_count).alias("toxic"))
        .where(toxic_count >= config.min_support)
        .where(toxic_count >= config.min_precision * (toxic_count + clean_count))
        .orderBy(toxic_count.desc(), "entry")
        .limit(config.max_candidates)
    )
    return {row.entry: row.clean for row in top_candidates.collect()}


def _select_terms(
    examples: DataFrame, candidates: dict[str, int], config: TrainingConfig
) -> list[str]:
    """Select terms by greedy set cover, to exclude words that merely co-occur with abuse.

    An entry's gain comes from toxic examples that are not yet fully covered. Short examples weigh
    more because a word is less likely to occur in them by chance. Whole-word candidates that share
    a prefix with a selected entry and occur in no clean example are treated as its variants, and
    are included even if they add no coverage.
    """
    tokenizer = _WordTokenizer()

    def match_candidates(texts: Sequence[bytes]) -> Columns:
        entries = list(_entries(tokenizer, texts))
        pairs = [
            sorted(pair for pair in text_pairs if pair[0] in candidates)
            for text_pairs in entries
        ]
        return {"size": list(map(len, entries)), "pairs": pairs}

    schema = "size long, pairs array<struct<entry string, word string>>"
    matches = examples.where("label = 1").select(
        apply_text_udf(match_candidates, schema).alias("held")
    )
    occurrences = matches.select(
        F.xxhash64("held").alias("example"), "held.size", F.inline("held.pairs")
    )
    inverted_index: dict[str, dict[int, set[str]]] = {}
    example_weights: dict[int, float] = {}
    for example, size, entry, word in zip(*occurrences.toArrow().to_pydict().values()):
        inverted_index.setdefault(entry, {}).setdefault(example, set()).add(word)
        example_weights[example] = 1 / np.log2(2 + size)
    covered: dict[int, set[str]] = {example: set() for example in example_weights}

    def compute_gain(entry: str) -> float:
        gains = [
            example_weights[example]
            * min(
                len(words - covered[example]),
                config.terms_per_example - len(covered[example]),
            )
            for example, words in sorted(inverted_index[entry].items())
        ]
        gains = [value for value in gains if value > 0]
        return (
            sum(gains)
            if len(gains) >= config.min_support + 2 * candidates[entry]
            else 0.0
        )

    heap = [
        (-compute_gain(entry), entry.endswith("-"), -len(entry), entry)
        for entry in inverted_index
    ]
    heapq.heapify(heap)
    selected = []
    while heap and heap[0][0] < 0:
        old_priority, *tiebreakers, entry = heapq.heappop(heap)
        if (new_priority := -compute_gain(entry)) > old_priority:
            heapq.heappush(heap, (new_priority, *tiebreakers, entry))
            continue
        selected.append(entry)
        for example, words in inverted_index[entry].items():
            covered[example] |= words
    roots = {entry[:_ROOT_LENGTH] for entry in selected}
    variants = {
        entry
        for entry in inverted_index
        if entry[:_ROOT_LENGTH] in roots and not candidates[entry]
    }
    return [
        *selected,
        *sorted(
            variant for variant in variants - set(selected) if not variant.endswith("-")
        ),
    ]


def _add_allowlist_words(
    examples: DataFrame, model: ToxicityModel, config: TrainingConfig
) -> ToxicityModel:
    """Allowlist the unquoted words in clean examples that fuzzy-match a lexicon term."""

    def find_false_positives(texts: list[bytes]) -> Columns:
        hits = [hit for hit in model.hits(texts) if hit.edits and not hit.quoted]
        return {"word": [hit.word for hit in hits], "term": [hit.term for hit in hits]}

    clean_texts = examples.where("label = 0").select("text")
    word_counts = (
        map_chunks(clean_texts, find_false_positives, "word string, term string")
        .groupBy("word", "term")
        .count()
    )
    false_positives = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(config.max_innocent_words)
        .collect()
    )
    return replace(
        model,
        innocent=frozenset(word for word, _, _ in false_positives),
        lookalikes=Counter(term for _, term, count in false_positives if count == 1),
    )


def _calibrate_model(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    abuse = apply_text_udf(model.judge, "abuse double")["abuse"].alias("abuse")
    scored = examples.select("label", abuse).toArrow()
    scored = scored.sort_by([("label", "ascending"), ("abuse", "ascending")])
    log_abuse = np.log1p(scored["abuse"].to_numpy())
    labels = scored["label"].to_numpy()
    slope, intercept = logistic.calibrate(log_abuse, labels, _L2_PENALTY)
    return replace(model, slope=slope, intercept=intercept)
