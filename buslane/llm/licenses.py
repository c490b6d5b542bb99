"""Scan documents for license notices and SPDX identifier tags.

A single Aho-Corasick automaton matches all notice phrases and the SPDX tag prefix, so each text is
scanned once regardless of the number of phrases. Text is normalized to lowercase, space-separated
words, so matching ignores punctuation, comment markers and line breaks. The expression after each
tag is then parsed and evaluated. No shuffle is required.

Rows are scanned independently, so duplicate rows and rows with null ids each produce a result.
Null text is treated as empty. Only the ``doc_id`` and ``text`` columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from buslane.llm.corpus import doc_id
from buslane.llm.license_expressions import (
    FAMILIES,
    LicenseGrant,
    LicenseTerms,
    evaluate,
)
from buslane.llm.tasks import Columns, apply_text_udf
from buslane.llm.words import LETTERS_AND_DIGITS, WordSpans

# Phrases for which every occurrence is counted, mapped to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Additional phrases commonly used to name or grant a license.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "attribution noderivatives": "cc-by-nd",
    "attribution noncommercial": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
    "boost software license": "bsl",
    "bsd licence": "bsd",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

_SPDX_TAG = "spdx license identifier"

_SEPARATORS_TO_SPACE = bytes(
    byte if is_word else 32 for byte, is_word in enumerate(LETTERS_AND_DIGITS)
)

_FIELDS = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "array<string>",
    "labels": "array<string>",
    "score": "double",
    "terms": "string",
    "n_tags": "long",
}


def scan_licenses(
    docs: DataFrame,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the license information detected in its text.

    ``n_words`` counts runs of ASCII letters, digits and non-ASCII characters. ``n_base`` counts
    base phrase matches, ``first_word`` and ``last_word`` are the word offsets of the first and last
    match (0-based; null if none), and ``base_labels`` holds their labels. ``labels`` also includes
    labels from notices and from the ``n_tags`` SPDX tags. Both arrays are sorted and deduplicated.

    ``terms`` names the most restrictive ``LicenseTerms`` detected, and ``score`` is its rank
    divided by the maximum rank; they are null and 0 if nothing is detected. Phrases contained in a
    longer match do not affect them, and "all rights reserved" counts only if no license is granted.
    """
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    scan_result = apply_text_udf(_LicenseScanner(base_phrases, notices).scan, schema)
    return docs.select(doc_id(), scan_result.alias("found")).select("doc_id", "found.*")


def _normalize_separators(text: bytes) -> tuple[str, int]:
    """Return lowercase words delimited and padded by spaces (one char per byte), and their count."""
    words = text.lower().translate(_SEPARATORS_TO_SPACE).split()
    return b" ".join([b"", *words, b""]).decode("latin-1"), len(words)


class _Phrase(NamedTuple):
    words: int
    label: str | None
    base: bool


class _Match(NamedTuple):
    first_word: int
    phrase: _Phrase


class _LicenseScanner:
    def __init__(
        self, base_phrases: Mapping[str, str], notices: Mapping[str, str]
    ) -> None:
        self._tables = (
            ({_SPDX_TAG: None}, False),
            (dict(notices), False),
            (dict(base_phrases), True),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrases, is_base in self._tables:
            for phrase, label in phrases.items():
                normalized, n_words = _normalize_separators(phrase.encode())
                automaton.add_word(normalized, _Phrase(n_words, label, is_base))
        automaton.make_automaton()
        return automaton

    def scan(self, texts: Sequence[bytes]) -> Columns:
        return dict(zip(_FIELDS, zip(*map(self._describe, texts))))

    def _describe(self, text: bytes) -> tuple:
        normalized, n_words = _normalize_separators(text)
        matches = list(self._matches(normalized))
        base_matches = [match for match in matches if match.phrase.base]
        tag_matches = [match for match in matches if match.phrase.label is None]
        grants = [
            *_grants_from_notices(matches),
            *_grants_from_spdx_tags(text, tag_matches),
        ]

        base_labels = {match.phrase.label for match in base_matches}
        detected_terms = {grant.terms for grant in grants}
        terms = max(
            detected_terms - {LicenseTerms.PROPRIETARY} or detected_terms, default=None
        )
        return (
            n_words,
            len(base_matches),
            min((match.first_word for match in base_matches), default=None),
            max((match.first_word for match in base_matches), default=None),
            sorted(base_labels),
            sorted(base_labels.union(*(grant.labels for grant in grants))),
            terms / max(LicenseTerms) if terms else 0.0,
            terms.name.lower() if terms else None,
            len(tag_matches),
        )

    def _matches(self, normalized: str) -> Iterator[_Match]:
        words_seen, prev_end = 0, 0
        for end, phrase in self._automaton.iter(normalized):
            words_seen += normalized.count(" ", prev_end, end)
            prev_end = end
            yield _Match(words_seen - phrase.words, phrase)


def _grants_from_notices(matches: Sequence[_Match]) -> Iterator[LicenseGrant]:
    """Yield a grant for each matched phrase that is not contained in a longer match."""
    max_end = 0
    for start, phrase in sorted(
        matches, key=lambda match: (match.first_word, -match.phrase.words)
    ):
        if phrase.label is not None and start + phrase.words > max_end:
            max_end = start + phrase.words
            yield LicenseGrant(
                frozenset({phrase.label}),
                FAMILIES.get(phrase.label, LicenseTerms.UNKNOWN),
            )


def _grants_from_spdx_tags(
    text: bytes, tag_matches: Sequence[_Match]
) -> Iterator[LicenseGrant]:
    """Evaluate the license expression after each SPDX tag that is followed by a colon."""
    if not tag_matches:
        return
    words = WordSpans([text], LETTERS_AND_DIGITS)
    lowercase_text = words.data.lower().decode("latin-1")
    for start, phrase in tag_matches:
        end = int(words.ends[start + phrase.words - 1])
        if lowercase_text[end] == ":":
            yield evaluate(lowercase_text, end + 1)
