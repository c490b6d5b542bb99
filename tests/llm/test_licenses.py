from __future__ import annotations

import random
import re

import pytest

from buslane.llm import licenses
from buslane.llm.license_expressions import LicenseTerms, evaluate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_docs_df,
    with_conflicting_columns,
)


def reference_license_matches(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for phrase, label in licenses.BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "expression, labels, terms",
    [
        ("MIT", "mit", LicenseTerms.PERMISSIVE),
        ("MIT OR GPL-3.0-or-later */", "gpl mit", LicenseTerms.PERMISSIVE),
        ("MIT AND GPL-2.0+ is what we chose", "gpl mit", LicenseTerms.COPYLEFT),
        ("MIT OR Apache-2.0 AND GPL-2.0", "apache gpl mit", LicenseTerms.PERMISSIVE),
        ("(MIT OR Apache-2.0) AND GPL-2.0", "apache gpl mit", LicenseTerms.COPYLEFT),
        (
            "ISC AND GPL-2.0 WITH Classpath-exception-2.0",
            "gpl isc",
            LicenseTerms.WEAK_COPYLEFT,
        ),
        ("CC-BY-NC-SA-4.0\nOR MIT", "cc-by-nc", LicenseTerms.LIMITED_USE),
        ("LicenseRef-Own", "unknown", LicenseTerms.UNKNOWN),
        ("(MIT OR GPL-2.0", "gpl mit unknown", LicenseTerms.UNKNOWN),
        ("MIT AND", "mit unknown", LicenseTerms.UNKNOWN),
        ("", "unknown", LicenseTerms.UNKNOWN),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, terms):
    grant = evaluate(expression.lower())
    assert (sorted(grant.labels), grant.terms) == (labels.split(), terms)


def test_deep_nesting_does_not_hit_recursion_limit():
    assert (
        evaluate("(" * 50_000 + "mit" + ")" * 50_000).terms == LicenseTerms.PERMISSIVE
    )


def test_base_phrase_scan_matches_reference(spark):
    rng = random.Random(0)
    tokens = "MIT mit License license, Apache General public\n licenseé émit _ - Lesser".split(
        " "
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(tokens, k=40)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    scanned = licenses.scan_licenses(
        with_conflicting_columns(make_docs_df(spark, rows))
    ).collect()

    assert len(scanned) == len(rows)
    for row in scanned:
        assert row[1:6] == reference_license_matches(dict(rows)[row.doc_id])
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1


def test_notices_and_spdx_tags_determine_license_terms(spark):
    # These license notices are synthetic test data.
    cases = {
        "Nothing to see.": ([], None),
        "é // SPDX-License-Identifier: GPL-2.0 OR MIT\nint x;": (
            ["gpl", "mit"],
            "permissive",
        ),
        "Under the GNU Lesser General\n * Public License.": (
            ["gpl", "lgpl"],
            "weak_copyleft",
        ),
        "All rights reserved.": (["proprietary"], "proprietary"),
        "All rights reserved. MIT License": (["mit", "proprietary"], "permissive"),
        "CC BY-NC 4.0; code: Apache License": (["apache", "cc-by-nc"], "limited_use"),
        "Add an SPDX license identifier": ([], None),
    }
    scanned = collect_by_doc_id(
        licenses.scan_licenses(make_docs_df(spark, enumerate(cases)))
    )
    assert [(row.labels, row.terms) for _, row in sorted(scanned.items())] == list(
        cases.values()
    )
