"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import cProfile
import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from buslane.runtime import create_local_df

_SYLLABLES = "ba be ché da do fi gu ka le mi no ña pö ra se ti vu ßa".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "line lines line_no row rank key keys count size bucket label score kept blank digest length "
    "features item_id similarity n_lines n_words verdict found held_out component_id piece a.b"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int, per_line: int = 14) -> str:
    tokens = words(seed, num_words)
    lines = (
        tokens[start : start + per_line] for start in range(0, num_words, per_line)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def with_changed_words(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["xa", "xe", f"x{seed}"])
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\v\f",
    "one",
    "ONE",
    "two words",
    "a\x00b \x00 c\x1fd e f g",
    "ÀÉÎ İı ΣΑΣ 日本語 😀😀 é <|endoftext|>",
    "same line\nsame line\r\nsame line\n \n \n",
    "go " * 80,
    "z" * 5_000,
    "z" * 4_999,
    "\x00" * 70,
    "\x00" * 60 + "end",
    generate_text(900, 30_000, per_line=10_000),
    generate_text(900, 30_000, per_line=10_000)[:-2] + "!.",
]


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def assign_doc_ids(texts: Sequence[str | None]) -> dict[int, str | None]:
    """Assign shuffled document IDs, including negative values and the int64 limits."""
    ids = [(i - 5) * 3_000_000_019 for i in range(len(texts) - 2)] + [
        -(2**63),
        2**63 - 1,
    ]
    random.Random(len(texts)).shuffle(ids)
    return dict(zip(ids, texts))


def make_edge_case_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts`` with added edge cases.

    Adds a duplicate row, a null text under an existing ID, a null ID and conflicting columns.
    """
    existing_id = next(doc_id for doc_id, text in texts.items() if text)
    extra_rows = [
        (existing_id, texts[existing_id]),
        (existing_id, None),
        (None, texts[existing_id]),
    ]
    return with_conflicting_columns(make_docs_df(spark, [*texts.items(), *extra_rows]))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(result: DataFrame) -> dict[int, Row]:
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def count_function_calls(func: Callable, *args: object) -> int:
    """Count the function calls made while running ``func``, as a timing-independent cost metric."""
    profiler = cProfile.Profile()
    profiler.runcall(func, *args)
    return sum(entry.callcount for entry in profiler.getstats())
