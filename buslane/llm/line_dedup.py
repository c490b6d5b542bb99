"""Remove exact and near-duplicate lines with a deletion-neighborhood join in Spark SQL.

A variant of a line marks ``max_edits`` positions and deletes zero or one character at each. Two
lines are within that edit distance if and only if they share a variant. Because the positions are
part of the variant, all lines that share one are within the threshold of each other. Each line is
therefore compared only with the earliest line for each of its variants, which avoids all-pairs
comparisons regardless of group size.

A line of n characters has 2n + 1 variants for one edit, and almost none of them match, so join
keys are generated coarse to fine. A *span* represents the variants whose last position is between
``lo`` and ``hi``. Its key hashes what they share: the part of the line outside the span. Only
spans whose key also occurs in another line are split further: first into halves, then blocks, then
single positions, whose keys hash complete variants. Equal variants have equal keys at every level,
so this pruning has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslane.llm.corpus import deduplicate_by_doc_id, stage
from buslane.runtime import temporary_stages

_LINE_KEYS = ["doc_id", "line_no"]
_COUNT_COLUMNS = ("n_lines", "n_exact_removed", "n_near_removed")


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_length: int = 20
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then line number. A line is removed if an
    earlier one is identical, or if both have at least ``min_near_length`` characters and differ by
    at most ``max_edits`` insertions, deletions or substitutions. Comparisons use the original
    input, so the earlier line may itself be removed. Blank lines are always kept. Each edit beyond
    the first multiplies the cost by about twice the line length.

    Returns all input columns with ``text`` deduplicated, followed by ``n_lines`` (excluding blank
    lines), ``n_exact_removed`` and ``n_near_removed``, which replace any columns of the same name.
    Null text stays null. See ``corpus.deduplicate_by_doc_id`` for null and duplicate id handling.
    """
    columns = [name for name in docs.columns if name.lower() not in _COUNT_COLUMNS]
    return _strip_duplicate_lines(docs, max_edits, min_near_length).select(
        *_restore_columns(columns), *_COUNT_COLUMNS
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_near_length: int = 20
) -> DataFrame:
    """Like ``dedup_lines``, but keep the input columns and drop documents that lose every line."""
    deduped_df = _strip_duplicate_lines(docs, max_edits, min_near_length)
    retained_df = deduped_df.where(
        "n_lines = 0 OR n_lines > n_exact_removed + n_near_removed"
    )
    return retained_df.select(*_restore_columns(docs.columns))


def _restore_columns(names: list[str]) -> list[Column]:
    return [
        F.col(name) if name == "text" else F.col("row")[name].alias(name)
        for name in names
    ]


def _strip_duplicate_lines(
    docs: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its deduplicated ``text`` and line counts."""
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    docs = deduplicate_by_doc_id(docs)
    with temporary_stages():
        lines_to_keep = stage(
            _select_lines_to_keep(docs, max_edits, min_near_length), lasting=True
        )

    lines = F.col("lines")
    empty_array = F.array().cast("array<int>")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(~_has_content(line), i))
    )
    joined_df = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(lines_to_keep, "doc_id", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("blank", blank_indices)
    )
    kept_indices = F.coalesce("kept", empty_array)
    n_first = F.coalesce("n_first", F.lit(0))
    n_lines = F.coalesce(F.array_size(lines) - F.array_size("blank"), F.lit(0)).cast(
        "long"
    )
    output_lines = F.transform(
        F.sort_array(F.concat(kept_indices, "blank")), lambda i: lines[i]
    )
    return joined_df.select(
        "row",
        F.array_join(output_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_first).alias("n_exact_removed"),
        (n_first - F.array_size(kept_indices)).alias("n_near_removed"),
    )


def _has_content(line: Column) -> Column:
    """Check that a line is not blank. Testing the first character usually avoids the slow trim."""
    return (F.ascii(line) > 32) | (F.btrim(line, F.lit(" \t\v\f\r")) != "")


def _select_lines_to_keep(
    docs: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return each document's count of first-occurrence lines and its ``kept`` line numbers."""
    line = F.col("line")
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(_has_content(line))
    near_eligible = F.lit(max_edits > 0) & (F.length(line) >= min_near_length)
    half_spans = F.when(
        near_eligible, _split_spans(_initial_spans(max_edits), lambda n: n / 2)
    )

    # Exact duplicates are combined map-side, and a digest is shuffled instead of the text.
    first_occurrences = stage(
        lines.withColumn("keys", half_spans["key"])
        .groupBy(F.unhex(F.sha2(line, 256)))
        .agg(F.min(F.struct(*_LINE_KEYS, "keys")).alias("first"))
        .select("first.*")
    )
    half_keys = first_occurrences.select(
        *_LINE_KEYS, F.posexplode("keys").alias("no", "key")
    )
    matches = (
        _filter_duplicate_keys(half_keys)
        .groupBy(*_LINE_KEYS)
        .agg(F.collect_list("no").alias("wanted"))
    )
    matched_spans = F.filter(half_spans, lambda _, i: F.array_contains("wanted", i))
    candidates = stage(
        lines.join(stage(matches), _LINE_KEYS).select(
            *_LINE_KEYS, line, matched_spans.alias("spans")
        )
    )

    near_duplicates = _find_near_duplicate_lines(candidates, max_edits).withColumn(
        "near", F.lit(True)
    )
    kept_indices = F.collect_list(F.when(F.col("near").isNull(), F.col("line_no")))
    flagged_df = first_occurrences.select(*_LINE_KEYS).join(
        near_duplicates, _LINE_KEYS, "left"
    )
    return flagged_df.groupBy("doc_id").agg(
        F.count("*").alias("n_first"), kept_indices.alias("kept")
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return keys of lines that share a variant with an earlier line, verified by edit distance."""
    texts = candidates.select(*_LINE_KEYS, "line")
    blocks = candidates.select(
        *_LINE_KEYS, F.inline(_split_spans(F.col("spans"), F.sqrt))
    )
    variants = stage(
        _filter_duplicate_keys(stage(blocks))
        .groupBy(*_LINE_KEYS)
        .agg(F.collect_list(F.struct("key", "lo", "hi", "deleted")).alias("spans"))
        .join(texts, _LINE_KEYS)
        .select(*_LINE_KEYS, F.inline(_split_spans(F.col("spans"), lambda _: F.lit(1))))
    )
    candidate_pairs = (
        _filter_duplicate_keys(variants, F.min(F.struct(*_LINE_KEYS)).alias("earliest"))
        .where(F.struct(*_LINE_KEYS) != F.col("earliest"))
        .groupBy(*_LINE_KEYS, "earliest")
        .agg(F.min("lo").alias("at"))
    )
    earlier_lines = texts.select(
        F.struct(*_LINE_KEYS).alias("earliest"), F.col("line").alias("other")
    )
    text_pairs = candidate_pairs.join(earlier_lines, "earliest").join(texts, _LINE_KEYS)
    is_near_duplicate = _within_edit_distance(
        F.col("line"), F.col("other"), F.col("at"), max_edits
    )
    return text_pairs.where(is_near_duplicate).select(*_LINE_KEYS).distinct()


def _filter_duplicate_keys(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, and add the given per-key aggregates.

    The keys are materialized first, leaving a plain join in which Spark can split skewed keys.
    """
    key_stats = df.groupBy("key").agg(F.count("*").alias("holders"), *aggregates)
    return df.join(stage(key_stats.where("holders > 1").drop("holders")), "key")


def _line_substring(start: Column, end: Column) -> Column:
    """Return the substring of ``line`` from ``start`` to ``end`` (0-based, end exclusive)."""
    return F.when(start < end, F.substr("line", start + 1, end - start)).otherwise("")


def _span(key: Column, lo: Column, hi: Column, deleted: Column) -> Column:
    return F.struct(
        key.alias("key"), lo.alias("lo"), hi.alias("hi"), deleted.alias("deleted")
    )


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.transform(items, func))


def _initial_spans(max_edits: int) -> Column:
    """Build spans over the rest of ``line`` for each choice of all but the last edit position."""
    end = F.length("line")

    def build_suffix_spans(key: Column, start: Column) -> Column:
        spans = F.array(
            *(_span(key, start, end - deleted, F.lit(deleted)) for deleted in (0, 1))
        )
        return F.filter(spans, lambda span: span.lo <= span.hi)

    def expand_span(span: Column) -> Column:
        return _flat_map(
            F.sequence(span.lo, span.hi),
            lambda pos: build_suffix_spans(
                F.xxhash64(span.key, _line_substring(span.lo, pos)), pos + span.deleted
            ),
        )

    spans = build_suffix_spans(F.lit(0).cast("long"), F.lit(0))
    for _ in range(max_edits - 1):
        spans = _flat_map(spans, expand_span)
    return spans


def _split_spans(spans: Column, width_fn: Callable[[Column], Column]) -> Column:
    """Split each span of ``line`` into subspans of width ``ceil(width_fn(n_positions))``."""

    def split_span(span: Column) -> Column:
        n_positions = span.hi - span.lo + 1
        width = F.ceil(width_fn(n_positions)).cast("int")

        def build_subspan(lo: Column) -> Column:
            hi = F.least(lo + width - 1, span.hi)
            prefix = _line_substring(span.lo, lo)
            suffix = _line_substring(hi + span.deleted, span.hi + span.deleted)
            key = F.xxhash64(span.key, n_positions, lo - span.lo, prefix, suffix)
            return _span(key, lo, hi, span.deleted)

        return F.transform(F.sequence(span.lo, span.hi, width), build_subspan)

    return _flat_map(spans, split_span)


def _within_edit_distance(
    left: Column, right: Column, pos: Column, max_edits: int
) -> Column:
    """Check that the edit distance is at most ``max_edits``, given a possible edit at ``left[pos]``.

    A common prefix or suffix does not affect the distance. Both are stripped first because the
    built-in ``levenshtein`` takes quadratic time on long lines.
    """
    min_len = F.least(F.length(left), F.length(right))
    prefix_len = F.when(F.left(left, pos) == F.left(right, pos), pos).otherwise(0)
    remaining = F.greatest(F.lit(0), min_len - pos - 1)
    suffix_len = F.when(
        F.right(left, remaining) == F.right(right, remaining), remaining
    ).otherwise(0)
    trimmed = (
        F.substr(line, prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        for line in (left, right)
    )
    return F.levenshtein(*trimmed, max_edits) >= 0
