"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve their input columns,
including extra ones. Empty input produces empty output. Stages that compare or split documents
handle null and duplicate IDs as described in ``buslane.llm.corpus.deduplicate_by_doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.llm import (
    corpus,
    decontamination,
    jaccard_join,
    line_dedup,
    queries,
    quality_rules,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or symbol-heavy documents, including those with null or empty text."""
    return quality_rules.filter_by_rules(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left.

    ``n_chars`` is recomputed if present. Null and blank texts pass through unchanged.
    """
    deduplicated = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Texts without words are never grouped."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.filter_uncontaminated(
        docs, corpus.read_benchmark(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. Null or empty text becomes a single end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = corpus.stage(stage_fn(spark, docs, sf_dir))
    return docs
