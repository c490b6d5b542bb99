"""Predefined jobs that run each operator with production settings on a directory of corpus tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.llm import (
    corpus,
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    line_dedup,
    packing,
    quality_ranker,
    quality_rules,
    substring_dedup,
    tokenization,
    toxicity,
)

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 2048

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Folds held out from model training, as arguments to ``corpus.in_fold``.
CLASSIFIER_FOLD = (0, 5)
LANGUAGE_MODEL_FOLD = (2, 7)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest item."""
    docs = corpus.read_documents(spark, data_dir)
    benchmark_df = corpus.read_benchmark(spark, data_dir)
    return decontamination.flag_contaminated(docs, benchmark_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned quality score and whether its label was held out."""
    docs = corpus.read_documents(spark, data_dir)
    labels = _load_training_labels(spark, data_dir, "quality")
    scored_df = quality_ranker.score_quality(docs, labels, QUALITY_THRESHOLD)
    held_out = corpus.in_fold(*CLASSIFIER_FOLD).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted", "strength")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return line_dedup.dedup_lines(
        corpus.read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(corpus.read_documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Build the packing manifest for ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokenization.get_tokenizer_path(TOKENIZER)
    pieces_df = tokenization.tokenize_and_split(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication statistics and a digest of the remaining text per document."""
    return substring_dedup.dedup_substrings(
        corpus.read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and how restrictive they are."""
    return licenses.scan_licenses(corpus.read_documents(spark, data_dir)).withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned toxicity score and whether its label was held out."""
    docs = corpus.read_documents(spark, data_dir)
    model = toxicity.train(docs, _load_training_labels(spark, data_dir, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        corpus.in_fold(*CLASSIFIER_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return quality_rules.judge(corpus.read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and number of direct matches."""
    return jaccard_join.find_near_duplicate_groups(
        corpus.read_documents(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the unigram and hidden Markov models."""
    docs = corpus.read_documents(spark, data_dir)
    return language_model.score_texts(docs, corpus.in_fold(*LANGUAGE_MODEL_FOLD))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that computes the named job's expected result from the corpus tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    train_df = corpus.labels(spark, data_dir).where(~corpus.in_fold(*CLASSIFIER_FOLD))
    return train_df.select("doc_id", F.col(label_col).alias("label"))
