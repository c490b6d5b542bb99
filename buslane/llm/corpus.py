"""Corpus table readers and shared helpers for document ids, labels and staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.runtime import materialize, session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that training data must not contain: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (F.crc32(doc_id().cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one with the lexicographically
    greatest text is kept. Texts are shuffled only if there are duplicate ids.
    """
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    max_rows_per_id = valid_df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if (max_rows_per_id or 1) == 1:
        return valid_df
    sort_key = F.struct("text", F.struct("*").cast("string"))
    ranked_df = valid_df.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("rank")
    )
    return (
        ranked_df.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def sample_by_label(
    labels_df: DataFrame, docs_df: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents for each ``label``, 0 and 1, by a hash of the id.

    Other label values are ignored, as are ids that are missing from ``docs_df`` or have
    conflicting labels.
    """
    consistent_labels_df = stage(
        labels_df.select(doc_id(), F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .join(docs_df.select(doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    negatives_df, positives_df = (
        consistent_labels_df.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (0, 1)
    )
    return negatives_df.unionByName(positives_df)


def stage(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame in the shared directory and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, lasting)
