"""Tests for the built-in jobs and the pipeline, using the sample corpus and synthetic tables."""

from __future__ import annotations

import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from buslane.llm import corpus, queries
from buslane.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

CLASSIFIED_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
PACKED_SCHEMA = (
    "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint"
)
LEADING_COLUMNS = {
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.quality_scores: CLASSIFIED_SCHEMA,
    queries.deduplicated_lines: "doc_id:bigint,text:string",
    queries.packed_pieces: PACKED_SCHEMA,
    queries.deduplicated_substrings: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.license_findings: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
    queries.toxicity_scores: CLASSIFIED_SCHEMA,
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.near_duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    corpus_pipeline.run: PACKED_SCHEMA,
}


def write_corpus(corpus_dir: Path, docs: DataFrame, benchmark_texts: list[str]) -> str:
    spark = docs.sparkSession
    tables = {
        "documents": docs,
        "labels": create_local_df(spark, [], "doc_id long, quality int, toxic int"),
        "benchmark": create_local_df(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(root_session, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), make_docs_df(root_session, []), []
    )


@pytest.mark.parametrize("run", LEADING_COLUMNS, ids=lambda run: run.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, run):
    result = run(spark, empty_corpus)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[run]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    "run", [queries.deduplicated_lines, queries.near_duplicate_groups]
)
def test_jobs_match_reference_sql(spark, sample_dir, run):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.get_reference_sql(run.__name__))
        result = run(spark, sample_dir)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "run, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_rows(spark, sample_dir, run, label):
    rows = (
        run(spark, sample_dir)
        .join(corpus.labels(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(1, 30, 30)
    footer = generate_text(2, 12)
    body = generate_text(3, 300, per_line=100)
    texts = {
        1: f"{body}\n{footer}",
        2: "spam " * 90,
        3: f"{generate_text(4, 80)}\n{footer}!",
        4: f"{body}\n{footer}",
        5: body.replace(".", " indeed."),
        6: f"{generate_text(5, 70)} {benchmark_text}",
        7: generate_text(6, 3_000),
        8: None,
    }
    rows = [*texts.items(), (7, texts[7]), (None, generate_text(7, 60))]
    docs = with_conflicting_columns(make_docs_df(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    corpus_dir = write_corpus(tmp_path, docs, [benchmark_text])

    doc_ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_df = corpus.stage(stage_fn(spark, docs, corpus_dir))
        assert stage_df.dtypes == docs.dtypes
        docs = stage_df
        doc_ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert doc_ids_by_stage == [
        {1, 3, 4, 5, 6, 7, None},
        {1, 3, 5, 6, 7},
        {1, 3, 6, 7},
        {1, 3, 7},
    ]
    assert (collect_by_doc_id(docs)[3].text, collect_by_doc_id(docs)[3].n_chars) == (
        generate_text(4, 80),
        len(generate_text(4, 80)),
    )

    packed = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(packed.collect()) == sorted(queries.pack_documents(docs).collect())


def test_jobs_handle_invalid_utf8(spark, tmp_path):
    # Deliberately append invalid UTF-8 bytes to the texts.
    corrupted_text = F.concat(
        F.col("text").cast("binary"), F.lit(b" \xff\x80 \xe2\x82")
    ).cast("string")
    docs = make_docs_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS[:8], generate_text(1, 60), generate_text(1, 60)]),
    )
    corpus_dir = write_corpus(
        tmp_path, docs.withColumn("text", corrupted_text), [generate_text(1, 20)]
    )
    for run in list(LEADING_COLUMNS)[:-1]:
        assert run(spark, corpus_dir).select(F.xxhash64("*")).distinct().count() == 10
