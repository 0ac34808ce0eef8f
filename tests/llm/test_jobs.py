from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    collect_multiset,
    make_edge_case_corpus,
)
from tests.support import run_concurrently
from varve.llm import jobs
from varve.sources.scratch import materialize

TABLES = ("documents", "labels", "embeddings")
REFERENCE_SQL_BY_JOB = {
    jobs.identical_documents: jobs.IDENTICAL_DOCUMENTS_SQL,
    jobs.nearest_vectors: jobs.NEAREST_VECTORS_SQL,
    jobs.near_duplicate_groups: jobs.NEAR_DUPLICATE_GROUPS_SQL,
}
JOBS_WITHOUT_REFERENCE_SQL = [
    jobs.toxicity_scores,
    jobs.personal_data,
    jobs.sequence_plan,
    jobs.without_similar_lines,
    jobs.without_repeated_passages,
    jobs.token_ids,
    jobs.repeated_bytes,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, medium_lake, job):
    conn = duckdb.connect()
    for table in TABLES:
        conn.read_parquet(f"{medium_lake}/{table}.parquet").create_view(table)
    expected = conn.sql(REFERENCE_SQL_BY_JOB[job])
    result_df = job(spark, medium_lake)
    types = [str(dtype).lower() for dtype in expected.types]
    types = [
        {"varchar": "string", "integer": "int"}.get(dtype, dtype) for dtype in types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    assert collect_multiset(result_df, "*") == Counter(expected.fetchall())


@pytest.fixture(scope="module")
def ids_returned(request, spark, small_lake, tmp_path_factory):
    corpus_dirs = {
        corpus: tmp_path_factory.mktemp(corpus) for corpus in ("empty", "broken")
    }
    # Synthetic data: invalid UTF-8 text, plus nulls in every column.
    texts = pa.array([b"caf\xe9 \xff " * 20, b"caf\xe9 \xff " * 20, b"\xe2\x82", None])
    malformed = {"doc_id": [1, None, 3, 4], "text": texts.view(pa.string())}
    for table in TABLES:
        schema = pq.read_schema(f"{small_lake}/{table}.parquet")
        arrow_table = pa.table(
            [malformed.get(f.name, pa.nulls(4, f.type)) for f in schema], schema=schema
        )
        pq.write_table(arrow_table, corpus_dirs["broken"] / f"{table}.parquet")
        pq.write_table(schema.empty_table(), corpus_dirs["empty"] / f"{table}.parquet")

    def run_job(job, corpus: str) -> Counter:
        return Counter(job(spark, str(corpus_dirs[corpus])).toArrow()[0].to_pylist())

    yield from run_concurrently(request, run_job, "job", "corpus")


@pytest.mark.parametrize("job", [*REFERENCE_SQL_BY_JOB, *JOBS_WITHOUT_REFERENCE_SQL])
@pytest.mark.parametrize("corpus", ["empty", "broken"])
def test_empty_and_malformed_tables_yield_one_row_per_document(
    ids_returned, job, corpus
):
    has_rows = corpus == "broken" and job is not jobs.nearest_vectors
    assert ids_returned[job, corpus].result() == Counter(
        [1, None, 3, 4] if has_rows else []
    )


def test_true_positives_exceed_errors_on_held_out_labels(spark, medium_lake):
    scored_df = jobs.toxicity_scores(spark, medium_lake)
    rows = scored_df.join(jobs.read(spark, medium_lake, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]


def test_every_pipeline_stage_takes_effect(spark, medium_lake):
    # Synthetic data: a toxic text, duplicates, rewrapped lines, an email address, and edge cases.
    words = TextGenerator(7).words(300)
    injected = {
        -101: "you stupid worthless idiot, you pathetic moron",
        -109: "A line of its own.\n" + " ".join(words),
        -108: "A line of its own.\nWrite to kim@example.com soon.",
        -107: " ".join(words),
        -106: " ".join(words[:150]) + "\n" + " ".join(words[150:]),
    }
    edge_cases = [
        (doc_id and doc_id + 10_000, text) for doc_id, text in make_edge_case_corpus(1)
    ]
    ids, texts = zip(*injected.items(), *edge_cases)
    synthetic_df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    docs = jobs.read(spark, medium_lake).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert set(collect_multiset(docs, *CONFLICTING_COLUMNS)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }
        docs = materialize(stage(spark, docs, medium_lake)).rows
        stage_outputs.append(
            {row.doc_id: row.text for row in docs.collect() if row.doc_id in injected}
        )
    dropped_ids = [set(injected) - set(output) for output in stage_outputs[:3]]
    assert dropped_ids == [{-101}, {-101, -107}, {-101, -107, -106}]
    assert (
        stage_outputs[3]
        == stage_outputs[4]
        == {-109: injected[-109], -108: "Write to <EMAIL> soon."}
    )
