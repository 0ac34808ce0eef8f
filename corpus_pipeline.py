"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. All but the last
preserve the columns of `docs`, regardless of their names. Stages never truncate text, return empty
output for empty input, and never drop a row for having a null ID or null or blank text. Duplicate
rows pass through until near-deduplication, which keeps one row per ID. Ties go to the smaller ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import jobs
from varve.llm.corpus import get_unused_column_name
from varve.llm.line_dedup import remove_similar_lines
from varve.llm.near_dedup import NearDuplicateDetector
from varve.llm.packing import pack_documents
from varve.llm.pii import PiiDetector
from varve.llm.pii_examples import generate_synthetic_examples
from varve.sources.scratch import materialize, scratch_scope, get_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`. Keep all if it is empty."""
    score_col = get_unused_column_name(docs, "score")
    scored_df = jobs.fit_toxicity_model(spark, docs, sf_dir).score(docs, score_col)
    return scored_df.filter(F.col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result."""
    removed_col = get_unused_column_name(docs, "removed_lines")
    cleaned_df = remove_similar_lines(docs, name=removed_col)
    became_blank = (F.size(removed_col) > 0) & ~F.col("text").rlike(r"\S")
    return _refresh_n_chars(cleaned_df.filter(~became_blank).drop(removed_col))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group. Blank documents are all kept."""
    return NearDuplicateDetector().drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return _refresh_n_chars(PiiDetector.fit(generate_synthetic_examples()).redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into pieces and assign each non-blank piece a position in a training sequence."""
    return pack_documents(docs, F.col("source"), jobs.duplicate_cluster_id())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each to Parquet in the shared scratch folder."""
    docs = jobs.read(spark, sf_dir)
    scratch_dir = get_scratch_folder(spark)
    previous = None
    for _, stage in STAGES:
        with scratch_scope(spark):
            materialized = materialize(stage(spark, docs, sf_dir), scratch_dir)
        if previous:
            previous.folder.discard()
        docs, previous = materialized.rows, materialized
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
