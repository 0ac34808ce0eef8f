"""Jobs that run each operator on a full corpus table, with reference SQL for some of them.

The data directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic) for a
subset of the documents, and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import sentence_pieces
from varve.llm.corpus import text_or_empty
from varve.llm.exact_dedup import find_exact_duplicates
from varve.llm.line_dedup import remove_similar_lines
from varve.llm.near_dedup import NearDuplicateDetector
from varve.llm.packing import pack_lengths, word_count
from varve.llm.piece_model import PieceModel
from varve.llm.pii import PiiDetector
from varve.llm.pii_examples import generate_synthetic_examples
from varve.llm.pii_patterns import PII_TYPES
from varve.llm.suffix_dedup import deduplicate_substrings
from varve.llm.top_k import quantise, top_k
from varve.llm.toxicity import ToxicityModel
from varve.llm.unit_dedup import deduplicate_text_units

TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return true for the third of the documents held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    return ToxicityModel.fit(
        docs, read(spark, data_dir, "labels").filter(~is_held_out())
    )


def duplicate_cluster_id() -> Column:
    """Return a hash of the text, so exact duplicates get the same cluster id."""
    return F.xxhash64(text_or_empty())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read(spark, data_dir)
    scored = fit_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the strict pattern matches."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_strict_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(strict_spans, lambda span: span["kind"] == pii_type)
        ).cast("bigint")

    strict_spans = F.filter("pii", lambda span: span["certain"])
    pii_df = PiiDetector.fit(generate_synthetic_examples()).find(read(spark, data_dir))
    return pii_df.select(
        "doc_id",
        *[
            count_strict_spans(pii_type).alias(f"n_{pii_type}")
            for pii_type in PII_TYPES
        ],
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed training sequence of 1,024 words."""
    return pack_lengths(
        read(spark, data_dir), word_count(), F.col("source"), duplicate_cluster_id()
    )


def without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    cleaned = remove_similar_lines(read(spark, data_dir))
    removed_count = F.size("removed_lines").cast("bigint").alias("n_removed_lines")
    return cleaned.select("doc_id", "text", removed_count, "removed_lines")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and clause sequences that occur earlier in the corpus from every document."""
    cleaned = deduplicate_text_units(read(spark, data_dir))
    return cleaned.select("doc_id", "text", *_span_metrics(), "removed_spans")


def token_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize every document and report whether it round-trips through decoding.

    The model defaults to `piece_bpe_32k.model` in the directory given by TOKENIZER_DIR.
    """
    model = PieceModel.load(
        model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    encoded = sentence_pieces.encode(read(spark, data_dir), model)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics after removing 50-byte substrings found in earlier documents."""
    return deduplicate_substrings(read(spark, data_dir), min_length=50).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        *_span_metrics(),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches for every 20th vector, with components quantised to steps of 1/64."""
    vectors = quantise(read(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept from its group of exact duplicates."""
    return find_exact_duplicates(
        read(spark, data_dir), text_sha256=F.sha2(text_or_empty(), 256)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents with at least 80% Jaccard similarity on four-word shingles."""
    return NearDuplicateDetector(shingle_words=4).groups(read(spark, data_dir))


def _span_metrics() -> list[Column]:
    zero = F.lit(0).cast("bigint")
    removed_bytes = F.aggregate(
        "removed_spans", zero, lambda acc, s: acc + s["end"] - s["start"]
    )
    return [
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    ]


IDENTICAL_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle
    FROM places
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
