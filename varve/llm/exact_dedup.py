"""Exact text deduplication by progressive refinement, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.corpus import doc_id, text_or_empty
from varve.operators.bloom import KEYS_PER_BLOCK, BloomFilter
from varve.operators.joins import splittable_join
from varve.sources.scratch import materialize

# Caps each Bloom filter at 16 MB. Extra keys only add false positives, which the exact step resolves.
_SCREEN_KEYS = 250_000 * KEYS_PER_BLOCK


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 128, **extra_columns: Column
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and any `extra_columns` for each row.

    Texts are grouped by length, then by a hash of their first `prefix_chars` characters, then by
    SHA-256. Each step only processes the duplicate candidates from the previous one, so unique
    texts are rarely hashed in full, and text is never shuffled.

    Among identical texts, the row with the largest id is kept. Null text is treated as empty.
    Duplicate rows all count towards `group_size` and get the same `kept` value. A row with a null
    id is kept only if no identical text has an id. Texts of any length are compared in full, empty
    input gives an empty result, and other columns are ignored.
    """
    text = F.col("text")
    extra_exprs = [expr.alias(name) for name, expr in extra_columns.items()]
    rows = docs.select(
        doc_id(),
        text_or_empty().alias("text"),
        F.struct(*extra_exprs).alias("carried"),
        F.lit(True).alias("shared"),
    )
    length = F.octet_length(text)
    for key in (length, F.xxhash64(length, F.substring(text, 1, prefix_chars))):
        rows = _refine_candidates(rows, key)

    digest = F.when(F.col("shared"), F.unhex(F.sha2(text, 256)))
    hashed = rows.select("doc_id", "carried", digest.alias("digest"))
    duplicate_groups = (
        rows.filter("shared")
        .groupBy(digest.alias("digest"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return splittable_join(hashed, duplicate_groups, ["digest"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "carried.*",
    )


def _refine_candidates(rows: DataFrame, key: Column) -> DataFrame:
    """Narrow `shared` to candidates with a duplicate `key`, plus Bloom filter false positives."""
    keyed = rows.withColumn("key", F.when(F.col("shared"), key)).drop("shared")
    key_counts = rows.filter("shared").groupBy(key.alias("key")).count()
    duplicate_keys = materialize(key_counts.filter(F.col("count") > 1).select("key"))
    bloom_filter = BloomFilter.of(
        duplicate_keys.rows, ["key"], min(duplicate_keys.count, _SCREEN_KEYS)
    )
    is_candidate = F.col("shared") & F.col("key").isNotNull()
    return (
        bloom_filter.flag(keyed, "shared")
        .withColumn("shared", is_candidate)
        .drop("key")
    )
