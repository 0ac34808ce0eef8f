"""Approximate statistics and sampling for very large tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.spec import STANDARD, HistorySpec

# 2^14 registers give a standard error of 0.8% with an 8 kB sketch.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_counts(
    df: DataFrame, by: str, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per group and overall; `is_total` marks the grand total row.

    `columns_by_alias` maps output names to integer or string columns. Totals come from the
    union of the per-group HyperLogLog sketches, so the table is scanned once.
    """
    sketches = [
        F.hll_sketch_agg(column, _HLL_PRECISION).alias(name)
        for name, column in columns_by_alias.items()
    ]
    groups = df.groupBy(by).agg(F.count("*").alias("row_count"), *sketches)
    overall = groups.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in columns_by_alias],
    )
    combined = groups.withColumn("is_total", F.lit(False)).unionByName(
        overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    return combined.withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns_by_alias}
    )


def estimate_lifetime_percentiles(
    history: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Summarise the duration of ended versions per group as `max_days` and `p<percentile>_days`."""
    days = F.datediff(spec.valid_to, spec.valid_from)
    fractions = [percentile / 100 for percentile in percentiles]
    groups = (
        history.filter((days >= 0) & ~spec.never_ends)
        .groupBy(*by)
        .agg(
            F.count("*").alias("versions"),
            F.max(days).alias("max_days"),
            F.percentile_approx(days, fractions, _QUANTILE_ACCURACY).alias("_found"),
        )
    )
    percentile_columns = {
        f"p{percentile}_days": F.col("_found")[i]
        for i, percentile in enumerate(percentiles)
    }
    return groups.withColumns(percentile_columns).drop("_found")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return non-null values with relative frequency >= `min_support`, as strings with row counts.

    The first pass (Misra-Gries) keeps 2 / `min_support` counters per column and has no false
    negatives. The second pass counts only those candidates, so the data collected and shuffled
    is bounded by `min_support` rather than by table size.
    """
    summary = df.stat.freqItems(list(columns), min_support / 2)
    candidate_hashes = [
        F.transform(name, lambda value: F.xxhash64(value)) for name in summary.columns
    ]
    candidate_strings = [
        F.when(F.xxhash64(name).isin(candidates), F.col(name).cast("string")).alias(
            name
        )
        for name, candidates in zip(columns, summary.select(candidate_hashes).first())
    ]
    return (
        df.select(candidate_strings)
        .unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") / df.agg(F.count("*")).scalar() >= min_support)
    )


def in_key_sample(
    fraction: float, seed: int = 0, spec: HistorySpec = STANDARD
) -> Column:
    """Match all rows for about `fraction` of the keys, deterministically across tables and runs."""
    key_strings = [F.col(key).cast("string") for key in spec.keys]
    scaled_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_strings), 11
    ) / float(2**53)
    return spec.has_key & (scaled_hash < fraction)
