"""Repartition skewed data by key in a single shuffle.

Pre-aggregating all rows before a window would bound the size of every key, but costs a second
full shuffle. Only hot keys need it, so they are identified from sampled row counts.
The estimate only determines which rows are pre-aggregated; it does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.partitioning import partition_by_key

ESTIMATE_FROM_SHARE = 0.01
HOT_ROWS = 2_000
MOST_LISTED_KEYS = 1_000
ROWS_PER_TASK = 1_000_000


def repartition_with_preaggregation(
    rows: DataFrame, keys: Sequence[str], preaggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition `rows` by key, so that windows and aggregations per key need no further shuffle.

    Hot-key rows go through `preaggregate` first, which must reduce them to a bounded number of
    rows that have the same columns and are equivalent for the caller. The partition count scales
    with the row count, so partitions do not grow with the input.
    """
    is_hot, row_count = _estimate_skew(rows, keys)
    return partition_by_key(
        rows.filter(~is_hot).unionByName(preaggregate(rows.filter(is_hot))),
        keys,
        row_count,
    )


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching the rows of the most frequent keys. Triggers a Spark job.

    Matches all rows if too many keys exceed `ROWS_PER_TASK` to list them individually.
    """
    return _estimate_skew(rows, keys)[0]


def _estimate_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[Column, float]:
    """Compute the `is_hot_key` predicate and an estimated total row count in one job."""
    key_hash = F.xxhash64(*keys)
    key_counts = dict(
        rows.sample(ESTIMATE_FROM_SHARE, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .agg((F.count("*") / ESTIMATE_FROM_SHARE).alias("size"))
        .filter(F.col("size") >= HOT_ROWS)
        .orderBy(F.desc("size"))
        .take(MOST_LISTED_KEYS + 1)
    )
    row_count = key_counts.pop(None, 0)
    if len(key_counts) == MOST_LISTED_KEYS and min(key_counts.values()) > ROWS_PER_TASK:
        return F.lit(True), row_count
    return key_hash.isin(list(key_counts)), row_count
