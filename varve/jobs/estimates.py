"""Approximate jobs that trade a small, known error for much lower cost on very large replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.functions.values import all_not_null
from varve.jobs import bank
from varve.operators import sketches
from varve.operators.bloom import BloomFilter
from varve.operators.merge import get_closure_keys
from varve.spec import STANDARD


def approx_partition_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loan and customer counts per end month and overall, with about 1% error."""
    loans = bank.read(spark, data_dir, "loan_replica")
    columns_by_alias = {"approx_ids": "id", "approx_holders": "holder_id"}
    estimates = sketches.estimate_distinct_counts(
        loans, STANDARD.to_month, columns_by_alias
    )
    scope = F.when(F.col("is_total"), "all").otherwise("month").alias("row_scope")
    return format_date_columns(
        estimates.select(scope, STANDARD.to_month, "row_count", *columns_by_alias)
    )


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime percentiles per product, which indicate the merge lookback."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return sketches.estimate_lifetime_percentiles(loans, ["product"], [50, 90, 99])


def approx_superseded_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag open account rows the increment may close, using a Bloom filter of its closure keys."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    key = STANDARD.version_key
    closure_keys = get_closure_keys(increment).filter(all_not_null(key))
    approx_key_count = closure_keys.agg(
        F.approx_count_distinct(F.xxhash64(*key))
    ).first()[0]
    bloom_filter = BloomFilter.of(closure_keys, key, approx_key_count)
    return format_date_columns(
        bloom_filter.flag(snapshot.filter(STANDARD.is_open).select(key), "candidate")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys: values in at least `share` of loan rows, which skew joins and file sizes."""
    loans = bank.read(spark, data_dir, "loan_replica")
    hot_keys = sketches.find_frequent_values(
        loans, ["id", "holder_id", "branch_id", "eff_from_dt"], share
    )
    return hot_keys.withColumnsRenamed(
        {"value": "key_value", "row_count": "approx_rows"}
    )


# DuckDB reference queries that the tests use to validate the jobs' output.

FREQUENT_VALUES_SQL = """
    SELECT column_name, key_value, count(*) AS approx_rows
    FROM (
        UNPIVOT (
            SELECT COLUMNS('^(id|holder_id|branch_id|eff_from_dt)$')::VARCHAR FROM loan_replica)
        ON COLUMNS(*) INTO NAME column_name VALUE key_value)
    GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM loan_replica)"""
