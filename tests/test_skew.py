"""Tests that the separate code path for hot keys gives the same results as the regular path."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    Version,
    to_multiset,
    connect_duckdb,
    create_df,
    get_physical_plan,
    settings,
    get_shuffle_partition_counts,
)
from varve.jobs import auditing, dimensions, history, loading, marts
from varve.operators import audit, series, skew

JAN, FEB, MAR = (date(2024, month, 10) for month in (1, 2, 3))

GROUPING_JOBS = {
    auditing.duplicate_version_keys: auditing.DUPLICATE_KEYS_SQL,
    auditing.validity_overlaps: auditing.OVERLAPS_SQL,
    auditing.validity_gaps: auditing.GAPS_SQL,
    auditing.uncovered_references: auditing.UNCOVERED_LOANS_SQL,
    dimensions.infer_missing_holders: dimensions.MISSING_HOLDER_PERIODS_SQL,
    history.attribute_change_log: history.ATTRIBUTE_CHANGES_SQL,
    history.status_transitions: history.STATUS_MATRIX_SQL,
    history.rechain_validity: history.RECHAINED_LOANS_SQL,
    history.collapse_unchanged_versions: history.COLLAPSED_LOANS_SQL,
    loading.versions_from_changelog: loading.CARD_VERSIONS_SQL,
    marts.month_end_mart: marts.MONTH_END_TOTALS_SQL,
    marts.daily_portfolio: marts.DAILY_TOTALS_SQL,
    marts.average_daily_balance: marts.MONTHLY_BALANCES_SQL,
}


@pytest.fixture
def four_rows_are_hot(monkeypatch) -> None:
    monkeypatch.setattr(skew, "ESTIMATE_FROM_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 4)


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return skewed data where a third of the rows have key 0 and another third a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return spark.range(90_000).select(
        key.alias("key"), (F.col("id") % 7).alias("value")
    )


@pytest.mark.parametrize("job", GROUPING_JOBS, ids=lambda job: job.__name__)
def test_results_match_reference_sql_with_many_hot_keys(
    spark, messy_lake, four_rows_are_hot, job
):
    expected = connect_duckdb(messy_lake).sql(GROUPING_JOBS[job]).fetchall()
    assert to_multiset(job(spark, messy_lake)) == to_multiset(expected)


def test_hot_key_overlaps_include_equal_periods_but_not_exact_duplicates(
    spark, four_rows_are_hot
):
    rows = [Version(1, JAN, FEB, change_no=change_no) for change_no in (1, 2, 2)]
    rows += [Version(1, MAR, change_no=3)] * 2
    assert to_multiset(audit.find_overlaps(create_df(spark, rows))) == to_multiset(
        [(1, JAN, FEB, 2)]
    )


def test_only_hot_keys_are_preaggregated(lopsided):
    repartitioned_df = skew.repartition_with_preaggregation(
        lopsided.union(lopsided), ["key"], lambda df: df.distinct()
    )
    counts_by_key = dict(repartitioned_df.groupBy("key").count().collect())
    assert (counts_by_key.pop(0), counts_by_key.pop(None)) == (7, 7)
    assert list(counts_by_key.values()) == [2] * 30_000


def test_shuffle_partitions_scale_with_version_count_without_changing_averages(spark):
    def compute_averages(num_keys: int) -> DataFrame:
        template_df = create_df(spark, [Version(0, JAN, MAR)]).drop("id")
        df = (
            spark.range(num_keys)
            .withColumn("amount", F.col("id") % 7)
            .crossJoin(template_df)
        )
        return series.compute_monthly_averages(df, JAN, MAR, "amount")

    expected = to_multiset(compute_averages(20_000))
    with settings(spark, {"spark.varve.taskRows": "1000"}):
        (small_count,), (large_count,) = (
            get_shuffle_partition_counts(compute_averages(num_keys), "id")
            for num_keys in (20_000, 400_000)
        )
        assert to_multiset(compute_averages(20_000)) == expected
    assert 15 <= small_count < 360 <= large_count


def test_all_keys_are_treated_as_hot_when_hot_key_limit_is_exceeded(
    lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_LISTED_KEYS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)
    assert lopsided.filter(skew.is_hot_key(lopsided, ["key"])).count() == 90_000


@pytest.mark.parametrize(
    "job",
    [
        auditing.duplicate_version_keys,
        auditing.validity_overlaps,
        auditing.validity_gaps,
        history.attribute_change_log,
        history.rechain_validity,
        history.collapse_unchanged_versions,
        marts.average_daily_balance,
    ],
    ids=lambda job: job.__name__,
)
def test_history_without_hot_keys_is_shuffled_once(spark, small_lake, job):
    assert get_physical_plan(job(spark, small_lake)).count("Exchange") == 1
