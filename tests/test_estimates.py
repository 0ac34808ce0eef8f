"""Check that estimates and samples are within their error bounds of the exact values."""

from __future__ import annotations

import math

import pytest

from tests.support import to_multiset, connect_duckdb
from varve.jobs import bank, bank_sql, estimates, loading


@pytest.fixture(params=["medium_lake", "messy_lake"])
def lake(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, lake):
    exact = connect_duckdb(lake).sql("""
        SELECT if(grouping(eff_to_month) = 1, 'all', 'month'), eff_to_month::VARCHAR,
            count(*), count(DISTINCT id), count(DISTINCT holder_id)
        FROM loan_replica GROUP BY ROLLUP (eff_to_month)""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = estimates.approx_partition_cardinality(spark, lake).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    for row in actual:
        row_count, *distinct_counts = expected[row[:2]]
        assert row.row_count == row_count
        assert list(row[3:]) == pytest.approx(distinct_counts, rel=0.05, abs=3)


def test_lifetime_percentiles(spark, lake):
    exact = connect_duckdb(lake).sql(
        """
        SELECT product, list(eff_to_dt - eff_from_dt) FROM loan_replica
        WHERE eff_from_dt <= eff_to_dt AND eff_to_dt < DATE '5999-12-01' GROUP BY product"""
    )
    lifetimes_by_product = dict(exact.fetchall())
    actual = estimates.approx_version_lifetimes(spark, lake).collect()
    assert len(actual) == len(lifetimes_by_product)
    for row in actual:
        lifetimes = lifetimes_by_product[row.product]
        assert (row.versions, row.max_days) == (len(lifetimes), max(lifetimes))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in lifetimes
            assert sum(days < estimate for days in lifetimes) <= (
                quantile + 0.005
            ) * len(lifetimes)
            assert sum(days <= estimate for days in lifetimes) >= (
                quantile - 0.005
            ) * len(lifetimes)


def test_superseded_screen_has_no_false_negatives_and_few_false_positives(spark, lake):
    exact = connect_duckdb(lake).sql(f"""
        SELECT id, EXISTS (
            FROM account_incr i WHERE i.id = a.id AND i.eff_from_dt = a.eff_from_dt
                AND last_day(i.eff_to_dt) <> {bank_sql.OPEN_END})
        FROM account_init a WHERE eff_to_month = {bank_sql.OPEN_END}""")
    is_closed_by_id = dict(exact.fetchall())
    actual = estimates.approx_superseded_screen(spark, lake).collect()
    assert sorted(row.id for row in actual) == sorted(is_closed_by_id)
    assert all(row.candidate for row in actual if is_closed_by_id[row.id])
    false_positive_flags = [
        row.candidate for row in actual if not is_closed_by_id[row.id]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1


def test_sample_contains_full_history_for_ten_percent_of_ids(spark, lake, tmp_path):
    columns = f"id, {bank_sql.ACCOUNT_COLUMNS}, {bank_sql.PERIOD_AS_TEXT}"
    population = connect_duckdb(lake).sql(f"""
        SELECT 'init', {columns} FROM account_init
        UNION ALL SELECT 'incr', {columns} FROM account_incr WHERE id IS NOT NULL""")
    rows = population.fetchall()
    id_count = len({row[1] for row in rows})

    sample = to_multiset(loading.sample_histories(spark, lake, str(tmp_path)))
    sampled_ids = {row[1] for row in sample}
    assert sample == to_multiset(row for row in rows if row[1] in sampled_ids)
    assert abs(len(sampled_ids) - id_count / 10) <= math.sqrt(id_count)
    for table in ("account_init", "account_incr"):
        written_df = bank.read(spark, f"{tmp_path}/sample", table)
        assert written_df.schema == bank.read(spark, lake, table).schema
    assert to_multiset(loading.sample_histories(spark, f"{tmp_path}/sample")) == sample
