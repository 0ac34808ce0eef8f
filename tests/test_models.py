"""Tests for model accuracy on a holdout month and for leakage of future data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product
from math import prod
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END,
    Version,
    to_multiset,
    connect_duckdb,
    create_df,
    month_of,
)
from varve.jobs import bank, bank_sql, tuning
from varve.models.closure_forecast import forecast_closures
from varve.models.closure_risk import predict_closure_risk
from varve.models.merge_tuning import MergeSetting, rank_settings

FIRST_DAY = date(2023, 7, 1)
TODAY = date(2024, 5, 31)


def get_history_as_of_today(loans_df):
    end_date = F.when(F.col("eff_to_dt") > TODAY, OPEN_END).otherwise(
        F.col("eff_to_dt")
    )
    started_df = loans_df.filter(F.col("eff_from_dt") <= TODAY)
    return started_df.withColumn("eff_to_dt", end_date).drop("eff_to_month")


def test_risk_model_meets_auc_and_calibration_thresholds(spark, medium_lake):
    rows = tuning.closure_risk_model(spark, medium_lake).collect()
    negatives = sorted(row.risk for row in rows if not row.was_closed)
    auc_terms = [
        (bisect_left(negatives, row.risk) + bisect_right(negatives, row.risk))
        / 2
        / len(negatives)
        for row in rows
        if row.was_closed
    ]
    assert mean(auc_terms) >= 0.75
    closure_rate = mean(row.was_closed for row in rows)
    assert mean(row.risk for row in rows) == pytest.approx(closure_rate, abs=0.03)


def test_risk_model_scores_every_active_loan(spark, messy_lake):
    active_sql = bank_sql.select_loans_as_of(f"SELECT DATE '{TODAY}' AS day")
    expected = connect_duckdb(messy_lake).sql(
        f"SELECT id, eff_to_dt <= DATE '2024-06-30' FROM ({active_sql})"
    )
    rows = tuning.closure_risk_model(spark, messy_lake).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected.fetchall())
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_model_fits_small_sample(spark, small_lake):
    loans_df = bank.read(spark, small_lake, "loan_replica").filter("id <= 14")
    scores = [
        row.risk
        for row in predict_closure_risk(loans_df, TODAY, 30, "product").collect()
    ]
    assert len(set(scores)) > len(scores) / 2
    assert all(0 < score <= 1 for score in scores)


def test_risk_model_does_not_leak_future_data(spark, small_lake):
    loans_df = bank.read(spark, small_lake, "loan_replica")
    full_history_scores = dict(
        predict_closure_risk(loans_df, TODAY, 30, "product").collect()
    )
    as_of_df = get_history_as_of_today(loans_df).drop("change_no")
    as_of_scores = dict(predict_closure_risk(as_of_df, TODAY, 30, "product").collect())
    assert len(set(full_history_scores.values())) > 10
    assert as_of_scores == pytest.approx(full_history_scores)


def test_forecast_is_close_to_next_months_closures(spark, medium_lake):
    rows = tuning.closure_volume_forecast(spark, medium_lake).collect()
    total_abs_error = sum(abs(row.forecast - row.actual_closures) for row in rows)
    assert total_abs_error <= 0.12 * sum(row.actual_closures for row in rows)


def test_forecast_deduplicates_closures_and_does_not_leak_future_data(
    spark, messy_lake
):
    expected = connect_duckdb(messy_lake).sql(f"""
        SELECT product,
            count(DISTINCT change_no) FILTER (eff_to_dt BETWEEN '{FIRST_DAY}' AND '{TODAY}')
                AS past,
            count(DISTINCT change_no) FILTER (last_day(eff_to_dt) = '2024-06-30')
        FROM loan_replica GROUP BY product HAVING past > 0""")
    rows = tuning.closure_volume_forecast(spark, messy_lake).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected.fetchall())
    as_of_df = get_history_as_of_today(bank.read(spark, messy_lake, "loan_replica"))
    forecast_df = forecast_closures(as_of_df, FIRST_DAY, TODAY, "product").select(
        "product", "forecast"
    )
    assert dict(forecast_df.collect()) == pytest.approx(
        {row.product: row.forecast for row in rows}
    )


def test_forecast_extrapolates_linear_trend_and_clips_at_zero(spark):
    month_ends = [month_of(date(2023, month, 1)) for month in (1, 2, 3)]
    daily_rates = {"rising": (1, 2, 3), "gone": (5, 0, 0)}
    closures = [
        (month_end, group)
        for group, rates in daily_rates.items()
        for month_end, rate in zip(month_ends, rates)
        for _ in range(rate * month_end.day)
    ]
    rows = [
        Version(1, date(2022, 1, 1), *closure, n) for n, closure in enumerate(closures)
    ]
    forecast_df = forecast_closures(
        create_df(spark, rows), date(2023, 1, 1), month_ends[-1], "value"
    )
    forecasts = dict(forecast_df.select("value", "forecast").collect())
    assert forecasts == pytest.approx({"rising": 4 * 30, "gone": 0})


def test_tuning_recommends_fastest_setting_even_if_not_benchmarked(spark):
    # Synthetic timings: each of the three settings has an independent multiplicative effect.
    factors = {"snappy": 1, "zstd": 1.3, 1000: 2, 8000: 1, 4: 1, 16: 1.2}
    grid = list(product(("snappy", "zstd"), (1000, 8000), (4, 16)))
    seconds = {params: 10 * prod(factors[value] for value in params) for params in grid}
    trial_rows = [(*grid[index], seconds[grid[index]]) for index in (0, 3, 5, 6)]
    trials_df = create_df(
        spark,
        trial_rows,
        "codec string, rows_per_file bigint, tasks int, seconds double",
    )
    ranked = rank_settings(
        trials_df, [MergeSetting(*params) for params in grid]
    ).collect()
    assert {row[:3]: row.predicted_seconds for row in ranked} == pytest.approx(
        seconds, rel=0.05
    )
    recommended = [
        (*row[:3], row.measured_seconds) for row in ranked if row.recommended
    ]
    assert recommended == [("snappy", 8000, 4, None)]
