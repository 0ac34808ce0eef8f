"""Jobs that benchmark and predict merge costs for capacity planning and tuning."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.dataset import DataSet
from varve.functions.values import zero_if_null
from varve.jobs import bank, bank_sql
from varve.models.closure_forecast import forecast_closures
from varve.models.closure_risk import predict_closure_risk
from varve.models.merge_tuning import (
    MergeSetting,
    benchmark_merges,
    rank_settings,
    time_call,
)
from varve.operators.state import get_state_as_of
from varve.sources.scratch import materialize


def closure_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = date(2024, 5, 31),
    horizon_days: int = 30,
) -> DataFrame:
    """Predict closure risk for loan versions valid on `as_of_date`, alongside actual outcomes."""
    loans_df = bank.read(spark, data_dir, "loan_replica")
    was_closed = F.col("eff_to_dt") <= F.lit(as_of_date + timedelta(days=horizon_days))
    outcomes_df = get_state_as_of(loans_df, as_of_date, []).select(
        "id", was_closed.alias("was_closed")
    )
    return outcomes_df.join(
        predict_closure_risk(loans_df, as_of_date, horizon_days, "product"), "id"
    )


def closure_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 7, 1),
    end_date: date = date(2024, 5, 31),
) -> DataFrame:
    """Forecast closures per product for the month after `end_date`, to size that month's merge."""
    return forecast_closures(
        bank.read(spark, data_dir, "loan_replica"), start_date, end_date, "product"
    )


def format_codec_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Benchmark account load, merge and read per format and codec; return totals and storage size.

    The duration of each step, in seconds, is written to `timings` in the output folder.
    """
    output_dir = bank.resolve_output_folder(spark, out_dir)
    variants = [
        DataSet(
            data_dir,
            f"{output_dir}/{file_format}_{codec}",
            "account",
            file_format,
            codec,
        )
        for file_format, codec in product(("parquet", "orc"), ("snappy", "zstd"))
    ]
    report_df = reduce(
        DataFrame.union, [_benchmark_storage(spark, accounts) for accounts in variants]
    )
    timing_cols = ["load_seconds", "merge_seconds", "read_seconds"]
    bank.write(
        report_df.select("file_format", "codec", *timing_cols), f"{output_dir}/timings"
    )
    return report_df.drop(*timing_cols)


def _benchmark_storage(spark: SparkSession, accounts: DataSet) -> DataFrame:
    _, load_seconds = time_call(partial(accounts.load, spark))
    replica, merge_seconds = time_call(partial(accounts.merge, spark, "account_incr"))
    totals_df = replica.read().agg(
        F.count("*").alias("row_count"),
        F.count_if(accounts.spec.is_open).alias("open_rows"),
        zero_if_null(F.sum("balance")).alias("balance_sum"),
        zero_if_null(F.sum(F.length("note"))).alias("note_chars"),
    )
    materialized_totals, read_seconds = time_call(partial(materialize, totals_df))
    return materialized_totals.rows.select(
        F.lit(accounts.file_format).alias("file_format"),
        F.lit(accounts.codec).alias("codec"),
        "*",
        replica.table.file_sizes()
        .agg(zero_if_null(F.sum("bytes")))
        .scalar()
        .alias("stored_bytes"),
        F.lit(load_seconds).alias("load_seconds"),
        F.lit(merge_seconds).alias("merge_seconds"),
        F.lit(read_seconds).alias("read_seconds"),
    )


def learned_merge_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, repeats: int = 2
) -> DataFrame:
    """Benchmark the account merge `repeats` times for each of eight settings, and rank them.

    Trials are appended to `merge_trials`, so the ranking includes all runs with the same `out_dir`.
    """
    cores = spark.sparkContext.defaultParallelism
    param_grid = product(("snappy", "zstd"), (5_000, 5_000_000), (cores, 4 * cores))
    candidates = [MergeSetting(*values) for values in param_grid]

    accounts = DataSet(data_dir, bank.resolve_output_folder(spark, out_dir), "account")
    trials_path = f"{accounts.target_dir}/merge_trials"
    benchmark_merges(spark, accounts, candidates, repeats).write.mode("append").parquet(
        trials_path
    )
    return rank_settings(spark.read.parquet(trials_path), candidates)


# DuckDB reference query that the tests compare the job results against.

MERGED_ACCOUNT_TOTALS_SQL = f"""
    SELECT count(*) AS row_count, count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}) AS open_rows,
        coalesce(sum(balance), 0) AS balance_sum, coalesce(sum(length(note)), 0) AS note_chars
    FROM ({bank_sql.ACCOUNTS_AFTER_MERGE})"""
