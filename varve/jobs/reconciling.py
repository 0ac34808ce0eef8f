"""Jobs that reconcile a merged replica with its sources. Mismatches are returned, not raised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.dataset import DataSet
from varve.jobs import bank, bank_sql
from varve.operators import reconcile
from varve.operators.increment import prepare_increment
from varve.operators.merge import combine_batches, merge


def _load_and_merge_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None, file_format: str
) -> DataSet:
    accounts = DataSet(
        data_dir, bank.resolve_output_folder(spark, out_dir), "account", file_format
    )
    accounts.load(spark)
    accounts.merge(spark, "account_incr")
    return accounts


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control counts for the account merge without writing any data."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return reconcile.compute_control_counts(
        snapshot, increment, merge(snapshot, increment)
    )


def reconcile_counts_orc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the five control counts and both check results for a merged ORC account replica."""
    return _load_and_merge_accounts(spark, data_dir, out_dir, "orc").check(spark)


def reconcile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the merged accounts' open and closed row count checks, one row per check."""
    return reconcile.summarise_count_checks(
        _load_and_merge_accounts(spark, data_dir, out_dir, "parquet").check(spark)
    )


def load_merge_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and merge the accounts in both Parquet and ORC, checking counts after each stage."""
    output_dir = bank.resolve_output_folder(spark, out_dir)
    checks = {}
    for file_format in ("parquet", "orc"):
        accounts = DataSet(
            data_dir, f"{output_dir}/{file_format}", "account", file_format
        )
        accounts.load(spark)
        checks[file_format, "loaded"] = accounts.check(spark, merged=False)
        accounts.merge(spark, "account_incr")
        checks[file_format, "merged"] = accounts.check(spark)

    stage_reports = [
        counts.select(
            F.lit(file_format).alias("file_format"),
            F.lit(stage).alias("stage"),
            (F.col("init_rows") + F.col("new_rows")).alias("expected_open"),
            F.col("open_result").alias("open_rows"),
            F.col("closed_incr").alias("expected_closed"),
            F.col("closed_result").alias("closed_rows"),
            (F.col("open_ok") & F.col("closed_ok")).alias("ok"),
        )
        for (file_format, stage), counts in checks.items()
    ]
    return reduce(DataFrame.union, stage_reports)


def reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with an unexpected open row count, to diagnose a failed open-row check."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return reconcile.find_open_row_mismatches(
        snapshot, increment, merge(snapshot, increment)
    )


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loans after all batches with the source's full extract, by key and by value."""
    loans = bank.read(spark, data_dir, "loan_replica")
    backlog = combine_batches(bank.read(spark, data_dir, "loan_feed"), "batch_no")
    merged_loans = merge(loans, prepare_increment(backlog, loans.schema))
    extract = bank.read(spark, data_dir, "loan_extract")
    return reconcile.reconcile_with_extract(merged_loans, extract, bank.LOAN_PAYLOAD)


# DuckDB reference queries that the tests compare the job results against.

CONTROL_COUNTS_SQL = f"""
    SELECT *, init_rows + new_rows = open_result AS open_ok,
        closed_incr = closed_result AS closed_ok
    FROM (
        SELECT (SELECT count(*) FROM account_init) AS init_rows,
            (SELECT count(*) FROM account_incr WHERE id > (SELECT count(*) FROM account_init))
                AS new_rows,
            (SELECT count(*) FROM account_incr WHERE eff_to_dt <> {bank_sql.OPEN_END})
                AS closed_incr,
            count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}) AS open_result,
            count(*) FILTER (eff_to_month <> {bank_sql.OPEN_END}) AS closed_result
        FROM ({bank_sql.ACCOUNTS_AFTER_MERGE}))"""

CHECK_RESULTS_SQL = f"""
    WITH counts AS ({CONTROL_COUNTS_SQL}),
    checks(check_name, title, expected, actual) AS (
        SELECT 'open', 'Open', init_rows + new_rows, open_result FROM counts
        UNION ALL SELECT 'closed', 'Closed', closed_incr, closed_result FROM counts)
    SELECT check_name, expected, actual, expected = actual AS ok,
        if(ok, title || ' records match: ' || actual,
            'ERROR: Expected ' || check_name || ' records: ' || expected || ', actual: ' || actual)
            AS message
    FROM checks"""

STAGE_CHECKS_SQL = f"""
    WITH stages AS (
        SELECT 'loaded' AS stage, count(*) AS expected_open,
            count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}) AS open_rows, 0 AS expected_closed,
            count(*) FILTER (eff_to_month <> {bank_sql.OPEN_END}) AS closed_rows
        FROM account_init
        UNION ALL
        SELECT 'merged', init_rows + new_rows, open_result, closed_incr, closed_result
        FROM ({CONTROL_COUNTS_SQL}))
    SELECT unnest(['parquet', 'orc']) AS file_format, *,
        expected_open = open_rows AND expected_closed = closed_rows AS ok
    FROM stages"""

OPEN_ROWS_BY_ID_SQL = f"""
    SELECT id, count(*) FILTER (origin = 'init') AS init_rows,
        count(*) FILTER (origin = 'incr') AS incr_rows,
        init_rows + if(id > (SELECT count(*) FROM account_init), incr_rows, 0) AS expected_open,
        count(*) FILTER (origin = 'open') AS open_rows
    FROM (
        SELECT id, 'init' AS origin FROM account_init
        UNION ALL SELECT id, 'incr' FROM account_incr
        UNION ALL SELECT id, 'open' FROM ({bank_sql.ACCOUNTS_AFTER_MERGE})
        WHERE eff_to_month = {bank_sql.OPEN_END})
    GROUP BY id
    HAVING init_rows + if(id > (SELECT count(*) FROM account_init), incr_rows, 0) <> open_rows"""

SOURCE_FINDINGS_SQL = f"""
    WITH held AS (
        SELECT id, count(*) AS open_rows, first(struct_pack({bank_sql.LOAN_COLUMNS})) AS ours
        FROM ({bank_sql.merge_feed_batches("FROM loan_feed")})
        WHERE id IS NOT NULL AND eff_to_month = {bank_sql.OPEN_END} GROUP BY id),
    live AS (SELECT id, struct_pack({bank_sql.LOAN_COLUMNS}) AS theirs FROM loan_extract)
    SELECT id,
        CASE WHEN ours IS NULL THEN 'missing' WHEN theirs IS NULL THEN 'surplus'
            WHEN open_rows > 1 THEN 'multiple' WHEN ours IS DISTINCT FROM theirs THEN 'differs'
        END AS finding,
        coalesce(open_rows, 0) AS open_rows
    FROM held FULL JOIN live USING (id) WHERE finding IS NOT NULL"""
