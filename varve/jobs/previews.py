"""Jobs that profile an increment and preview its merge without modifying any replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import inspection, merge


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the affected open account partitions with their superseded and retained row counts."""
    return format_date_columns(
        merge.dry_run_merge(*bank.read_account_sources(spark, data_dir))
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rows that the account merge removes, closes and adds, for downstream consumers."""
    changes = merge.build_change_feed(*bank.read_account_sources(spark, data_dir))
    return format_date_columns(
        bank.write(changes, f"{bank.resolve_output_folder(spark, out_dir)}/changes")
    )


def classify_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of the account increment by its effect on the replica."""
    return format_date_columns(
        inspection.classify_increment_rows(*bank.read_account_sources(spark, data_dir))
    )


def closure_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account closures whose payload differs from the open row and would rewrite history."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(
        inspection.find_payload_drift(snapshot, increment, bank.ACCOUNT_PAYLOAD)
    )


def feed_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the closed, invalid, duplicate, redelivered and late rows and new ids per batch."""
    loans, feed = (
        bank.read(spark, data_dir, name) for name in ("loan_replica", "loan_feed")
    )
    return inspection.build_batch_quality_report(loans, feed, "batch_no")


# DuckDB reference queries that the tests compare the job results against.

_IS_SUPERSEDED_SQL = bank_sql.is_superseded(bank_sql.ACCOUNT_INCREMENT)

MERGE_IMPACT_SQL = f"""
    WITH closing AS (
        SELECT eff_from_month, count(*) AS closed_rows FROM ({bank_sql.ACCOUNT_INCREMENT})
        WHERE eff_to_month <> {bank_sql.OPEN_END} AND eff_from_month IS NOT NULL GROUP BY ALL),
    stored AS (
        SELECT eff_from_month, {_IS_SUPERSEDED_SQL} AS superseded
        FROM account_init r WHERE eff_to_month = {bank_sql.OPEN_END})
    SELECT eff_from_month::VARCHAR AS eff_from_month, closed_rows, count(superseded) AS open_rows,
        count(*) FILTER (superseded) AS superseded_rows,
        open_rows - superseded_rows AS surviving_rows,
        open_rows > 0 AND surviving_rows = 0 AS emptied
    FROM closing LEFT JOIN stored USING (eff_from_month) GROUP BY 1, 2"""

MERGE_CHANGES_SQL = bank_sql.select_with_text_dates(f"""
    WITH removed AS (SELECT r.* FROM account_init r WHERE {_IS_SUPERSEDED_SQL})
    SELECT 'removed' AS change_type, * FROM removed
    UNION ALL
    SELECT if(i.eff_to_month <> {bank_sql.OPEN_END} AND EXISTS (
            FROM removed r WHERE r.id = i.id AND r.eff_from_dt = i.eff_from_dt
                AND r.eff_from_month = i.eff_from_month),
        'closing', 'added'), i.*
    FROM ({bank_sql.ACCOUNT_INCREMENT}) i""")

INCREMENT_CLASSES_SQL = f"""
    WITH facts AS (
        SELECT *, eff_to_month = {bank_sql.OPEN_END} AS is_open,
            EXISTS (
                FROM account_init a
                WHERE a.id = i.id AND a.eff_from_dt = i.eff_from_dt
                    AND a.eff_from_month = i.eff_from_month AND a.eff_to_month = {bank_sql.OPEN_END}
            ) AS has_twin
        FROM ({bank_sql.ACCOUNT_INCREMENT}) i)
    SELECT id, {bank_sql.PERIOD_AS_TEXT},
        CASE
            WHEN id IS NULL OR (eff_to_dt >= eff_from_dt) IS NOT TRUE THEN 'invalid'
            WHEN id NOT IN (SELECT id FROM account_init) THEN 'new_id'
            WHEN has_twin THEN if(is_open, 'doubles_open', 'closes')
            ELSE if(is_open, 'new_open', 'extra_closed')
        END AS row_class,
        count(*) OVER (PARTITION BY id, eff_from_dt) AS key_rows
    FROM facts"""

PAYLOAD_DRIFT_SQL = f"""
    WITH pairs AS (
        SELECT a.id, a.eff_from_dt, i.eff_to_dt, a AS old, i AS new
        FROM account_init a JOIN account_incr i ON a.id = i.id AND a.eff_from_dt = i.eff_from_dt
        WHERE a.eff_to_month = {bank_sql.OPEN_END} AND last_day(i.eff_to_dt) <> {bank_sql.OPEN_END})
    SELECT DISTINCT *
    FROM ({bank_sql.select_column_diffs("pairs", f"id, {bank_sql.PERIOD_AS_TEXT}", bank.ACCOUNT_PAYLOAD)})"""

DELIVERY_REPORT_SQL = f"""
    WITH facts AS (
        SELECT *,
            EXISTS (FROM loan_feed e WHERE e.batch_no < f.batch_no AND e.change_no = f.change_no)
                AS resent,
            (SELECT max(change_no) FROM loan_feed e WHERE e.batch_no < f.batch_no AND e.id = f.id)
                AS highest_before,
            EXISTS (FROM loan_replica r WHERE r.id = f.id) AS stored
        FROM loan_feed f)
    SELECT batch_no, count(*) AS row_count,
        count(*) FILTER (eff_to_dt = {bank_sql.OPEN_END}) AS open_rows,
        count(*) FILTER (eff_to_dt <> {bank_sql.OPEN_END}) AS closed_rows,
        count(*) FILTER (id IS NULL OR (eff_to_dt >= eff_from_dt) IS NOT TRUE) AS broken_rows,
        count(*) - count(DISTINCT change_no) AS repeated_rows,
        count(*) FILTER (resent) AS resent_rows,
        count(*) FILTER (NOT resent AND highest_before > change_no) AS late_rows,
        count(DISTINCT id) FILTER (NOT stored AND highest_before IS NULL) AS new_ids
    FROM facts GROUP BY batch_no"""
