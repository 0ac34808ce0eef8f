"""Data quality audit jobs for the loan replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import audit, temporal
from varve.spec import STANDARD


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals and the fraction of all rows for each loan partition."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(audit.profile_partitions(loans, "balance"))


def duplicate_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan version keys, classified as exact duplicates, stale rows or conflicts."""
    return format_date_columns(
        audit.find_duplicate_keys(bank.read(spark, data_dir, "loan_replica"))
    )


def open_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that do not have exactly one open row."""
    return format_date_columns(
        audit.find_open_row_violations(bank.read(spark, data_dir, "loan_replica"))
    )


def validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where a loan's versions overlap, which would duplicate fact rows in joins."""
    return format_date_columns(
        audit.find_overlaps(bank.read(spark, data_dir, "loan_replica"))
    )


def validity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each loan's history, which indicate versions lost during a load."""
    return format_date_columns(
        audit.find_gaps(bank.read(spark, data_dir, "loan_replica"))
    )


def uncovered_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan versions whose validity period is not fully covered by their customer's history."""
    loans = bank.read(spark, data_dir, "loan_replica")
    holder_refs = loans.select("change_no", "id", "holder_id", *STANDARD.period)
    holders = bank.read(spark, data_dir, "holder_replica")
    uncovered_refs = temporal.find_uncovered_references(
        holder_refs, ["holder_id"], holders
    )
    report = uncovered_refs.drop(*STANDARD.period).withColumnRenamed(
        "key_known", "holder_known"
    )
    return format_date_columns(report.distinct())


# DuckDB reference queries that the tests use to validate the jobs' output.

PARTITION_PROFILE_SQL = f"""
    SELECT {bank_sql.PARTITION_AS_TEXT}, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM loan_replica) AS row_share,
        count(DISTINCT id) AS id_count, min(id) AS min_id, max(id) AS max_id,
        sum(balance)::DECIMAL(28, 2) AS balance_sum,
        count(*) FILTER (eff_from_month IS DISTINCT FROM last_day(eff_from_dt)
            OR eff_to_month IS DISTINCT FROM last_day(eff_to_dt)) AS misfiled_rows
    FROM loan_replica GROUP BY 1, 2"""

DUPLICATE_KEYS_SQL = f"""
    SELECT id, eff_from_dt::VARCHAR AS eff_from_dt, count(*) AS row_count,
        count(DISTINCT change_no) AS distinct_rows,
        count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}) AS open_rows,
        count(*) FILTER (eff_to_month <> {bank_sql.OPEN_END}) AS closed_rows,
        CASE WHEN distinct_rows = 1 THEN 'repeated'
            WHEN open_rows > 0 AND closed_rows > 0 THEN 'open_and_closed'
            ELSE 'conflict' END AS cause
    FROM loan_replica WHERE id IS NOT NULL AND eff_from_dt IS NOT NULL
    GROUP BY 1, 2 HAVING row_count > 1"""

OPEN_ROW_FINDINGS_SQL = f"""
    SELECT id, if(open_rows = 0, 'none_open', 'many_open') AS finding, * EXCLUDE id
    FROM (
        SELECT id, count(*) AS row_count,
            count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}) AS open_rows,
            max(eff_from_dt)::VARCHAR AS last_from_dt,
            (max(eff_to_dt) FILTER (eff_to_month <> {bank_sql.OPEN_END}))::VARCHAR AS last_closed_dt
        FROM loan_replica WHERE id IS NOT NULL GROUP BY id)
    WHERE open_rows <> 1"""

# Split each loan's history at every start and end date, and count the valid versions per interval.
_INTERVALS_SQL = """
    WITH periods AS (
        SELECT DISTINCT id, change_no, eff_from_dt, eff_to_dt FROM loan_replica
        WHERE id IS NOT NULL AND eff_from_dt < eff_to_dt),
    days AS (SELECT DISTINCT id, unnest([eff_from_dt, eff_to_dt]) AS day FROM periods)
    SELECT id, day, lead(day) OVER (PARTITION BY id ORDER BY day) AS until,
        (SELECT count(*) FROM periods p
            WHERE p.id = d.id AND eff_from_dt <= day AND day < eff_to_dt) AS versions
    FROM days d"""

OVERLAPS_SQL = f"""
    SELECT id, min(day)::VARCHAR AS overlap_from, max(until)::VARCHAR AS overlap_to,
        max(versions) AS max_versions
    FROM (
        SELECT *, count(*) FILTER (versions < 2) OVER (PARTITION BY id ORDER BY day) AS calm_before
        FROM ({_INTERVALS_SQL}))
    WHERE versions >= 2 GROUP BY id, calm_before"""

GAPS_SQL = f"""
    SELECT id, day::VARCHAR AS gap_from, until::VARCHAR AS gap_to, until - day AS gap_days
    FROM ({_INTERVALS_SQL}) WHERE versions = 0 AND until IS NOT NULL"""

UNCOVERED_LOANS_SQL = """
    WITH loans AS (
        SELECT DISTINCT change_no, id, holder_id, eff_from_dt, eff_to_dt FROM loan_replica
        WHERE holder_id IS NOT NULL AND eff_from_dt < eff_to_dt),
    edges AS (SELECT id AS holder_id, unnest([eff_from_dt, eff_to_dt]) AS day FROM holder_replica),
    starts AS (
        SELECT *, eff_from_dt AS day FROM loans
        UNION
        FROM loans JOIN edges USING (holder_id) WHERE eff_from_dt < day AND day < eff_to_dt),
    pieces AS (
        SELECT *, coalesce(lead(day) OVER (PARTITION BY change_no ORDER BY day), eff_to_dt) AS until
        FROM starts)
    SELECT change_no, id, holder_id, min(day)::VARCHAR AS first_uncovered_dt,
        sum(until - day)::BIGINT AS uncovered_days,
        EXISTS (FROM holder_replica h WHERE h.id = p.holder_id) AS holder_known
    FROM pieces p
    WHERE NOT EXISTS (
        FROM holder_replica h
        WHERE h.id = p.holder_id AND h.eff_from_dt <= day AND day < h.eff_to_dt)
    GROUP BY change_no, id, holder_id"""
