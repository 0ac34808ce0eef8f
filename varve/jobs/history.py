"""Jobs that derive snapshots, change logs and cleaned-up versions of the loan history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import merge, sequence, state


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each loan's newest open version."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(state.get_current_state(loans, bank.LOAN_PAYLOAD))


def state_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 15)
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the source loan table as of `day`."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(state.get_state_as_of(loans, day, bank.LOAN_PAYLOAD))


def changes_between_dates(
    spark: SparkSession,
    data_dir: str,
    old_day: date = date(2023, 12, 31),
    new_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Return the loans added, removed or changed between two reporting dates."""
    loans = bank.read(spark, data_dir, "loan_replica")
    balance_columns = [
        F.col(side)["balance"].alias(f"{side}_balance") for side in ("old", "new")
    ]
    changes = state.get_changes_between(loans, old_day, new_day, bank.LOAN_PAYLOAD)
    return changes.select("id", "kind", "changed_columns", *balance_columns)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert loan versions into an audit trail with one row per column change."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(sequence.get_attribute_changes(loans, bank.LOAN_PAYLOAD))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan status transition matrix, with counts and average days to transition."""
    matrix = sequence.transitions(bank.read(spark, data_dir, "loan_replica"), "status")
    return matrix.withColumnsRenamed(
        {"from_value": "from_status", "to_value": "to_status", "keys": "loans"}
    )


def rechain_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute end dates from the next version's start date to remove gaps and overlaps."""
    return format_date_columns(
        sequence.recompute_end_dates(bank.read(spark, data_dir, "loan_replica"))
    )


def collapse_unchanged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent or overlapping loan versions with the same holder, branch, status and rate."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(
        sequence.collapse(loans, ["holder_id", "branch_id", "status", "rate_bp"])
    )


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each loan row with the batches that added and removed it, to reproduce past reports."""
    loans, feed = (
        bank.read(spark, data_dir, name) for name in ("loan_replica", "loan_feed")
    )
    return format_date_columns(merge.track_row_lifetimes(loans, feed, "batch_no"))


# DuckDB reference queries that the tests use to validate the jobs' output.

CURRENT_LOANS_SQL = f"""
    SELECT id, {bank_sql.LOAN_COLUMNS}, change_no, eff_from_dt::VARCHAR AS eff_from_dt,
        count(*) OVER (PARTITION BY id) AS open_rows
    FROM loan_replica WHERE id IS NOT NULL AND eff_to_month = {bank_sql.OPEN_END}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1"""

LOANS_AS_OF_SQL = f"""
    SELECT id, {bank_sql.LOAN_COLUMNS}, change_no, {bank_sql.PERIOD_AS_TEXT}
    FROM ({bank_sql.select_loans_as_of("SELECT DATE '2024-03-15' AS day")})"""

_CHANGED_NAMES_SQL = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in bank.LOAN_PAYLOAD
)

NET_CHANGES_SQL = f"""
    SELECT id,
        CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END
            AS kind,
        if(kind = 'changed', concat_ws(',', {_CHANGED_NAMES_SQL}), NULL) AS changed_columns,
        o.balance AS old_balance, n.balance AS new_balance
    FROM ({bank_sql.select_loans_as_of("SELECT DATE '2023-12-31' AS day")}) o
    FULL JOIN ({bank_sql.select_loans_as_of("SELECT DATE '2024-06-30' AS day")}) n USING (id)
    WHERE changed_columns IS DISTINCT FROM ''"""

_VERSION_WINDOW_SQL = "(PARTITION BY id ORDER BY eff_from_dt)"

ATTRIBUTE_CHANGES_SQL = f"""
    WITH pairs AS (
        SELECT id, eff_from_dt, v AS new, lag(v) OVER {_VERSION_WINDOW_SQL} AS old
        FROM ({bank_sql.DEDUPLICATED_LOAN_VERSIONS}) v QUALIFY old IS NOT NULL)
    {bank_sql.select_column_diffs("pairs", "id, eff_from_dt::VARCHAR AS eff_from_dt", bank.LOAN_PAYLOAD)}"""

STATUS_MATRIX_SQL = f"""
    WITH spells AS (
        FROM ({bank_sql.DEDUPLICATED_LOAN_VERSIONS})
        QUALIFY row_number() OVER {_VERSION_WINDOW_SQL} = 1
            OR status IS DISTINCT FROM lag(status) OVER {_VERSION_WINDOW_SQL}),
    steps AS (
        SELECT id, status AS from_status, lead(status) OVER {_VERSION_WINDOW_SQL} AS to_status,
            lead(eff_from_dt) OVER {_VERSION_WINDOW_SQL} - eff_from_dt AS days
        FROM spells QUALIFY days IS NOT NULL)
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS loans,
        avg(days) AS avg_days,
        count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS from_share
    FROM steps GROUP BY from_status, to_status"""

RECHAINED_LOANS_SQL = f"""
    SELECT id, eff_from_dt::VARCHAR AS eff_from_dt, version_no, change_no,
        stored::VARCHAR AS old_eff_to_dt, until::VARCHAR AS eff_to_dt,
        last_day(until)::VARCHAR AS eff_to_month, stored IS DISTINCT FROM until AS changed
    FROM (
        SELECT id, eff_from_dt, change_no, eff_to_dt AS stored,
            row_number() OVER {_VERSION_WINDOW_SQL} AS version_no,
            coalesce(
                lead(eff_from_dt) OVER {_VERSION_WINDOW_SQL},
                if(eff_to_dt < eff_from_dt, eff_from_dt, eff_to_dt),
                {bank_sql.OPEN_END}) AS until
        FROM ({bank_sql.DEDUPLICATED_LOAN_VERSIONS}))"""

COLLAPSED_LOANS_SQL = """
    WITH versions AS (
        SELECT DISTINCT id, struct_pack(holder_id, branch_id, status, rate_bp) AS tracked,
            change_no, eff_from_dt, eff_to_dt
        FROM loan_replica WHERE id IS NOT NULL AND eff_from_dt < eff_to_dt),
    marked AS (
        SELECT *, NOT EXISTS (
            FROM versions e WHERE e.id = v.id AND e.tracked IS NOT DISTINCT FROM v.tracked
                AND e.eff_from_dt < v.eff_from_dt AND v.eff_from_dt <= e.eff_to_dt) AS begins
        FROM versions v),
    numbered AS (
        SELECT *,
            count(*) FILTER (begins) OVER (PARTITION BY id, tracked ORDER BY eff_from_dt) AS run
        FROM marked)
    SELECT id, tracked.*, min(eff_from_dt)::VARCHAR AS eff_from_dt,
        max(eff_to_dt)::VARCHAR AS eff_to_dt, count(*) AS versions
    FROM numbered GROUP BY id, tracked, run"""

LOANS_WITH_BATCHES_SQL = bank_sql.select_with_text_dates(f"""
    WITH feed AS ({bank_sql.with_months("FROM loan_feed")})
    SELECT r.* EXCLUDE batch_no, batch_no AS added_by, (
        SELECT min(c.batch_no) FROM feed c
        WHERE r.eff_to_month = {bank_sql.OPEN_END} AND c.eff_to_month <> {bank_sql.OPEN_END}
            AND c.id = r.id AND c.eff_from_dt = r.eff_from_dt
            AND c.eff_from_month = r.eff_from_month
            AND (r.batch_no IS NULL OR c.batch_no > r.batch_no)) AS removed_by
    FROM (FROM loan_replica UNION ALL BY NAME FROM feed) r""")
