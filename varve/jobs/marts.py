"""Jobs that build reporting marts from the SCD2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.functions.values import zero_if_null
from varve.jobs import bank, bank_sql
from varve.operators import series, temporal
from varve.operators.merge import superseded
from varve.plans.totals import TotalsSpec
from varve.sources.publish import ChangeId, publish
from varve.sources.scratch import passing_scratch
from varve.sources.table import Table
from varve.spec import STANDARD

FIRST_DAY = date(2023, 7, 1)
LAST_DAY = date(2024, 6, 30)
_MART_SHARDS = 4


def month_end_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Write month-end loan counts, customer counts and total balances by branch and product."""
    loans = bank.read(spark, data_dir, "loan_replica")
    report_columns = ["branch_id", "product", "holder_id", "balance"]
    mart = (
        series.get_month_end_states(loans, first, last, report_columns)
        .groupBy("month_end", "branch_id", "product")
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("holder_id").alias("holders"),
            F.sum("balance").alias("balance_sum"),
        )
    )
    path = f"{bank.resolve_output_folder(spark, out_dir)}/month_end_mart"
    return format_date_columns(Table.create(mart, path, ["month_end"]).read())


def daily_portfolio(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Compute daily counts of active, entering and exiting loans, and the total active balance."""
    daily_totals = series.compute_daily_totals(
        bank.read(spark, data_dir, "loan_replica"), first, last, "balance"
    )
    renames = {"day": "report_dt", "live": "loans", "total": "balance_sum"}
    return format_date_columns(daily_totals.withColumnsRenamed(renames))


def average_daily_balance(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Average each loan's balance per month, weighted by how long each version was valid."""
    loans = bank.read(spark, data_dir, "loan_replica")
    monthly_averages = series.compute_monthly_averages(loans, first, last, "balance")
    renames = {
        "amount_days": "balance_days",
        "average": "avg_balance",
        "highest": "max_balance",
    }
    return format_date_columns(monthly_averages.withColumnsRenamed(renames))


def balance_roll_forward(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Break down each product's monthly balance change by new, ended, moved and changed loans."""
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(
        series.compute_roll_forward(loans, first, last, "product", "balance")
    )


def holder_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loan history into each customer's loan count and total balance over time."""
    loans = bank.read(spark, data_dir, "loan_replica")
    exposure = temporal.compute_totals_over_time(loans, "holder_id", "balance")
    return format_date_columns(
        exposure.withColumnsRenamed({"members": "loans", "total": "balance_sum"})
    )


def _aggregate_open_accounts(accounts: DataFrame) -> DataFrame:
    return (
        accounts.filter(STANDARD.is_open)
        .groupBy("branch_id", "currency", "status")
        .agg(
            F.count("*").alias("open_rows"),
            zero_if_null(F.sum("balance")).alias("balance_sum"),
        )
        .withColumn("shard", F.pmod(F.hash("branch_id"), _MART_SHARDS))
    )


def mart_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write open-account totals, then refresh them incrementally from the merge's row delta."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    path = f"{bank.resolve_output_folder(spark, out_dir)}/account_mart"
    mart = Table.create(_aggregate_open_accounts(snapshot), path, ["shard"])

    totals = TotalsSpec("open_rows", sums=("balance_sum",))
    retractions = totals.negated(
        _aggregate_open_accounts(superseded(snapshot, increment))
    )
    delta = _aggregate_open_accounts(increment).unionByName(retractions)
    with passing_scratch(spark, "mart") as scratch:
        publish(
            mart,
            ChangeId("account_incr", (0,)),
            lambda: totals.plan(mart, delta, scratch),
        )
    return mart.read().drop("shard")


# DuckDB reference queries that the tests compare the job results against.

_DAYS_SQL = f"""
    SELECT day::DATE AS day
    FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) AS days(day)"""

MONTH_END_TOTALS_SQL = f"""
    SELECT day::VARCHAR AS month_end, branch_id, product, count(*) AS loans,
        count(DISTINCT holder_id) AS holders, sum(balance)::DECIMAL(28, 2) AS balance_sum
    FROM ({bank_sql.select_loans_as_of(f"{_DAYS_SQL} WHERE day = last_day(day)")}) GROUP BY ALL"""

DAILY_TOTALS_SQL = f"""
    WITH today AS ({bank_sql.select_loans_as_of(_DAYS_SQL)}),
    eve AS (
        SELECT day + 1 AS day, id, change_no
        FROM ({bank_sql.select_loans_as_of(f"SELECT day - 1 AS day FROM ({_DAYS_SQL})")}))
    SELECT day::VARCHAR AS report_dt, count(today.change_no) AS loans,
        count(today.change_no) FILTER (eve.change_no IS NULL) AS entered,
        count(eve.change_no) FILTER (today.change_no IS NULL) AS exited,
        coalesce(sum(balance), 0)::DECIMAL(28, 2) AS balance_sum
    FROM today FULL JOIN eve USING (day, id) FULL JOIN ({_DAYS_SQL}) USING (day) GROUP BY 1"""

MONTHLY_BALANCES_SQL = f"""
    SELECT id, last_day(day)::VARCHAR AS month_end, count(*) AS valid_days,
        count(balance) AS balance_days, sum(balance)::DOUBLE / count(balance) AS avg_balance,
        max(balance) AS max_balance
    FROM ({bank_sql.select_loans_as_of(_DAYS_SQL)}) GROUP BY ALL"""

BALANCE_MOVEMENTS_SQL = f"""
    WITH month_ends AS ({_DAYS_SQL} WHERE day = last_day(day)),
    closing AS ({bank_sql.select_loans_as_of("FROM month_ends")}),
    opening AS (
        SELECT * REPLACE (last_day(day + 1) AS day)
        FROM ({bank_sql.select_loans_as_of("SELECT day - day(day)::INT AS day FROM month_ends")})),
    pairs AS (
        SELECT day, o.product AS was, c.product AS now, o.balance AS old, c.balance AS new,
            o.change_no IS NOT NULL AS opens, c.change_no IS NOT NULL AS closes,
            CASE WHEN NOT (opens AND closes) THEN 'edge'
                WHEN was IS DISTINCT FROM now THEN 'move' ELSE 'stay' END AS how
        FROM opening o FULL JOIN closing c USING (day, id)),
    sides AS (
        SELECT day, was AS product, how, coalesce(old, 0) AS old, 0 AS new FROM pairs WHERE opens
        UNION ALL SELECT day, now, how, 0, coalesce(new, 0) FROM pairs WHERE closes),
    lines AS (
        SELECT day, product, sum(old) AS opening,
            sum(if(how = 'edge', new, 0)) AS entered, sum(if(how = 'edge', old, 0)) AS exited,
            sum(if(how = 'move', new, 0)) AS moved_in, sum(if(how = 'move', old, 0)) AS moved_out,
            sum(if(how = 'stay', new, 0)) - sum(if(how = 'stay', old, 0)) AS changed,
            sum(new) AS closing
        FROM sides GROUP BY ALL)
    SELECT day::VARCHAR AS month_end, product, COLUMNS(* EXCLUDE (day, product))::DECIMAL(28, 2)
    FROM lines"""

OPEN_ACCOUNT_TOTALS_SQL = f"""
    SELECT branch_id, currency, status, count(*) AS open_rows,
        coalesce(sum(balance), 0)::DECIMAL(28, 2) AS balance_sum
    FROM ({bank_sql.ACCOUNTS_AFTER_MERGE}) WHERE eff_to_month = {bank_sql.OPEN_END} GROUP BY ALL"""

HOLDER_EXPOSURE_SQL = f"""
    WITH versions AS (
        SELECT id, holder_id, balance, change_no, eff_from_dt AS since,
            if(eff_to_dt >= DATE '5999-12-01', {bank_sql.OPEN_END}, eff_to_dt) AS until
        FROM loan_replica WHERE id IS NOT NULL AND since < until),
    ever AS (SELECT DISTINCT holder_id AS holder, id FROM versions WHERE holder_id IS NOT NULL),
    days AS (
        SELECT DISTINCT holder, unnest([since, until]) AS day FROM ever JOIN versions USING (id)),
    counting AS (
        SELECT holder, day, id, balance
        FROM days JOIN ever USING (holder) JOIN versions USING (id)
        WHERE since <= day AND day < until
        QUALIFY row_number() OVER (PARTITION BY holder, day, id ORDER BY change_no DESC) = 1
            AND holder_id = holder),
    figures AS (
        SELECT holder, day, count(id) AS loans, coalesce(sum(balance), 0) AS total
        FROM days LEFT JOIN counting USING (holder, day) GROUP BY ALL),
    changes AS (
        FROM figures
        QUALIFY [loans, total] IS DISTINCT FROM
            lag([loans, total]) OVER (PARTITION BY holder ORDER BY day))
    SELECT holder AS holder_id, day::VARCHAR AS eff_from_dt,
        (lead(day) OVER (PARTITION BY holder ORDER BY day))::VARCHAR AS eff_to_dt,
        loans, total::DECIMAL(28, 2) AS balance_sum
    FROM changes QUALIFY loans > 0"""
