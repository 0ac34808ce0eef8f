"""Jobs that join the loan history with postings and with the customer history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import temporal
from varve.spec import STANDARD

_POSTING_COLUMNS = ("posting_id", "loan_id", "value_dt", "amount")


def postings_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with the loan version that was valid on its value date."""
    postings = bank.read(spark, data_dir, "loan_postings").select(*_POSTING_COLUMNS)
    loans = bank.read(spark, data_dir, "loan_replica")
    loan_columns = [
        "change_no",
        "holder_id",
        "branch_id",
        "product",
        "status",
        "rate_bp",
    ]
    return format_date_columns(
        temporal.as_of_join(postings, ["loan_id"], "value_dt", loans, loan_columns)
    )


def temporal_join_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan version to its customer's versions with overlapping validity periods."""
    loans = (
        bank.read(spark, data_dir, "loan_replica")
        .filter(STANDARD.has_key)
        .select("change_no", "id", "holder_id", "status", "balance", *STANDARD.period)
    )
    holders = bank.read(spark, data_dir, "holder_replica").select(
        "id", "change_no", "segment", "address.city", *STANDARD.period
    )
    joined = temporal.join_overlapping_versions(loans, ["holder_id"], holders, "holder")
    return format_date_columns(
        joined.select(
            F.col("change_no").alias("loan_change_no"),
            F.col("holder.change_no").alias("holder_change_no"),
            F.col("id").alias("loan_id"),
            *(
                "holder_id",
                "status",
                "balance",
                "holder.segment",
                "holder.city",
                *STANDARD.period,
            ),
        )
    )


def restated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose loan status or rate changes after the feed is merged.

    Only loans in the feed can be affected. Ties on `change_no` are resolved in favour of the
    later batch, and existing replica rows have the lowest precedence.
    """
    loan_columns = ["status", "rate_bp"]
    loans = bank.read(spark, data_dir, "loan_replica")
    loans = loans.withColumn("batch_no", F.lit(None).cast("int"))
    feed = STANDARD.with_months(bank.read(spark, data_dir, "loan_feed"))
    rank = F.struct("change_no", "batch_no")
    restated = temporal.find_restated_facts(
        bank.read(spark, data_dir, "loan_postings").select(*_POSTING_COLUMNS),
        on=["loan_id"],
        day="value_dt",
        history=loans.withColumn("rank", rank),
        increment=feed.withColumn("rank", rank),
        payload=loan_columns,
        spec=replace(STANDARD, sequence="rank"),
    )
    sides = ("old", "new")
    diff_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in loan_columns
        for side in sides
    ]
    return format_date_columns(restated.select(*_POSTING_COLUMNS, *diff_columns))


# DuckDB reference queries that the tests use to validate the jobs' output.

_POSTINGS_SQL = f"SELECT DISTINCT {', '.join(_POSTING_COLUMNS)} FROM loan_postings"

_VALID_FOR_POSTING_SQL = (
    "id = loan_id AND eff_from_dt <= value_dt AND value_dt < eff_to_dt"
)

ENRICHED_POSTINGS_SQL = f"""
    SELECT posting_id, loan_id, value_dt::VARCHAR AS value_dt, amount,
        change_no, holder_id, branch_id, product, status, rate_bp,
        count(DISTINCT change_no) OVER (PARTITION BY posting_id) AS valid_versions
    FROM ({_POSTINGS_SQL}) LEFT JOIN loan_replica ON {_VALID_FOR_POSTING_SQL}
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY change_no DESC) = 1"""

LOANS_WITH_HOLDERS_SQL = """
    SELECT DISTINCT l.change_no AS loan_change_no, h.change_no AS holder_change_no,
        l.id AS loan_id, holder_id, status, balance, segment, address.city,
        greatest(l.eff_from_dt, h.eff_from_dt)::VARCHAR AS eff_from_dt,
        least(l.eff_to_dt, h.eff_to_dt)::VARCHAR AS eff_to_dt
    FROM loan_replica l JOIN holder_replica h
        ON h.id = l.holder_id AND l.eff_from_dt < h.eff_to_dt AND h.eff_from_dt < l.eff_to_dt
    WHERE l.id IS NOT NULL AND l.eff_from_dt < l.eff_to_dt AND h.eff_from_dt < h.eff_to_dt"""

RESTATED_POSTINGS_SQL = f"""
    WITH before AS (
        SELECT p.*, status, rate_bp
        FROM ({_POSTINGS_SQL}) p LEFT JOIN loan_replica ON {_VALID_FOR_POSTING_SQL}
        QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY change_no DESC) = 1),
    after AS (
        SELECT posting_id, status, rate_bp
        FROM ({_POSTINGS_SQL})
        LEFT JOIN ({bank_sql.merged("loan_replica", bank_sql.with_months("FROM loan_feed"))})
            ON {_VALID_FOR_POSTING_SQL}
        QUALIFY row_number() OVER (
            PARTITION BY posting_id ORDER BY change_no DESC, batch_no DESC NULLS LAST) = 1)
    SELECT posting_id, loan_id, value_dt::VARCHAR AS value_dt, amount,
        b.status AS old_status, a.status AS new_status,
        b.rate_bp AS old_rate_bp, a.rate_bp AS new_rate_bp
    FROM before b JOIN after a USING (posting_id)
    WHERE b.status IS DISTINCT FROM a.status OR b.rate_bp IS DISTINCT FROM a.rate_bp"""
