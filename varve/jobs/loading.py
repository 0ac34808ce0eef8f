"""Ingestion jobs that convert source data into replicas or increments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.dataset import DataSet
from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators.changelog import build_scd2_history
from varve.operators.sketches import in_key_sample
from varve.operators.state import derive_increment_from_extract
from varve.replica import Replica
from varve.sources.layout import ORC
from varve.sources.table import Table
from varve.spec import STANDARD


def init_load_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the account snapshot into a new Parquet replica partitioned by validity months."""
    accounts = DataSet(
        data_dir, bank.resolve_output_folder(spark, out_dir), "account", "parquet"
    )
    return format_date_columns(accounts.load(spark).read())


def init_load_orc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the account snapshot into a new ORC replica with the partition layout merges require."""
    accounts = DataSet(
        data_dir, bank.resolve_output_folder(spark, out_dir), "account", "orc"
    )
    return format_date_columns(accounts.load(spark).read())


def migrate_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate loans from ORC (partitioned by start month first) to Parquet (end month first)."""
    output_root = bank.resolve_output_folder(spark, out_dir)
    loans = bank.read(spark, data_dir, "loan_replica")
    legacy_partition_columns = [STANDARD.from_month, STANDARD.to_month]
    legacy_table = Table.create(
        loans, f"{output_root}/loan_orc", legacy_partition_columns, ORC
    )
    return format_date_columns(
        Replica.migrate(legacy_table, f"{output_root}/loan").read()
    )


def versions_from_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 card replica from the raw CDC log of inserts, updates and deletes."""
    changes = bank.read(spark, data_dir, "card_changelog")
    path = f"{bank.resolve_output_folder(spark, out_dir)}/card"
    cards = Replica.load(build_scd2_history(changes, bank.CARD_LOG), path)
    return format_date_columns(cards.read())


def increment_from_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2024, 8, 12),
) -> DataFrame:
    """Derive a loan increment from the full extract taken on `day`, for a source without CDC."""
    loans = bank.read(spark, data_dir, "loan_replica")
    increment = derive_increment_from_extract(
        loans, bank.read(spark, data_dir, "loan_extract"), day
    )
    path = f"{bank.resolve_output_folder(spark, out_dir)}/loan_incr.parquet"
    return format_date_columns(bank.write(increment, path))


def sample_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Sample the account dataset by ID for trial merges, keeping each sampled ID's full history."""
    sample_dir = f"{bank.resolve_output_folder(spark, out_dir)}/sample"

    def write_sample(table_suffix: str) -> DataFrame:
        sampled_df = bank.read(spark, data_dir, f"account_{table_suffix}").filter(
            in_key_sample(fraction)
        )
        written_df = bank.write(
            sampled_df, f"{sample_dir}/account_{table_suffix}.parquet"
        )
        source_label = F.lit(table_suffix).alias("taken_from")
        return written_df.select(
            source_label, "id", *bank.ACCOUNT_PAYLOAD, *STANDARD.period
        )

    return format_date_columns(write_sample("init").union(write_sample("incr")))


# DuckDB reference queries that the tests use to validate the jobs' output.

LOADED_ACCOUNTS_SQL = bank_sql.select_with_text_dates("FROM account_init")

STORED_LOANS_SQL = bank_sql.select_with_text_dates("FROM loan_replica")

CARD_VERSIONS_SQL = bank_sql.select_with_text_dates(bank_sql.with_months(f"""
        WITH days AS (
            SELECT id, changed_at::DATE AS day,
                CASE WHEN op <> 'D' THEN struct_pack(holder_id, status, credit_limit) END AS state
            FROM card_changelog
            QUALIFY row_number() OVER (
                PARTITION BY id, changed_at::DATE ORDER BY changed_at DESC, change_no DESC) = 1),
        turns AS (
            FROM days
            QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY day)),
        runs AS (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day FROM turns)
        SELECT id, state.*, day AS eff_from_dt, coalesce(next_day, {bank_sql.OPEN_END}) AS eff_to_dt
        FROM runs WHERE state IS NOT NULL"""))

EXTRACT_INCREMENT_SQL = f"""
    WITH held AS (
        FROM loan_replica WHERE id IS NOT NULL AND eff_to_month = {bank_sql.OPEN_END}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1),
    unchanged AS (
        SELECT id, {bank_sql.LOAN_COLUMNS} FROM held
        INTERSECT SELECT id, {bank_sql.LOAN_COLUMNS} FROM loan_extract)
    SELECT id, if(id IN (SELECT id FROM loan_extract), 'closed', 'ended') AS kind,
        {bank_sql.LOAN_COLUMNS}, eff_from_dt::VARCHAR AS eff_from_dt, '2024-08-12' AS eff_to_dt
    FROM held ANTI JOIN unchanged USING (id)
    UNION ALL
    SELECT id, if(id IN (SELECT id FROM held), 'changed', 'new'),
        {bank_sql.LOAN_COLUMNS}, '2024-08-12', '5999-12-31'
    FROM loan_extract ANTI JOIN unchanged USING (id)"""
