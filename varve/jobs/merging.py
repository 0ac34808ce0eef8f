"""Jobs that load a replica, apply increments to it and return the result."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.dataset import DataSet
from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.plans.merging import plan_merge
from varve.refresh import LakeTable, refresh_lake
from varve.replica import Replica
from varve.sources import catalog
from varve.sources.scratch import scratch_scope
from varve.sources.versions import VersionedTable
from varve.spec import STANDARD

BANK_TABLES = (
    LakeTable("account", "account_init.parquet", "account_incr.parquet"),
    LakeTable("holder", "holder_replica.parquet", "holder_incr.parquet", evolve=True),
    LakeTable("loan", "loan_replica.parquet", "loan_feed.parquet", batch="batch_no"),
)


def scd2_merge_in_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the account increment into a Parquet replica, rewriting only affected partitions."""
    accounts = DataSet(
        data_dir, bank.resolve_output_folder(spark, out_dir), "account", "parquet"
    )
    accounts.load(spark)
    return format_date_columns(accounts.merge(spark, "account_incr").read())


def scd2_merge_staged_orc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the account increment into an ORC replica, staging all changes before publishing."""
    accounts = DataSet(
        data_dir, bank.resolve_output_folder(spark, out_dir), "account", "orc"
    )
    accounts.load(spark)
    return format_date_columns(accounts.merge(spark, "account_incr").read())


def merge_into_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Merge the loan feed as one increment into a catalog table that contains closed versions."""
    name = table_name or f"loan_history_{uuid.uuid4().hex}"
    catalog.register_table(
        bank.load_replica(spark, data_dir, "loan_replica", out_dir).table, name
    )
    with catalog.changing(spark, name) as table:
        Replica(table).merge(bank.read(spark, data_dir, "loan_feed"), "loan_feed")
    data_columns = [
        column
        for column in table.layout.schema.names
        if column not in STANDARD.partition_by
    ]
    return format_date_columns(
        spark.table(name).select(*data_columns, STANDARD.from_month, STANDARD.to_month)
    )


def merge_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the account increment's invalid rows with a reason, and merge the valid rows."""
    output_dir = bank.resolve_output_folder(spark, out_dir)
    replica = bank.load_replica(spark, data_dir, "account_init", output_dir)
    increment = bank.read(spark, data_dir, "account_incr")
    replica.merge(increment, "account_incr", quarantine=f"{output_dir}/quarantine")
    rejected = spark.read.parquet(f"{output_dir}/quarantine").drop("delivery")
    return format_date_columns(
        replica.read().unionByName(rejected, allowMissingColumns=True)
    )


def merge_batches_in_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each loan feed batch exactly once and in order, restarting before the last batch."""
    replica = bank.load_replica(spark, data_dir, "loan_replica", out_dir)
    feed = bank.read(spark, data_dir, "loan_feed")
    replica.merge_batches(bank.drop_last_batch(feed), "loan_feed", "batch_no")

    resumed = Replica.open(spark, replica.table.path)
    resumed.merge_batches(feed, "loan_feed", "batch_no")
    return format_date_columns(resumed.read())


def upsert_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the loan feed by version key, keeping the feed's latest record for each version."""
    replica = bank.load_replica(spark, data_dir, "loan_replica", out_dir)
    replica.upsert(
        bank.read(spark, data_dir, "loan_feed"), order=["change_no", "batch_no"]
    )
    return format_date_columns(replica.read())


def merge_with_schema_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a holder increment with one added and one dropped column, and flatten the result."""
    replica = bank.load_replica(spark, data_dir, "holder_replica", out_dir)
    replica.merge(bank.read(spark, data_dir, "holder_incr"), "holder_incr", evolve=True)
    flattened = replica.read().select(
        *("id", "full_name", "segment", "address.city", "address.street"),
        F.col("address").isNull().alias("address_null"),
        F.array_join("tags", ",").alias("tags"),
        *("erase_flag", "updated_at", "same_as_id", "risk_grade", "change_no"),
        *(*STANDARD.period, STANDARD.from_month, STANDARD.to_month),
    )
    return format_date_columns(flattened)


def merge_atomic_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the account merge atomically; aggregate both table versions by partition."""
    table = VersionedTable(
        spark, f"{bank.resolve_output_folder(spark, out_dir)}/account_versions"
    )
    initial_version, merged_version = range(2)
    if len(table) == initial_version:
        table.load(bank.read(spark, data_dir, "account_init"), STANDARD.partition_by)
    if len(table) == merged_version:
        with scratch_scope(spark):
            snapshot = table.version(initial_version)
            change = plan_merge(snapshot, bank.read(spark, data_dir, "account_incr"))
            table.publish(snapshot.changed_by(change))

    def read_version(version: int) -> DataFrame:
        return table.version(version).read().withColumn("table_version", F.lit(version))

    return format_date_columns(
        read_version(initial_version)
        .unionByName(read_version(merged_version))
        .groupBy("table_version", *STANDARD.partition_by)
        .agg(F.count("*").alias("row_count"), F.sum("balance").alias("balance_sum"))
    )


def lake_refresh_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[LakeTable] = BANK_TABLES,
    split_size: str = "128m",
) -> DataFrame:
    """Refresh every replica in the lake, and return each merge's change and write metrics."""
    merge_log = refresh_lake(
        spark, tables, data_dir, bank.resolve_output_folder(spark, out_dir), split_size
    )
    return merge_log.drop("seconds", "split_size")


# DuckDB reference queries that the tests compare the job results against.

MERGED_ACCOUNTS_SQL = bank_sql.select_with_text_dates(bank_sql.ACCOUNTS_AFTER_MERGE)

MERGED_LOANS_SQL = bank_sql.select_with_text_dates(
    bank_sql.merged(
        "loan_replica", bank_sql.with_months("SELECT * EXCLUDE batch_no FROM loan_feed")
    )
)

_VALIDATED_INCREMENT_SQL = f"""
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN eff_from_dt IS NULL THEN 'null_from'
        WHEN eff_to_dt IS NULL THEN 'null_to'
        WHEN eff_to_dt < eff_from_dt THEN 'inverted'
        WHEN eff_to_dt >= DATE '5999-12-01' AND eff_to_dt <> {bank_sql.OPEN_END} THEN 'bad_sentinel'
        END AS reason
    FROM ({bank_sql.ACCOUNT_INCREMENT})"""

MERGED_AND_QUARANTINED_SQL = bank_sql.select_with_text_dates(f"""
    {bank_sql.merged("account_init", f"{_VALIDATED_INCREMENT_SQL} WHERE reason IS NULL")}
    UNION ALL BY NAME {_VALIDATED_INCREMENT_SQL} WHERE reason IS NOT NULL""")

CAUGHT_UP_LOANS_SQL = bank_sql.select_with_text_dates(
    bank_sql.merge_feed_batches("FROM loan_feed")
)

UPSERTED_LOANS_SQL = bank_sql.select_with_text_dates(f"""
    WITH winners AS (
        SELECT * EXCLUDE batch_no FROM ({bank_sql.with_months("FROM loan_feed")})
        WHERE id IS NOT NULL AND eff_from_dt IS NOT NULL AND eff_to_dt IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, eff_from_dt ORDER BY change_no DESC, batch_no DESC) = 1)
    FROM loan_replica ANTI JOIN winners USING (id, eff_from_dt)
    UNION ALL BY NAME FROM winners""")

MERGED_HOLDERS_SQL = f"""
    SELECT id, full_name, segment, address.city, address.street, address IS NULL AS address_null,
        if(tags IS NULL, NULL, coalesce(array_to_string(tags, ','), '')) AS tags,
        erase_flag, updated_at, same_as_id, risk_grade, change_no,
        {bank_sql.PERIOD_AS_TEXT}, {bank_sql.MONTHS_AS_TEXT}
    FROM ({bank_sql.merged("holder_replica", bank_sql.with_months("FROM holder_incr"))})"""

VERSION_TOTALS_SQL = f"""
    SELECT table_version, {bank_sql.PARTITION_AS_TEXT},
        count(*) AS row_count, sum(balance)::DECIMAL(28, 2) AS balance_sum
    FROM (
        SELECT 0 AS table_version, * FROM account_init
        UNION ALL SELECT 1, * FROM ({bank_sql.ACCOUNTS_AFTER_MERGE}))
    GROUP BY ALL"""

_LAKE_FEEDS = {
    "account": ("account_init", "SELECT *, 1 AS batch_no FROM account_incr"),
    "holder": ("holder_replica", "SELECT *, 1 AS batch_no FROM holder_incr"),
    "loan": ("loan_replica", "FROM loan_feed"),
}

# The merge log, excluding the file and byte counts.
MERGE_LOG_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, n AS batch_no,
        count(*) FILTER ((added_by >= n) IS NOT TRUE AND (removed_by < n) IS NOT TRUE)
            AS rows_before,
        count(*) FILTER (removed_by = n) AS removed_rows,
        count(*) FILTER (added_by = n) AS added_rows,
        rows_before - removed_rows + added_rows AS rows_after,
        count(DISTINCT [eff_to_month, eff_from_month]) FILTER (n IN (added_by, removed_by))
            AS changed_partitions
    FROM (SELECT DISTINCT batch_no AS n FROM ({feed})), ({bank_sql.select_row_lifecycles(replica, feed)})
    GROUP BY n""" for name, (replica, feed) in _LAKE_FEEDS.items())
