"""Replica maintenance jobs: archival, compaction, data erasure, repair, corrections and vacuum."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.functions.schemas import create_literal_df
from varve.functions.values import zero_if_null
from varve.jobs import bank, bank_sql
from varve.operators import audit, temporal
from varve.operators.increment import is_invalid_version
from varve.operators.state import latest
from varve.plans.merging import plan_merge
from varve.replica import Replica
from varve.sources.scratch import scratch_scope
from varve.sources.versions import VersionedTable
from varve.spec import STANDARD

log = logging.getLogger(__name__)


def archive_closed_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    up_to: date = date(2023, 12, 31),
) -> DataFrame:
    """Archive the partitions of loan versions closed by `up_to`; return live and archived rows."""
    output_dir = bank.resolve_output_folder(spark, out_dir)
    live = Replica.open_or_load(
        bank.read(spark, data_dir, "loan_replica"), f"{output_dir}/loan_replica"
    )
    archive = live.archive(f"{output_dir}/archive", up_to)
    return format_date_columns(
        live.read()
        .select(F.lit("live").alias("tier"), "*")
        .unionByName(archive.read().withColumn("tier", F.lit("archive")))
    )


def compact_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the loan feed batch by batch, compact small files, and return per-partition stats."""
    feed_df = STANDARD.with_months(bank.read(spark, data_dir, "loan_feed"))
    replica = Replica.load(
        feed_df.limit(0), f"{bank.resolve_output_folder(spark, out_dir)}/loan_feed"
    )
    table = replica.table
    layout = replica.table.layout
    for (batch_no,) in sorted(feed_df.select("batch_no").distinct().collect()):
        table.append(layout.cluster(feed_df.filter(F.col("batch_no") == batch_no)))

    def count_files(output_col: str) -> DataFrame:
        return (
            table.file_sizes().groupBy("partition").agg(F.count("*").alias(output_col))
        )

    file_counts_df = count_files("files_before")
    files_before_df = create_literal_df(
        spark, file_counts_df.collect(), "partition string, files_before bigint"
    )
    replica.compact()
    totals_df = (
        table.read()
        .groupBy(*layout.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_no").alias("batches"),
            F.sum("balance").alias("balance_sum"),
        )
    )
    return format_date_columns(
        totals_df.withColumn("partition", layout.partition)
        .join(files_before_df, "partition")
        .join(count_files("files_after"), "partition")
        .drop("partition")
    )


def erase_holders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete all loan versions that reference a holder whose latest record has `erase_flag` set."""
    erase_flags_df = bank.read(spark, data_dir, "holder_replica").select(
        "id", "change_no", "erase_flag"
    )
    to_erase_df = latest(
        erase_flags_df.filter(STANDARD.has_key), ["id"], ["change_no"]
    ).filter("erase_flag")
    replica = bank.load_replica(spark, data_dir, "loan_replica", out_dir)
    replica.erase(to_erase_df.select(F.col("id").alias("holder_id")))
    return format_date_columns(replica.read())


def repair_replica(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the loan replica: deduplicate versions, normalise open end dates, fix partitioning."""
    output_dir = bank.resolve_output_folder(spark, out_dir)
    loans_df = bank.read(spark, data_dir, "loan_replica")
    bank.write(
        loans_df.filter(is_invalid_version()).hint("rebalance"),
        f"{output_dir}/quarantine",
    )
    repaired = Replica.load(
        audit.repair_history(loans_df), f"{output_dir}/loan_replica"
    )
    return format_date_columns(repaired.read())


def apply_backdated_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply backdated rate corrections to the loan history within their effective date ranges."""
    loans_df = bank.read(spark, data_dir, "loan_replica")
    corrections_df = bank.read(spark, data_dir, "loan_corrections").withColumnRenamed(
        "loan_id", "id"
    )
    path = f"{bank.resolve_output_folder(spark, out_dir)}/loan_replica"
    with scratch_scope(spark):
        corrected_df = temporal.apply_corrections(
            loans_df, corrections_df, order="correction_id", columns=["rate_bp"]
        )
        return format_date_columns(Replica.load(corrected_df, path).read())


def vacuum_replica(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep: int = 2
) -> DataFrame:
    """Write a table version per batch, publish all but the last, and vacuum to `keep` versions.

    Returns one row per published version, with totals for those that are still readable.
    """
    path = f"{bank.resolve_output_folder(spark, out_dir)}/loan_versions"
    table = VersionedTable(spark, path)
    feed_df = bank.read(spark, data_dir, "loan_feed")
    if not table:
        table.load(bank.read(spark, data_dir, "loan_replica"), STANDARD.partition_by)
    batch_numbers = sorted(
        batch_no for (batch_no,) in feed_df.select("batch_no").distinct().collect()
    )
    for batch_no in batch_numbers[len(table) - 1 :]:
        with scratch_scope(spark):
            current = table.version()
            draft = current.changed_by(
                plan_merge(current, feed_df.filter(F.col("batch_no") == batch_no))
            )
        if batch_no != batch_numbers[-1]:
            table.publish(draft)

    vacuumed_table = VersionedTable(spark, path)
    for folder in vacuumed_table.vacuum(keep):
        log.warning("no version needs %s, but an earlier run wrote it", folder)

    def compute_totals(version_no: int) -> DataFrame:
        return (
            vacuumed_table.version(version_no)
            .read()
            .agg(
                F.lit(version_no).alias("table_version"),
                F.lit(True).alias("kept"),
                F.count("*").alias("row_count"),
                F.count_if(STANDARD.is_open).alias("open_rows"),
                zero_if_null(F.sum("balance")).alias("balance_sum"),
            )
        )

    expired_versions = [
        (version_no, False) for version_no in range(vacuumed_table.readable.start)
    ]
    return reduce(
        DataFrame.union, map(compute_totals, vacuumed_table.readable)
    ).unionByName(
        create_literal_df(spark, expired_versions, "table_version int, kept boolean"),
        allowMissingColumns=True,
    )


# DuckDB reference queries that the tests compare the job results against.

LOANS_BY_TIER_SQL = bank_sql.select_with_text_dates(
    "SELECT if(eff_to_month <= DATE '2023-12-31', 'archive', 'live') AS tier, * FROM loan_replica"
)

FEED_PARTITION_TOTALS_SQL = f"""
    SELECT {bank_sql.PARTITION_AS_TEXT}, count(*) AS row_count, count(DISTINCT batch_no) AS batches,
        sum(balance)::DECIMAL(28, 2) AS balance_sum
    FROM ({bank_sql.with_months("FROM loan_feed")}) GROUP BY ALL"""

LOANS_AFTER_ERASURE_SQL = bank_sql.select_with_text_dates("""
    FROM loan_replica ANTI JOIN (
        SELECT id AS holder_id FROM holder_replica
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1 AND erase_flag
    ) USING (holder_id)""")

REPAIRED_LOANS_SQL = bank_sql.select_with_text_dates(
    bank_sql.with_months(
        f"""
        SELECT id, {bank_sql.LOAN_COLUMNS}, change_no, eff_from_dt,
            if(eff_to_dt >= DATE '5999-12-01', {bank_sql.OPEN_END}, eff_to_dt) AS eff_to_dt
        FROM loan_replica l WHERE id IS NOT NULL AND l.eff_to_dt >= eff_from_dt
        QUALIFY row_number() OVER (PARTITION BY id, eff_from_dt ORDER BY change_no DESC) = 1"""
    )
)

CORRECTED_LOANS_SQL = bank_sql.select_with_text_dates(
    bank_sql.with_months(
        """
        WITH loans AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM loan_replica),
        fixes AS (FROM loan_corrections WHERE eff_from_dt < eff_to_dt),
        edges AS (SELECT loan_id, unnest([eff_from_dt, eff_to_dt]) AS day FROM fixes),
        starts AS (
            SELECT line, eff_from_dt AS day FROM loans
            UNION
            SELECT line, day FROM loans
            JOIN edges ON loan_id = id AND eff_from_dt < day AND day < eff_to_dt),
        pieces AS (
            SELECT *, coalesce(lead(day) OVER (PARTITION BY line ORDER BY day), eff_to_dt) AS until
            FROM loans JOIN starts USING (line))
        SELECT id, holder_id, branch_id, prev_id, product, status,
            if(correction_id IS NULL, p.rate_bp, f.rate_bp) AS rate_bp,
            balance, change_no, day AS eff_from_dt, until AS eff_to_dt
        FROM pieces p LEFT JOIN fixes f
            ON loan_id = id AND day < until AND f.eff_from_dt <= day AND day < f.eff_to_dt
        QUALIFY row_number() OVER (PARTITION BY line, day ORDER BY correction_id DESC) = 1"""
    )
)

RETAINED_VERSION_TOTALS_SQL = f"""
    WITH batches AS (SELECT DISTINCT batch_no FROM loan_feed),
    published AS (
        SELECT row_number() OVER (ORDER BY batch_no)::INT AS table_version, batch_no AS up_to
        FROM batches WHERE batch_no < (SELECT max(batch_no) FROM batches)
        UNION ALL SELECT 0, NULL),
    versions AS (SELECT *, table_version + 2 > max(table_version) OVER () AS kept FROM published)
    SELECT table_version, kept, if(kept, count(change_no), NULL) AS row_count,
        if(kept, count(*) FILTER (eff_to_month = {bank_sql.OPEN_END}), NULL) AS open_rows,
        if(kept, coalesce(sum(balance), 0), NULL)::DECIMAL(28, 2) AS balance_sum
    FROM versions LEFT JOIN ({bank_sql.select_row_lifecycles("loan_replica", "FROM loan_feed")})
        ON (added_by IS NULL OR added_by <= up_to) AND (removed_by <= up_to) IS NOT TRUE
    GROUP BY table_version, kept"""
