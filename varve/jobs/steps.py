"""Jobs that each run one step of the account merge, for inspection and debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import date_literal, format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import merge, reconcile
from varve.plans.merging import plan_merge
from varve.replica import Replica
from varve.sources.layout import HIVE_DEFAULT_PARTITION, ORC, TableLayout
from varve.spec import STANDARD


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw account increment."""
    return format_date_columns(bank.read(spark, data_dir, "account_incr"))


def add_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start and end month partition columns to the increment."""
    return format_date_columns(
        STANDARD.with_months(bank.read(spark, data_dir, "account_incr"))
    )


def period_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each increment row's partition months as strings, along with its partition path."""
    increment = STANDARD.with_months(bank.read(spark, data_dir, "account_incr"))
    partition_path = TableLayout.of(
        increment.schema, STANDARD.partition_by
    ).partition.alias("folder")
    return format_date_columns(
        increment.select("id", STANDARD.from_month, STANDARD.to_month, partition_path)
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the increment with the replica's column names, order and types."""
    _, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(increment)


def rebalance_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the aligned increment partitioned by month, with few files per partition."""
    _, increment = bank.read_account_sources(spark, data_dir)
    path = f"{bank.resolve_output_folder(spark, out_dir)}/account_incr"
    return format_date_columns(Replica.load(increment, path).read())


def closed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return increment rows the merge treats as closures: those with a non-sentinel end month."""
    _, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(increment.filter(STANDARD.is_closed))


def closed_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return increment rows the count check treats as closed (end date not the exact sentinel)."""
    _, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(increment.filter(reconcile.is_closed_by_end_date()))


def new_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return increment rows the count check treats as new accounts."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(increment.filter(reconcile.is_new_id(snapshot)))


def closed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join keys that match closures to the open rows they supersede."""
    _, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(merge.get_closure_keys(increment))


def affected_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the start months whose open partitions the merge will rewrite, oldest first."""
    _, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(
        merge.get_affected_months(increment).orderBy(STANDARD.from_month)
    )


def _get_affected_rows(snapshot: DataFrame, increment: DataFrame) -> DataFrame:
    months = [
        date_literal(month)
        for month, _ in merge.get_affected_months(increment).collect()
    ]
    return snapshot.filter(STANDARD.is_open & F.col(STANDARD.from_month).isin(months))


def target_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the only target rows that the merge reads: the open rows of the affected months."""
    return format_date_columns(
        _get_affected_rows(*bank.read_account_sources(spark, data_dir))
    )


def survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open rows of the affected months that no closure supersedes."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(
        merge.get_remaining_open_rows(
            _get_affected_rows(snapshot, increment), increment
        )
    )


def union_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that the merge writes: the retained open rows and the full increment."""
    snapshot, increment = bank.read_account_sources(spark, data_dir)
    return format_date_columns(
        merge.merge(_get_affected_rows(snapshot, increment), increment)
    )


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged accounts without writing any data."""
    return format_date_columns(merge.merge(*bank.read_account_sources(spark, data_dir)))


def open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions that are open after the merge."""
    merged = merge.merge(*bank.read_account_sources(spark, data_dir))
    return format_date_columns(merged.filter(STANDARD.is_open))


def orc_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read a merged ORC replica's open rows with Spark's own reader and partition discovery."""
    replica = bank.load_replica(spark, data_dir, "account_init", out_dir, ORC)
    replica.merge(bank.read(spark, data_dir, "account_incr"), "account_incr")
    schema = replica.table.layout.schema
    open_df = spark.read.schema(schema).orc(replica.table.path).filter(STANDARD.is_open)
    return format_date_columns(open_df.select(schema.names))


def append_increment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the increment to a stored replica without removing the superseded rows."""
    table = bank.load_replica(spark, data_dir, "account_init", out_dir).table
    table.append(plan_merge(table, bank.read(spark, data_dir, "account_incr")).added)
    return format_date_columns(table.read())


def dynamic_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run only the dynamic partition overwrite, which skips partitions with no retained rows."""
    table = bank.load_replica(spark, data_dir, "account_init", out_dir).table
    change = plan_merge(table, bank.read(spark, data_dir, "account_incr"))
    table.overwrite_partitions(change.rewritten)
    return format_date_columns(table.read())


def partition_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Only drop the partitions with no retained rows, which a dynamic overwrite cannot clear."""
    table = bank.load_replica(spark, data_dir, "account_init", out_dir).table
    change = plan_merge(table, bank.read(spark, data_dir, "account_incr"))
    table.drop_partitions(
        set(change.replaced) - table.layout.row_counts(change.rewritten).keys()
    )
    return format_date_columns(table.read())


# DuckDB reference queries that the tests compare the job results against.

_IS_OPEN_SQL = f"eff_to_month = {bank_sql.OPEN_END}"

_INCREMENT_SQL = f"FROM ({bank_sql.ACCOUNT_INCREMENT})"

_CLOSURES_SQL = f"{_INCREMENT_SQL} WHERE NOT {_IS_OPEN_SQL}"

_IS_AFFECTED_SQL = f"""
    {_IS_OPEN_SQL}
    AND EXISTS (FROM ({_CLOSURES_SQL}) c WHERE c.eff_from_month = r.eff_from_month)"""

_AFFECTED_SQL = f"FROM account_init r WHERE {_IS_AFFECTED_SQL}"

_RETAINED_SQL = (
    f"{_AFFECTED_SQL} AND NOT {bank_sql.is_superseded(bank_sql.ACCOUNT_INCREMENT)}"
)

DELIVERED_INCREMENT_SQL = (
    f"SELECT * REPLACE ({bank_sql.PERIOD_AS_TEXT}) FROM account_incr"
)

INCREMENT_WITH_MONTHS_SQL = bank_sql.select_with_text_dates(
    bank_sql.with_months("FROM account_incr")
)

INCREMENT_FOLDERS_SQL = f"""
    SELECT id, {bank_sql.MONTHS_AS_TEXT},
        'eff_to_month=' || coalesce(eff_to_month::VARCHAR, '{HIVE_DEFAULT_PARTITION}')
        || '/eff_from_month=' || coalesce(eff_from_month::VARCHAR, '{HIVE_DEFAULT_PARTITION}') AS folder
    {_INCREMENT_SQL}"""

ALIGNED_INCREMENT_SQL = bank_sql.select_with_text_dates(_INCREMENT_SQL)

CLOSURES_BY_MONTH_SQL = bank_sql.select_with_text_dates(_CLOSURES_SQL)

CLOSURES_BY_DAY_SQL = bank_sql.select_with_text_dates(
    f"{_INCREMENT_SQL} WHERE eff_to_dt <> {bank_sql.OPEN_END}"
)

NEW_ACCOUNT_ROWS_SQL = bank_sql.select_with_text_dates(
    f"{_INCREMENT_SQL} WHERE id > (SELECT count(*) FROM account_init)"
)

CLOSED_KEYS_SQL = f"""
    SELECT id, eff_from_dt::VARCHAR AS eff_from_dt, eff_from_month::VARCHAR AS eff_from_month
    {_CLOSURES_SQL}"""

AFFECTED_MONTHS_SQL = f"""
    SELECT eff_from_month::VARCHAR AS eff_from_month, count(*) AS closed_rows
    {_CLOSURES_SQL} AND eff_from_month IS NOT NULL GROUP BY ALL ORDER BY 1"""

AFFECTED_ROWS_SQL = bank_sql.select_with_text_dates(_AFFECTED_SQL)

RETAINED_ROWS_SQL = bank_sql.select_with_text_dates(_RETAINED_SQL)

WRITTEN_ROWS_SQL = bank_sql.select_with_text_dates(
    f"{_RETAINED_SQL} UNION ALL {_INCREMENT_SQL}"
)

OPEN_AFTER_MERGE_SQL = bank_sql.select_with_text_dates(
    f"FROM ({bank_sql.ACCOUNTS_AFTER_MERGE}) WHERE {_IS_OPEN_SQL}"
)

APPENDED_ACCOUNTS_SQL = bank_sql.select_with_text_dates(
    f"FROM account_init UNION ALL {_INCREMENT_SQL}"
)

OVERWRITTEN_ACCOUNTS_SQL = bank_sql.select_with_text_dates(f"""
    FROM account_init ANTI JOIN ({_RETAINED_SQL}) USING (eff_to_month, eff_from_month)
    UNION ALL {_RETAINED_SQL}""")

ACCOUNTS_WITHOUT_EMPTIED_MONTHS_SQL = bank_sql.select_with_text_dates(
    f"""
    FROM account_init r
    WHERE NOT ({_IS_AFFECTED_SQL}) OR eff_from_month IN (SELECT eff_from_month {_RETAINED_SQL})"""
)
