"""Jobs that prepare history tables for use as star schema dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.operators import sequence, timeline
from varve.operators.numbering import generate_surrogate_keys
from varve.sources.layout import TableLayout
from varve.sources.publish import TableChange, ChangeId, publish
from varve.sources.table import Table
from varve.spec import STANDARD


def surrogate_version_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the replica's loan versions, then to new versions in the feed.

    The key map is append-only, so the key that facts reference stays stable when a version is
    closed or redelivered. `load_no` is 0 for replica versions and 1 for versions added by the feed.
    """
    loads = [
        bank.read(spark, data_dir, table) for table in ("loan_replica", "loan_feed")
    ]
    columns = [F.lit(0).cast("bigint").alias("version_sk"), *STANDARD.version_key]
    layout = TableLayout.of(
        loads[0].select(*columns, F.lit(0).alias("load_no")).schema, ["load_no"]
    )
    key_map = Table.open_or_start(
        spark, f"{bank.resolve_output_folder(spark, out_dir)}/loan_keys", layout
    )
    for load_no, df in enumerate(loads):
        _add_surrogate_keys(key_map, df, load_no)
    return format_date_columns(key_map.read())


def _add_surrogate_keys(key_map: Table, df: DataFrame, load_no: int) -> None:
    def plan_change() -> TableChange:
        new_keys = generate_surrogate_keys(
            key_map.read(), df, STANDARD.version_key, "version_sk"
        )
        return TableChange(added=new_keys.withColumn("load_no", F.lit(load_no)))

    publish(key_map, ChangeId("loan versions", (load_no,)), plan_change)


def infer_missing_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer placeholder versions for periods when a loan's customer has no valid version.

    Adding them to the customer history ensures that a temporal join drops no loan periods.
    """
    loans = bank.read(spark, data_dir, "loan_replica")
    required_periods = loans.select(F.col("holder_id").alias("id"), *STANDARD.period)
    return format_date_columns(
        timeline.subtract_intervals(
            required_periods, bank.read(spark, data_dir, "holder_replica")
        )
    )


def status_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan version's status, status start date, previous status and latest status.

    Reports can then group historical facts by current status without another join (SCD Type 6).
    """
    loans = bank.read(spark, data_dir, "loan_replica")
    return format_date_columns(sequence.with_change_context(loans, "status"))


# DuckDB reference queries that the tests use to validate the jobs' output.

VERSION_SURROGATE_KEYS_SQL = """
    SELECT row_number() OVER (ORDER BY load_no, id, start) AS version_sk,
        id, start::VARCHAR AS eff_from_dt, load_no
    FROM (
        SELECT id, eff_from_dt AS start, min(load_no) AS load_no
        FROM (
            SELECT id, eff_from_dt, 0 AS load_no FROM loan_replica
            UNION ALL SELECT id, eff_from_dt, 1 FROM loan_feed)
        WHERE id IS NOT NULL AND eff_from_dt IS NOT NULL GROUP BY ALL)"""

MISSING_HOLDER_PERIODS_SQL = """
    WITH periods AS (
        SELECT holder_id AS id, eff_from_dt, eff_to_dt, false AS held FROM loan_replica
        UNION SELECT id, eff_from_dt, eff_to_dt, true FROM holder_replica),
    days AS (SELECT DISTINCT id, unnest([eff_from_dt, eff_to_dt]) AS day FROM periods),
    judged AS (
        SELECT d.id, day, coalesce(NOT bool_or(held), false) AS missing
        FROM days d LEFT JOIN periods p ON p.id = d.id AND eff_from_dt <= day AND day < eff_to_dt
        WHERE d.id IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
    turns AS (
        FROM judged
        QUALIFY missing IS DISTINCT FROM lag(missing) OVER (PARTITION BY id ORDER BY day))
    SELECT id, day::VARCHAR AS eff_from_dt,
        (lead(day) OVER (PARTITION BY id ORDER BY day))::VARCHAR AS eff_to_dt
    FROM turns QUALIFY missing"""

STATUS_CONTEXT_SQL = f"""
    WITH versions AS ({bank_sql.DEDUPLICATED_LOAN_VERSIONS}),
    placed AS (
        SELECT *, (
            SELECT max(eff_from_dt) FROM versions e
            WHERE e.id = v.id AND e.eff_from_dt < v.eff_from_dt
                AND e.status IS DISTINCT FROM v.status) AS last_other
        FROM versions v)
    SELECT v.id, v.eff_from_dt::VARCHAR AS eff_from_dt, v.status,
        (min(v.eff_from_dt) OVER (PARTITION BY v.id, last_other))::VARCHAR AS status_since,
        e.status AS previous_status,
        first(v.status) OVER (PARTITION BY v.id ORDER BY v.eff_from_dt DESC) AS latest_status
    FROM placed v LEFT JOIN versions e ON e.id = v.id AND e.eff_from_dt = last_other"""
