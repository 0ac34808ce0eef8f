"""Jobs that simulate recovery from an interrupted merge, a bad batch or a stale standby."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.functions.dates import format_date_columns
from varve.functions.schemas import create_literal_df
from varve.jobs import bank, bank_sql
from varve.replica import Replica
from varve.sources.layout import ORC, parse_partition_values
from varve.sources.scratch import scratch_scope


def merge_restart_in_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt an in-place account merge, restart it, then resubmit it to exercise idempotency.

    The first run stops after removing the superseded rows and before appending the increment.
    """
    replica = bank.load_replica(spark, data_dir, "account_init", out_dir)
    increment = bank.read(spark, data_dir, "account_incr")
    with scratch_scope(spark):
        replica.begin_merge(increment).replace_partitions()

    for _ in ("restart", "second submission"):
        replica = Replica.open(spark, replica.table.path)
        replica.merge(increment)
    return format_date_columns(replica.read())


def merge_restart_staged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt a staged ORC merge of the loan feed during publishing, then restart it.

    The first run stops after removing the superseded rows, with their closing rows still staged.
    """
    replica = bank.load_replica(spark, data_dir, "loan_replica", out_dir, ORC)
    feed = bank.read(spark, data_dir, "loan_feed")
    replica.begin_merge(feed, "loan_feed", staged=True).replace_partitions()

    restarted = Replica.open(spark, replica.table.path)
    restarted.merge(feed, "loan_feed", staged=True)
    return format_date_columns(restarted.read())


def publish_to_object_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the accounts without renaming completed files, resuming an interrupted publish.

    The restart uses only the replica's directory, which simulates an object store bucket.
    """
    replica = bank.load_replica(spark, data_dir, "account_init", out_dir)
    increment = bank.read(spark, data_dir, "account_incr")
    with scratch_scope(spark):
        replica.begin_merge(increment, "account_incr", staged=True).replace_partitions()

    restarted = Replica.open(spark, replica.table.path)
    restarted.resume_merge()
    return format_date_columns(restarted.read())


def merge_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all batches of the loan feed, then roll back the last one using persisted state."""
    replica = bank.load_replica(spark, data_dir, "loan_replica", out_dir)
    feed = bank.read(spark, data_dir, "loan_feed")
    replica.merge_batches(bank.drop_last_batch(feed), "loan_feed", "batch_no")
    if replica.merge_batches(feed, "loan_feed", "batch_no", undoable=True):
        Replica.open(spark, replica.table.path).roll_back()
    return format_date_columns(replica.read())


def sync_standby_replica(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync a standby account replica from the merged primary, partition by partition."""
    output_dir = bank.resolve_output_folder(spark, out_dir)
    primary = Replica.load(
        bank.read(spark, data_dir, "account_init"), f"{output_dir}/primary"
    )
    standby = Replica.migrate(primary.table, f"{output_dir}/standby")
    primary.merge(bank.read(spark, data_dir, "account_incr"), "account_incr")

    counts_before = standby.table.layout.row_counts(standby.read())
    actions = standby.sync_from(primary)
    counts_after = standby.table.layout.row_counts(standby.read())
    report = [
        (
            *parse_partition_values(partition).values(),
            action,
            counts_before.get(partition, 0),
            counts_after.get(partition, 0),
        )
        for partition, action in actions.items()
    ]
    return create_literal_df(
        spark,
        report,
        "eff_to_month string, eff_from_month string, sync_action string,"
        " rows_before bigint, rows_after bigint",
    )


# DuckDB reference queries that the tests compare the job results against.

LOANS_BEFORE_LAST_BATCH_SQL = bank_sql.select_with_text_dates(
    bank_sql.merge_feed_batches(
        "FROM loan_feed WHERE batch_no < (SELECT max(batch_no) FROM loan_feed)"
    )
)

SYNC_ACTIONS_SQL = f"""
    WITH copies AS (
        SELECT * EXCLUDE side, count_if(side = 'standby') AS held, count_if(side = 'primary') AS due
        FROM (
            SELECT *, 'standby' AS side FROM account_init
            UNION ALL SELECT *, 'primary' FROM ({bank_sql.ACCOUNTS_AFTER_MERGE}))
        GROUP BY ALL)
    SELECT {bank_sql.PARTITION_AS_TEXT},
        CASE WHEN sum(held) = 0 THEN 'added' WHEN sum(due) = 0 THEN 'dropped'
            WHEN bool_and(held = due) THEN 'same' ELSE 'replaced' END AS sync_action,
        sum(held)::BIGINT AS rows_before, sum(due)::BIGINT AS rows_after
    FROM copies GROUP BY 1, 2"""
