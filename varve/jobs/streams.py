"""Jobs that replay a table into a streaming sink in batches, stopping the query after each one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from varve.functions.dates import format_date_columns
from varve.jobs import bank, bank_sql
from varve.jobs.enrichment import ENRICHED_POSTINGS_SQL
from varve.operators.temporal import as_of_join
from varve.plans.totals import TotalsSpec
from varve.sources.folder import Folder
from varve.sources.layout import TableLayout
from varve.sources.table import Table
from varve.streaming import changes, increments, totals
from varve.streaming.deliveries import equal_spans, replay_deliveries

NUM_DELIVERIES = 3

_POSTING_TOTALS_SCHEMA = (
    "value_month date, has_version boolean, product string, status string,"
    " postings bigint, amount_sum decimal(28,2)"
)


def _prepare_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    output_dir = bank.resolve_output_folder(spark, out_dir)
    if Folder(spark, output_dir).names():
        raise ValueError(f"a replay starts from nothing, but {output_dir} isn't empty")
    return output_dir


def _replay_in_batches(
    rows: DataFrame, arrival_col: Column, sink: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay_deliveries(rows, equal_spans(rows, arrival_col, NUM_DELIVERIES), sink)


def _to_epoch_day(timestamp: str) -> Column:
    return F.unix_date(F.to_date(timestamp))


def stream_merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the streaming loan feed, handling duplicate rows and out-of-order closures."""
    output_dir = _prepare_output_folder(spark, out_dir)
    replica = bank.load_replica(spark, data_dir, "loan_replica", output_dir)
    _replay_in_batches(
        bank.read(spark, data_dir, "loan_feed"),
        F.col("batch_no"),
        lambda stream: increments.merge_into(stream, replica, f"{output_dir}/state"),
    )
    return format_date_columns(replica.read())


def stream_land_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the loan feed exactly once: valid rows to staging, invalid rows to quarantine."""
    output_dir = _prepare_output_folder(spark, out_dir)
    _replay_in_batches(
        bank.read(spark, data_dir, "loan_feed"),
        F.col("batch_no"),
        lambda stream: increments.ingest_to_staging(
            stream.drop("batch_no"),
            f"{output_dir}/staging",
            f"{output_dir}/quarantine",
            f"{output_dir}/state",
        ),
    )

    def read_destination(table_name: str) -> DataFrame:
        df = Table.open(spark, f"{output_dir}/{table_name}").read()
        return df.select(F.lit(table_name).alias("landed_in"), "*")

    return format_date_columns(
        read_destination("staging").union(read_destination("quarantine"))
    )


def stream_versions_from_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the card version history from the CDC stream, handling arbitrarily late changes."""
    output_dir = _prepare_output_folder(spark, out_dir)
    path = f"{output_dir}/card"
    _replay_in_batches(
        bank.read(spark, data_dir, "card_changelog"),
        _to_epoch_day("received_at"),
        lambda stream: changes.maintain_versions(
            stream, path, bank.CARD_LOG, f"{output_dir}/state"
        ),
    )
    return format_date_columns(Table.open(spark, path).read())


def stream_current_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a current-state card table from out-of-order upserts and deletes."""
    output_dir = _prepare_output_folder(spark, out_dir)
    path = f"{output_dir}/current_card"
    _replay_in_batches(
        bank.read(spark, data_dir, "card_changelog"),
        _to_epoch_day("received_at"),
        lambda stream: changes.maintain_current_state(
            stream, path, bank.CARD_LOG, f"{output_dir}/state"
        ),
    )
    cards_df = Table.open(spark, path).read()
    return cards_df.select("id", "change_no", "changed_at", *bank.CARD_LOG.state)


def stream_change_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor card changelog volume, redeliveries and arrival lag by change date and operation."""
    output_dir = _prepare_output_folder(spark, out_dir)
    path = f"{output_dir}/card_arrivals"
    _replay_in_batches(
        bank.read(spark, data_dir, "card_changelog"),
        _to_epoch_day("received_at"),
        lambda stream: totals.monitor_changes(
            stream, path, bank.CARD_LOG, f"{output_dir}/state"
        ),
    )
    return format_date_columns(Table.open(spark, path).read().drop("change_month"))


def stream_postings_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly totals of streamed postings by product and status as of the value date."""
    output_dir = _prepare_output_folder(spark, out_dir)
    layout = TableLayout.of(StructType.fromDDL(_POSTING_TOTALS_SCHEMA), ["value_month"])
    table = Table.open_or_start(spark, f"{output_dir}/posting_totals", layout)
    attribute_cols = ["product", "status"]
    loans_df = bank.read(spark, data_dir, "loan_replica")

    def aggregate_postings(new_df: DataFrame, _received_df: DataFrame) -> DataFrame:
        return (
            as_of_join(
                new_df,
                ["loan_id"],
                "value_dt",
                loans_df,
                attribute_cols,
                few_facts=True,
            )
            .groupBy(
                F.last_day("value_dt").alias("value_month"),
                (F.col("valid_versions") > 0).alias("has_version"),
                *attribute_cols,
            )
            .agg(F.count("*").alias("postings"), F.sum("amount").alias("amount_sum"))
        )

    def build_sink(stream: DataFrame) -> DataStreamWriter:
        return totals.maintain_totals(
            stream.select("posting_id", "loan_id", "value_dt", "amount"),
            table,
            totals=TotalsSpec("postings", sums=("amount_sum",)),
            summarise=aggregate_postings,
            order="posting_id",
            state_dir=f"{output_dir}/state",
        )

    _replay_in_batches(
        bank.read(spark, data_dir, "loan_postings"),
        _to_epoch_day("booked_at"),
        build_sink,
    )
    return format_date_columns(table.read())


# DuckDB reference queries that the tests compare the job results against.

_DISTINCT_FEED_SQL = bank_sql.with_months(
    "SELECT DISTINCT * EXCLUDE batch_no FROM loan_feed"
)

STREAM_MERGED_LOANS_SQL = bank_sql.select_with_text_dates(
    f"""
    SELECT r.* FROM (FROM loan_replica UNION ALL BY NAME {_DISTINCT_FEED_SQL}) r
    WHERE NOT {bank_sql.is_superseded(_DISTINCT_FEED_SQL, "c.change_no > r.change_no")}"""
)

LANDED_FEED_SQL = bank_sql.select_with_text_dates(f"""
    SELECT if(id IS NOT NULL AND eff_from_dt <= eff_to_dt, 'staging', 'quarantine') AS landed_in, *
    FROM ({_DISTINCT_FEED_SQL})""")

CURRENT_CARDS_SQL = """
    SELECT id, change_no, changed_at, holder_id, status, credit_limit FROM card_changelog
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_no DESC) = 1
        AND op <> 'D'"""

ARRIVAL_METRICS_SQL = """
    SELECT changed_at::DATE::VARCHAR AS change_dt, op, count(*) AS received_rows,
        count(DISTINCT change_no) AS changes,
        count(DISTINCT change_no) FILTER (lag > 3600) AS late_changes, max(lag) AS max_lag_seconds
    FROM (SELECT *, date_sub('second', changed_at, received_at) AS lag FROM card_changelog)
    GROUP BY ALL"""

POSTING_TOTALS_SQL = f"""
    SELECT last_day(value_dt::DATE)::VARCHAR AS value_month, valid_versions > 0 AS has_version,
        product, status, count(*) AS postings, sum(amount)::DECIMAL(28, 2) AS amount_sum
    FROM ({ENRICHED_POSTINGS_SQL}) GROUP BY ALL"""
