"""Streaming sinks that maintain exact running totals, however late duplicate rows arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.functions.dates import whole_seconds_between
from varve.functions.schemas import create_empty_df
from varve.operators.changelog import ChangeLogSpec
from varve.plans.totals import TotalsSpec
from varve.sources.folder import Folder
from varve.sources.layout import TableLayout
from varve.sources.publish import TableChange
from varve.sources.scratch import passing_scratch
from varve.sources.table import Table
from varve.streaming.batches import BatchLedger, MicroBatch, for_each_batch

# Takes a batch's first-seen rows and all its received rows; returns its partial aggregates.
BatchAggregator = Callable[[DataFrame, DataFrame], DataFrame]


def maintain_totals(
    stream: DataFrame,
    table: Table,
    totals: TotalsSpec,
    summarise: BatchAggregator,
    order: str,
    state_dir: str,
) -> DataStreamWriter:
    """Merge each batch's aggregates, which must have the table's columns, into `table`.

    `order` names a non-null column that roughly increases over time, such as a row ID.
    """
    ledger = BatchLedger(table.spark, state_dir, stream.schema, order)

    def plan_batch(scratch: Folder, batch: MicroBatch) -> TableChange:
        return totals.plan(
            table, summarise(ledger.admit(batch).rows, batch.rows), scratch
        )

    def process_batch(batch: MicroBatch) -> None:
        with passing_scratch(table.spark, "totals") as scratch:
            batch.publish_to(table, partial(plan_batch, scratch))

    return for_each_batch(stream, state_dir, process_batch)


def monitor_changes(
    stream: DataFrame,
    path: str,
    log_spec: ChangeLogSpec,
    state_dir: str,
    late_after_seconds: int = 3600,
) -> DataStreamWriter:
    """Track a change log's volume, redeliveries and arrival lag by change date and operation."""
    lag_seconds = whole_seconds_between(log_spec.changed_at, log_spec.received_at)
    is_first_seen = F.col("_is_first")

    def aggregate_batch(new_df: DataFrame, received_df: DataFrame) -> DataFrame:
        flagged_df = new_df.withColumn("_is_first", F.lit(True)).unionByName(
            received_df.withColumn("_is_first", F.lit(False))
        )
        metrics_df = flagged_df.groupBy(
            F.to_date(log_spec.changed_at).alias("change_dt"), log_spec.operation
        ).agg(
            F.count_if(~is_first_seen).alias("received_rows"),
            F.count_if(is_first_seen).alias("changes"),
            F.count_if(is_first_seen & (lag_seconds > late_after_seconds)).alias(
                "late_changes"
            ),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
        return metrics_df.withColumn("change_month", F.last_day("change_dt"))

    spark = stream.sparkSession
    sequence_col = log_spec.history.sequence
    changes_df = stream.select(
        sequence_col, log_spec.operation, log_spec.changed_at, log_spec.received_at
    )
    empty_df = create_empty_df(spark, changes_df.schema)
    layout = TableLayout.of(
        aggregate_batch(empty_df, empty_df).schema, ["change_month"]
    )
    table = Table.open_or_start(spark, path, layout)
    totals = TotalsSpec(
        "received_rows", sums=("changes", "late_changes"), maxima=("max_lag_seconds",)
    )
    return maintain_totals(
        changes_df, table, totals, aggregate_batch, sequence_col, state_dir
    )
