"""Sinks for a stream of increment rows. The rows' sequence numbers must not be null."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.operators.exclusion import KeySet
from varve.operators.increment import is_invalid_version, prepare_increment
from varve.operators.merge import drop_superseded, get_latest_closures
from varve.plans.merging import plan_closures
from varve.replica import Replica
from varve.sources.layout import TableLayout
from varve.sources.publish import TableChange
from varve.sources.table import Table
from varve.spec import STANDARD, HistorySpec
from varve.streaming.batches import (
    BatchLedger,
    MicroBatch,
    for_each_batch,
    deduplicate_against,
)


def merge_into(stream: DataFrame, replica: Replica, state_dir: str) -> DataStreamWriter:
    """Merge rows into `replica` with a result independent of arrival order and batch boundaries.

    Redelivered rows are deduplicated. A closure removes the open rows of its version that have
    a lower sequence number, whether they are already stored or arrive later.
    """
    table, spec = replica.table, replica.spec
    ledger = BatchLedger(table.spark, state_dir, table.layout.schema, spec.sequence)

    def plan_batch(batch: MicroBatch) -> TableChange:
        new_records = ledger.admit(batch)
        batch_keys = KeySet(
            new_records.rows.select(*spec.keys), spec.keys, new_records.count
        )
        recent_df = batch_keys.matching(ledger.since(new_records.lowest, batch.number))
        added_df = table.layout.cluster(
            drop_superseded(new_records.rows, recent_df, spec.sequence, spec)
        )
        closures_df = get_latest_closures(new_records.rows, spec.sequence, spec)
        is_closed_later = F.col("closed_at") > F.col(spec.sequence)
        return replace(
            plan_closures(table, closures_df, spec, where=is_closed_later),
            added=added_df,
        )

    increment_df = prepare_increment(stream, table.layout.schema, spec)
    return for_each_batch(
        increment_df, state_dir, lambda batch: batch.publish_to(table, plan_batch)
    )


def ingest_to_staging(
    stream: DataFrame,
    staging_path: str,
    quarantine_path: str,
    state_dir: str,
    spec: HistorySpec = STANDARD,
) -> DataStreamWriter:
    """Deduplicate rows, appending valid ones to staging and invalid ones to quarantine.

    Both tables are partitioned by month and serve as their own deduplication state. Duplicate
    rows fall in the same partition, so a batch reads only the partitions it appends to.
    """
    increment_df = spec.with_months(stream)
    layout = TableLayout.of(increment_df.schema, spec.partition_by)
    staging = Table.open_or_start(stream.sparkSession, staging_path, layout)
    quarantine = Table.open_or_start(stream.sparkSession, quarantine_path, layout)

    def plan_batch(table: Table, predicate: Column, batch: MicroBatch) -> TableChange:
        incoming_df = batch.rows.filter(predicate)
        partition_counts = layout.row_counts(incoming_df)
        sequence_keys = KeySet(
            incoming_df.select(spec.sequence),
            [spec.sequence],
            sum(partition_counts.values()),
        )
        return TableChange(
            added=layout.cluster(
                deduplicate_against(
                    incoming_df, sequence_keys.matching(table.read(partition_counts))
                )
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.publish_to(
            staging, partial(plan_batch, staging, ~is_invalid_version(spec))
        )
        batch.publish_to(
            quarantine, partial(plan_batch, quarantine, is_invalid_version(spec))
        )

    return for_each_batch(increment_df, state_dir, process_batch)
