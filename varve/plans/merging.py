"""Plans that merge new row versions into a replica, and the plan that rolls a merge back."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from varve.functions.values import all_not_null, multiset_fingerprint
from varve.operators.exclusion import KeySet
from varve.operators.increment import align_to_schema, fingerprint, prepare_increment
from varve.operators.merge import get_closure_keys, combine_batches
from varve.operators.state import latest
from varve.plans.maintenance import plan_delete
from varve.sources.layout import TableLayout, Partition
from varve.sources.publish import PublishAttempt, TableChange, read_undo_rows
from varve.sources.scratch import materialize
from varve.sources.table import Table, is_written_by
from varve.spec import STANDARD, HistorySpec


class PartitionedSource(Protocol):
    """A source that can be read by partition: a plain table or a table version."""

    layout: TableLayout

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame: ...


def plan_closures(
    table: PartitionedSource,
    closures: DataFrame,
    spec: HistorySpec = STANDARD,
    where: Column | None = None,
    undoable: bool = False,
) -> TableChange:
    """Plan the removal of open rows that match `closures` and satisfy `where`.

    Only open partitions for the closures' start months are read and rewritten, in a single job.
    Closed history is not read, and partitions that only receive new rows keep their files.

    The closures are materialized once, in the same job that collects their months. Finding the
    remaining rows then takes one scan and one anti join, regardless of the number of closures.
    """
    layout = table.layout
    month = F.col(spec.from_month).cast("string")
    materialized = materialize(
        closures.filter(all_not_null(spec.twin_key)), months=F.collect_set(month)
    )
    open_folder = f"{spec.to_month}={spec.open_month}"
    affected = {
        f"{open_folder}/{spec.from_month}={start}"
        for start in materialized.figures["months"]
    }
    keys = KeySet(materialized.rows, spec.twin_key, materialized.count, where)
    open_rows = table.read(affected)
    return TableChange(
        replaced=affected,
        rewritten=keys.others(open_rows, regroup=layout.cluster),
        removed=keys.matching(open_rows) if undoable else None,
    )


def plan_merge(
    table: PartitionedSource,
    increment: DataFrame,
    spec: HistorySpec = STANDARD,
    batch: str | None = None,
    undoable: bool = False,
    accepted: Column | None = None,
) -> TableChange:
    """Plan the merge of one increment, or of several in order if `batch` names a batch number column.

    Only rows that satisfy `accepted` are merged. A single increment is read twice: during
    planning, to compute its fingerprint and closures, and again when its rows are written.
    """
    layout, observation = table.layout, Observation()
    accepted = F.lit(True) if accepted is None else accepted
    prepared_df = prepare_increment(increment, layout.schema, spec)
    observed_df = prepared_df.observe(
        observation, multiset_fingerprint(layout.schema).alias("rows")
    )
    closures = get_closure_keys(observed_df.filter(accepted), spec)
    closure_change = plan_closures(table, closures, spec, undoable=undoable)
    added_df = prepared_df.filter(accepted)
    if batch is not None:
        added_df = align_to_schema(
            combine_batches(increment.filter(accepted), batch, spec), layout.schema
        )
    return replace(
        closure_change,
        added=layout.cluster(added_df),
        fingerprint=observation.get["rows"],
    )


def plan_upsert(
    table: Table, feed: DataFrame, order: Sequence[str], spec: HistorySpec = STANDARD
) -> TableChange:
    """Plan an upsert that replaces all stored rows of each version key with its latest feed record.

    Stored rows may be in the wrong partition, so the key columns of the whole table are scanned.
    """
    valid_df = feed.filter(all_not_null([*spec.version_key, spec.valid_to]))
    keys = KeySet.counted(valid_df, spec.version_key)
    latest_df = prepare_increment(
        latest(valid_df, spec.version_key, order), table.layout.schema, spec
    )
    feed_fingerprint = fingerprint(valid_df, table.layout.schema, spec)
    delete_change = plan_delete(table, keys)
    return replace(
        delete_change,
        added=table.layout.cluster(latest_df),
        fingerprint=feed_fingerprint,
    )


def plan_undo(table: Table, latest_change: PublishAttempt) -> TableChange:
    """Plan the rollback of the table's latest change.

    The rows it added are still in separate files, so the file name distinguishes them from
    identical rows of earlier increments without a join.
    """
    added = latest_change.added
    return TableChange(
        replaced=set(added),
        rewritten=table.read(added).filter(~is_written_by(added)),
        added=table.layout.cluster(read_undo_rows(table)),
    )
