"""Streaming sinks for a CDC log whose inserts, updates and deletes may arrive out of order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.functions.dates import date_literal
from varve.functions.schemas import create_empty_df
from varve.operators import changelog
from varve.operators.changelog import ChangeLogSpec
from varve.operators.exclusion import KeySet
from varve.operators.state import latest
from varve.sources.layout import TableLayout
from varve.sources.publish import TableChange
from varve.sources.scratch import MaterializedRows, materialize, passing_scratch
from varve.sources.table import Table
from varve.streaming.batches import BatchLedger, MicroBatch, for_each_batch


def maintain_versions(
    stream: DataFrame, path: str, log_spec: ChangeLogSpec, state_dir: str
) -> DataStreamWriter:
    """Maintain the replica at `path` as the SCD2 history of all changes received so far.

    A batch affects only the keys it contains, from its earliest change date onward. Versions of
    those keys ending on or after that date are rebuilt from the previous day's state and all
    subsequent changes. Partitions that end earlier are pruned.
    """
    spark = stream.sparkSession
    spec = log_spec.history
    valid_from = F.col(spec.valid_from)
    valid_to = F.col(spec.valid_to)
    empty_df = create_empty_df(spark, stream.schema)
    layout = TableLayout.of(
        changelog.build_scd2_history(empty_df, log_spec).schema, spec.partition_by
    )
    table = Table.open_or_start(spark, path, layout)
    daily_schema = changelog.get_latest_daily_changes(empty_df, log_spec).schema
    ledger = BatchLedger(spark, state_dir, daily_schema, spec.valid_from)

    def plan_batch(batch: MicroBatch) -> TableChange:
        daily_changes = ledger.record(
            changelog.get_latest_daily_changes(batch.rows, log_spec), batch.number
        )
        if not daily_changes.count:
            return TableChange()
        min_change_date = date_literal(daily_changes.lowest)
        batch_keys = KeySet(
            daily_changes.rows.select(*spec.keys), spec.keys, daily_changes.count
        )
        stale_keys = replace(batch_keys, where=valid_to >= min_change_date)
        stale_df = stale_keys.matching(
            table.read().filter(F.col(spec.to_month) >= min_change_date)
        )
        prior_states_df = stale_df.filter(valid_from < min_change_date).select(
            *spec.version_key, F.struct(*log_spec.state).alias("state")
        )
        recent_changes_df = batch_keys.matching(
            ledger.since(daily_changes.lowest, batch.number)
        )
        states_df = changelog.get_daily_states(recent_changes_df, log_spec)
        affected_partitions = set(layout.row_counts(stale_df))
        return TableChange(
            replaced=affected_partitions,
            rewritten=stale_keys.others(
                table.read(affected_partitions), regroup=layout.cluster
            ),
            added=layout.cluster(
                changelog.build_versions_from_states(
                    prior_states_df.unionByName(states_df), spec
                )
            ),
        )

    return for_each_batch(
        stream, state_dir, lambda batch: batch.publish_to(table, plan_batch)
    )


def maintain_current_state(
    stream: DataFrame,
    path: str,
    log_spec: ChangeLogSpec,
    state_dir: str,
    num_buckets: int = 16,
) -> DataStreamWriter:
    """Maintain the latest change per non-deleted key at `path`, partitioned by `key_bucket`.

    Spark's state store holds each key's latest change, including deletes, so a late-arriving
    older change cannot overwrite a row or restore a deleted one. Each batch reads and rewrites
    only the buckets containing its keys. `num_buckets` must not change for an existing table.
    """
    spark = stream.sparkSession
    keys = log_spec.history.keys
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    latest_changes_df = latest(stream, keys, log_spec.order).withColumn(
        "key_bucket", bucket
    )
    layout = TableLayout.of(latest_changes_df.schema, ["key_bucket"])
    table = Table.open_or_start(spark, path, layout)

    def plan_batch(changes: MaterializedRows) -> TableChange:
        affected_partitions = set(changes.figures["partitions"])
        changed_keys = KeySet(changes.rows.select(*keys), keys, changes.count)
        unchanged_df = changed_keys.others(
            table.read(affected_partitions), regroup=layout.cluster
        )
        return TableChange(
            affected_partitions,
            unchanged_df,
            layout.cluster(changes.rows.filter(~log_spec.is_delete)),
        )

    def process_batch(batch: MicroBatch) -> None:
        with passing_scratch(spark, "changes") as scratch:
            # Materialize even an already-applied batch: evaluating it commits Spark's state store.
            changes = materialize(
                batch.rows, scratch, partitions=F.collect_set(layout.partition)
            )
            batch.publish_to(table, lambda _: plan_batch(changes))

    return for_each_batch(latest_changes_df, state_dir, process_batch).outputMode(
        "update"
    )
