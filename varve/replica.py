"""An SCD Type 2 replica on a file system that does not support in-place updates."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cache, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.schemas import find_new_fields
from varve.operators.exclusion import KeySet
from varve.operators.increment import (
    prepare_increment,
    rejection_reason,
    require_columns,
)
from varve.operators.merge import get_closure_keys
from varve.plans import maintenance, merging
from varve.sources import publish as publishing
from varve.sources.layout import PARQUET, Partition, Storage, parse_partition_values
from varve.sources.publish import (
    TableChange,
    ChangeId,
    ChangeLog,
    Publication,
    PublishError,
    Quarantine,
)
from varve.sources.scratch import materialize, scratch_scope
from varve.sources.table import Table
from varve.spec import STANDARD, HistorySpec

log = logging.getLogger(__name__)


class Replica:
    """The row versions of a source table, partitioned by end month and start month.

    Any method that modifies the replica can be killed at any point. Retrying it with the same
    arguments completes the operation, and other changes are rejected until then.
    """

    def __init__(self, table: Table, spec: HistorySpec = STANDARD):
        if table.layout.partition_by != spec.partition_by:
            raise ValueError(
                f"{table.path} is not partitioned by {spec.partition_by}; migrate it"
            )
        self.table = table
        self.spec = spec

    @classmethod
    def load(
        cls,
        snapshot: DataFrame,
        path: str,
        storage: Storage = PARQUET,
        spec: HistorySpec = STANDARD,
    ) -> Replica:
        """Overwrite `path` with a snapshot. Month columns are derived only if missing."""
        table = Table.create(spec.filed(snapshot), path, spec.partition_by, storage)
        log.info("loaded %s", path)
        return cls(table, spec)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        storage: Storage = PARQUET,
        spec: HistorySpec = STANDARD,
    ) -> Replica:
        """Open an existing replica. `storage` applies only to a folder written by another tool."""
        return cls(Table.open(spark, path, storage), spec)

    @classmethod
    def open_or_load(
        cls,
        snapshot: DataFrame,
        path: str,
        storage: Storage = PARQUET,
        spec: HistorySpec = STANDARD,
    ) -> Replica:
        """Open the replica at `path`, or load the snapshot if no earlier load has completed."""
        if Table.is_at(snapshot.sparkSession, path):
            return cls.open(snapshot.sparkSession, path, storage, spec)
        return cls.load(snapshot, path, storage, spec)

    @classmethod
    def migrate(
        cls,
        source: Table,
        path: str,
        storage: Storage = PARQUET,
        spec: HistorySpec = STANDARD,
    ) -> Replica:
        """Copy a table with a different format or partition order into a new replica at `path`."""
        is_clustered = set(source.layout.partition_by) == set(spec.partition_by)
        return cls(
            Table.create(source.read(), path, spec.partition_by, storage, is_clustered),
            spec,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self,
        increment: DataFrame,
        name: str | None = None,
        *,
        staged: bool = False,
        undoable: bool = False,
        evolve: bool = False,
        quarantine: str | None = None,
    ) -> bool:
        """Merge an increment exactly once. Return False if it was already applied.

        `name` identifies the increment and defaults to a fingerprint of its rows. `staged` writes
        the full result before modifying the replica, and publishes it without renaming any files.
        `undoable` retains the superseded rows for `roll_back`. `evolve` enables schema evolution
        (see `adopt_columns`). If a `quarantine` folder is given, invalid rows are written there
        with their `reason`, in one `delivery` partition per increment.
        """
        start_time = time.perf_counter()
        if evolve:
            increment = self.adopt_columns(increment)
        with scratch_scope(self.table.spark):
            pending_commit = self.begin_merge(
                increment, name, staged=staged, undoable=undoable, quarantine=quarantine
            )
            if pending_commit is None:
                log.info("%s holds this increment already", self.table.path)
                return False
            pending_commit.finish()
        log.info(
            "merged into %s in %.3f s",
            self.table.path,
            time.perf_counter() - start_time,
        )
        return True

    def begin_merge(
        self,
        increment: DataFrame,
        name: str | None = None,
        *,
        staged: bool = False,
        undoable: bool = False,
        quarantine: str | None = None,
    ) -> Publication | None:
        """Prepare a merge without modifying stored rows. Return None if it was already applied."""
        table = self.table
        spec = self.spec
        reason = rejection_reason(self.spec)

        @cache
        def plan_change() -> TableChange:
            accepted = reason.isNull() if quarantine else None
            return merging.plan_merge(
                table, increment, spec, undoable=undoable, accepted=accepted
            )

        def plan_with_quarantine() -> TableChange:
            prepared_df = prepare_increment(
                increment, table.layout.schema, spec
            ).withColumn("reason", reason)
            rejected_df = prepared_df.filter(reason.isNotNull()).hint("rebalance")
            quarantine_path = f"{quarantine}/delivery={quote(name, safe='')}"
            return replace(
                plan_change(), set_aside=Quarantine(rejected_df, quarantine_path)
            )

        name = name or plan_change().fingerprint
        plan = plan_with_quarantine if quarantine else plan_change
        return publishing.begin_publish(table, ChangeId(name, (0,)), plan, staged)

    def resume_merge(self) -> None:
        """Resume an interrupted merge from staged data when its increment is no longer available."""
        table = self.table
        unfinished = ChangeLog(self.table).unfinished
        if not (unfinished and unfinished.batches and unfinished.fingerprint):
            raise PublishError(f"no merge of {table.path} has stopped half-way")

        def plan() -> TableChange:
            closures = get_closure_keys(
                publishing.get_staging_table(table).read(), self.spec
            )
            closure_change = merging.plan_closures(table, closures, self.spec)
            return replace(closure_change, fingerprint=unfinished.fingerprint)

        publishing.publish(table, unfinished.change_id, plan)

    def adopt_columns(self, increment: DataFrame, but: str | None = None) -> DataFrame:
        """Add the increment's new columns, except `but`, to the replica's schema.

        Return the increment with any missing replica columns added as nulls.
        """
        schema = self.table.layout.schema
        require_columns(increment, [*self.spec.keys, *self.spec.period])
        self.table = self.table.widened_to(
            (increment.drop(but) if but else increment).schema
        )
        missing_fields = find_new_fields(schema, increment.schema)
        return increment.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )

    def applied_batches(self, source: str) -> list[int]:
        return sorted(ChangeLog(self.table).applied(source))

    def merge_batches(
        self, feed: DataFrame, source: str, batch_col: str, *, undoable: bool = False
    ) -> list[int]:
        """Merge a feed's pending batches and return their batch numbers.

        This is equivalent to merging them one by one in ascending order, but rewrites the open
        partitions only once for the whole backlog. `roll_back` undoes all batches of one call.
        """
        start_time = time.perf_counter()
        commit_log = ChangeLog(self.table)
        applied = commit_log.applied(source)
        available = {
            batch_no for (batch_no,) in feed.select(batch_col).distinct().collect()
        }
        if None in available:
            raise ValueError(f"some rows of {source} have no {batch_col}")
        pending = sorted(available - applied)
        if pending and applied and pending[0] < max(applied):
            raise PublishError(
                f"batch {pending[0]} of {source} comes after {max(applied)} was applied"
            )

        in_progress = commit_log.unfinished.batches if commit_log.unfinished else []
        for batch_numbers in filter(
            None, (in_progress, [n for n in pending if n not in in_progress])
        ):
            backlog_df = feed.filter(F.col(batch_col).isin(batch_numbers))
            plan = partial(
                merging.plan_merge,
                self.table,
                backlog_df,
                self.spec,
                batch_col,
                undoable,
            )
            publishing.publish(self.table, ChangeId(source, tuple(batch_numbers)), plan)
        log.info(
            "merged batches %s of %s in %.3f s",
            pending,
            source,
            time.perf_counter() - start_time,
        )
        return pending

    def roll_back(self) -> None:
        """Undo the latest change, which must be an undoable merge. It can be merged again later."""
        commit_log = ChangeLog(self.table)
        unfinished = commit_log.unfinished
        commit_index = unfinished.undoes if unfinished else len(commit_log) - 1
        if (
            commit_index is None
            or commit_index < 0
            or not commit_log[commit_index].undoable
        ):
            raise PublishError(
                f"the latest change of {self.table.path} cannot be undone"
            )
        plan = partial(merging.plan_undo, self.table, commit_log[commit_index])
        publishing.begin_publish(
            self.table, ChangeId("rollback"), plan, undoes=commit_index
        ).finish()

    def upsert(self, feed: DataFrame, order: Sequence[str]) -> None:
        """Upsert the feed, keeping only the latest record by `order` for each of its version keys."""
        plan = partial(merging.plan_upsert, self.table, feed, order, self.spec)
        publishing.publish(self.table, ChangeId("upsert"), plan)

    def erase(self, keys: DataFrame) -> list[str]:
        """Purge from all files every row that matches a row of `keys` on all columns of `keys`.

        Rows retained for `roll_back` are also deleted, and staging is replaced. Return any orphaned
        work folders of killed Spark jobs: they may contain such rows, and the owner must remove them.
        """
        with scratch_scope(self.table.spark):
            materialized = materialize(keys.distinct())
            key_set = KeySet(materialized.rows, keys.columns, materialized.count)
            plan = partial(maintenance.plan_delete, self.table, key_set)
            publishing.publish(self.table, ChangeId("erasure"), plan)
        publishing.clear_undo_rows(self.table)
        orphaned_folders = publishing.find_orphaned_folders(self.table)
        for path in orphaned_folders:
            log.warning("%s was left by a killed run and may hold erased rows", path)
        return orphaned_folders

    def compact(self, target_bytes: int = maintenance.TARGET_FILE_BYTES) -> None:
        """Compact partitions that have many small files, leaving the data unchanged."""
        plan = partial(maintenance.plan_compaction, self.table, target_bytes)
        publishing.publish(self.table, ChangeId("compaction"), plan)

    def archive(self, path: str, cutoff: date) -> Replica:
        """Move partitions whose end month is on or before `cutoff` to the archive at `path`.

        The removal is recorded first, which blocks other changes, and is applied last.
        """
        table, spec = self.table, self.spec
        if cutoff >= spec.open_month:
            raise ValueError("open partitions cannot be archived")
        archive_table = Table.open_or_start(table.spark, path, table.layout)
        archive = Replica(archive_table.widened_to(table.layout.schema), spec)

        def is_expired(partition: Partition) -> bool:
            month = parse_partition_values(partition)[spec.to_month]
            return month is not None and date.fromisoformat(month) <= cutoff

        expired = set(filter(is_expired, table.partitions()))
        removal = publishing.begin_publish(
            table, ChangeId("archiving"), lambda: TableChange(replaced=expired)
        )
        to_archive = removal.attempt.old
        copy_id = ChangeId(f"archiving {removal.attempt.token}", (0,))
        publishing.publish(
            archive.table, copy_id, lambda: TableChange(added=table.read(to_archive))
        )
        removal.finish()
        return archive

    def sync_from(self, primary: Replica) -> dict[Partition, str]:
        """Sync this replica to match `primary` and return the action taken for each partition."""
        self.table = self.table.widened_to(primary.table.layout.schema)
        actions: dict[Partition, str] = {}

        def plan() -> TableChange:
            actions.update(maintenance.diff_partitions(self.table, primary.table))
            return maintenance.plan_sync(primary.table, actions)

        publishing.publish(self.table, ChangeId("sync"), plan)
        return actions
