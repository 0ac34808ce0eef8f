"""Apply a change to a file-based table exactly once, even if a run fails partway through.

Publishing consists of four idempotent steps:

1. Write the added rows to the table's staging folder, replacing any previous contents, and record
   the write IDs of the replaced partitions in the commit log. The table is not modified yet.
2. Replace partitions with a single dynamic overwrite, and drop those that have no rows left.
3. Append the staged rows that are not in the table yet.
4. Mark the change as applied and delete the staging folder.

In *in-place* mode, step 2 computes the new content from the table and step 3 renames files, so
every row is written once. In *staged* mode, step 1 also stages the new content, and steps 2 and 3
are distributed writes from staging. Staged mode suits object stores because no committed file is
renamed or holds the only copy of a row.

Readers can see the intermediate state between steps 2 and 3, and concurrent writers are not
supported. Use `varve.sources.versions` when readers need atomic commits.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import cache, reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from varve.operators.exclusion import except_all_with_maps
from varve.sources.folder import Folder
from varve.sources.journal import Journal
from varve.sources.layout import Partition
from varve.sources.scratch import scratch_scope
from varve.sources.table import Table, PartitionWrites, is_written_by

log = logging.getLogger(__name__)

STAGING_FOLDER = "_staging"

_JOURNAL_FOLDER = "_changes"
_UNDO_FOLDER = "_undo"
_UNDO_ROWS_PATH = f"{_UNDO_FOLDER}/rows"
_QUARANTINE_ROWS_PATH = "_aside/rows"
_REWRITTEN = "_rewritten"
_SPARK_STAGING_PREFIX = ".spark-staging-"


class PublishError(RuntimeError):
    """Raised when continuing from the table's current state could lose or duplicate rows."""


@dataclass(frozen=True)
class ChangeId:
    """Identifies a change by source and batch numbers. Omit the batches if it is idempotent."""

    source: str
    batches: tuple[int, ...] = ()


class Quarantine(NamedTuple):
    """Rows rejected by a change, and the dedicated Parquet folder they are written to."""

    rows: DataFrame
    path: str


@dataclass(frozen=True)
class TableChange:
    """A change to apply to a table. Rows are written without repartitioning.

    All existing rows in the `replaced` partitions are overwritten with `rewritten`. `rewritten`
    may read the table, but must derive each partition from that partition alone, because a retry
    recomputes it for the remaining partitions. `added` rows are appended to any partition.
    `removed` holds the deleted rows; providing it makes the change undoable. A retry must supply
    the same input `fingerprint`. `figures` are metrics stored in the commit log.
    """

    replaced: Collection[Partition] = ()
    rewritten: DataFrame | None = None
    added: DataFrame | None = None
    removed: DataFrame | None = None
    set_aside: Quarantine | None = None
    fingerprint: str | None = None
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def all_new_rows(self) -> DataFrame | None:
        dfs = [df for df in (self.rewritten, self.added) if df is not None]
        return reduce(DataFrame.unionByName, dfs) if dfs else None


@dataclass
class PublishAttempt:
    """The commit log entry for one change.

    `old` holds the original writes of the replaced partitions. `staged_added` and
    `staged_rewritten` describe the staged files. `overwritten` is set after the overwrite to the
    writes of all affected partitions, and `added` is set after the append to the writes that
    contain the added rows.
    """

    source: str
    batches: list[int]
    token: str
    fingerprint: str | None
    figures: dict[str, Any]
    staged: bool
    rewrites: bool
    undoable: bool
    aside_path: str | None
    old: PartitionWrites
    staged_added: PartitionWrites
    staged_rewritten: PartitionWrites
    older_job_folders: list[str]
    undoes: int | None = None
    overwritten: PartitionWrites | None = None
    added: PartitionWrites | None = None
    finished: bool = False

    @property
    def change_id(self) -> ChangeId:
        return ChangeId(self.source, tuple(self.batches))


class ChangeLog:
    """Durable log of the batches applied to a table and of the change in progress."""

    def __init__(self, table: Table):
        self._folder = table.folder.child(_JOURNAL_FOLDER)
        self._journal = Journal(self._folder)
        self.latest = self[-1] if self._journal else None

    def __len__(self) -> int:
        return len(self._journal)

    def __getitem__(self, index: int) -> PublishAttempt:
        return PublishAttempt(**self._journal[index])

    def note(self, attempt: PublishAttempt) -> None:
        self._journal.add(asdict(attempt))
        self.latest = attempt

    @property
    def unfinished(self) -> PublishAttempt | None:
        return self.latest if self.latest and not self.latest.finished else None

    def applied(self, source: str) -> set[int]:
        journal = self._of_source(source)
        ranges = journal[-1]["batches"] if journal else []
        return {
            batch_id for first, last in ranges for batch_id in range(first, last + 1)
        }

    def note_applied(self, source: str, batch_ids: Collection[int]) -> None:
        self._of_source(source).add(
            {"source": source, "batches": _to_consecutive_ranges(batch_ids)}
        )

    def _of_source(self, source: str) -> Journal:
        return Journal(
            self._folder.child(f"applied/{hashlib.sha256(source.encode()).hexdigest()}")
        )


class Publication:
    """A change that has been staged and logged, but not yet committed.

    A `resumed` commit first checks how far each step got in the previous run.
    """

    def __init__(
        self,
        table: Table,
        commit_log: ChangeLog,
        plan: Callable[[], TableChange],
        resumed: bool,
    ):
        self._table = table
        self._changes = commit_log
        self._plan = plan
        self._resumed = resumed
        self._staging = get_staging_table(table)
        self._rewritten = Table(self._staging.folder.child(_REWRITTEN), table.layout)
        self._replaced = False
        self.attempt = commit_log.latest

    def replace_partitions(self) -> None:
        """Overwrite or drop the replaced partitions. This is the first step to modify table data."""
        attempt, table = self.attempt, self._table
        if self._replaced:
            return
        if self._resumed:
            self._check_staging()
        if attempt.overwritten is None:
            self._overwrite()
            current_writes = attempt.overwritten = table.writes(
                {*attempt.old, *attempt.staged_added}
            )
            self._changes.note(attempt)
        else:
            current_writes = table.writes(attempt.old)
        table.drop_partitions(_find_partitions_with_old_files(current_writes, attempt))
        self._replaced = True

    def _overwrite(self) -> None:
        attempt, table = self.attempt, self._table
        if attempt.staged:
            if attempt.staged_rewritten:
                table.overwrite_partitions(self._rewritten.read())
            return
        remaining = (
            _find_unchanged_partitions(table, attempt)
            if self._resumed
            else set(attempt.old)
        )
        if attempt.rewrites and remaining:
            change = self._plan()
            if not remaining <= set(change.replaced):
                raise _input_mismatch_error(attempt)
            table.overwrite_partitions(
                change.rewritten.filter(table.layout.lies_in(remaining))
            )

    def _check_staging(self) -> None:
        """Raise `PublishError` if a staged file is missing from both staging and the table."""
        staged_writes = self.attempt.staged_added, self.attempt.staged_rewritten
        for staging_table, expected in zip(
            (self._staging, self._rewritten), staged_writes
        ):
            listings = staging_table.writes(expected), self._table.writes(expected)
            for partition, writes in expected.items():
                for write_id, file_count in writes.items():
                    if (
                        sum(listing[partition].get(write_id, 0) for listing in listings)
                        < file_count
                    ):
                        raise PublishError(
                            f"{staging_table.path} has lost files of {partition}"
                        )

    def add_rows(self) -> None:
        """Append the staged rows. This is the last step to modify table data."""
        attempt = self.attempt
        table = self._table
        staging = self._staging
        self.replace_partitions()
        if attempt.added is not None:
            return
        if attempt.staged:
            added_writes = self._append_missing_rows()
        else:
            table.take_files_of(staging)
            added_writes = attempt.staged_added
        if attempt.undoable:
            _copy(
                table,
                f"{staging.path}/{_UNDO_ROWS_PATH}",
                f"{table.path}/{_UNDO_ROWS_PATH}",
            )
        if attempt.aside_path:
            _copy(table, f"{staging.path}/{_QUARANTINE_ROWS_PATH}", attempt.aside_path)
        attempt.added = added_writes

    def _append_missing_rows(self) -> PartitionWrites:
        attempt, table = self.attempt, self._table

        def find_appended_writes() -> PartitionWrites:
            return {
                partition: {write_id: writes[write_id] for write_id in new_write_ids}
                for partition, writes in table.writes(attempt.staged_added).items()
                if (
                    new_write_ids := writes.keys()
                    - attempt.overwritten[partition].keys()
                )
            }

        df = self._staging.read()
        if self._resumed and (prior_writes := find_appended_writes()):
            missing_df = except_all_with_maps(
                df, table.read(prior_writes).filter(is_written_by(prior_writes))
            )
            df = table.layout.cluster(missing_df)
        table.append(df)
        return find_appended_writes()

    def finish(self) -> None:
        """Run the remaining steps and commit the change."""
        self.add_rows()
        attempt, commit_log = self.attempt, self._changes
        if attempt.undoes is not None:
            undone_attempt = commit_log[attempt.undoes]
            _archive_quarantined_rows(self._table, undone_attempt)
            remaining_batches = commit_log.applied(undone_attempt.source).difference(
                undone_attempt.batches
            )
            commit_log.note_applied(undone_attempt.source, remaining_batches)
        if attempt.batches:
            applied_batches = commit_log.applied(attempt.source).union(attempt.batches)
            commit_log.note_applied(attempt.source, applied_batches)
        attempt.finished = True
        commit_log.note(attempt)
        if not self._staging.folder.discard():
            log.info(
                "an earlier run made %s; the next change replaces it",
                self._staging.path,
            )


def begin_publish(
    table: Table,
    change_id: ChangeId,
    plan: Callable[[], TableChange],
    staged: bool = False,
    undoes: int | None = None,
) -> Publication | None:
    """Stage a new change or resume an interrupted one. Return None if it was already applied.

    `undoes` is the commit log index of a change whose batches are marked unapplied on commit.
    """
    commit_log, plan = ChangeLog(table), cache(plan)
    if interrupted := commit_log.unfinished:
        if interrupted.change_id != change_id:
            raise PublishError(
                f"{interrupted.change_id} stopped half-way; run it again first"
            )
        if interrupted.fingerprint and interrupted.fingerprint != plan().fingerprint:
            raise _input_mismatch_error(interrupted)
        _recover_interrupted_overwrite(table, commit_log)
        return Publication(table, commit_log, plan, resumed=True)

    already_applied = commit_log.applied(change_id.source) & set(change_id.batches)
    if already_applied == set(change_id.batches) and already_applied:
        return None
    if already_applied:
        raise PublishError(
            f"batches {sorted(already_applied)} of {change_id.source} are applied already"
        )
    attempt = _stage_change(table, change_id, plan(), staged)
    attempt.undoes = undoes
    commit_log.note(attempt)
    return Publication(table, commit_log, plan, resumed=False)


def publish(
    table: Table,
    change_id: ChangeId,
    plan: Callable[[], TableChange],
    staged: bool = False,
) -> bool:
    """Apply a change and return True, or return False if it was already applied.

    Any scratch data written by `plan` is cleaned up afterwards.
    """
    with scratch_scope(table.spark):
        if not change_id.batches and ChangeLog(table).unfinished:
            # The interrupted run only covers the partitions it logged; more may need processing now.
            begin_publish(table, change_id, plan, staged).finish()
        pending_commit = begin_publish(table, change_id, plan, staged)
        if pending_commit is not None:
            pending_commit.finish()
    return pending_commit is not None


def get_staging_table(table: Table) -> Table:
    """Return the pending change's staged added rows, complete until partitions are replaced."""
    return Table(table.folder.child(STAGING_FOLDER), table.layout)


def read_undo_rows(table: Table) -> DataFrame:
    """Read the rows removed by the latest undoable change."""
    return table.spark.read.schema(table.layout.schema).parquet(
        f"{table.path}/{_UNDO_ROWS_PATH}"
    )


def clear_undo_rows(table: Table) -> None:
    if table.folder.exists(_UNDO_ROWS_PATH):
        table.read(()).write.mode("overwrite").parquet(f"{table.path}/{_UNDO_FOLDER}")


def find_orphaned_folders(table: Table) -> list[str]:
    """List hidden folders left by killed runs. They may contain data; cleanup is up to the owner.

    Returns an empty list while a change is unfinished, because its retry may need them.
    """
    if ChangeLog(table).unfinished:
        return []
    prefixes = (STAGING_FOLDER, _SPARK_STAGING_PREFIX, "_temporary")
    return [
        f"{table.path}/{name}"
        for name in table.folder.names()
        if name.startswith(prefixes)
    ]


def _stage_change(
    table: Table, change_id: ChangeId, change: TableChange, staged: bool
) -> PublishAttempt:
    layout = table.layout
    added_df = table.read(()) if change.added is None else change.added
    staging = Table(
        table.folder.written_anew(STAGING_FOLDER, layout.writer(added_df)), layout
    )
    rewritten_table = Table(staging.folder.child(_REWRITTEN), layout)
    try:
        if staged and change.rewritten is not None:
            rewritten_table.append(change.rewritten)
        if change.removed is not None:
            change.removed.write.parquet(f"{staging.path}/{_UNDO_ROWS_PATH}")
        if change.set_aside:
            change.set_aside.rows.write.parquet(
                f"{staging.path}/{_QUARANTINE_ROWS_PATH}"
            )
    except Exception:
        staging.folder.discard()
        raise
    return PublishAttempt(
        source=change_id.source,
        batches=list(change_id.batches),
        token=uuid.uuid4().hex,
        fingerprint=change.fingerprint,
        figures=change.figures,
        staged=staged,
        rewrites=change.rewritten is not None,
        undoable=change.removed is not None,
        aside_path=change.set_aside and change.set_aside.path,
        old=table.writes(change.replaced),
        staged_added=staging.writes(),
        staged_rewritten=rewritten_table.writes(),
        older_job_folders=_list_spark_staging_folders(table),
    )


def _copy(table: Table, source_path: str, target_path: str) -> None:
    table.spark.read.parquet(source_path).write.mode("overwrite").parquet(target_path)


def _archive_quarantined_rows(table: Table, undone_attempt: PublishAttempt) -> None:
    """Keep quarantined rows for auditing, under a name that readers of the parent folder skip."""
    if undone_attempt.aside_path:
        parent, _, name = undone_attempt.aside_path.rpartition("/")
        folder = Folder(table.spark, parent)
        if folder.exists(name):
            folder.move(name, folder, f"_undone-{undone_attempt.token}")


def _recover_interrupted_overwrite(table: Table, commit_log: ChangeLog) -> None:
    """Finish the partition swaps of an interrupted in-place overwrite.

    Spark swaps a partition by deleting it and then renaming its replacement from the job's staging
    folder. If the job is killed in between, that folder holds the only copy of the partition.
    """
    attempt = commit_log.latest
    if attempt.staged or not attempt.rewrites or attempt.overwritten is not None:
        return
    modified_partitions = attempt.old.keys() - _find_unchanged_partitions(
        table, attempt
    )
    for name in set(_list_spark_staging_folders(table)).difference(
        attempt.older_job_folders
    ):
        job_output = Table(table.folder.child(name), table.layout)
        incomplete_partitions = modified_partitions & set(job_output.partitions())
        table.drop_partitions(
            _find_partitions_with_old_files(
                table.writes(incomplete_partitions), attempt
            )
        )
        table.take_files_of(job_output, incomplete_partitions)
    for partition, writes in table.writes(modified_partitions).items():
        if not writes.keys() - attempt.old[partition].keys():
            raise PublishError(
                f"a failed overwrite lost {partition}; restore it from a copy"
            )
    attempt.older_job_folders = _list_spark_staging_folders(table)
    commit_log.note(attempt)


def _list_spark_staging_folders(table: Table) -> list[str]:
    return table.folder.names(f"{_SPARK_STAGING_PREFIX}*")


def _find_unchanged_partitions(table: Table, attempt: PublishAttempt) -> set[Partition]:
    return {
        name
        for name, writes in table.writes(attempt.old).items()
        if writes == attempt.old[name]
    }


def _find_partitions_with_old_files(
    current_writes: PartitionWrites, attempt: PublishAttempt
) -> set[Partition]:
    return {
        name
        for name, writes in current_writes.items()
        if writes.keys() & attempt.old.get(name, {})
    }


def _input_mismatch_error(attempt: PublishAttempt) -> PublishError:
    return PublishError(f"{attempt.change_id} was begun with other rows than these")


def _to_consecutive_ranges(numbers: Collection[int]) -> list[list[int]]:
    """Collapse consecutive numbers into [first, last] ranges to keep a stream's log entry small."""
    groups = groupby(enumerate(sorted(numbers)), key=lambda pair: pair[1] - pair[0])
    runs = [[number for _, number in group] for _, group in groups]
    return [[run[0], run[-1]] for run in runs]
