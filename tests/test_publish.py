"""Tests that a change commits exactly once and leaves other data intact, wherever a run crashes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Version,
    to_multiset,
    list_data_files,
    create_df,
    count_spark_jobs,
    merged,
    versions,
)
from varve import Replica
from varve.sources.folder import Folder
from varve.sources.journal import Journal
from varve.sources.publish import (
    TableChange,
    ChangeId,
    ChangeLog,
    PublishError,
    find_orphaned_folders,
    publish,
)
from varve.sources.scratch import materialize, scratch_scope, get_scratch_folder
from varve.sources.table import Table

JAN, FEB, MAR, APR, MAY = (date(2024, month, 10) for month in range(1, 6))

# Open partitions: January keeps a row, February is emptied, March is appended to, April is unchanged.
STORED = [
    *[
        Version(1, JAN),
        Version(2, JAN),
        Version(3, FEB),
        Version(4, MAR),
        Version(5, APR),
    ],
    Version(6, JAN, MAY),
]
INCREMENT = [
    *[Version(1, JAN, MAY), Version(1, JAN), Version(3, FEB, MAY), Version(3, MAY)],
    *[Version(4, MAR), Version(6, JAN, MAY), Version(6, JAN, MAY)],
]
EXPECTED = to_multiset(merged(STORED, INCREMENT))
OPEN_JANUARY_PARTITION = "eff_to_month=5999-12-31/eff_from_month=2024-01-31"
OPEN_FEBRUARY_PARTITION = "eff_to_month=5999-12-31/eff_from_month=2024-02-29"

parametrize_staged = pytest.mark.parametrize(
    "staged", [False, True], ids=["in_place", "staged"]
)


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing any cleanup in `except Exception` handlers."""


def inject_crash(
    monkeypatch, target, method_name: str, call_number: int, after: bool = False
) -> None:
    original = getattr(target, method_name)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) < call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, crashing_wrapper)


@pytest.fixture
def replica(spark, tmp_path) -> Replica:
    return Replica.load(create_df(spark, STORED), str(tmp_path))


@pytest.fixture(autouse=True)
def own_memory(monkeypatch) -> None:
    monkeypatch.setattr(Folder, "_made_here", set())


def run_merge(spark, path: Path, staged: bool = False) -> bool:
    """Run the merge as if in a new process, with no record of folders created by earlier runs."""
    Folder._made_here.clear()
    return Replica.open(spark, str(path)).merge(
        create_df(spark, INCREMENT), "july", staged=staged
    )


@parametrize_staged
def test_merge_deletes_files_only_in_partitions_matched_by_closures(
    spark, tmp_path, replica, staged
):
    files_before = list_data_files(tmp_path)
    run_merge(spark, tmp_path, staged)
    replaced_partitions = {
        name.rpartition("/")[0] for name in files_before - list_data_files(tmp_path)
    }
    assert replaced_partitions == {OPEN_JANUARY_PARTITION, OPEN_FEBRUARY_PARTITION}
    assert not (tmp_path / OPEN_FEBRUARY_PARTITION).exists()
    assert find_orphaned_folders(replica.table) == []


@parametrize_staged
def test_uncommitted_merge_is_not_visible_to_readers(spark, tmp_path, replica, staged):
    pending_commit = replica.begin_merge(create_df(spark, INCREMENT), staged=staged)
    assert versions(spark.read.parquet(str(tmp_path))) == to_multiset(STORED)
    pending_commit.finish()
    assert versions(spark.read.parquet(str(tmp_path))) == EXPECTED


CRASH_POINTS = {
    "staging_written": (False, Folder, "written_anew", 1, True),
    "before_overwrite": (False, Table, "overwrite_partitions", 1, False),
    "after_overwrite": (False, Table, "overwrite_partitions", 1, True),
    "after_drop": (False, Table, "drop_partitions", 1, True),
    "amid_renames": (False, Folder, "move", 3, False),
    "before_noted_as_applied": (False, Journal, "add", 3, False),
    "before_last_note": (False, Journal, "add", 4, False),
    "after_last_note": (False, Journal, "add", 4, True),
    "staged_but_not_noted": (True, Journal, "add", 1, False),
    "staged_after_overwrite": (True, Table, "overwrite_partitions", 1, True),
    "staged_after_drop": (True, Table, "drop_partitions", 1, True),
    "staged_after_append": (True, Table, "append", 2, True),
    "staged_before_last_note": (True, Journal, "add", 4, False),
}


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_restart_after_crash_applies_merge_exactly_once(
    spark, tmp_path, replica, monkeypatch, stop
):
    staged, *crash_args = CRASH_POINTS[stop]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, *crash_args)
        run_merge(spark, tmp_path, staged)
    run_merge(spark, tmp_path, staged)
    files = list_data_files(tmp_path)
    assert not run_merge(spark, tmp_path, staged)
    assert list_data_files(tmp_path) == files
    assert versions(replica.read()) == EXPECTED
    if stop not in ("staging_written", "staged_but_not_noted"):
        assert find_orphaned_folders(replica.table) == [f"{tmp_path}/_staging"]
        replica.merge(create_df(spark, []), "august")
    assert find_orphaned_folders(replica.table) == []


def test_restart_completes_partially_committed_append(
    spark, tmp_path, replica, monkeypatch
):
    replica.begin_merge(
        create_df(spark, INCREMENT), "july", staged=True
    ).replace_partitions()
    files_before = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Table, "append", 1, after=True)
        run_merge(spark, tmp_path, staged=True)
    # Simulate a partial job commit: move every other new file back to the task output directory.
    for name in sorted(list_data_files(tmp_path) - files_before)[::2]:
        uncommitted_path = tmp_path / "_temporary/0/task_1_0001_m_000000" / name
        uncommitted_path.parent.mkdir(parents=True)
        (tmp_path / name).rename(uncommitted_path)
    run_merge(spark, tmp_path, staged=True)
    assert versions(replica.read()) == EXPECTED


def test_staged_merge_avoids_renames_and_has_constant_job_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "move", None)

    def count_merge_jobs(num_months: int) -> int:
        start_dates = [
            date(2020 + month // 12, month % 12 + 1, 1) for month in range(num_months)
        ]
        stored = [Version(key, start) for key in (1, 2) for start in start_dates]
        closures = [Version(1, start, MAY) for start in start_dates]
        replica = Replica.load(create_df(spark, stored), f"{tmp_path}/{num_months}")
        job_count = count_spark_jobs(
            spark, lambda: replica.merge(create_df(spark, closures), staged=True)
        )
        assert versions(replica.read()) == to_multiset(merged(stored, closures))
        return job_count

    assert count_merge_jobs(30) == count_merge_jobs(3)


@parametrize_staged
def test_restart_with_different_rows_is_rejected(spark, tmp_path, replica, staged):
    replica.begin_merge(create_df(spark, [Version(1, JAN, MAY)]), "july", staged=staged)
    with pytest.raises(PublishError, match="other rows"):
        replica.merge(create_df(spark, [Version(2, JAN, MAY)]), "july", staged=staged)
    assert versions(replica.read()) == to_multiset(STORED)
    replica.resume_merge()
    assert versions(replica.read()) == to_multiset(
        merged(STORED, [Version(1, JAN, MAY)])
    )


def test_erase_purges_rows_staged_by_crashed_run(spark, tmp_path, replica, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Journal, "add", 1)
        run_merge(spark, tmp_path, staged=True)
    Folder._made_here.clear()
    assert replica.erase(create_df(spark, [(2,)], "id bigint")) == []
    arrow_tables = [
        pq.read_table(file, columns=["id"]) for file in tmp_path.rglob("*.parquet")
    ]
    assert set(pa.concat_tables(arrow_tables)["id"].to_pylist()) == {1, 3, 4, 5, 6}


def simulate_partial_overwrite(
    monkeypatch, tmp_path: Path, job_folder_survives: bool
) -> None:
    """Simulate a crash in Spark's commit between deleting a partition and moving in the new one."""

    def crash_during_overwrite(table: Table, df) -> None:
        if job_folder_survives:
            Table(table.folder.child(".spark-staging-1"), table.layout).append(df)
        table.drop_partitions([OPEN_JANUARY_PARTITION])
        raise SimulatedCrash

    monkeypatch.setattr(Table, "overwrite_partitions", crash_during_overwrite)


def test_restart_recovers_partition_after_partial_overwrite(
    spark, tmp_path, replica, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_partial_overwrite(patch, tmp_path, job_folder_survives=True)
        run_merge(spark, tmp_path)
    run_merge(spark, tmp_path)
    assert versions(replica.read()) == EXPECTED


def test_restart_reports_unrecoverable_partition(spark, tmp_path, replica, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        simulate_partial_overwrite(patch, tmp_path, job_folder_survives=False)
        run_merge(spark, tmp_path)
    with pytest.raises(PublishError, match=OPEN_JANUARY_PARTITION):
        run_merge(spark, tmp_path)


@parametrize_staged
def test_incomplete_staging_is_rejected_before_deleting_rows(
    spark, tmp_path, replica, staged
):
    replica.begin_merge(create_df(spark, INCREMENT), "july", staged=staged)
    next((tmp_path / "_staging").rglob("part-*")).unlink()
    with pytest.raises(PublishError, match="lost files"):
        run_merge(spark, tmp_path, staged)
    assert versions(replica.read()) == to_multiset(STORED)


def test_staging_is_not_orphaned_while_commit_is_pending(spark, tmp_path, replica):
    (tmp_path / "_staging-of-a-killed-run").mkdir()
    pending_commit = replica.begin_merge(
        create_df(spark, INCREMENT), "july", staged=True
    )
    assert find_orphaned_folders(replica.table) == []
    pending_commit.finish()
    assert find_orphaned_folders(replica.table) == [
        f"{tmp_path}/_staging-of-a-killed-run"
    ]


def test_crash_before_journal_write_allows_rollback_of_previous_merge(
    spark, replica, monkeypatch
):
    replica.merge(create_df(spark, INCREMENT), "july", undoable=True)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Journal, "add", 1)
        replica.merge(create_df(spark, [Version(5, APR, MAY)]), "august", undoable=True)
    replica.roll_back()
    assert versions(replica.read()) == to_multiset(STORED)


def test_pending_commit_blocks_other_changes(spark, replica):
    replica.begin_merge(create_df(spark, INCREMENT), "july")
    with pytest.raises(PublishError, match="july"):
        replica.merge(create_df(spark, INCREMENT), "august")
    with pytest.raises(PublishError, match="july"):
        replica.compact()
    with pytest.raises(PublishError, match="other rows"):
        replica.merge(create_df(spark, []), "july")
    assert versions(replica.read()) == to_multiset(STORED)


def test_unnamed_increment_is_identified_by_content(spark, replica):
    assert replica.merge(create_df(spark, INCREMENT))
    assert not replica.merge(
        create_df(spark, reversed(INCREMENT)).withColumn("sent_at", F.lit(2))
    )
    assert replica.merge(create_df(spark, INCREMENT[:-1]))


def test_failed_increment_leaves_no_orphans_or_pending_commit(spark, replica):
    failing_df = create_df(spark, INCREMENT).withColumn(
        "value", F.raise_error("bad").cast("string")
    )
    with pytest.raises(Exception, match="bad"):
        replica.merge(failing_df, "july")
    assert find_orphaned_folders(replica.table) == []
    assert ChangeLog(replica.table).unfinished is None


def test_applied_batches_are_recorded_as_ranges(replica, tmp_path):
    for batch_ids in ((0, 1), (2,), (5,)):
        assert publish(replica.table, ChangeId("feed", batch_ids), TableChange)
    assert ChangeLog(replica.table).applied("feed") == {0, 1, 2, 5}
    assert (
        "[[0, 2], [5, 5]]"
        in max(tmp_path.glob("_changes/applied/*/*.json")).read_text()
    )
    with pytest.raises(PublishError, match="applied already"):
        publish(replica.table, ChangeId("feed", (5, 6)), TableChange)


def test_journal_rejects_conflicting_write_from_second_writer(spark, tmp_path):
    first_writer, second_writer = (
        Journal(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    first_writer.add({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.add({"by": "second"})
    assert list(Journal(Folder(spark, str(tmp_path)))) == [{"by": "first"}]


def test_concurrent_file_creation_is_atomic_and_leaves_no_temp_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    writers = "abcdefgh"
    names = set(map(str, range(20)))
    barrier = Barrier(len(writers))

    def try_create_file(name: str, writer: str) -> str:
        barrier.wait(60)
        try:
            folder.create_text(name, writer)
        except FileExistsError:
            return ""
        return writer

    with ThreadPoolExecutor(len(writers)) as pool:
        for name in names:
            successful_writers = "".join(
                pool.map(try_create_file, [name] * len(writers), writers)
            )
            assert successful_writers == folder.read_text(name)
    assert {path.name for path in tmp_path.iterdir()} == names


def test_journal_finds_next_sequence_number_without_listing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "names", None)
    for sequence_number in range(20):
        assert Journal(Folder(spark, str(tmp_path))).add({}) == sequence_number


def test_merge_and_scratch_scope_clean_up_materialized_data(spark, replica):
    entries_before = get_scratch_folder(spark).names()
    replica.merge(create_df(spark, INCREMENT))
    with scratch_scope(spark):
        assert materialize(spark.range(3)).rows.count() == 3
    assert get_scratch_folder(spark).names() == entries_before


def test_discard_deletes_only_scratch_folders_created_by_this_process(spark, tmp_path):
    (tmp_path / "_staging-of-another-run").mkdir()
    folder = Folder(spark, str(tmp_path))
    assert not folder.discard()
    assert not folder.child("_staging-of-another-run").discard()
    assert folder.new_scratch("_staging").discard()
    assert folder.names() == ["_staging-of-another-run"]
