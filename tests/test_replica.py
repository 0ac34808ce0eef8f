"""Tests for replica loading, incremental batch merges, rollback and table maintenance."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END,
    VERSION_SCHEMA,
    Version,
    to_multiset,
    list_data_files,
    create_df,
    merged,
    versions,
)
from varve import ORC, STANDARD, Replica
from varve.plans.merging import plan_merge
from varve.sources import catalog
from varve.sources.folder import Folder
from varve.sources.publish import PublishError
from varve.sources.table import Table
from varve.sources.versions import VersionedTable

JAN, FEB, MAR, APR = (date(2024, month, 10) for month in range(1, 5))
STORED = [
    Version(1, JAN),
    Version(1, JAN),
    Version(2, FEB),
    Version(3, JAN, FEB),
    Version(4, None),
]
BATCHES = {
    1: [Version(2, FEB, MAR), Version(2, MAR), Version(5, MAR)],
    2: [Version(2, MAR, APR), Version(1, JAN, APR), Version(5, MAR)],
}


def create_feed_df(spark, *batch_ids: int):
    rows = [(*row, batch_id) for batch_id in batch_ids for row in BATCHES[batch_id]]
    return create_df(spark, rows, f"{VERSION_SCHEMA}, batch int")


def get_expected_after_batches(*batch_ids: int) -> Counter:
    return to_multiset(
        reduce(merged, [BATCHES[batch_id] for batch_id in batch_ids], STORED)
    )


def get_partition_paths(files: set[str]) -> set[str]:
    return {name.rpartition("/")[0] for name in files}


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "the replica")


@pytest.fixture
def replica(spark, path) -> Replica:
    return Replica.load(create_df(spark, STORED), path)


def test_load_overwrites_rows_and_resets_journal(spark, path, replica):
    replica.merge_batches(create_feed_df(spark, 1), "feed", "batch")
    reloaded = Replica.load(create_df(spark, STORED), path)
    assert versions(reloaded.read()) == to_multiset(STORED)
    assert reloaded.applied_batches("feed") == []
    assert all(name.endswith(".snappy.parquet") for name in list_data_files(path))


def test_empty_replica_preserves_schema_and_accepts_merges(spark, path):
    Replica.load(create_df(spark, []), path, ORC)
    replica = Replica.open(spark, path)
    replica.merge(create_df(spark, BATCHES[1]))
    assert versions(replica.read()) == to_multiset(BATCHES[1])
    assert all(name.endswith(".snappy.orc") for name in list_data_files(path))


def test_externally_written_table_accepts_merges(spark, path):
    STANDARD.with_months(create_df(spark, STORED)).write.partitionBy(
        *STANDARD.partition_by
    ).orc(path)
    Replica.open(spark, path, ORC).merge(create_df(spark, BATCHES[1]))
    assert versions(spark.read.orc(path)) == get_expected_after_batches(1)


def test_reversed_partition_order_is_rejected_until_migrated(spark, tmp_path, path):
    df = STANDARD.with_months(create_df(spark, STORED))
    df.write.partitionBy(*reversed(STANDARD.partition_by)).orc(path)
    with pytest.raises(ValueError, match="migrate"):
        Replica.open(spark, path, ORC)
    migrated = Replica.migrate(Table.open(spark, path, ORC), str(tmp_path / "new"))
    assert versions(migrated.read()) == to_multiset(STORED)
    assert all(
        name.startswith("eff_to_month=") for name in list_data_files(tmp_path / "new")
    )


def test_schema_evolution_adds_columns_without_rewriting_partitions(
    spark, path, replica
):
    files_before = list_data_files(path)
    schema = "id bigint, eff_from_dt date, eff_to_dt date, grade string"
    replica.merge(create_df(spark, [(9, APR, OPEN_END, "A")], schema), evolve=True)
    result_df = Replica.open(spark, path).read().select("value", "grade")
    assert to_multiset(result_df) == to_multiset(
        [("v", None)] * len(STORED) + [(None, "A")]
    )
    assert files_before < list_data_files(path)


def test_merge_batches_skips_already_applied_batches(spark, replica):
    assert replica.merge_batches(create_feed_df(spark, 1), "feed", "batch") == [1]
    assert replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch") == [2]
    assert replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch") == []
    assert versions(replica.read()) == get_expected_after_batches(1, 2)


def test_interrupted_batch_is_completed_before_newer_batch(spark, replica, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "take_files_of", None)
        replica.merge_batches(create_feed_df(spark, 1), "feed", "batch")
    assert replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch") == [1, 2]
    assert versions(replica.read()) == get_expected_after_batches(1, 2)


def test_out_of_order_batch_is_rejected(spark, replica):
    replica.merge_batches(create_feed_df(spark, 2), "feed", "batch")
    with pytest.raises(PublishError, match="batch 1"):
        replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch")


def test_rollback_restores_duplicates_and_allows_batch_replay(
    spark, path, replica, monkeypatch
):
    replica.merge_batches(create_feed_df(spark, 1), "feed", "batch")
    closed_history_files = {
        name for name in list_data_files(path) if "eff_to_month=2024" in name
    }
    replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch", undoable=True)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "drop_partitions", None)
        replica.roll_back()
    replica.roll_back()
    assert versions(replica.read()) == get_expected_after_batches(1)
    assert closed_history_files <= list_data_files(path)
    with pytest.raises(PublishError, match="cannot be undone"):
        replica.roll_back()
    assert replica.merge_batches(create_feed_df(spark, 1, 2), "feed", "batch") == [2]
    assert versions(replica.read()) == get_expected_after_batches(1, 2)


def test_staged_merge_can_be_rolled_back(spark, replica):
    increment = [Version(2, FEB, MAR), Version(7, JAN, MAR), Version(8, JAN)]
    replica.merge(create_df(spark, increment), staged=True, undoable=True)
    replica.roll_back()
    assert versions(replica.read()) == to_multiset(STORED)


def test_empty_merge_can_be_rolled_back(spark, path, replica):
    files = list_data_files(path)
    replica.merge(create_df(spark, []), "july", undoable=True)
    replica.roll_back()
    assert list_data_files(path) == files
    assert replica.merge(create_df(spark, BATCHES[1]), "july")


def test_upsert_replaces_open_and_closed_rows_and_is_idempotent(spark, path, replica):
    latest_rows = [
        Version(1, JAN, APR, "late", 9),
        Version(3, JAN, OPEN_END, "reopened", 1),
    ]
    feed_df = create_df(
        spark, [*latest_rows, Version(1, JAN, MAR, "early", 8), Version(2, FEB, None)]
    )
    unaffected_files = {
        name for name in list_data_files(path) if "eff_from_month=2024-01" not in name
    }
    for _ in range(2):
        replica.upsert(feed_df, ["change_no"])
        assert versions(replica.read()) == to_multiset(
            [*latest_rows, Version(2, FEB), Version(4, None)]
        )
    assert unaffected_files <= list_data_files(path)


def test_erase_purges_rows_from_all_files(spark, tmp_path, path, replica):
    replica.merge(create_df(spark, BATCHES[1]), undoable=True)
    unaffected_files = {
        name for name in list_data_files(path) if "eff_from_month=2024-01" in name
    }
    keys_df = create_df(spark, [(2,), (2,), (None,)], "id bigint")
    assert replica.erase(keys_df) == []
    all_files = [str(file) for file in tmp_path.rglob("*.parquet")]
    assert {row.id for row in spark.read.parquet(*all_files).collect()} == {1, 3, 4, 5}
    files = list_data_files(path)
    assert unaffected_files <= files
    assert set(replica.table.partitions()) == get_partition_paths(files)
    replica.erase(keys_df)
    assert list_data_files(path) == files


def test_compaction_rewrites_only_partitions_with_multiple_files(spark, path, replica):
    replica.merge(create_df(spark, [Version(7, JAN), Version(7, None)]))
    rows_before = versions(replica.read())
    files_before = list_data_files(path)
    replica.compact()
    files_after = list_data_files(path)
    assert versions(replica.read()) == rows_before
    assert len(files_after) == len(get_partition_paths(files_after)) == 4
    assert len(files_after & files_before) == 2


def test_compaction_splits_large_partition_of_identical_rows(spark, path):
    replica = Replica.load(create_df(spark, []), path)
    duplicates_df = STANDARD.with_months(create_df(spark, [Version(1, JAN)] * 64))
    replica.table.append(duplicates_df.repartition(32))
    max_file_bytes = replica.table.file_sizes().agg(F.max("bytes")).first()[0]
    replica.compact(target_bytes=8 * max_file_bytes)
    assert 2 <= len(list_data_files(path)) <= 4
    assert replica.read().count() == 64


def test_archive_recovers_from_crash_and_preserves_archived_rows(
    spark, tmp_path, replica, monkeypatch
):
    archive_path = str(tmp_path / "archive")
    cutoff = date(2024, 2, 29)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table, "drop_partitions", lambda table, partitions: 1 / (not partitions)
        )
        replica.archive(archive_path, cutoff)
    assert versions(replica.archive(archive_path, cutoff).read()) == to_multiset(
        [Version(3, JAN, FEB)]
    )

    replica.merge(create_df(spark, [Version(3, JAN, FEB)]))
    replica.archive(archive_path, cutoff)
    assert versions(replica.archive(archive_path, cutoff).read()) == to_multiset(
        [Version(3, JAN, FEB)] * 2
    )
    assert versions(replica.read()) == to_multiset(row for row in STORED if row.id != 3)
    with pytest.raises(ValueError, match="open"):
        replica.archive(archive_path, OPEN_END)


def test_sync_detects_value_moved_between_columns(spark, tmp_path):
    schema = "id bigint, eff_from_dt date, eff_to_dt date, a int, b int"
    unchanged_row = (1, JAN, OPEN_END, 1, 1)
    deleted_row = (3, MAR, OPEN_END, 1, 1)
    standby_df = create_df(
        spark, [unchanged_row, deleted_row, (2, FEB, OPEN_END, 5, None)], schema
    )
    primary_df = create_df(
        spark,
        [unchanged_row, (2, FEB, OPEN_END, None, 5), (4, None, None, 1, 1)],
        schema,
    )
    standby = Replica.load(standby_df, str(tmp_path / "standby"), ORC)
    primary = Replica.load(primary_df, str(tmp_path / "primary"))
    files_before = list_data_files(tmp_path / "standby")
    assert sorted(standby.sync_from(primary).values()) == [
        "added",
        "dropped",
        "replaced",
        "same",
    ]
    assert to_multiset(standby.read()) == to_multiset(primary.read())
    assert len(files_before & list_data_files(tmp_path / "standby")) == 1
    assert set(standby.sync_from(primary).values()) == {"same"}


def test_catalog_table_adds_new_partitions_and_drops_empty_ones(spark, path, replica):
    catalog.register_table(replica.table, "listed_history")
    with catalog.changing(spark, "listed_history") as table:
        Replica(table).merge(create_df(spark, BATCHES[1]))
    catalog_partitions = {
        row[0] for row in spark.sql("SHOW PARTITIONS listed_history").collect()
    }
    assert catalog_partitions == get_partition_paths(list_data_files(path))
    assert "eff_to_month=5999-12-31/eff_from_month=2024-02-29" not in catalog_partitions
    assert versions(spark.table("listed_history")) == get_expected_after_batches(1)


def test_table_versions_publish_atomically_and_share_unchanged_files(spark, path):
    table = VersionedTable(spark, path)
    table.load(STANDARD.with_months(create_df(spark, STORED)), STANDARD.partition_by)
    concurrent_writer = VersionedTable(spark, path)
    initial_files = list_data_files(path)
    initial_snapshot = table.version()
    pending_version = table.version().changed_by(
        plan_merge(table.version(), create_df(spark, BATCHES[1]))
    )
    assert versions(VersionedTable(spark, path).version().read()) == to_multiset(STORED)

    assert table.publish(pending_version) == 1
    assert versions(
        VersionedTable(spark, path).version().read()
    ) == get_expected_after_batches(1)
    assert versions(initial_snapshot.read()) == to_multiset(STORED)
    assert len(list_data_files(path) - initial_files) == 2
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(pending_version)


def test_vacuum_retains_latest_versions_and_files_from_other_processes(
    spark, path, monkeypatch
):
    table = VersionedTable(spark, path)
    table.load(STANDARD.with_months(create_df(spark, STORED)), STANDARD.partition_by)
    for batch_id, should_publish in ((1, True), (2, False), (2, True)):
        current = table.version()
        pending_version = current.changed_by(
            plan_merge(current, create_df(spark, BATCHES[batch_id]))
        )
        if should_publish:
            table.publish(pending_version)

    files = list_data_files(path)
    with monkeypatch.context() as other_process:
        other_process.setattr(Folder, "_made_here", set())
        orphaned_paths = VersionedTable(spark, path).vacuum(keep=1)
    assert list_data_files(path) == files

    table = VersionedTable(spark, path)
    assert table.vacuum(keep=1) == table.vacuum(keep=1) == []
    assert list_data_files(path) == {
        n for n in files if not f"{path}/{n}".startswith(tuple(orphaned_paths))
    }
    assert get_partition_paths(list_data_files(path)) == set(table.version().pieces)
    assert versions(table.version().read()) == get_expected_after_batches(1, 2)
    with pytest.raises(LookupError, match="expired"):
        table.version(1)


def test_corrected_increment_replaces_quarantined_rows_after_rollback(
    spark, tmp_path, replica
):
    quarantine_path = str(tmp_path / "rejects")
    old_invalid = Version(None, JAN)
    new_invalid = Version(9, FEB, JAN)
    replica.merge(
        create_df(spark, [old_invalid]),
        "july",
        quarantine=quarantine_path,
        undoable=True,
    )
    replica.roll_back()
    replica.merge(
        create_df(spark, [new_invalid, *BATCHES[1]]), "july", quarantine=quarantine_path
    )
    assert versions(spark.read.parquet(quarantine_path)) == to_multiset([new_invalid])
    assert versions(replica.read()) == get_expected_after_batches(1)


def test_catalog_table_preserves_evolved_schema_across_merges(spark, replica):
    schema = "id bigint, eff_from_dt date, eff_to_dt date, grade string"
    catalog.register_table(replica.table, "widened_history")
    for increment_df in (
        create_df(spark, [(9, FEB, OPEN_END, "A")], schema),
        create_df(spark, BATCHES[1]),
    ):
        with catalog.changing(spark, "widened_history") as table:
            Replica(table).merge(increment_df, evolve=True)
    assert to_multiset(
        spark.table("widened_history").filter("id = 9").select("grade")
    ) == to_multiset([("A",)])


def test_orc_rejects_dates_in_gregorian_cutover_gap(spark, path):
    boundary_rows = [Version(1, date(1582, 10, 4), date(1582, 10, 15))]
    assert versions(
        Replica.load(create_df(spark, boundary_rows), path, ORC).read()
    ) == to_multiset(boundary_rows)
    with pytest.raises(Exception, match="ORC cannot hold"):
        Replica.load(create_df(spark, [Version(1, date(1582, 10, 10))]), path, ORC)
