"""Tests for jobs that report file counts, sizes or timings, which SQL cannot reproduce."""

from __future__ import annotations

from itertools import product

import pytest

from tests.support import to_multiset, list_data_files, connect_duckdb
from varve.dataset import DataSet
from varve.jobs import merging, tuning, upkeep
from varve.models.merge_tuning import MergeSetting, benchmark_merges
from varve.replica import Replica
from varve.session import DEFAULT_SETTINGS
from varve.sources.folder import Folder
from varve.sources.publish import Publication
from varve.sources.table import Table


def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, messy_lake, tmp_path
):
    report = upkeep.compact_partitions(spark, messy_lake, str(tmp_path)).collect()
    expected = connect_duckdb(messy_lake).sql(upkeep.FEED_PARTITION_TOTALS_SQL)
    assert to_multiset(row[:5] for row in report) == to_multiset(expected.fetchall())
    assert all(
        row.files_before >= row.batches and row.files_after == 1 for row in report
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(report)


def test_formats_and_codecs_differ_only_in_size_and_time(spark, messy_lake, tmp_path):
    report = tuning.format_codec_study(spark, messy_lake, str(tmp_path)).collect()
    (totals,) = (
        connect_duckdb(messy_lake).sql(tuning.MERGED_ACCOUNT_TOTALS_SQL).fetchall()
    )
    variants = list(product(("parquet", "orc"), ("snappy", "zstd")))
    assert to_multiset(row[:6] for row in report) == to_multiset(
        (*variant, *totals) for variant in variants
    )
    for row in report:
        folder = tmp_path / f"{row.file_format}_{row.codec}" / "account"
        files = list_data_files(folder)
        assert all(name.endswith(f".{row.codec}.{row.file_format}") for name in files)
        assert row.stored_bytes == sum((folder / name).stat().st_size for name in files)
    timings = spark.read.parquet(str(tmp_path / "timings")).collect()
    assert to_multiset(row[:2] for row in timings) == to_multiset(variants)
    assert all(seconds > 0 for row in timings for seconds in row[2:])


def test_refresh_logs_each_merge_once_across_restarts(
    spark, messy_lake, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Publication, "finish", None)
        merging.lake_refresh_run(spark, messy_lake, str(tmp_path), split_size="1g")
    report = merging.lake_refresh_run(
        spark, messy_lake, str(tmp_path), split_size="1g"
    ).collect()
    expected = connect_duckdb(messy_lake).sql(merging.MERGE_LOG_COUNTS_SQL)
    assert to_multiset(row[:7] for row in report) == to_multiset(expected.fetchall())
    assert all(row.bytes_written > row.files_written > 0 for row in report)
    holders_df = Table.open(spark, f"{tmp_path}/holder").read()
    assert {"risk_grade", "same_as_id"} < set(holders_df.columns)

    files = list_data_files(tmp_path)
    assert to_multiset(
        merging.lake_refresh_run(spark, messy_lake, str(tmp_path))
    ) == to_multiset(report)
    assert list_data_files(tmp_path) == files
    merge_log = spark.read.json(f"{tmp_path}/merge_log").collect()
    assert all(entry.split_size == "1g" and entry.seconds > 0 for entry in merge_log)


def test_refresh_of_empty_lake_logs_nothing(spark, empty_lake):
    assert merging.lake_refresh_run(spark, empty_lake).collect() == []


def test_tuning_tries_every_setting_twice_and_recommends_one(spark, messy_lake):
    ranked = tuning.learned_merge_tuning(spark, messy_lake).collect()
    assert len(ranked) == 8
    assert all(row.trials == 2 and row.spread_seconds > 0 for row in ranked)
    min_seconds = min(row.predicted_seconds for row in ranked)
    assert [row.predicted_seconds for row in ranked if row.recommended] == [min_seconds]


@pytest.mark.parametrize("links", [True, False])
def test_benchmark_loads_once_and_merges_all_rows_in_each_trial(
    spark, messy_lake, tmp_path, monkeypatch, links
):
    real_load = Replica.load
    real_merge = Replica.merge
    load_calls = []
    merge_calls = []

    def spy_load(*args) -> Replica:
        load_calls.append(args)
        return real_load(*args)

    def spy_merge(replica: Replica, *args) -> None:
        count_before = replica.read().count()
        session = replica.table.spark
        assert {
            key: session.conf.get(key)
            for key in DEFAULT_SETTINGS
            if "timeZone" not in key
        } == {
            key: spark.conf.get(key)
            for key in DEFAULT_SETTINGS
            if "timeZone" not in key
        }
        merge_calls.append(
            (count_before, real_merge(replica, *args), replica.read().count())
        )

    monkeypatch.setattr(Replica, "load", spy_load)
    monkeypatch.setattr(Replica, "merge", spy_merge)
    if not links:
        monkeypatch.setattr(Folder, "link_into", lambda *folders: False)
    accounts = DataSet(messy_lake, str(tmp_path), "account")
    benchmark_merges(
        spark, accounts, [MergeSetting("zstd", 5_000, tasks) for tasks in (2, 4)], 1
    )
    [(merged_count, *_)] = (
        connect_duckdb(messy_lake).sql(tuning.MERGED_ACCOUNT_TOTALS_SQL).fetchall()
    )
    assert len(load_calls) == 1
    assert merge_calls == [(accounts.snapshot(spark).count(), True, merged_count)] * 3
