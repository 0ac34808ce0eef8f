"""Tests for the CLI and its three underlying entry points."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from tests.support import (
    Version,
    to_multiset,
    list_data_files,
    connect_duckdb,
    create_df,
    versions,
)
from varve import STANDARD
from varve.cli import discover_jobs, main
from varve.jobs import history

JAN, FEB = date(2024, 1, 10), date(2024, 2, 10)


@pytest.fixture
def source(spark, tmp_path) -> str:
    snapshot_df = STANDARD.with_months(
        create_df(spark, [Version(1, JAN), Version(2, JAN)])
    )
    snapshot_df.write.parquet(f"{tmp_path}/source/tiny_init.parquet")
    increment_df = create_df(
        spark, [Version(1, JAN, FEB), Version(1, FEB), Version(3, FEB)]
    )
    increment_df.write.parquet(f"{tmp_path}/source/tiny_incr.parquet")
    return f"{tmp_path}/source"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "delta"])
def test_load_merge_check(spark, source, tmp_path, capsys, caplog, file_format):
    extensions = spark.conf.get("spark.sql.extensions", None) or ""
    if file_format == "delta" and "delta" not in extensions:
        pytest.skip("the session has no Delta Lake extension")
    common_args = [
        f"--source={source}",
        f"--target={tmp_path}",
        "--name=tiny",
        f"--format={file_format}",
    ]
    commands = [
        ["load"],
        ["check", "--before-merge"],
        ["check"],
        ["merge"],
        ["merge"],
        ["check"],
    ]
    with caplog.at_level(logging.INFO, "varve"):
        for command in commands:
            main([*command, *common_args])
    assert capsys.readouterr().out.splitlines() == [
        "Open records match: 2",
        "Closed records match: 0",
        "ERROR: Expected open records: 3, actual: 2",
        "ERROR: Expected closed records: 1, actual: 0",
        "Open records match: 3",
        "Closed records match: 1",
    ]
    assert all(
        text in caplog.text
        for text in ("loaded", "merged into", "Closed records match: 1")
    )


def test_two_merges_then_rollback_archive_and_compact(spark, source, tmp_path, capsys):
    replica_path, archive_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("tiny", "archive", "rejects")
    )
    common_args = [f"--source={source}", f"--target={tmp_path}", "--name=tiny"]
    deliveries = {
        "2024/07": [Version(1, JAN, FEB), Version(3, JAN), Version(None, JAN)],
        "2024/08": [Version(2, JAN, FEB), Version(4, FEB, JAN)],
    }
    main(["load", *common_args])
    for name, rows in deliveries.items():
        create_df(spark, rows).write.parquet(f"{source}/{name}")
        options = [
            f"--increment={name}",
            f"--delivery={name}",
            f"--quarantine={quarantine_path}",
        ]
        main(["merge", *common_args, *options, "--undoable", "--split-size=1g"])
    reasons_df = spark.read.parquet(quarantine_path).select("delivery", "reason")
    assert to_multiset(reasons_df) == to_multiset(
        [("2024/07", "null_id"), ("2024/08", "inverted")]
    )
    main(["rollback", replica_path])
    main(["archive", replica_path, f"--to={archive_path}", "--up-to=2024-02-29"])
    main(["compact", replica_path])
    main(["status", replica_path])

    assert versions(spark.read.parquet(replica_path)) == to_multiset(
        [Version(2, JAN), Version(3, JAN)]
    )
    assert versions(spark.read.parquet(archive_path)) == to_multiset(
        [Version(1, JAN, FEB)]
    )
    reasons_df = spark.read.parquet(quarantine_path).select("delivery", "reason")
    assert to_multiset(reasons_df) == to_multiset([("2024/07", "null_id")])
    assert len(list_data_files(replica_path)) == 1
    assert (
        capsys.readouterr().out
        == "partitions: 1\nlatest change: compaction (finished)\n"
    )


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_jobs())
    assert "current_state: Show each loan's newest open version." in lines


def test_run_command_writes_job_result(spark, messy_lake, tmp_path):
    main(
        ["run", "current_state", "--data", messy_lake, "--result", f"{tmp_path}/result"]
    )
    expected = connect_duckdb(messy_lake).sql(history.CURRENT_LOANS_SQL).fetchall()
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        expected
    )
