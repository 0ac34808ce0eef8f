"""Tests for merge semantics, covering the DataFrame operator and every format and write mode."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    OPEN_END,
    VERSION_SCHEMA,
    Version,
    to_multiset,
    create_df,
    merged,
    versions,
)
from varve import ORC, PARQUET, STANDARD, HistorySpec, Replica
from varve.operators.increment import MissingColumnsError, prepare_increment
from varve.operators.merge import build_change_feed, combine_batches, merge

JAN, FEB, MAR, APR = (date(2024, month, 10) for month in (1, 2, 3, 4))

# One id per merge rule: (stored rows, increment rows, number of stored rows removed).
MERGE_CASES = {
    "a closure replaces its open twin": ([Version(1, JAN)], [Version(1, JAN, FEB)], 1),
    "all copies of the twin go": ([Version(2, JAN)] * 3, [Version(2, JAN, FEB)], 3),
    "several versions of an id arrive": (
        [Version(3, JAN)],
        [Version(3, JAN, FEB), Version(3, FEB, MAR), Version(3, MAR)],
        1,
    ),
    "a closure without a twin is added": ([Version(4, JAN)], [Version(4, FEB, MAR)], 0),
    "an open row replaces nothing": ([Version(5, JAN)], [Version(5, JAN)], 0),
    "copies in the increment stay": ([], [Version(6, JAN, FEB)] * 2, 0),
    "closed history is never touched": (
        [Version(7, JAN, FEB)],
        [Version(7, JAN, MAR)],
        0,
    ),
    "increment rows don't remove each other": (
        [],
        [Version(8, JAN), Version(8, JAN, FEB)],
        0,
    ),
    "an end in the open month is open": (
        [Version(9, JAN), Version(9, FEB, date(5999, 12, 1))],
        [Version(9, JAN, date(5999, 12, 30)), Version(9, FEB, MAR)],
        1,
    ),
    "an end beyond it closes": (
        [Version(10, JAN)],
        [Version(10, JAN, date(9999, 12, 31))],
        1,
    ),
    "a null end is neither open nor closed": (
        [Version(11, JAN), Version(11, FEB, None)],
        [Version(11, JAN, None), Version(11, FEB, MAR)],
        0,
    ),
    "a null start matches nothing": ([Version(12, None)], [Version(12, None, FEB)], 0),
    "a null id matches nothing": ([Version(None, JAN)], [Version(None, JAN, FEB)], 0),
    "the first day of the calendar is a start like any other": (
        [Version(14, date.min), Version(14, date(1, 1, 2))],
        [Version(14, date.min, JAN)],
        1,
    ),
    "a month can lose all its rows": ([Version(13, APR)], [Version(13, APR, APR)], 1),
}
STORED = [row for stored, _, _ in MERGE_CASES.values() for row in stored]
INCREMENT = [row for _, increment, _ in MERGE_CASES.values() for row in increment]


def filed(spark, rows):
    return STANDARD.with_months(create_df(spark, rows))


def make_random_versions(rng: random.Random, count: int) -> list[Version]:
    return [
        Version(
            rng.choice([None, 1, 1, 1, *range(2, 9)]),
            rng.choice([None, JAN, JAN, FEB, MAR]),
            rng.choice(
                [None, OPEN_END, OPEN_END, OPEN_END, date(5999, 12, 1), FEB, APR]
            ),
            rng.choice([None, "", "v"]),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def outcome(spark):
    return versions(merge(filed(spark, STORED), filed(spark, INCREMENT)))


@pytest.mark.parametrize("rule", MERGE_CASES)
def test_merge_rule(outcome, rule):
    stored, increment, removed_count = MERGE_CASES[rule]
    rows = [row for row in outcome.elements() if row[0] == increment[0].id]
    assert len(rows) == len(stored) + len(increment) - removed_count
    assert to_multiset(rows) == to_multiset(merged(stored, increment))


@pytest.mark.parametrize("staged", [False, True], ids=["in_place", "staged"])
@pytest.mark.parametrize("storage", [PARQUET, ORC], ids=["parquet", "orc"])
def test_replica_merge_follows_merge_rules(spark, tmp_path, storage, staged):
    rng = random.Random(f"{storage}{staged}")
    replica = Replica.load(create_df(spark, STORED), str(tmp_path), storage)
    expected = STORED
    for increment in (INCREMENT, make_random_versions(rng, 30)):
        assert replica.merge(create_df(spark, increment), staged=staged)
        expected = merged(expected, increment)
        assert versions(replica.read()) == to_multiset(expected)
    assert versions(spark.read.load(str(tmp_path), storage.file_format)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_combined_batches_match_sequential_merges(spark, seed):
    rng = random.Random(seed)
    stored = expected = make_random_versions(rng, 30)
    feed_rows = []
    for batch_id in (2, 3, 7, 8):
        batch = make_random_versions(rng, 15)
        expected = merged(expected, batch)
        feed_rows += [(*row, batch_id) for row in batch]
    combined_df = combine_batches(
        create_df(spark, feed_rows, f"{VERSION_SCHEMA}, batch int"), "batch"
    )
    assert versions(merge(filed(spark, stored), combined_df)) == to_multiset(expected)


def test_applying_change_feed_reproduces_merge_result(spark):
    changes_df = build_change_feed(filed(spark, STORED), filed(spark, INCREMENT))
    removed = versions(changes_df.filter("change_type = 'removed'"))
    inserted = versions(changes_df.filter("change_type <> 'removed'"))
    assert to_multiset(STORED) - removed + inserted == to_multiset(
        merged(STORED, INCREMENT)
    )


def test_columns_and_nested_fields_are_matched_by_name(spark):
    target_ddl = (
        "id bigint, at struct<a: int, b: int>, eff_from_dt date, eff_to_dt date"
    )
    source_ddl = "EFF_TO_DT date, surplus int, at struct<b: int, a: int>, eff_from_dt date, id int"
    schema = STANDARD.with_months(create_df(spark, [], target_ddl)).schema
    aligned_df = prepare_increment(
        create_df(spark, [(OPEN_END, 0, (2, 1), JAN, 7)], source_ddl), schema
    )
    assert aligned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert to_multiset(aligned_df) == to_multiset(
        [(7, (1, 2), JAN, OPEN_END, date(2024, 1, 31), OPEN_END)]
    )


@pytest.mark.parametrize("column", ["value", "eff_to_dt"])
def test_missing_column_fails_merge_before_any_change(spark, tmp_path, column):
    replica = Replica.load(create_df(spark, STORED[:1]), str(tmp_path))
    with pytest.raises(MissingColumnsError, match=column):
        replica.merge(create_df(spark, INCREMENT).drop(column), "july")
    assert versions(replica.read()) == to_multiset(STORED[:1])
    assert replica.merge(create_df(spark, []), "another")


@pytest.mark.parametrize("storage", [PARQUET, ORC], ids=["parquet", "orc"])
def test_merge_supports_custom_columns_composite_key_and_complex_types(
    spark, tmp_path, storage
):
    open_end = date(2999, 1, 1)
    spec = HistorySpec(
        ("bank", "no"), "since", "until", "since_m", "until_m", open_end=open_end
    )
    schema = (
        "bank string, no int, since date, until date,"
        " limits map<string, decimal(9,3)>, seen array<timestamp_ntz>"
    )
    payload = ([("day", Decimal("1.005"))], [datetime(2024, 10, 6, 2, 30, 0, 1), None])
    stored = [("a", 1, JAN, open_end, *payload), ("b", 1, JAN, open_end, *payload)]
    replica = Replica.load(
        create_df(spark, stored, schema), str(tmp_path), storage, spec
    )
    replica.merge(create_df(spark, [("a", 1, JAN, FEB, *payload)], schema))
    rows = replica.read().orderBy("bank").collect()
    assert [(row.bank, row.until) for row in rows] == [("a", FEB), ("b", open_end)]
    assert all((list(row.limits.items()), row.seen) == payload for row in rows)
