"""Test timelines and range joins against day-by-day brute force on heavily overlapping versions."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest

from tests.support import OPEN_END, Version, to_multiset, create_df, merged
from varve import STANDARD
from varve.operators import temporal
from varve.operators.range_join import TimeGrid
from varve.operators.timeline import merge_intervals

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(150)]
IDS = [None, 1, 2, 3, 4]
DAILY_FACTS = [(number, *fact) for number, fact in enumerate(product(IDS, DAYS))]
FACT_SCHEMA = "number int, loan bigint, day date"

parametrize_seeds = pytest.mark.parametrize("seed", range(3))
parametrize_grids = pytest.mark.parametrize(
    "busy_versions", [0, 10, 1000], ids=["all", "some", "none"]
)


def make_overlapping_versions(seed: int, count: int = 90) -> list[Version]:
    rng = random.Random(seed)
    rows = []
    for change_no in rng.sample(range(count), count):
        start = rng.choice(DAYS[:100])
        end = start + timedelta(days=rng.choice([-1, 0, 1, 1, 2, 3, 5, 17, 40]))
        start, end = rng.choices(
            [(start, end), (start, OPEN_END), (None, end)], [30, 1, 1]
        )[0]
        key = rng.choices(IDS, [1, 20, 5, 2, 0])[0]
        rows.append(Version(key, start, end, rng.choice(["a", "b", None]), change_no))
    return rows + rng.choices(rows, k=10)


def get_effective_version(
    rows: list[Version], key: int | None, day: date | None
) -> tuple | None:
    valid_versions = {row for row in rows if row.id == key and day and row.covers(day)}
    latest = max(valid_versions, key=lambda row: row.change_no, default=None)
    return latest and (latest.change_no, latest.value, len(valid_versions))


def expand_periods_to_days(periods_df) -> list[tuple]:
    rows = periods_df.collect()
    return [
        (row[0], day, *row[3:])
        for row in rows
        for day in DAYS
        if row[1] <= day < row[2]
    ]


def run_as_of_join(spark, rows: list[Version], facts: list[tuple], **grid_options: int):
    history_df = create_df(spark, rows)
    facts_df = create_df(spark, facts, FACT_SCHEMA)
    grid = TimeGrid.of(history_df, facts_df.select("loan"), **grid_options)
    payload_columns = ["change_no", "value"]
    return to_multiset(
        temporal.as_of_join(
            facts_df, ["loan"], "day", history_df, payload_columns, grid=grid
        )
    )


def get_expected_as_of_rows(rows: list[Version], facts: list[tuple]):
    return to_multiset(
        (*fact, *(get_effective_version(rows, *fact[1:]) or (None, None, 0)))
        for fact in facts
    )


@parametrize_seeds
def test_as_of_join_returns_latest_version_once_per_day(spark, seed):
    rows = make_overlapping_versions(seed)
    assert run_as_of_join(spark, rows, DAILY_FACTS) == get_expected_as_of_rows(
        rows, DAILY_FACTS
    )


def test_as_of_join_handles_deeply_nested_versions(spark):
    rows = [Version(1, DAYS[n], DAYS[-n - 1], str(n), n) for n in range(70)]
    assert run_as_of_join(spark, rows, DAILY_FACTS) == get_expected_as_of_rows(
        rows, DAILY_FACTS
    )


@parametrize_seeds
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(spark, seed):
    rows = [row for row in make_overlapping_versions(seed) if row.id]
    merged_df = merge_intervals(create_df(spark, rows), ["id"])
    covered_days = {(row.id, day) for row in rows for day in DAYS if row.covers(day)}
    assert to_multiset(expand_periods_to_days(merged_df)) == to_multiset(covered_days)
    intervals = merged_df.collect()
    assert not {(row.id, row.eff_from_dt) for row in intervals} & {
        (row.id, row.eff_to_dt) for row in intervals
    }


@parametrize_seeds
def test_find_restated_facts_returns_facts_changed_by_merge(spark, seed):
    existing_rows = make_overlapping_versions(seed)
    closures = [
        row._replace(eff_to_dt=DAYS[110]) for row in existing_rows if row.is_open
    ]
    increment = [
        row._replace(change_no=100 + n)
        for n, row in enumerate(closures + make_overlapping_versions(9, 12))
    ]
    states = (existing_rows, merged(existing_rows, increment))
    old_and_new_values = [
        (
            key,
            day,
            *[
                (get_effective_version(rows, key, day) or (0, None))[1]
                for rows in states
            ],
        )
        for _, key, day in DAILY_FACTS
    ]
    history_df, increment_df = (
        STANDARD.with_months(create_df(spark, rows))
        for rows in (existing_rows, increment)
    )
    facts_df = create_df(spark, DAILY_FACTS, FACT_SCHEMA)
    restated_df = temporal.find_restated_facts(
        facts_df, ["loan"], "day", history_df, increment_df, ["value"]
    )
    flattened_df = restated_df.select("loan", "day", "old.value", "new.value")
    assert to_multiset(flattened_df) == to_multiset(
        row for row in old_and_new_values if row[2] != row[3]
    )


@parametrize_grids
def test_as_of_join_returns_each_fact_once(spark, busy_versions):
    rows = make_overlapping_versions(4)
    days = [*DAYS, DAYS[0], None, date(1900, 1, 1), OPEN_END]
    facts = [(number, *fact) for number, fact in enumerate(product(IDS, days))]
    actual = run_as_of_join(
        spark, rows, facts + facts[::7], busy_versions=busy_versions
    )
    assert actual == get_expected_as_of_rows(rows, facts)


def test_as_of_join_handles_fact_side_hot_keys(spark):
    rows = make_overlapping_versions(4)
    assert run_as_of_join(
        spark, rows, DAILY_FACTS, rows_per_share=40
    ) == get_expected_as_of_rows(rows, DAILY_FACTS)


@parametrize_grids
def test_range_join_returns_each_overlapping_pair_once(spark, busy_versions):
    left, right = make_overlapping_versions(5), make_overlapping_versions(6)
    right += [Version(1, date(1900, 1, 1), DAYS[40], "early", 100)]
    left_df = create_df(spark, left)
    right_df = create_df(spark, right)
    grid = TimeGrid.of(
        right_df, left_df.select("id"), busy_versions=busy_versions, rows_per_share=20
    )
    pairs_df = grid.overlapping(left_df, ["id"], right_df, "partner")
    expected = [
        (left_row.change_no, right_row.change_no)
        for left_row in left
        for right_row in right
        if left_row.id == right_row.id
        and any(left_row.covers(day) and right_row.covers(day) for day in DAYS)
    ]
    assert to_multiset(
        pairs_df.select("change_no", "partner.change_no")
    ) == to_multiset(expected)


@parametrize_grids
def test_as_of_join_with_string_in_composite_key_and_few_facts(spark, busy_versions):
    spec = replace(STANDARD, keys=("value", "id"))
    rows = [
        Version(1, DAYS[0], OPEN_END, "a", 1),
        Version(1, DAYS[0], OPEN_END, "b", 2),
    ]
    history_df = create_df(
        spark, [*rows, Version(1, DAYS[0], OPEN_END, None, 3), Version(2, DAYS[0])]
    )
    facts = [(book, 1, DAYS[5]) for book in ("a", "b", "c", None)]
    facts_df = create_df(spark, facts, "book string, loan bigint, day date")
    join_keys = ["book", "loan"]
    grid = TimeGrid.of(history_df, facts_df.select(join_keys), spec, busy_versions)
    joined_df = temporal.as_of_join(
        facts_df,
        join_keys,
        "day",
        history_df,
        ["change_no"],
        spec,
        grid=grid,
        few_facts=True,
    )
    expected = [("a", 1), ("b", 2), ("c", None), (None, None)]
    assert to_multiset(joined_df.select("book", "change_no")) == to_multiset(expected)


def test_as_of_join_accepts_narrower_fact_key_type(spark):
    history_df = create_df(spark, [Version(1, DAYS[0])])
    facts_df = create_df(spark, [(1, DAYS[5])], "loan int, day date")
    assert (
        temporal.as_of_join(facts_df, ["loan"], "day", history_df, ["value"])
        .first()
        .value
        == "v"
    )


@parametrize_seeds
def test_apply_corrections_updates_values_and_preserves_coverage(spark, seed):
    rows = make_overlapping_versions(seed)
    corrections = make_overlapping_versions(seed + 10)
    corrected_df = temporal.apply_corrections(
        create_df(spark, rows), create_df(spark, corrections), "change_no", ["value"]
    )
    expected = [
        (
            row.id,
            day,
            (get_effective_version(corrections, row.id, day) or (None, row.value))[1],
            row.change_no,
        )
        for row in rows
        for day in DAYS
        if row._replace(id=0).covers(day)
    ]
    actual_df = corrected_df.select(*Version._fields).filter("eff_from_dt IS NOT NULL")
    assert to_multiset(expand_periods_to_days(actual_df)) == to_multiset(expected)
