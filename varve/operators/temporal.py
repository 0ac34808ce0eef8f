"""Temporal joins between a history and facts, another history or corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.arrays import count_at_most
from varve.functions.values import all_not_null, structs_differ, zero_if_null
from varve.operators.exclusion import KeySet
from varve.operators.joins import splittable_join
from varve.operators.lookup import lookup_as_of
from varve.operators.merge import mark_superseded
from varve.operators.range_join import TimeGrid
from varve.operators.timeline import split_at_interval_boundaries, merge_intervals
from varve.sources.scratch import materialize
from varve.spec import STANDARD, HistorySpec


def as_of_join(
    facts: DataFrame,
    on: Sequence[str],
    day: str,
    history: DataFrame,
    payload: Sequence[str],
    spec: HistorySpec = STANDARD,
    *,
    grid: TimeGrid | None = None,
    few_facts: bool = False,
) -> DataFrame:
    """Join each distinct fact to the payload of the latest version valid on its `day`.

    `on` names the join key columns in `facts`. `valid_versions` is greater than 1 where versions
    overlap, and 0 for unmatched facts, which get a null payload.

    With `few_facts`, the history is filtered to the keys in `facts` before any shuffle.
    """
    if few_facts:
        history = KeySet.counted(
            facts.select(*on).toDF(*spec.keys), spec.keys
        ).matching(history)
    grid = grid or TimeGrid.of(history, facts.select(*on), spec)
    versions = history.withColumn("_version", F.struct(*payload))
    joined = lookup_as_of(facts, on, day, versions, ["_version"], grid)
    return joined.select(*facts.columns, "_version.*", "valid_versions")


def find_restated_facts(
    facts: DataFrame,
    on: Sequence[str],
    day: str,
    history: DataFrame,
    increment: DataFrame,
    payload: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return distinct facts changed by merging the increment, with `old` and `new` payload structs.

    A merge only affects a key's history from its earliest start date in the increment onwards.
    Earlier facts and versions, and those of unaffected keys, are filtered out first. A single
    lookup then resolves both states.
    """
    earliest_start = F.min(spec.valid_from).alias("_since")
    cutoffs = materialize(increment.groupBy(*spec.keys).agg(earliest_start))

    def filter_affected(
        df: DataFrame, keys: Sequence[str], date_column: str
    ) -> DataFrame:
        is_on_or_after_cutoff = F.col(date_column) >= F.col("_since")
        affected_keys = KeySet(
            cutoffs.rows.toDF(*keys, "_since"),
            keys,
            cutoffs.count,
            is_on_or_after_cutoff,
        )
        return affected_keys.matching(df)

    version_columns = [*spec.keys, *spec.period, spec.sequence]
    state = F.struct(*payload)
    existing = mark_superseded(
        filter_affected(history, spec.keys, spec.valid_to), increment, spec
    )
    versions = materialize(
        existing.select(
            *version_columns,
            state.alias("old"),
            F.when(~F.col("superseded"), state).alias("new"),
        )
    ).rows.unionByName(
        increment.select(*version_columns, state.alias("new")), allowMissingColumns=True
    )
    affected_facts = materialize(filter_affected(facts, on, day)).rows

    grid = TimeGrid.of(versions, affected_facts.select(*on), spec)
    joined = lookup_as_of(affected_facts, on, day, versions, ["old", "new"], grid)
    return joined.filter(structs_differ(F.col("old"), F.col("new"), payload)).drop(
        "valid_versions"
    )


def join_overlapping_versions(
    history: DataFrame,
    on: Sequence[str],
    other: DataFrame,
    output_column: str,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Join each version to the versions of `other` with a matching key and an overlapping period.

    The match is returned in the `output_column` struct, and the period is clipped to the overlap.
    Both sides are deduplicated first to prevent join fan-out.
    """
    grid = TimeGrid.of(other, history.select(*on), spec)
    pairs = grid.overlapping(history.distinct(), on, other.distinct(), output_column)
    return _clip_to_overlap(pairs, F.col(output_column), spec)


def apply_corrections(
    history: DataFrame,
    corrections: DataFrame,
    order: str,
    columns: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Split versions at correction boundaries and overwrite `columns` in the corrected intervals.

    Corrections have the history's key and period columns. Where they overlap, the highest
    `order` takes precedence. Rows with no valid days are not split, and keys without corrections
    bypass the join. Month columns are recomputed for all rows.
    """
    corrected_keys = KeySet.counted(corrections, spec.keys)
    affected = corrected_keys.matching(history)
    grid = TimeGrid.of(corrections, affected.select(*spec.keys), spec)
    overrides = corrections.withColumns(
        {spec.sequence: F.col(order), "fix": F.struct(*columns)}
    )
    timeline = lookup_as_of(
        split_at_interval_boundaries(overrides, spec),
        spec.keys,
        spec.valid_from,
        overrides,
        ["fix"],
        grid,
    )

    segments = grid.overlapping(affected, spec.keys, timeline, "_piece", how="left")
    override = F.col("_piece.fix")
    values = {
        name: F.when(override.isNotNull(), override[name]).otherwise(F.col(name))
        for name in columns
    }
    corrected = (
        _clip_to_overlap(segments, F.col("_piece"), spec)
        .withColumns(values)
        .drop("_piece")
    )
    return spec.with_months(corrected_keys.others(history).unionByName(corrected))


def compute_totals_over_time(
    history: DataFrame, group: str, amount: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Build a history of each group's `members` count and `total` amount, one version per change.

    On each day, a key contributes its latest valid version, unless that version's group is null.
    Each segment adds a delta at its start and reverses it at its end. Deltas are aggregated per
    day before the running sum, so a group's size is bounded by the number of dates.
    """
    start, end = spec.period
    normalised_end = F.when(spec.never_ends, F.lit(spec.open_end)).otherwise(F.col(end))
    versions = history.withColumns(
        {end: normalised_end, "_state": F.struct(group, amount)}
    )
    grid = TimeGrid.of(versions, versions.select(*spec.keys), spec)
    segments = lookup_as_of(
        split_at_interval_boundaries(versions, spec),
        spec.keys,
        start,
        versions,
        ["_state"],
        grid,
    )

    value = zero_if_null(F.col("_state")[amount])
    boundary_deltas = F.stack(F.lit(2), start, F.lit(1), value, end, F.lit(-1), -value)
    daily_deltas = (
        segments.select(f"_state.{group}", boundary_deltas.alias(start, "_n", "_sum"))
        .filter(F.col(group).isNotNull())
        .groupBy(group, start)
        .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
        .filter((F.col("_n") != 0) | (F.col("_sum") != 0))
    )
    window = Window.partitionBy(group).orderBy(start)
    return daily_deltas.select(
        group,
        start,
        F.lead(start).over(window).alias(end),
        F.sum("_n").over(window).alias("members"),
        F.sum("_sum")
        .over(window)
        .cast(daily_deltas.schema["_sum"].dataType)
        .alias("total"),
    ).filter(F.col("members") > 0)


def _clip_to_overlap(
    df: DataFrame, other_interval: Column, spec: HistorySpec
) -> DataFrame:
    start, end = spec.period
    return df.withColumns(
        {
            start: F.greatest(start, other_interval[start]),
            end: F.least(end, other_interval[end]),
        }
    )


def find_uncovered_references(
    history: DataFrame,
    on: Sequence[str],
    target: DataFrame,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return the versions whose foreign key is not valid in `target` for their entire period.

    Adds `first_uncovered_dt`, `uncovered_days` and `key_known`. Each target key has a cumulative
    count of valid days, so a version needs two binary searches, however many gaps it spans.
    """
    start, end = spec.period
    intervals = F.col("_stretches")
    start_interval = F.col("_at_start")
    end_interval = F.col("_at_end")

    def find_last_started_interval(day: str) -> Column:
        return F.get(intervals, count_at_most(F.col("_starts"), F.col(day)) - 1)

    def count_valid_days_before(day: str, interval: Column) -> Column:
        days_in_interval = F.datediff(F.least(day, interval[end]), interval[start])
        return zero_if_null(interval["_days_before"] + days_in_interval)

    covered_days = count_valid_days_before(end, end_interval) - count_valid_days_before(
        start, start_interval
    )
    coverage = _compute_coverage(target, spec).toDF(*on, "_stretches", "_starts")
    references = history.filter(all_not_null(on) & spec.has_days)
    return (
        splittable_join(references, coverage, on)
        .withColumn("_at_start", find_last_started_interval(start))
        .withColumn("_at_end", find_last_started_interval(end))
        .select(
            *history.columns,
            F.greatest(start, start_interval[end]).alias("first_uncovered_dt"),
            (F.datediff(end, start) - covered_days).alias("uncovered_days"),
            intervals.isNotNull().alias("key_known"),
        )
        .filter(F.col("uncovered_days") > 0)
    )


def _compute_coverage(target: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key with sorted arrays of its merged valid intervals, if any, and their starts.

    Merged intervals are at least a day apart, so the date range bounds the arrays, not table size.
    """
    start, end = spec.period
    keyed = target.filter(spec.has_key)
    window = Window.partitionBy(*spec.keys).orderBy(start)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        merge_intervals(keyed, spec.keys, spec)
        .withColumn(
            "_days_before",
            zero_if_null(F.sum(F.datediff(end, start)).over(preceding_window)),
        )
        .groupBy(*spec.keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(start, end, "_days_before"))).alias(
                "_found"
            )
        )
    )
    coverage = (
        keyed.select(*spec.keys).distinct().join(intervals, list(spec.keys), "left")
    )
    return coverage.select(
        *spec.keys, F.coalesce("_found", F.array()), F.col("_found")[start]
    )
