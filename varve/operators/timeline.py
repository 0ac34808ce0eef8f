"""Convert overlapping or duplicate date intervals into disjoint intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.dates import max_date_sentinel, min_date_sentinel
from varve.operators.skew import repartition_with_preaggregation
from varve.spec import STANDARD, HistorySpec


def merge_intervals(
    df: DataFrame, by: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Merge each group's adjacent or overlapping intervals into maximal contiguous intervals."""
    start, end = spec.period

    def keep_longest_per_start(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(*by, start).agg(F.max(end).alias(end))

    intervals = df.filter(spec.has_days).select(*by, start, end)
    return aggregate_islands(
        repartition_with_preaggregation(intervals, by, keep_longest_per_start), by, spec
    )


def subtract_intervals(
    df: DataFrame, other: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return each key's maximal intervals that are covered by `df` but not by `other`.

    Merged intervals have weight 1 in `df` and -2 in `other`, so a running sum over the interval
    boundaries equals 1 exactly where only `df` has coverage.
    """
    keys, (start, end) = list(spec.keys), spec.period

    def build_deltas(intervals: DataFrame, weight: int) -> DataFrame:
        boundary_deltas = F.stack(F.lit(2), start, F.lit(weight), end, F.lit(-weight))
        merged = merge_intervals(intervals.filter(spec.has_key), keys, spec)
        return merged.select(*keys, boundary_deltas.alias(start, "_step"))

    window = Window.partitionBy(keys).orderBy(start)
    return (
        build_deltas(df, 1)
        .unionByName(build_deltas(other, -2))
        .withColumns(
            {"_sum": F.sum("_step").over(window), end: F.lead(start).over(window)}
        )
        .filter((F.col("_sum") == 1) & spec.has_days)
        .select(*keys, start, end)
    )


def count_versions_by_interval(
    df: DataFrame, by: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return intervals partitioned by group, each with its count of distinct `versions`.

    Hot groups are pre-aggregated to one row per interval, so the date range bounds their size.
    """
    sequence = F.col(spec.sequence)

    def aggregate_by_interval(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(*by, *spec.period).agg(
            F.max(sequence).alias(spec.sequence),
            F.count_distinct(sequence).alias("versions"),
        )

    window = Window.partitionBy(*by).orderBy(spec.valid_from, sequence)
    intervals = df.filter(spec.has_days).select(
        *by, *spec.period, sequence, F.lit(1).cast("bigint").alias("versions")
    )
    return (
        repartition_with_preaggregation(intervals, by, aggregate_by_interval)
        .withColumn("_is_copy", F.lag(sequence).over(window).eqNullSafe(sequence))
        .filter(~F.col("_is_copy"))
        .select(*by, *spec.period, "versions")
    )


def max_preceding_end(by: Sequence[str], spec: HistorySpec = STANDARD) -> Column:
    """Return the maximum end date of the group's preceding intervals, or null for the first."""
    window = Window.partitionBy(*by).orderBy(spec.valid_from)
    return F.max(spec.valid_to).over(window.rowsBetween(Window.unboundedPreceding, -1))


def aggregate_islands(
    partitioned_df: DataFrame, by: Sequence[str], spec: HistorySpec, *aggregates: Column
) -> DataFrame:
    """Merge intervals already partitioned by group into contiguous islands, with `aggregates`."""
    start, end = spec.period
    window = Window.partitionBy(*by).orderBy(start)
    return (
        partitioned_df.withColumn(
            "_follows_a_gap", max_preceding_end(by, spec) < F.col(start)
        )
        .withColumn("_stretch", F.count_if("_follows_a_gap").over(window))
        .groupBy(*by, "_stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_stretch")
    )


def split_at_interval_boundaries(
    df: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Split the full date range into segments at each key's interval start and end dates.

    Returns the keys and period of every segment, including gaps that no input row covers.
    """
    start, end = spec.period
    next_boundary = F.lead(start).over(Window.partitionBy(*spec.keys).orderBy(start))
    return (
        df.filter(spec.has_key & spec.has_days)
        .select(
            *spec.keys, F.explode(F.array(min_date_sentinel(), start, end)).alias(start)
        )
        .distinct()
        .withColumn(end, F.coalesce(next_boundary, max_date_sentinel()))
    )
