"""Detect and repair data quality issues left in a replica by failed or repeated loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.values import all_not_null, first_matching_label, zero_if_null
from varve.operators.increment import is_invalid_version
from varve.operators.skew import repartition_with_preaggregation
from varve.operators.state import latest
from varve.operators.timeline import (
    count_versions_by_interval,
    max_preceding_end,
    merge_intervals,
)
from varve.spec import STANDARD, HistorySpec


def find_duplicate_keys(history: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Return the version keys that appear more than once, with the likely `cause`.

    'repeated' means copies of the same row image, 'open_and_closed' means a stale open row
    alongside its closed replacement, and 'conflict' covers any other mismatch.
    """
    cause = first_matching_label(
        {
            "repeated": F.col("distinct_rows") == 1,
            "open_and_closed": (F.col("open_rows") > 0) & (F.col("closed_rows") > 0),
        },
        otherwise="conflict",
    )
    flags = {
        "row_count": F.lit(True),
        "distinct_rows": F.lit(True),
        "open_rows": spec.is_open,
        "closed_rows": spec.is_closed,
    }
    agg_exprs = {name: F.sum(name) for name in flags}
    # A pre-aggregated row keeps only its highest sequence number, but its count includes the rest.
    agg_exprs["distinct_rows"] += F.count_distinct(spec.sequence) - F.count("*")
    agg_exprs[spec.sequence] = F.max(spec.sequence)

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(spec.version_key).agg(
            *[agg_exprs[name].alias(name) for name in agg_exprs]
        )

    flagged_df = history.filter(all_not_null(spec.version_key)).select(
        *spec.version_key,
        spec.sequence,
        *[
            zero_if_null(flag.cast("bigint")).alias(name)
            for name, flag in flags.items()
        ],
    )
    return (
        aggregate_counts(
            repartition_with_preaggregation(
                flagged_df, spec.version_key, aggregate_counts
            )
        )
        .filter(F.col("row_count") > 1)
        .select(*spec.version_key, *flags, cause.alias("cause"))
    )


def find_open_row_violations(
    history: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the keys that have no open row ('none_open') or more than one ('many_open')."""
    key_stats = (
        history.filter(spec.has_key)
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(spec.is_open).alias("open_rows"),
            F.max(spec.valid_from).alias("last_from_dt"),
            F.max(F.when(spec.is_closed, F.col(spec.valid_to))).alias("last_closed_dt"),
        )
    )
    finding = F.when(F.col("open_rows") == 0, "none_open").otherwise("many_open")
    return key_stats.filter(F.col("open_rows") != 1).select(
        *spec.keys, finding.alias("finding"), *key_stats.columns[len(spec.keys) :]
    )


def find_overlaps(history: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Return the maximal intervals in which a key has two or more valid versions.

    Duplicate rows count once, and only versions that overlap another are considered. A running sum
    of the daily net change in valid versions finds the intervals without a self-join.
    """
    keys, (start, end) = list(spec.keys), map(F.col, spec.period)
    next_start = F.lead(start).over(Window.partitionBy(keys).orderBy(start))
    deltas = F.stack(F.lit(2), start, F.col("versions"), end, -F.col("versions"))
    running_window = (
        Window.partitionBy(keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_overlapping = F.col("_depth") > 1
    was_overlapping = F.col("_depth") - F.col("_step") > 1
    return (
        count_versions_by_interval(history.filter(spec.has_key), keys, spec)
        .withColumn(
            "_meets_another",
            (max_preceding_end(keys, spec) > start) | (next_start < end),
        )
        .filter(F.col("_meets_another") | (F.col("versions") > 1))
        .select(*keys, deltas.alias("_day", "_step"))
        .groupBy(*keys, "_day")
        .agg(F.sum("_step").alias("_step"))
        .filter(F.col("_step") != 0)
        .withColumn("_depth", F.sum("_step").over(running_window))
        .filter(is_overlapping | was_overlapping)
        .withColumn("_stretch", F.count_if(~was_overlapping).over(running_window))
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("_day").alias("overlap_from"),
            F.max("_day").alias("overlap_to"),
            F.max("_depth").alias("max_versions"),
        )
        .drop("_stretch")
    )


def find_gaps(history: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Return the intervals with no valid version between each key's first and last valid day."""
    key_window = Window.partitionBy(*spec.keys).orderBy(spec.valid_from)
    return (
        merge_intervals(history.filter(spec.has_key), spec.keys, spec)
        .select(
            *spec.keys,
            F.col(spec.valid_to).alias("gap_from"),
            F.lead(spec.valid_from).over(key_window).alias("gap_to"),
        )
        .filter(F.col("gap_to").isNotNull())
        .withColumn("gap_days", F.datediff("gap_to", "gap_from").cast("bigint"))
    )


def is_in_wrong_partition(spec: HistorySpec = STANDARD) -> Column:
    """Check whether either month partition column differs from the month end of its date."""
    start_matches = F.col(spec.from_month).eqNullSafe(F.last_day(spec.valid_from))
    return ~(start_matches & F.col(spec.to_month).eqNullSafe(F.last_day(spec.valid_to)))


def profile_partitions(
    history: DataFrame, amount_col: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Compute control totals for each partition.

    Reports the row count and share, the id count and range, the sum of `amount_col`, and the
    number of rows stored in the wrong partition.
    """
    key = spec.keys[0]
    totals = history.groupBy(*spec.partition_by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*spec.keys).alias("id_count"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.sum(amount_col).alias(f"{amount_col}_sum"),
        F.count_if(is_in_wrong_partition(spec)).alias("misfiled_rows"),
    )
    share = F.col("row_count") / history.agg(F.count("*")).scalar()
    return totals.select(
        *totals.columns[:3], share.alias("row_share"), *totals.columns[3:]
    )


def repair_history(history: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Drop invalid rows and keep the latest row image of each version.

    Open-ended rows get the canonical `spec.open_end`, and month partition columns are recomputed.
    """
    end = F.when(spec.never_ends, F.lit(spec.open_end)).otherwise(F.col(spec.valid_to))
    valid_df = history.filter(~is_invalid_version(spec)).drop(*spec.partition_by)
    latest_df = latest(valid_df, spec.version_key, [spec.sequence])
    return spec.with_months(latest_df.withColumn(spec.valid_to, end)).select(
        history.columns
    )
