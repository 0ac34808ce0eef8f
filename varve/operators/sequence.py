"""Window operations over the ordered versions of each key.

Each operator shuffles the history once. Hot keys are pre-aggregated to one row per start date,
so their window size is bounded by the number of days in the history, regardless of row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from varve.functions.values import all_not_null, diff_fields
from varve.operators.skew import repartition_with_preaggregation
from varve.operators.state import latest
from varve.operators.timeline import count_versions_by_interval, aggregate_islands
from varve.spec import STANDARD, HistorySpec


def deduplicate_versions(
    history: DataFrame, columns: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return the latest record for each version, with its key, sequence number and `columns`."""
    keyed = history.filter(all_not_null(spec.version_key))
    projected = keyed.select(*spec.version_key, spec.sequence, *columns)
    deduplicate = partial(latest, by=spec.version_key, order=[spec.sequence])
    return deduplicate(
        repartition_with_preaggregation(projected, spec.keys, deduplicate)
    )


def _version_window(spec: HistorySpec) -> WindowSpec:
    return Window.partitionBy(*spec.keys).orderBy(spec.valid_from)


def recompute_end_dates(history: DataFrame, spec: HistorySpec = STANDARD) -> DataFrame:
    """Set each end date to the next version's start, keeping the original in `old_<end column>`.

    A key's last version keeps its end date, unless it is null or precedes the start date.
    """
    start, end = spec.period
    last_end = F.when(F.col(end).isNull(), F.lit(spec.open_end)).otherwise(
        F.greatest(start, end)
    )
    recomputed = deduplicate_versions(history, [end], spec).select(
        *spec.version_key,
        F.row_number().over(_version_window(spec)).cast("bigint").alias("version_no"),
        spec.sequence,
        F.col(end).alias(f"old_{end}"),
        F.coalesce(F.lead(start).over(_version_window(spec)), last_end).alias(end),
    )
    return recomputed.withColumns(
        {
            spec.to_month: F.last_day(end),
            "changed": ~F.col(f"old_{end}").eqNullSafe(F.col(end)),
        }
    )


def collapse(
    history: DataFrame, tracked_columns: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Merge adjacent versions with equal tracked values; `versions` counts the merged versions."""
    by = [*spec.keys, *tracked_columns]
    intervals = count_versions_by_interval(history.filter(spec.has_key), by, spec)
    return aggregate_islands(intervals, by, spec, F.sum("versions").alias("versions"))


def get_attribute_changes(
    history: DataFrame, payload: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return one row per column changed since the previous version, with values as strings."""
    return (
        deduplicate_versions(history, payload, spec)
        .select(*spec.version_key, F.struct(*payload).alias("_new"))
        .withColumn("_old", F.lag("_new").over(_version_window(spec)))
        .filter(F.col("_old").isNotNull())
        .select(
            *spec.version_key,
            F.inline(diff_fields(F.col("_old"), F.col("_new"), payload)),
        )
        .dropna(subset="column_name")
    )


def with_change_context(
    history: DataFrame, column: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return each version's value of `column`, plus three columns describing its change history.

    `<column>_since` is the start date of the current run of equal values, `previous_<column>`
    is the value before that run, and `latest_<column>` is the value in the key's last version.
    """
    window = _version_window(spec)
    value = F.col(column)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_context = F.struct(
        F.col(spec.valid_from).alias(f"{column}_since"),
        F.lag(value).over(window).alias(f"previous_{column}"),
    )
    return (
        deduplicate_versions(history, [column], spec)
        .withColumn("_spell", F.when(_is_run_start(value, spec), run_context))
        .withColumns(
            {
                "_spell": F.last("_spell", ignorenulls=True).over(window),
                f"latest_{column}": F.last(value).over(full_window),
            }
        )
        .select(*spec.version_key, column, "_spell.*", f"latest_{column}")
    )


def _is_run_start(value: Column, spec: HistorySpec) -> Column:
    is_first = F.lag(spec.valid_from).over(_version_window(spec)).isNull()
    return is_first | ~F.lag(value).over(_version_window(spec)).eqNullSafe(value)


def transitions(
    history: DataFrame, column: str, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Count transitions between values of `column` and average the days spent in the old value.

    Returns one row per `from_value` and `to_value` with `transitions`, `keys` (distinct key
    count), `avg_days` and `from_share` (the fraction of all transitions out of `from_value`).
    """
    window = _version_window(spec)
    value = F.col(column)
    run_starts = (
        deduplicate_versions(history, [column], spec)
        .withColumn("_begins", _is_run_start(value, spec))
        .filter("_begins")
    )
    value_pairs = run_starts.select(
        *spec.keys,
        value.alias("from_value"),
        F.lead(value).over(window).alias("to_value"),
        F.datediff(F.lead(spec.valid_from).over(window), spec.valid_from).alias(
            "_days"
        ),
    )
    matrix = (
        value_pairs.filter(F.col("_days").isNotNull())
        .groupBy("from_value", "to_value")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*spec.keys).alias("keys"),
            F.avg("_days").alias("avg_days"),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_value"))
    return matrix.withColumn("from_share", F.col("transitions") / outgoing_total)
