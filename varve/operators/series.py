"""Aggregate a history over time without exploding it to one row per key and day.

A version's valid days in a month are encoded as a bitmask: bit n is day n of the month, and
bit 0 is the last day of the previous month. Where versions overlap, a version is effective only
on days that no newer version covers, which takes one bitwise operation per month to resolve.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.dates import month_end, get_month_starts
from varve.functions.values import bit_mask, first_matching_label, zero_if_null
from varve.operators.skew import repartition_with_preaggregation
from varve.operators.state import latest
from varve.spec import STANDARD, HistorySpec

_ONE_DAY = timedelta(days=1)


def get_month_end_states(
    history: DataFrame,
    first_day: date,
    last_day: date,
    payload: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return the payload of each key's latest valid version at each `month_end` in the period."""
    spans_month_end = F.last_day(spec.valid_from) < F.col(spec.valid_to)
    return (
        _compute_effective_days(
            history.filter(spans_month_end), first_day, last_day, payload, spec
        )
        .withColumn("month_end", F.last_day("_month"))
        .filter(_has_day("_counting", "month_end"))
        .select(*spec.keys, "month_end", *payload)
    )


def compute_roll_forward(
    history: DataFrame,
    first_day: date,
    last_day: date,
    group: str,
    amount: str,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Break down the change in each group's total from the previous month end to `month_end`.

    opening + entered - exited + moved_in - moved_out + changed = closing. Keys enter and exit the
    history and move between groups; `changed` is the net change for keys that stayed in the group.
    """
    previous_month_end = first_day.replace(day=1) - _ONE_DAY
    month = F.col("month_end")
    window = Window.partitionBy(*spec.keys).orderBy(month)

    def classify_movement(offset: int) -> Column:
        """Classify the key's movement relative to the previous (-1) or next (1) month."""
        is_adjacent = F.abs(F.datediff(F.lead(month, offset).over(window), month)) <= 31
        is_same_group = F.lead(group, offset).over(window).eqNullSafe(F.col(group))
        return first_matching_label(
            {"stay": is_adjacent & is_same_group, "move": is_adjacent}, "edge"
        )

    def sum_movements(side: str, *movements: str) -> Column:
        is_included = (F.col("_side") == side) & F.col("_movement").isin(*movements)
        return zero_if_null(F.sum(F.when(is_included, F.col("_amount"))))

    movement_totals = (
        get_month_end_states(
            history, previous_month_end, last_day, [group, amount], spec
        )
        .withColumns({"_came": classify_movement(-1), "_went": classify_movement(1)})
        .groupBy(month, group, "_came", "_went")
        .agg(F.sum(amount).alias("_amount"))
    )
    # A month-end state is both that month's closing balance and the next month's opening balance.
    closing_side = (month, F.lit("closing"), F.col("_came"))
    opening_side = (
        F.last_day(F.add_months(month, 1)),
        F.lit("opening"),
        F.col("_went"),
    )
    both_sides = F.stack(F.lit(2), *closing_side, *opening_side)
    measures = {
        "opening": sum_movements("opening", "stay", "move", "edge"),
        "entered": sum_movements("closing", "edge"),
        "exited": sum_movements("opening", "edge"),
        "moved_in": sum_movements("closing", "move"),
        "moved_out": sum_movements("opening", "move"),
        "changed": sum_movements("closing", "stay") - sum_movements("opening", "stay"),
        "closing": sum_movements("closing", "stay", "move", "edge"),
    }
    sum_type = movement_totals.schema["_amount"].dataType
    return (
        movement_totals.select(
            group, "_amount", both_sides.alias("month_end", "_side", "_movement")
        )
        .filter(month.between(first_day, last_day))
        .groupBy(month, group)
        .agg(
            *[measure.cast(sum_type).alias(name) for name, measure in measures.items()]
        )
    )


def compute_daily_totals(
    history: DataFrame,
    first_day: date,
    last_day: date,
    amount: str,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return the `live`, `entered` and `exited` key counts and the `total` amount for each `day`.

    Versions with identical day masks are aggregated before the masks are exploded into days.
    """
    effective_days = F.col("_counting")
    key_days = F.col("_key_days")
    masks = {
        "live": effective_days,
        "entered": _subtract_day_mask(effective_days, F.shiftleft(key_days, 1)),
        "exited": _subtract_day_mask(F.shiftleft(effective_days, 1), key_days),
    }

    def sum_masked(mask_column: str, measure: str) -> Column:
        return zero_if_null(F.sum(F.when(_has_day(mask_column, "day"), F.col(measure))))

    daily_mask_totals = (
        _compute_effective_days(history, first_day - _ONE_DAY, last_day, [amount], spec)
        .groupBy("_month", *[mask.alias(name) for name, mask in masks.items()])
        .agg(F.count("*").alias("_versions"), F.sum(amount).alias("_amount"))
        .withColumn("day", F.explode(F.sequence("_month", F.last_day("_month"))))
        .filter(F.col("day").between(first_day, last_day))
    )
    sum_type = daily_mask_totals.schema["_amount"].dataType
    date_spine = history.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    return (
        daily_mask_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *[sum_masked(name, "_versions").alias(name) for name in masks],
            sum_masked("live", "_amount").cast(sum_type).alias("total"),
        )
    )


def compute_monthly_averages(
    history: DataFrame,
    first_day: date,
    last_day: date,
    amount: str,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Return each key's day-weighted `average` and `highest` amount per month.

    `valid_days` counts days with a valid version; `amount_days` counts those with a non-null amount.
    """
    weight = F.col("_weight")
    amount_days = F.sum(F.when(F.col(amount).isNotNull(), weight))
    return (
        _compute_effective_days(history, first_day, last_day, [amount], spec)
        .withColumn(
            "_weight", F.bit_count(F.shiftright("_counting", 1)).cast("tinyint")
        )
        .filter(weight > 0)
        .groupBy(*spec.keys, "_month")
        .agg(
            F.last_day("_month").alias("month_end"),
            F.sum(weight).alias("valid_days"),
            zero_if_null(amount_days).alias("amount_days"),
            (F.sum(F.col(amount) * weight).cast("double") / amount_days).alias(
                "average"
            ),
            F.max(amount).alias("highest"),
        )
        .drop("_month")
    )


def _compute_effective_days(
    history: DataFrame,
    first_day: date,
    last_day: date,
    payload: Sequence[str],
    spec: HistorySpec,
) -> DataFrame:
    """Return each version's payload and effective-day mask (`_counting`) per effective `_month`.

    `_key_days` is the mask of days on which any version of the key is valid. Months are kept as
    columns so that one window pass over a key's versions suffices, then exploded into rows.
    """
    months = get_month_starts(first_day, last_day + _ONE_DAY)
    clipped = _clip_to_period(history, first_day, last_day, spec).select(
        *spec.keys, *spec.period, spec.sequence, *payload
    )
    deduplicate_intervals = partial(
        latest, by=[*spec.keys, *spec.period], order=[spec.sequence]
    )

    window = Window.partitionBy(*spec.keys).orderBy(F.desc(spec.sequence))
    newer_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    valid_days = {
        f"_days_{month:%Y_%m}": _valid_days_mask(month, spec) for month in months
    }
    effective_days = [
        _subtract_day_mask(F.col(name), zero_if_null(F.bit_or(name).over(newer_window)))
        for name in valid_days
    ]
    key_days = [F.bit_or(name).over(full_window) for name in valid_days]
    return (
        repartition_with_preaggregation(clipped, spec.keys, deduplicate_intervals)
        .withColumns(valid_days)
        .withColumns(
            {"_counting": F.array(*effective_days), "_key_days": F.array(*key_days)}
        )
        .select(
            *spec.keys,
            *payload,
            "_key_days",
            F.posexplode("_counting").alias("_at", "_days"),
        )
        .filter(F.col("_days") != 0)
        .select(
            *spec.keys,
            *payload,
            F.get(F.lit(months), "_at").alias("_month"),
            F.col("_days").alias("_counting"),
            F.get("_key_days", "_at").alias("_key_days"),
        )
    )


def _valid_days_mask(month: date, spec: HistorySpec) -> Column:
    """Return the bitmask of a version's valid days in the month that starts on `month`."""
    previous_month_end = F.lit(month - _ONE_DAY)
    num_bits = F.lit(month_end(month).day + 1)
    start_mask, end_mask = (
        bit_mask(
            F.least(F.greatest(F.datediff(day, previous_month_end), F.lit(0)), num_bits)
        )
        for day in spec.period
    )
    return end_mask - start_mask


def _has_day(mask_column: str, date_column: str) -> Column:
    return F.bit_get(mask_column, F.dayofmonth(date_column)) == 1


def _clip_to_period(
    history: DataFrame, first_day: date, last_day: date, spec: HistorySpec
) -> DataFrame:
    """Return the versions overlapping `first_day` to `last_day`, clipped to that inclusive range."""
    start, end = spec.period
    bounds = {
        start: F.greatest(start, F.lit(first_day)),
        end: F.least(end, F.lit(last_day + _ONE_DAY)),
    }
    return history.filter(spec.valid_during(first_day, last_day)).withColumns(bounds)


def _subtract_day_mask(mask: Column, other_mask: Column) -> Column:
    return mask.bitwiseAND(F.bitwise_not(other_mask))
