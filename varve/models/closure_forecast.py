"""Forecast how many versions will be closed next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import month_end
from varve.functions.values import zero_if_null
from varve.spec import STANDARD, HistorySpec


def forecast_closures(
    history: DataFrame,
    train_start: date,
    train_end: date,
    group_col: str,
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Forecast each group's closures for the month after `train_end`.

    Fits a least-squares line to each month's average daily closures from `train_start` to
    `train_end`, which must cover whole months. Months with no closures count as 0. The output has
    `forecast`, `past_closures` and the `actual_closures` recorded so far for the target month,
    which are excluded from the fit.
    """
    if (
        train_start.day != 1
        or train_end != month_end(train_end)
        or train_end < train_start
    ):
        raise ValueError("the learning period must consist of whole months")
    target_end = month_end(train_end + timedelta(days=1))
    num_months = (
        12 * (train_end.year - train_start.year)
        + train_end.month
        - train_start.month
        + 1
    )
    mean_month = (num_months - 1) / 2
    sum_of_squares = (
        sum((month - mean_month) ** 2 for month in range(num_months)) or 1.0
    )

    # The forecast is a weighted sum of the monthly rates, and therefore of individual closures.
    end = F.col(spec.valid_to)
    month = F.months_between(F.trunc(end, "month"), F.lit(train_start))
    weight = (
        1 / num_months
        + (month - mean_month) * (num_months - mean_month) / sum_of_squares
    )
    contribution = weight * target_end.day / F.dayofmonth(F.last_day(end))

    is_past = end <= F.lit(train_end)
    was_known = is_past & (F.col(spec.valid_from) <= F.lit(train_end))
    forecast = F.greatest(
        zero_if_null(F.sum(F.when(was_known, contribution))), F.lit(0.0)
    )
    return (
        history.filter(end.between(train_start, target_end))
        .select(group_col, spec.sequence, *spec.period)
        .distinct()
        .groupBy(group_col)
        .agg(
            F.count_if(is_past).alias("past_closures"),
            F.count_if(~is_past).alias("actual_closures"),
            forecast.alias("forecast"),
        )
        .filter(F.col("past_closures") > 0)
    )
