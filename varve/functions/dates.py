"""Calendar helpers."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def get_month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` through the month of `end`."""
    month_indices = range(12 * start.year + start.month - 1, 12 * end.year + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def date_literal(day: date | str) -> Column:
    """Build a date literal from SQL text, because `F.lit` cannot convert years before 1000."""
    return F.expr(f"DATE '{day}'")


def min_date_sentinel() -> Column:
    """Return a sentinel earlier than any date in years 1 to 9999."""
    return date_literal("0000-01-01")


def max_date_sentinel() -> Column:
    """Return a sentinel later than any date in years 1 to 9999."""
    return date_literal("+10000-01-01")


def whole_seconds_between(start_column: str, end_column: str) -> Column:
    """Return the elapsed seconds, truncated towards zero and independent of session time zone."""
    return (F.col(end_column) - F.col(start_column)).cast("bigint")


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format dates as yyyy-MM-dd, as open-ended dates overflow timestamps in many BI tools."""
    date_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    return df.withColumns({name: F.col(name).cast("string") for name in date_columns})
