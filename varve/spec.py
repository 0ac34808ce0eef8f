"""Key and metadata columns of an SCD Type 2 table. All other columns are payload."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.dates import month_end
from varve.functions.values import all_not_null


@dataclass(frozen=True)
class HistorySpec:
    """Names the key, validity and partition columns of an SCD Type 2 table.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Current versions
    end on the `open_end` sentinel date. `sequence` is the source's change sequence number; the
    highest takes precedence when versions conflict. Only operators that resolve conflicts need it.
    """

    keys: tuple[str, ...] = ("id",)
    valid_from: str = "eff_from_dt"
    valid_to: str = "eff_to_dt"
    from_month: str = "eff_from_month"
    to_month: str = "eff_to_month"
    sequence: str = "change_no"
    open_end: date = date(5999, 12, 31)

    @property
    def version_key(self) -> list[str]:
        return [*self.keys, self.valid_from]

    @property
    def twin_key(self) -> list[str]:
        """The join key that matches a closing record to the open row it replaces."""
        return [*self.version_key, self.from_month]

    @property
    def period(self) -> list[str]:
        return [self.valid_from, self.valid_to]

    @property
    def partition_by(self) -> tuple[str, str]:
        """Partition columns, end month first so open rows (all a merge reads) share a subtree."""
        return self.to_month, self.from_month

    @property
    def open_month(self) -> date:
        return month_end(self.open_end)

    @property
    def is_open(self) -> Column:
        """The end month decides. A row without one is neither open nor closed."""
        return F.col(self.to_month) == F.lit(self.open_month)

    @property
    def is_closed(self) -> Column:
        return F.col(self.to_month) != F.lit(self.open_month)

    @property
    def is_not_open(self) -> Column:
        return ~F.col(self.to_month).eqNullSafe(F.lit(self.open_month))

    @property
    def never_ends(self) -> Column:
        """Whether the end date is in or after the open month, e.g. 9999-12-31 in some sources."""
        return F.col(self.valid_to) >= F.lit(self.open_end.replace(day=1))

    @property
    def has_key(self) -> Column:
        return all_not_null(self.keys)

    @property
    def has_days(self) -> Column:
        """Whether the validity period spans at least one day. Null if either date is null."""
        return F.col(self.valid_from) < F.col(self.valid_to)

    def valid_during(self, start_date: date, end_date: date) -> Column:
        """Match rows with a non-null key whose validity overlaps the inclusive date range."""
        starts_by_range_end = F.col(self.valid_from) <= F.lit(end_date)
        ends_after_range_start = F.col(self.valid_to) > F.lit(start_date)
        return (
            self.has_key & self.has_days & starts_by_range_end & ends_after_range_start
        )

    def valid_on(self, as_of_date: date) -> Column:
        return self.valid_during(as_of_date, as_of_date)

    def with_months(self, df: DataFrame) -> DataFrame:
        """Set each month column to the month end of its validity date, or null for a null date."""
        return df.withColumns(
            {
                self.from_month: F.last_day(self.valid_from),
                self.to_month: F.last_day(self.valid_to),
            }
        )

    def filed(self, df: DataFrame) -> DataFrame:
        """Derive the month columns unless both exist, in which case they are kept even if wrong."""
        return df if set(self.partition_by) <= set(df.columns) else self.with_months(df)


STANDARD = HistorySpec()
