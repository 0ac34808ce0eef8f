"""Skew-tolerant range joins on a key and a date range.

A plain equi-join compares every row with every version of its key. That is cheapest for a typical
key with a few of each, but for a hot key it is quadratic and runs in a single task. Hot keys are
therefore detected up front by counting, and split in two ways:

- Binning: dates are grouped into bins of about a month, which are assigned round-robin to *cells*,
  so a row is only compared with the versions in its cell.
- Salting: rows are distributed across *salts*, and the versions are replicated for each salt.

Rows then join on key, cell and salt. Every other key has a single cell and a single salt.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from varve.functions.schemas import get_non_nested_columns
from varve.functions.values import all_not_null, zero_if_null
from varve.operators.joins import splittable_join
from varve.sources.scratch import materialize
from varve.spec import STANDARD, HistorySpec

HOT_KEY_VERSION_THRESHOLD = 64
ROWS_PER_SALT = 5_000
_DAYS_PER_BIN = 32
_MAX_CELLS = 64
_MOST_SHARES = 1024
_MASS_OF_VERSIONS = 10_000

GRID_COLUMNS = ("_cell", "_share")


@dataclass(frozen=True)
class TimeGrid:
    """The binning and salting layout for the hot keys of a range join.

    Each hot key has a cell count (`_cells`), a salt count (`_shares`) and its latest version start
    date (`_last_start`).

    A grid only distributes the work: any grid gives the same join results. It also records whether
    any key has so many versions or probe rows that duplicates could overload a task, and the total
    number of versions and probe rows as `row_count`.
    """

    busy_keys: DataFrame
    count: int
    spec: HistorySpec
    has_mass_of_versions: bool = False
    has_mass_of_probes: bool = False
    row_count: int = 0

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        probes: DataFrame,
        spec: HistorySpec = STANDARD,
        busy_versions: int = HOT_KEY_VERSION_THRESHOLD,
        rows_per_share: int = ROWS_PER_SALT,
    ) -> TimeGrid:
        """Detect hot keys and build a grid. `probes` holds the key columns of the rows to join."""
        start = F.col(spec.valid_from)
        version_count = F.count(start)
        probe_count = F.count_if(start.isNull())
        bin_count = _date_bin(F.max(start)) - _date_bin(F.min(start)) + 1
        cell_count = F.least(
            F.floor(version_count / (busy_versions + 1)) + 1,
            bin_count,
            F.lit(_MAX_CELLS),
        )
        salt_count = F.least(
            F.floor(probe_count / rows_per_share) + 1, F.lit(_MOST_SHARES)
        )
        totals = Observation()
        hot_key_stats = (
            versions.filter(spec.has_days)
            .select(*spec.keys, start)
            .unionByName(probes.toDF(*spec.keys), allowMissingColumns=True)
            .filter(spec.has_key)
            .groupBy(*spec.keys)
            .agg(
                cell_count.alias("_cells"),
                salt_count.alias("_shares"),
                F.max(start).alias("_last_start"),
                version_count.alias("_versions"),
                F.count("*").alias("_rows"),
            )
            .observe(totals, zero_if_null(F.sum("_rows")).alias("rows"))
            .filter((F.col("_versions") > busy_versions) | (F.col("_shares") > 1))
        )
        materialized = materialize(
            hot_key_stats,
            versions=F.count_if(F.col("_versions") > _MASS_OF_VERSIONS) > 0,
            probes=F.count_if(F.col("_shares") == _MOST_SHARES) > 0,
        )
        skew_flags = materialized.figures["versions"], materialized.figures["probes"]
        hot_keys = materialized.rows.drop("_versions", "_rows")
        return cls(hot_keys, materialized.count, spec, *skew_flags, totals.get["rows"])

    @property
    def columns(self) -> list[str]:
        """The columns that `attach` adds."""
        return [name for name in self.busy_keys.columns if name not in self.spec.keys]

    def attach(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Join the grid's columns to `rows` by the `on` columns. They are null for non-hot keys."""
        hot_keys = self.busy_keys.toDF(*on, *self.columns)
        return splittable_join(rows, hot_keys, on, lookup_rows=self.count)

    def place_days(self, rows: DataFrame, on: Sequence[str], day: str) -> DataFrame:
        """Add the `GRID_COLUMNS` for each row's `day`. Null keys are salted across tasks."""
        null_key_salt = F.xxhash64(*get_non_nested_columns(rows))
        salt = F.when(all_not_null(on), _assign_salt(rows)).otherwise(null_key_salt)
        grid_cols = self.cell_of(day).alias("_cell"), salt.alias("_share")
        return self.attach(rows, on).select(*rows.columns, *grid_cols)

    def place_periods(
        self, rows: DataFrame, on: Sequence[str], start: str, end: str
    ) -> DataFrame:
        """Replicate each row for every cell and salt that a date in its period can map to."""
        replicated = self.spread(self.attach(rows, on), start, end)
        return replicated.select(*rows.columns, "_cell", _explode_salts())

    def cell_of(self, day: Column | str) -> Column:
        """Return the cell for `day`. Requires the columns added by `attach`."""
        return zero_if_null(F.pmod(_date_bin(F.least(day, "_last_start")), "_cells"))

    def spread(self, rows_with_grid: DataFrame, start: str, end: str) -> DataFrame:
        """Replicate each row for every `_cell` that its period overlaps."""
        first_bin, last_bin = (
            _date_bin(F.least(day, "_last_start"))
            for day in (start, F.date_sub(end, 1))
        )
        extra_cells = F.least(
            F.greatest(last_bin - first_bin, F.lit(0)),
            zero_if_null(F.col("_cells") - 1),
        )
        replicated = rows_with_grid.withColumn(
            "_cell", F.explode(F.sequence(F.lit(0), extra_cells))
        )
        return replicated.withColumn(
            "_cell", zero_if_null(F.pmod(first_bin + F.col("_cell"), "_cells"))
        )

    def overlapping(
        self,
        rows: DataFrame,
        on: Sequence[str],
        versions: DataFrame,
        output_col: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to every version overlapping its period, added as the struct `output_col`.

        If `how` is 'left', unmatched rows are kept once. This requires that a key's versions either
        cover all dates or are absent.
        """
        spec = self.spec
        version = F.col(output_col)
        cell = F.col("_cell")
        start, end = spec.period
        valid_versions = self.attach(
            versions.filter(spec.has_key & spec.has_days), spec.keys
        )
        replicated_versions = self.spread(valid_versions, start, end).select(
            *[F.col(key).alias(name) for key, name in zip(spec.keys, on)],
            cell,
            _explode_salts(),
            F.struct(
                *[name for name in versions.columns if name not in spec.keys]
            ).alias(output_col),
        )
        # Two periods may share many cells. To avoid duplicates, match only where the overlap starts.
        overlap_start = F.greatest(start, version[start])
        overlap_starts_in_cell = (overlap_start < F.least(end, version[end])) & (
            cell == self.cell_of(overlap_start)
        )
        pairs = splittable_join(
            self.spread(self.attach(rows, on), start, end).select(
                "*", _assign_salt(rows)
            ),
            replicated_versions,
            [*on, "_cell", "_share"],
            how,
            where=spec.has_days & overlap_starts_in_cell,
        )
        is_match_or_first_cell = version.isNotNull() | (cell == self.cell_of(start))
        return pairs.filter(is_match_or_first_cell).select(*rows.columns, output_col)


def _date_bin(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _DAYS_PER_BIN)


def _assign_salt(rows: DataFrame) -> Column:
    """Return each row's salt (`_share`), hashed from its values so retries are deterministic."""
    return zero_if_null(
        F.pmod(F.xxhash64(*get_non_nested_columns(rows)), "_shares")
    ).alias("_share")


def _explode_salts() -> Column:
    """Explode a row into one copy per salt (`_share`) of its key."""
    return F.explode(F.sequence(F.lit(0), zero_if_null(F.col("_shares") - 1))).alias(
        "_share"
    )
