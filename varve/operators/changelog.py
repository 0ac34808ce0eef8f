"""Build SCD Type 2 versions from a change log of inserts, updates and deletes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.operators.skew import repartition_with_preaggregation
from varve.operators.state import latest
from varve.spec import STANDARD, HistorySpec


@dataclass(frozen=True)
class ChangeLogSpec:
    """The columns of a change log. Every change except a delete carries the row's full `state`."""

    state: tuple[str, ...]
    operation: str = "op"
    delete_code: str = "D"
    changed_at: str = "changed_at"
    received_at: str = "received_at"
    history: HistorySpec = STANDARD

    @property
    def order(self) -> list[str]:
        """Sort columns for a key's changes: change time, then sequence number as a tiebreaker."""
        return [self.changed_at, self.history.sequence]

    @property
    def is_delete(self) -> Column:
        return F.col(self.operation).eqNullSafe(self.delete_code)


def get_latest_daily_changes(changes: DataFrame, log_spec: ChangeLogSpec) -> DataFrame:
    """Return the latest change per key and day, using that day as the start date.

    Applying this to parts of a log and then to their union is equivalent to applying it once.
    """
    spec = log_spec.history
    change_date = F.to_date(log_spec.changed_at).alias(spec.valid_from)
    dated_changes = changes.select(
        *spec.keys, change_date, *log_spec.order, log_spec.operation, *log_spec.state
    )
    return latest(dated_changes, spec.version_key, log_spec.order)


def get_daily_states(changes: DataFrame, log_spec: ChangeLogSpec) -> DataFrame:
    """Return each key's end-of-day `state` struct for every day it changed (null if deleted)."""
    state = F.when(~log_spec.is_delete, F.struct(*log_spec.state))
    return get_latest_daily_changes(changes, log_spec).select(
        *log_spec.history.version_key, state.alias("state")
    )


def build_versions_from_states(
    states: DataFrame, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Collapse consecutive equal states into one version that is valid until the next change."""
    key_window = Window.partitionBy(*spec.keys).orderBy(spec.valid_from)
    state = F.col("state")
    end = F.coalesce(F.lead(spec.valid_from).over(key_window), F.lit(spec.open_end))
    versions = (
        states.withColumn("_changed", ~F.lag(state).over(key_window).eqNullSafe(state))
        .filter("_changed")
        .withColumn(spec.valid_to, end)
        .filter(state.isNotNull())
    )
    return spec.with_months(versions.select(*spec.keys, "state.*", *spec.period))


def build_scd2_history(changes: DataFrame, log_spec: ChangeLogSpec) -> DataFrame:
    """Build the SCD Type 2 history from a change log, regardless of input row order."""
    keys = log_spec.history.keys
    columns = [*keys, *log_spec.order, log_spec.operation, *log_spec.state]

    def deduplicate_daily(df: DataFrame) -> DataFrame:
        return get_latest_daily_changes(df, log_spec).select(columns)

    partitioned = repartition_with_preaggregation(
        changes.select(columns), keys, deduplicate_daily
    )
    return build_versions_from_states(
        get_daily_states(partitioned, log_spec), log_spec.history
    )
