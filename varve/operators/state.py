"""Query and compare point-in-time states of a history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.values import (
    structs_differ,
    changed_field_names,
    first_matching_label,
)
from varve.spec import STANDARD, HistorySpec


def latest(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], *figures: Column
) -> DataFrame:
    """Return the latest row per group by `order`, plus the group aggregates in `figures`.

    Uses an aggregation instead of a ranking window, so large groups are reduced before the shuffle.
    """
    value_struct = F.struct(*[name for name in rows.columns if name not in by])
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    groups = rows.groupBy(*by).agg(
        F.max_by(value_struct, sort_key).alias("_latest"), *figures
    )
    return groups.select("*", "_latest.*").select(
        *rows.columns, *groups.columns[len(by) + 1 :]
    )


def get_current_state(
    history: DataFrame, payload: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return each key's latest open version. `open_rows` > 1 means the choice was ambiguous."""
    candidates = history.filter(spec.is_open & spec.has_key).select(
        *spec.keys, *payload, spec.sequence, spec.valid_from
    )
    return latest(
        candidates, spec.keys, [spec.sequence], F.count("*").alias("open_rows")
    )


def get_state_as_of(
    history: DataFrame, day: date, payload: Sequence[str], spec: HistorySpec = STANDARD
) -> DataFrame:
    """Return each key's latest version valid on `day`, using date rather than month columns."""
    candidates = history.filter(spec.valid_on(day)).select(
        *spec.keys, *payload, spec.sequence, *spec.period
    )
    return latest(candidates, spec.keys, [spec.sequence])


def get_changes_between(
    history: DataFrame,
    old_day: date,
    new_day: date,
    payload: Sequence[str],
    spec: HistorySpec = STANDARD,
) -> DataFrame:
    """Find the keys 'added', 'removed' or 'changed' between two dates, in a single aggregation.

    Each row has `kind`, `changed_columns`, and the payloads as `old` and `new` structs.
    """

    def get_payload_as_of(day: date) -> Column:
        return F.max_by(
            F.struct(*payload), F.when(spec.valid_on(day), F.col(spec.sequence))
        )

    old, new = F.col("old"), F.col("new")
    kind = first_matching_label(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "changed": structs_differ(old, new, payload),
        }
    )
    changed_columns = F.when(
        F.col("kind") == "changed", changed_field_names(old, new, payload)
    )
    return (
        history.filter(spec.valid_on(old_day) | spec.valid_on(new_day))
        .groupBy(*spec.keys)
        .agg(
            get_payload_as_of(old_day).alias("old"),
            get_payload_as_of(new_day).alias("new"),
        )
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .withColumn("changed_columns", changed_columns)
    )


def derive_increment_from_extract(
    history: DataFrame, extract: DataFrame, day: date, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Derive the increment that syncs a history with a full source extract taken on `day`.

    Keys only in the extract are 'new', and keys missing from it are 'ended'. A payload change
    produces two rows: the 'closed' current version and its 'changed' successor.
    """
    keys = list(spec.keys)
    payload = [name for name in extract.columns if name not in keys]

    def build_version(start: Column, end: date) -> Column:
        return F.struct(
            *payload, start.alias(spec.valid_from), F.lit(end).alias(spec.valid_to)
        )

    closed_version = build_version(F.col(spec.valid_from), day).alias("_old")
    open_version = build_version(F.lit(day), spec.open_end).alias("_new")
    current_state = get_current_state(history, payload, spec).select(
        *keys, closed_version
    )
    source_state = extract.filter(spec.has_key).select(*keys, open_version)
    old, new = F.col("_old"), F.col("_new")
    old_kind = F.when(new.isNull(), "ended").otherwise("closed").alias("kind")
    new_kind = F.when(old.isNull(), "new").otherwise("changed").alias("kind")
    changes = F.array(
        F.struct(old_kind, old.alias("_row")), F.struct(new_kind, new.alias("_row"))
    )
    return (
        current_state.join(source_state, keys, "full")
        .filter(old.isNull() | new.isNull() | structs_differ(old, new, payload))
        .select(*keys, F.inline(changes))
        .filter(F.col("_row").isNotNull())
        .select(*keys, "kind", "_row.*")
    )
