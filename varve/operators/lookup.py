"""Point-in-time lookups against a history that may contain overlapping or duplicate versions.

Facts and versions are joined once, on the key and the cell and salt of a `TimeGrid`. Versions are
deduplicated per period before the join and the latest is selected after it. Both steps reuse the
join's shuffle, whose partition count is based on the grid's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.values import all_of, zero_if_null
from varve.operators.partitioning import partition_by_key
from varve.operators.range_join import GRID_COLUMNS, TimeGrid


def lookup_as_of(
    facts: DataFrame,
    on: Sequence[str],
    date_col: str,
    history: DataFrame,
    value_cols: Sequence[str],
    grid: TimeGrid,
) -> DataFrame:
    """Return each distinct fact with the history's `value_cols` as of its `date_col`.

    `on` names the fact columns that match the history's keys. Each value comes from the latest
    valid version in which it is non-null, so wrap nullable values in a struct.
    `valid_versions` counts the distinct versions that are valid on that date.
    """
    spec, join_keys = grid.spec, [*on, *GRID_COLUMNS]
    versions = history.filter(spec.has_key & spec.has_days).select(
        *[F.col(key).alias(name) for key, name in zip(spec.keys, on)],
        F.col(spec.valid_from).alias("_start"),
        F.col(spec.valid_to).alias("_end"),
        F.col(spec.sequence).alias("_sequence"),
        *[_value_with_rank(name, spec.sequence) for name in value_cols],
    )

    def deduplicate_periods(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        version_count = F.count_distinct("_sequence").alias("valid_versions")
        return df.groupBy(*group_cols, "_start", "_end").agg(
            *_latest_value_aggregates(value_cols), version_count
        )

    def partition_for_join(df: DataFrame) -> DataFrame:
        return partition_by_key(df, join_keys, grid.row_count)

    # The grid can't split duplicates across tasks. If there may be many, deduplicate them first in
    # a separate shuffle.
    if grid.has_mass_of_versions:
        periods = partition_for_join(
            grid.place_periods(deduplicate_periods(versions, on), on, "_start", "_end")
        )
    else:
        replicated = grid.place_periods(versions, on, "_start", "_end")
        periods = deduplicate_periods(partition_for_join(replicated), join_keys)
    if grid.has_mass_of_probes:
        probes = partition_for_join(grid.place_days(facts.distinct(), on, date_col))
    else:
        probes = partition_for_join(grid.place_days(facts, on, date_col)).distinct()

    key_aliases = {name: f"_version_{name}" for name in join_keys}
    keys_match = all_of(
        F.col(left) == F.col(right) for left, right in key_aliases.items()
    )
    is_valid = (F.col("_start") <= F.col(date_col)) & (F.col(date_col) < F.col("_end"))
    return (
        probes.join(
            periods.withColumnsRenamed(key_aliases), keys_match & is_valid, "left"
        )
        .groupBy(*facts.columns, *GRID_COLUMNS)
        .agg(
            *_latest_value_aggregates(value_cols),
            zero_if_null(F.sum("valid_versions")).alias("valid_versions"),
        )
        .select(
            *facts.columns,
            *[F.col(f"{name}.value").alias(name) for name in value_cols],
            "valid_versions",
        )
    )


def _latest_value_aggregates(value_cols: Sequence[str]) -> list[Column]:
    return [F.max_by(name, f"{name}.rank").alias(name) for name in value_cols]


def _value_with_rank(name: str, sequence_col: str) -> Column:
    """Pair a non-null value with its version's sequence number so that it can be ranked later."""
    ranked = F.struct(F.col(sequence_col).alias("rank"), F.col(name).alias("value"))
    return F.when(F.col(name).isNotNull(), ranked).alias(name)
