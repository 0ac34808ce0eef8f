"""Assign consecutive row numbers without sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.schemas import create_literal_df
from varve.functions.values import all_not_null, zero_if_null
from varve.operators.exclusion import KeySet
from varve.operators.joins import splittable_join
from varve.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number rows sorted by `order`, starting at `after` + 1. Rows must be unique on `order`.

    Each range partition is numbered independently. The partitions are materialized before their
    offsets are computed, because Spark may choose different range boundaries on each sort.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(position_cols)).rows
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, last_assigned = [], after
    for partition_id, min_row_id, row_count in partition_stats:
        offsets.append((partition_id, last_assigned + 1 - min_row_id))
        last_assigned += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    joined = splittable_join(indexed, offsets_df, ["_range"], lookup_rows=len(offsets))
    return joined.select(
        (F.col("_place") + F.col("_shift")).alias(output_col), *df.columns
    )


def generate_surrogate_keys(
    key_map: DataFrame, df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return new `key_map` rows for the natural keys in `df` that have no surrogate key yet.

    Numbering continues from the map's highest `surrogate_key`, in natural key order. Natural keys
    that contain a null are skipped.
    """
    incoming_keys = df.filter(all_not_null(natural_key)).select(*natural_key)
    existing_keys = KeySet.counted(incoming_keys, natural_key).matching(key_map)
    new_keys = incoming_keys.distinct().join(
        existing_keys, list(natural_key), "left_anti"
    )
    return add_row_numbers(
        new_keys,
        natural_key,
        surrogate_key,
        key_map.agg(zero_if_null(F.max(surrogate_key))).first()[0],
    )
