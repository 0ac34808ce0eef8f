"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from varve.functions.schemas import get_non_nested_columns
from varve.functions.values import all_of, all_not_null

# Config key and default for the maximum size of a broadcast hash table.
BROADCAST_BYTES_CONF = "spark.varve.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType, TimestampType)


def fits_broadcast(spark: SparkSession, schema: StructType, row_count: int) -> bool:
    """Return whether `row_count` rows are guaranteed to fit within the broadcast limit.

    Strings and nested types have no fixed size, so Spark is left to measure them and decide.
    """
    if not all(isinstance(field.dataType, _FIXED_WIDTH) for field in schema):
        return False
    words_per_row = 5 + sum(
        3 if isinstance(field.dataType, DecimalType) else 1 for field in schema
    )
    max_bytes = spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    return 8 * words_per_row * row_count <= int(max_bytes)


def splittable_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` so that a hot key in `rows` is spread across many tasks.

    The result has the columns of `rows`, followed by the lookup's non-key columns. The lookup is
    broadcast if `lookup_rows`, an upper bound on its row count, passes `fits_broadcast`.

    Otherwise adaptive query execution (AQE) must split the skewed partition. It only does so if
    both sides read directly from the join's own shuffle and nothing downstream relies on its
    partitioning. That excludes the common case of a lookup already aggregated by the join key, so
    the key's hash is added to the join condition to force a dedicated shuffle.
    """
    lookup_keys = [f"_lookup_{name}" for name in on]
    renamed_lookup = lookup.withColumnsRenamed(dict(zip(on, lookup_keys)))
    key_pairs = zip(map(F.col, on), map(F.col, lookup_keys))
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    if lookup_rows is not None and fits_broadcast(
        rows.sparkSession, lookup.schema, lookup_rows
    ):
        renamed_lookup = F.broadcast(renamed_lookup)
    else:
        left_hash, right_hash = _key_hashes(rows, lookup, on, lookup_keys)
        if not null_safe:
            # Null keys never match, so those rows can be salted across tasks.
            null_key_salt = F.xxhash64(get_non_nested_columns(rows)[0])
            left_hash = F.when(all_not_null(on), left_hash).otherwise(null_key_salt)
        conditions.append(left_hash == right_hash)
    if where is not None:
        conditions.append(where)
    return rows.join(renamed_lookup, all_of(conditions), how).drop(*lookup_keys)


def _key_hashes(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], lookup_keys: Sequence[str]
) -> tuple[Column, Column]:
    """Hash both sides' join keys as the wider type, since equal ints and bigints hash differently."""
    if all(rows.schema[name].dataType == lookup.schema[name].dataType for name in on):
        return F.xxhash64(*on), F.xxhash64(*lookup_keys)
    common_schema = rows.select(*on).union(lookup.select(*on)).schema

    def hash_keys(names: Sequence[str]) -> Column:
        return F.xxhash64(
            *[
                F.col(name).cast(field.dataType)
                for name, field in zip(names, common_schema)
            ]
        )

    return hash_keys(on), hash_keys(lookup_keys)
