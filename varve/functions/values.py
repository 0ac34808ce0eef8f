"""Exact row comparison and fingerprinting: null-safe, and sensitive to case and whitespace."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    return all_of(F.col(name).isNotNull() for name in columns)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    branches = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*branches, F.lit(otherwise))


def structs_differ(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return whether two structs differ in any of the given fields."""
    return any_of(~old[name].eqNullSafe(new[name]) for name in fields)


def changed_field_names(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs."""
    return F.concat_ws(
        ",", *[F.when(structs_differ(old, new, [name]), name) for name in fields]
    )


def diff_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return an array of (column_name, old_value, new_value) structs with string values.

    Unchanged fields produce null elements.
    """

    def build_diff_entry(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )

    return F.array(
        *[
            F.when(structs_differ(old, new, [name]), build_diff_entry(name))
            for name in fields
        ]
    )


def multiset_fingerprint(schema: StructType) -> Column:
    """Return an order-independent aggregate fingerprint of the rows, counting duplicates.

    It concatenates the row count and the sums of two independent 64-bit row hashes. Spark's hash
    skips nulls, so each value is hashed with a null flag, and nested values are hashed as JSON.
    """
    hash_inputs = []
    for field in sorted(schema, key=lambda field: field.name):
        value = F.col(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        hash_inputs += [
            value.isNull(),
            F.to_json(value, _FULL_PRECISION_OPTIONS) if is_nested else value,
        ]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return F.concat_ws(":", F.count("*"), *hash_sums)
