"""Align an increment to its replica's schema and validate its rows before merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.values import multiset_fingerprint, first_matching_label
from varve.spec import STANDARD, HistorySpec


class MissingColumnsError(ValueError):
    """Raised when an increment is missing columns that its replica has."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    present = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in present]:
        raise MissingColumnsError(f"the increment lacks {', '.join(missing)}")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns and nested fields by name, cast them to the schema's types, drop the rest."""
    require_columns(df, schema.names)
    return df.to(schema.toNullable())


def prepare_increment(
    increment: DataFrame, schema: StructType, spec: HistorySpec = STANDARD
) -> DataFrame:
    """Derive an increment's month columns and align it to the replica's schema."""
    require_columns(increment, spec.period)
    return align_to_schema(spec.with_months(increment), schema)


def fingerprint(
    increment: DataFrame, schema: StructType, spec: HistorySpec = STANDARD
) -> str:
    """Return a content hash that depends only on the rows of the prepared increment."""
    prepared = prepare_increment(increment, schema, spec)
    return prepared.agg(multiset_fingerprint(prepared.schema)).first()[0]


def _violation_conditions(spec: HistorySpec) -> dict[str, Column]:
    start = F.col(spec.valid_from)
    end = F.col(spec.valid_to)
    return {
        "null_id": ~spec.has_key,
        "null_from": start.isNull(),
        "null_to": end.isNull(),
        "inverted": end < start,
    }


def is_invalid_version(spec: HistorySpec = STANDARD) -> Column:
    """Return a predicate for rows that have a null key or date, or end before they start."""
    return first_matching_label(_violation_conditions(spec)).isNotNull()


def rejection_reason(spec: HistorySpec = STANDARD) -> Column:
    """Return why a row is rejected (invalid version or bad open-end sentinel), or null if valid."""
    has_bad_sentinel = spec.never_ends & (F.col(spec.valid_to) != F.lit(spec.open_end))
    return first_matching_label(
        {**_violation_conditions(spec), "bad_sentinel": has_bad_sentinel}
    )
