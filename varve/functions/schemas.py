"""Helpers for inspecting schemas and building DataFrames from a schema and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructField, StructType


def find_new_fields(
    schema: StructType, existing_schema: StructType
) -> list[StructField]:
    """Return fields of `schema` missing from `existing_schema`, ignoring case as Spark does."""
    existing_names = {name.lower() for name in existing_schema.names}
    return [field for field in schema if field.name.lower() not in existing_names]


def get_non_nested_columns(df: DataFrame) -> list[str]:
    """Return the names of columns with atomic types, which can always be hashed."""
    return [field.name for field in df.schema if isinstance(field.dataType, AtomicType)]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from JSON-compatible rows.

    Unlike `createDataFrame`, this does not require Python on the executors.
    """
    schema = StructType.fromDDL(schema_ddl)
    records_json = F.lit(
        json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    )
    parsed_records = F.from_json(records_json, ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))
