"""Register a partitioned folder as a table in Spark's catalog and keep its metadata in sync."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from varve.functions.schemas import find_new_fields
from varve.sources.folder import Folder
from varve.sources.layout import TableLayout, Storage
from varve.sources.table import Table


def register_table(table: Table, name: str) -> None:
    """Register a stored table as the external table `name`. Fails if the name already exists."""
    layout = table.layout
    partition_by = ", ".join(f"`{column}`" for column in layout.partition_by)
    table.spark.sql(
        f"""
        CREATE TABLE {name} ({layout.schema.toDDL()})
        USING {layout.storage.file_format}
        OPTIONS (compression '{layout.storage.codec}')
        PARTITIONED BY ({partition_by})
        LOCATION :path
        """,
        args={"path": table.path},
    )
    sync_partitions(table.spark, name)


def resolve_table(spark: SparkSession, name: str) -> Table:
    """Resolve a Parquet or ORC catalog table whose partitions are all under its location.

    Layout metadata in the folder takes precedence, as it may have columns missing from the catalog.
    """
    details = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    if Table.is_at(spark, details["location"]):
        return Table.open(spark, details["location"]).widened_to(
            spark.table(name).schema
        )
    codec = details.get("storage_properties", {}).get("compression", Storage.codec)
    storage = Storage(details["provider"].lower(), codec)
    layout = TableLayout.of(
        spark.table(name).schema, details["partition_columns"], storage
    )
    return Table(Folder(spark, details["location"]), layout)


@contextmanager
def changing(spark: SparkSession, name: str) -> Iterator[Table]:
    """Yield a catalog table for modification, then sync its columns and partitions to the catalog."""
    yield resolve_table(spark, name)
    if new_fields := find_new_fields(
        resolve_table(spark, name).layout.schema, spark.table(name).schema
    ):
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})")
    sync_partitions(spark, name)


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Add new partitions to the catalog and drop those whose folders no longer exist."""
    spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
