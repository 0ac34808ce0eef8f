"""Shared sink utilities for micro-batch processing and deduplication across batches."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from varve.functions.dates import date_literal
from varve.functions.schemas import create_empty_df
from varve.operators.exclusion import KeySet
from varve.sources.folder import Folder
from varve.sources.journal import Journal
from varve.sources.publish import TableChange, ChangeId, publish
from varve.sources.scratch import materialize
from varve.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    number: int
    state_dir: str

    def publish_to(
        self, table: Table, plan: Callable[[MicroBatch], TableChange]
    ) -> None:
        """Apply the planned change, unless this stream's batch was already applied to the table."""
        publish(
            table,
            ChangeId(f"stream {self.state_dir}", (self.number,)),
            lambda: plan(self),
        )


def for_each_batch(
    stream_df: DataFrame, state_dir: str, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(batch_df, batch_id, state_dir))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{state_dir}/progress")


def deduplicate_against(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return distinct rows not in `seen_df`, combining duplicates map-side before one shuffle."""
    combined_df = df.withColumn("_seen", F.lit(False)).unionByName(
        seen_df.withColumn("_seen", F.lit(True))
    )
    flagged_df = combined_df.groupBy(df.columns).agg(F.bool_or("_seen").alias("_seen"))
    return flagged_df.filter(~F.col("_seen")).drop("_seen")


@dataclass(frozen=True)
class RecordedBatch:
    """A batch's recorded rows. `lowest` is their minimum value in the ledger's ordering column."""

    rows: DataFrame
    count: int
    lowest: int | date | None


class BatchLedger:
    """Stores each micro-batch in files sorted by an integer or date column that grows over time.

    A journal records each batch's folder and the high-water mark. A batch only looks back as far
    as its minimum value, so older folders are not even listed. Stream state therefore uses disk
    rather than executor memory, and the data read and shuffled scales only with the batch.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, schema: StructType, order: str
    ):
        self._folder = Folder(spark, f"{state_dir}/ledger")
        self._schema = schema
        self._order = order

    def record(self, df: DataFrame, batch_id: int) -> RecordedBatch:
        """Write a batch's rows, unless a previous attempt already did, and read them back."""
        journal = self._journal()
        last_entry = journal[-1] if journal else {"batch": None, "highest": -math.inf}
        if last_entry["batch"] == batch_id:
            df = self._read([last_entry["folder"]])
            return RecordedBatch(df, *df.agg(F.count("*"), F.min(self._order)).first())
        bounds = {"lowest": F.min(self._order), "highest": F.max(self._order)}
        materialized = materialize(
            df.sortWithinPartitions(self._order), self._folder, **bounds
        )
        high_water_mark = max(
            last_entry["highest"], _as_number(materialized.figures["highest"])
        )
        folder_name = materialized.folder.path.rpartition("/")[2]
        journal.add(
            {"batch": batch_id, "folder": folder_name, "highest": high_water_mark}
        )
        return RecordedBatch(
            materialized.rows, materialized.count, materialized.figures["lowest"]
        )

    def since(self, min_value: int | date | None, max_batch_id: int) -> DataFrame:
        """Read rows at or above `min_value`, through batch `max_batch_id`. None matches no rows."""
        if min_value is None:
            return self._read([])
        journal = self._journal()
        start_index = bisect_left(
            journal, _as_number(min_value), key=lambda entry: entry["highest"]
        )
        entries = (journal[index] for index in range(start_index, len(journal)))
        df = self._read(
            [entry["folder"] for entry in entries if entry["batch"] <= max_batch_id]
        )
        lower_bound = (
            date_literal(min_value) if isinstance(min_value, date) else min_value
        )
        return df.filter(F.col(self._order) >= lower_bound)

    def admit(self, batch: MicroBatch) -> RecordedBatch:
        """Deduplicate within the batch and against earlier batches, then record the new rows."""
        row_count, min_value = batch.rows.agg(F.count("*"), F.min(self._order)).first()
        batch_keys = KeySet(batch.rows.select(self._order), [self._order], row_count)
        seen_df = batch_keys.matching(self.since(min_value, batch.number - 1))
        return self.record(deduplicate_against(batch.rows, seen_df), batch.number)

    def _journal(self) -> Journal:
        return Journal(self._folder.child("_batches"))

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self._folder.spark
        paths = [f"{self._folder.path}/{name}" for name in folders]
        if not paths:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)


def _as_number(value: int | date | None) -> float:
    if value is None:
        return -math.inf
    return value.toordinal() if isinstance(value, date) else value
