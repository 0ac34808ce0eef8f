"""Replica stored as a Delta Lake table. Requires the Delta package and session extension."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from varve.plans.merging import plan_merge
from varve.sources.layout import TableLayout, Partition, Storage
from varve.spec import STANDARD, HistorySpec

log = logging.getLogger(__name__)

DELTA = Storage("delta")


class DeltaReplica:
    """Loads and merges like `Replica`, using Delta's log instead of staging and a commit log."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, spec: HistorySpec
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.spec = spec

    @classmethod
    def load(
        cls,
        df: DataFrame,
        path: str,
        storage: Storage = DELTA,
        spec: HistorySpec = STANDARD,
    ) -> DeltaReplica:
        df = spec.filed(df)
        layout = TableLayout.of(df.schema, spec.partition_by, storage)
        writer = layout.writer(layout.cluster(df)).option(
            "partitionOverwriteMode", "static"
        )
        writer.option("overwriteSchema", True).mode("overwrite").save(path)
        log.info("loaded %s", path)
        return cls(df.sparkSession, path, layout, spec)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        storage: Storage = DELTA,
        spec: HistorySpec = STANDARD,
    ) -> DeltaReplica:
        schema = spark.read.format(storage.file_format).load(path).schema
        return cls(
            spark, path, TableLayout.of(schema, spec.partition_by, storage), spec
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        df = self.spark.read.format(self.layout.storage.file_format).load(self.path)
        return df if partitions is None else df.filter(self.layout.lies_in(partitions))

    def merge(self, increment: DataFrame, name: str | None = None) -> None:
        """Merge an increment in a single commit, which Delta skips if `name` was already committed.

        The commit overwrites every partition with rows added or removed, including any left empty.
        """
        start_time = time.perf_counter()
        merge_plan = plan_merge(self, increment, self.spec)
        append_only_partitions = (
            self.layout.row_counts(merge_plan.added).keys() - merge_plan.replaced
        )
        (
            self.layout.writer(
                merge_plan.all_new_rows.unionByName(self.read(append_only_partitions))
            )
            .option(
                "replaceWhere",
                self.layout.lies_in(append_only_partitions | set(merge_plan.replaced)),
            )
            .option("txnAppId", name or merge_plan.fingerprint)
            .option("txnVersion", 0)
            .mode("overwrite")
            .save(self.path)
        )
        log.info(
            "merged into %s in %.3f s", self.path, time.perf_counter() - start_time
        )
