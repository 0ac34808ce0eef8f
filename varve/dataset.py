"""Entry points for the replica lifecycle: load, merge and check."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from varve.delta_replica import DeltaReplica
from varve.functions.schemas import create_literal_df
from varve.operators.reconcile import compute_control_counts, summarise_count_checks
from varve.replica import Replica
from varve.sources.layout import Storage
from varve.spec import STANDARD, HistorySpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataSet:
    """Locations and storage settings for a data set's source tables and replica.

    The source directory contains two Parquet tables, by default `<name>_init.parquet` and
    `<name>_incr.parquet`, and the replica is stored at `<target_dir>/<name>`. Load, merge and
    check share no state other than these tables, so each can run in a separate Spark application.
    """

    source_dir: str
    target_dir: str
    name: str
    file_format: str = "parquet"
    codec: str = "snappy"
    spec: HistorySpec = STANDARD
    snapshot_table: str | None = None
    increment_table: str | None = None

    @property
    def replica_path(self) -> str:
        return f"{self.target_dir}/{self.name}"

    @property
    def storage(self) -> Storage:
        return Storage(self.file_format, self.codec)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        table = self.snapshot_table or f"{self.name}_init.parquet"
        return spark.read.parquet(f"{self.source_dir}/{table}")

    def increment(self, spark: SparkSession) -> DataFrame:
        table = self.increment_table or f"{self.name}_incr.parquet"
        return spark.read.parquet(f"{self.source_dir}/{table}")

    @property
    def _kind(self) -> type[Replica | DeltaReplica]:
        return DeltaReplica if self.file_format == "delta" else Replica

    def replica(self, spark: SparkSession) -> Replica | DeltaReplica:
        return self._kind.open(spark, self.replica_path, self.storage, self.spec)

    def load(self, spark: SparkSession) -> Replica | DeltaReplica:
        """Load the snapshot into a new replica."""
        return self._kind.load(
            self.snapshot(spark), self.replica_path, self.storage, self.spec
        )

    def merge(
        self,
        spark: SparkSession,
        delivery: str | None = None,
        *,
        staged: bool = False,
        undoable: bool = False,
        quarantine: str | None = None,
    ) -> Replica | DeltaReplica:
        """Merge the increment in place, or through staging if `staged` is set or the format is ORC.

        An increment that was already merged is skipped. It is identified by `delivery` if given,
        otherwise by a fingerprint of its rows. See `Replica.merge` for the options.
        """
        replica = self.replica(spark)
        increment_df = self.increment(spark)
        if isinstance(replica, Replica):
            staged = staged or self.file_format == "orc"
            replica.merge(
                increment_df,
                delivery,
                staged=staged,
                undoable=undoable,
                quarantine=quarantine,
            )
        elif undoable or quarantine:
            raise ValueError("only Parquet and ORC replicas can undo and quarantine")
        else:
            replica.merge(increment_df, delivery)
        return replica

    def check(self, spark: SparkSession, merged: bool = True) -> DataFrame:
        """Log both count checks for the replica's current state and return its control counts.

        A mismatch does not raise. If `merged` is False, the increment is treated as empty.
        """
        increment_df = self.increment(spark) if merged else None
        replica_df = self.replica(spark).read()
        counts_df = compute_control_counts(
            self.snapshot(spark), increment_df, replica_df, self.spec
        )
        materialised_df = create_literal_df(
            spark, counts_df.collect(), counts_df.schema.toNullable().toDDL()
        )
        for ok, message in (
            summarise_count_checks(materialised_df).select("ok", "message").collect()
        ):
            log.log(
                logging.INFO if ok else logging.WARNING,
                "%s: %s",
                self.replica_path,
                message,
            )
        return materialised_df
