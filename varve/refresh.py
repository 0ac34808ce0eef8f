"""Refresh all replicas in a data lake in one run and log metrics for each merge."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.functions.values import zero_if_null
from varve.plans.merging import plan_merge
from varve.replica import Replica
from varve.session import SPLIT_SIZE_CONF, setting
from varve.sources.folder import Folder
from varve.sources.publish import TableChange, ChangeId, ChangeLog, begin_publish
from varve.sources.scratch import scratch_scope
from varve.sources.table import is_written_by

LOG_SCHEMA = (
    "table_name string, batch_no int, rows_before bigint, removed_rows bigint, added_rows bigint,"
    " rows_after bigint, changed_partitions bigint, files_written bigint, bytes_written bigint,"
    " seconds double, split_size string"
)


@dataclass(frozen=True)
class LakeTable:
    """A replica and the Parquet tables that hold its initial snapshot and its increments.

    `batch` names the batch number column, if there are several increments. `evolve` enables
    schema evolution, which adds their new columns to the replica.
    """

    name: str
    snapshot: str
    increments: str
    batch: str | None = None
    evolve: bool = False


def refresh_lake(
    spark: SparkSession,
    tables: Sequence[LakeTable],
    source_dir: str,
    target_dir: str,
    split_size: str = "128m",
) -> DataFrame:
    """Load missing replicas, merge their pending increments, and return the full merge log.

    Scans read `split_size` bytes per task. A run is idempotent and can be killed and restarted:
    each increment is merged and logged exactly once.
    """
    log_folder = Folder(spark, f"{target_dir}/merge_log")
    log_folder.create()
    with setting(spark, SPLIT_SIZE_CONF, split_size):
        for table in tables:
            snapshot = spark.read.parquet(f"{source_dir}/{table.snapshot}")
            feed = spark.read.parquet(f"{source_dir}/{table.increments}")
            replica = Replica.open_or_load(snapshot, f"{target_dir}/{table.name}")
            batch_col = F.col(table.batch) if table.batch else F.lit(1)
            if table.evolve:
                feed = replica.adopt_columns(feed, but=table.batch)
            commit_log = ChangeLog(replica.table)
            available = {
                batch_no for (batch_no,) in feed.select(batch_col).distinct().collect()
            }
            in_progress = commit_log.unfinished.batches if commit_log.unfinished else ()
            for batch_no in sorted(
                (available - commit_log.applied(table.name)).union(in_progress)
            ):
                with scratch_scope(spark):
                    _merge_and_log(
                        replica,
                        feed.filter(batch_col == batch_no),
                        table.name,
                        batch_no,
                        log_folder,
                    )
    return spark.read.schema(LOG_SCHEMA).json(log_folder.path)


def _merge_and_log(
    replica: Replica, increment: DataFrame, name: str, batch_no: int, log_folder: Folder
) -> None:
    """Merge one batch, logging it before it is marked as applied so a crash cannot lose the entry."""
    start_time = time.perf_counter()
    table = replica.table
    spec = replica.spec

    def plan() -> TableChange:
        change = plan_merge(table, increment, spec, undoable=True)
        removed_counts = table.layout.row_counts(change.removed)
        added_counts = table.layout.row_counts(spec.with_months(increment))
        metrics = {
            "rows_before": table.read().count(),
            "removed_rows": sum(removed_counts.values()),
            "added_rows": sum(added_counts.values()),
            "changed_partitions": len(removed_counts | added_counts),
        }
        return replace(change, removed=None, figures=metrics)

    pending_commit = begin_publish(table, ChangeId(name, (batch_no,)), plan)
    log_file = f"{name}-{batch_no}.json"
    pending_commit.add_rows()
    if not log_folder.exists(log_file):
        attempt = pending_commit.attempt
        is_new = F.col("partition").isin(list(attempt.old)) | is_written_by(
            attempt.added, "file"
        )
        new_files = table.file_sizes({*attempt.old, *attempt.added}).filter(is_new)
        file_count, total_bytes = new_files.agg(
            F.count("*"), zero_if_null(F.sum("bytes"))
        ).first()
        metrics = attempt.figures | {
            "table_name": name,
            "batch_no": batch_no,
            "rows_after": table.read().count(),
            "files_written": file_count,
            "bytes_written": total_bytes,
            "seconds": time.perf_counter() - start_time,
            "split_size": table.spark.conf.get(SPLIT_SIZE_CONF),
        }
        log_folder.create_text(log_file, json.dumps(metrics))
    pending_commit.finish()
