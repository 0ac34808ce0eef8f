"""Scratch storage that is shared by all executors and survives executor loss.

Scratch data is deleted when the enclosing `scratch_scope` exits, or at the latest when the
application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from varve.session import setting
from varve.sources.folder import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_paths: dict[tuple[str, str], str] = {}
_scope_path: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_scratch_folder(spark: SparkSession) -> Folder:
    """Return the current scope's scratch folder, under the cluster's checkpoint directory."""
    cache_key = spark.sparkContext.applicationId, _checkpoint_path(spark)
    if cache_key not in _application_paths:
        folder = Folder(spark, cache_key[1]).new_scratch("varve")
        folder.discard_at_exit()
        _application_paths[cache_key] = folder.path
    return Folder(spark, _scope_path.get() or _application_paths[cache_key])


def _checkpoint_path(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    if path := spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir():
        return path
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch(spark: SparkSession, purpose: str) -> Folder:
    return get_scratch_folder(spark).new_scratch(f"varve-{purpose}")


@contextmanager
def passing_scratch(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a temporary scratch folder that is deleted when the block exits."""
    scratch = new_scratch(spark, purpose)
    try:
        yield scratch
    finally:
        scratch.discard()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, invalidating operator results that depend on it."""
    with passing_scratch(spark, "scope") as scratch:
        token = _scope_path.set(scratch.path)
        try:
            yield
        finally:
            _scope_path.reset(token)


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame materialized to files, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: Folder


def materialize(
    rows: DataFrame, within: Folder | None = None, **figures: Column
) -> MaterializedRows:
    """Write `rows` to Parquet to truncate lineage, observing the count and metrics in the same job.

    The job's shuffle files are never reused, so Spark is configured to delete them when it ends.
    """
    folder = (within or get_scratch_folder(rows.sparkSession)).new_scratch("varve-rows")
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in figures.items()]
    observed_df = rows.observe(observation, F.count("*").alias("count"), *metric_exprs)
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        observed_df.write.mode("append").parquet(folder.path)
    metrics = observation.get
    materialized_df = folder.spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedRows(materialized_df, metrics["count"], metrics, folder)
