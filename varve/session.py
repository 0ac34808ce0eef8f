"""Spark session helpers with default settings tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"

# None of these affect results, and values passed to spark-submit take precedence. Cluster size,
# shuffle partitions, credentials and the shared checkpoint directory are left to the deployment.
DEFAULT_SETTINGS = {
    # Opening a file costs more than writing a few rows to it, so use all cores even for small data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Rows reach the writers already clustered by partition, so no sort is needed.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A replica has many small files alongside its large ones; avoid packing them into one task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.session.timeZone": "UTC",
}

_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "varve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return with_defaults((builder.master(master) if master else builder).getOrCreate())


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `DEFAULT_SETTINGS` that are not already set on the session."""
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value within a `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
