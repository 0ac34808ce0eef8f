"""Shared column definitions and I/O helpers for the bank's data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.changelog import ChangeLogSpec
from varve.operators.increment import prepare_increment
from varve.replica import Replica
from varve.sources.layout import PARQUET, Storage
from varve.sources.scratch import new_scratch

ACCOUNT_PAYLOAD = ("holder_id", "branch_id", "currency", "status", "balance", "note")
LOAN_PAYLOAD = (
    "holder_id",
    "branch_id",
    "prev_id",
    "product",
    "status",
    "rate_bp",
    "balance",
)
CARD_LOG = ChangeLogSpec(state=("holder_id", "status", "credit_limit"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_account_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the account snapshot and its increment, aligned to the snapshot's schema."""
    snapshot = read(spark, data_dir, "account_init")
    return snapshot, prepare_increment(
        read(spark, data_dir, "account_incr"), snapshot.schema
    )


def drop_last_batch(feed: DataFrame) -> DataFrame:
    last_batch_no = feed.agg(F.max("batch_no")).first()[0]
    return feed.filter(F.col("batch_no") < F.lit(last_batch_no))


def load_replica(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str | None,
    storage: Storage = PARQUET,
) -> Replica:
    """Load a data lake table into a replica of the same name in the output directory."""
    df = read(spark, data_dir, table)
    return Replica.load(df, f"{resolve_output_folder(spark, out_dir)}/{table}", storage)


def write(df: DataFrame, path: str) -> DataFrame:
    """Write a job's output as Parquet, overwriting any previous output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new directory in the shared scratch space."""
    return out_dir or new_scratch(spark, "job").path
