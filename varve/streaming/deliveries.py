"""Replay a stored table into a streaming sink as a series of file deliveries, e.g. to backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from varve.sources.scratch import passing_scratch


def equal_spans(df: DataFrame, arrival_order: Column, num_buckets: int) -> Column:
    """Bin integer `arrival_order` into equal-width buckets numbered 0 to `num_buckets` - 1."""
    min_value, max_value = df.agg(F.min(arrival_order), F.max(arrival_order)).first()
    if min_value is None:
        return F.lit(0)
    return F.floor(
        (arrival_order.cast("bigint") - min_value)
        * num_buckets
        / (max_value - min_value + 1)
    )


def replay_deliveries(
    df: DataFrame, delivery_col: Column, sink: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Deliver rows to a file stream's input directory in order of the integer `delivery_col`.

    The query stops after each delivery and resumes from its checkpoint for the next, as it does
    when a scheduler runs it with the available-now trigger.
    """
    spark = df.sparkSession
    with passing_scratch(spark, "deliveries") as scratch:
        staging_dir = scratch.child("outbox")
        input_dir = scratch.new_scratch("inbox")
        df.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
            staging_dir.path
        )

        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        writer = sink(reader.parquet(input_dir.path)).trigger(availableNow=True)
        for delivery_id in sorted(
            int(name.partition("=")[2]) for name in staging_dir.names("delivery=*")
        ):
            staging_dir.move(f"delivery={delivery_id}", input_dir)
            writer.start().awaitTermination()
