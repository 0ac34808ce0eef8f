"""Repartition with a partition count based on the number of rows.

Spark sizes tasks by the compressed bytes they read and never exceeds the configured number of
shuffle partitions. Narrow version rows expand to about 40 times that size when sorted, joined and
aggregated in one stage, so such a stage needs a limit on rows per task instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Config key and default for the target number of rows per task.
ROWS_PER_TASK_CONF = "spark.varve.taskRows"
_DEFAULT_ROWS_PER_TASK = 500_000

# Cap the task count, because Spark tracks every pair of map and reduce tasks in a shuffle.
_MOST_TASKS = 1 << 14


def partition_by_key(df: DataFrame, keys: Sequence[str], row_count: float) -> DataFrame:
    """Repartition `df` by `keys` for a stage that processes about `row_count` rows in total.

    Join inputs given the same `row_count` are co-partitioned and need no further shuffle. Small
    inputs are left to adaptive query execution, which avoids empty tasks.
    """
    spark = df.sparkSession
    required_tasks = row_count / int(
        spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(cores, shuffle_partitions):
        return df.repartition(*keys)
    rounded_tasks = cores * math.ceil(required_tasks / cores)
    return df.repartition(
        min(rounded_tasks, max(_MOST_TASKS, shuffle_partitions)), *keys
    )
