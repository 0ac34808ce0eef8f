from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from varve.llm import exchange


@pytest.mark.parametrize(("buckets", "tasks"), [(9, 9), (200, 10)])
def test_buckets_are_evenly_distributed_across_bounded_tasks(
    spark, monkeypatch, buckets, tasks
):
    def summarize_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "rows": [len(table)]}
        )

    monkeypatch.setattr(exchange, "_MOST_TASKS", 10)
    blocks_df = spark.range(3 * buckets).selectExpr(f"id % {buckets} AS bucket")
    groups_df = exchange.group_by_bucket(blocks_df, buckets).applyInArrow(
        summarize_group, "task long, rows long"
    )
    assert Counter(groups_df.collect()) == {
        (task, 3): buckets // tasks for task in range(tasks)
    }
