"""Table maintenance plans. Each overwrites only the affected partitions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from varve.functions.schemas import get_non_nested_columns, create_literal_df
from varve.functions.values import multiset_fingerprint
from varve.operators.exclusion import KeySet
from varve.sources.layout import Partition
from varve.sources.publish import TableChange
from varve.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def plan_delete(table: Table, keys: KeySet) -> TableChange:
    """Plan the deletion of matching rows, scanning the key columns to find affected partitions."""
    layout = table.layout
    affected_partitions = set(layout.row_counts(keys.matching(table.read())))
    return TableChange(
        affected_partitions,
        keys.others(table.read(affected_partitions), regroup=layout.cluster),
    )


def plan_compaction(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> TableChange:
    """Plan the compaction of partitions with at least twice as many files as their size requires.

    A partition under `target_bytes` becomes one file; larger ones get no more files than needed.
    """
    partition_stats = (
        table.file_sizes()
        .groupBy("partition")
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    )
    target_file_counts = {
        partition: math.ceil(size / target_bytes)
        for partition, file_count, size in partition_stats
        if file_count >= 2 * math.ceil(size / target_bytes)
    }
    layout = table.layout
    df = table.read(target_file_counts)
    # The broadcast has one row per partition, regardless of how many rows the partitions contain.
    file_counts_df = F.broadcast(
        create_literal_df(
            table.spark, target_file_counts.items(), "_partition string, _files int"
        )
    )
    # The input file and block offset help spread duplicate rows and are stable across task retries.
    salt = F.xxhash64(
        get_non_nested_columns(df)[0], F.input_file_name(), F.input_file_block_start()
    )
    salted = df.select("*", layout.partition.alias("_partition"), salt.alias("_salt"))
    num_tasks = max(1, sum(target_file_counts.values()))
    file_index = F.pmod("_salt", "_files")
    repartitioned = salted.join(file_counts_df, "_partition").repartition(
        num_tasks, "_partition", file_index
    )
    return TableChange(set(target_file_counts), repartitioned.select(df.columns))


def diff_partitions(target: Table, source: Table) -> dict[Partition, str]:
    """Return the sync action for each target partition: 'same', 'added', 'replaced' or 'dropped'.

    Each side is reduced to one fingerprint per partition, so no data rows are shuffled.
    """
    if target.layout.partition_by != source.layout.partition_by:
        raise ValueError("the two tables are partitioned differently")
    fingerprint = multiset_fingerprint(source.layout.schema)
    target_fingerprints = target.layout.per_partition(target.read(), fingerprint)
    source_fingerprints = source.layout.per_partition(source.read(), fingerprint)
    actions = dict.fromkeys(target_fingerprints, "dropped") | dict.fromkeys(
        source_fingerprints, "added"
    )
    for partition in target_fingerprints.keys() & source_fingerprints.keys():
        actions[partition] = (
            "same"
            if target_fingerprints[partition] == source_fingerprints[partition]
            else "replaced"
        )
    return actions


def plan_sync(source: Table, actions: dict[Partition, str]) -> TableChange:
    """Plan a sync that applies the actions returned by `diff_partitions`."""
    changed_partitions = {
        partition for partition, action in actions.items() if action != "same"
    }
    return TableChange(changed_partitions, source.read(changed_partitions))
