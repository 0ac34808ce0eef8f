"""Shuffle small NumPy records by packing them into one binary block per batch and bucket."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from varve.llm.arrays import (
    hash_fixed_width_bytes,
    changes,
    from_binary,
    make_records,
    find_runs,
    to_binary,
)
from varve.llm.corpus import DOCUMENT_KEY, deduplicate_sorted_batches

Batches = Iterator[pa.RecordBatch]

BLOCKS_SCHEMA = "bucket bigint, block binary"

_CELL_DTYPE = np.dtype([("cell", "u4"), ("count", "f4")])
_CELLS_PER_BUCKET = 1 << 16
# Spark tracks every pair of map and reduce tasks in a shuffle, so the task count must be capped.
_MOST_TASKS = 1 << 14


def choose_bucket_count(spark: SparkSession, amount: float, per_bucket: int) -> int:
    """Return enough buckets to bound task memory, and at least the shuffle partition count."""
    return max(math.ceil(amount / per_bucket), _get_shuffle_partitions(spark))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_by_bucket(blocks: DataFrame, num_buckets: int) -> GroupedData:
    """Group by `bucket`, assigning buckets to tasks round-robin to avoid hash partitioning skew.

    A task with several buckets holds only one in memory at a time.
    """
    num_tasks = min(
        num_buckets, max(_MOST_TASKS, _get_shuffle_partitions(blocks.sparkSession))
    )
    assigned = blocks.withColumn("task", F.pmod("bucket", F.lit(num_tasks)).cast("int"))
    return assigned.repartitionById(num_tasks, "task").groupBy("bucket", "task")


def to_blocks(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `BLOCKS_SCHEMA` row per bucket, preserving order within buckets."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int64)
    run_starts, counts = find_runs(changes(bucket_ids))
    blocks = to_binary(records.take(order), counts)
    return pa.record_batch({"bucket": bucket_ids[run_starts], "block": blocks})


def summarise_cells(
    rows: DataFrame,
    size: int,
    extract_cells: Callable[[Batches], Iterable[tuple]],
    summarise: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum the (cells, increments) yielded by `extract_cells` into a fixed-size count table.

    The table stays on the executors, split into ranges with an even number of cells. `summarise`
    takes the first cell index and the counts of each non-empty range and returns rows of `schema`.
    """

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(size, np.int64)
        for cells, increments in extract_cells(batches):
            np.add.at(table, cells, increments)
        nonzero_cells = np.flatnonzero(table)
        counts = make_records(_CELL_DTYPE, len(nonzero_cells), cell=nonzero_cells)
        counts["count"] = table[nonzero_cells]
        yield to_blocks(counts, nonzero_cells // _CELLS_PER_BUCKET)

    def merge_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        table = np.zeros(_CELLS_PER_BUCKET)
        for batch in batches:
            counts, _ = from_binary(batch["block"], _CELL_DTYPE)
            table += np.bincount(
                counts["cell"] % len(table), counts["count"], len(table)
            )
        offset = key[0].as_py() * len(table)
        yield summarise(offset, table[: size - offset].astype(np.float32))

    return (
        rows.mapInArrow(count_partition, BLOCKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, schema)
    )


def count_cells(
    rows: DataFrame,
    size: int,
    extract_cells: Callable[[Batches], Iterable[tuple]],
    quantise: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Collect the `summarise_cells` count table, applying `quantise` on the executors first."""

    def serialise_counts(offset: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"first": [offset], "block": [quantise(counts).tobytes()]}
        )

    blocks = summarise_cells(
        rows, size, extract_cells, serialise_counts, "first bigint, block binary"
    )
    table = np.zeros(size, quantise(np.zeros(0, np.float32)).dtype)
    for offset, block in blocks.collect():
        table[offset : offset + _CELLS_PER_BUCKET] = np.frombuffer(block, table.dtype)
    return table


class SeenKeyCache:
    """Fixed-size cache of the keys a task has already emitted.

    False negatives are possible, but false positives are not. A hot key nearly always stays
    cached, so each task emits it about once regardless of how many rows contain it.
    """

    def __init__(self, dtype: np.dtype, num_slots: int = 1 << 18):
        self._keys = np.zeros(num_slots, dtype)
        self._ranks = np.full(num_slots, np.iinfo(np.int64).max)
        self._passed = 0

    def __call__(self, keys: np.ndarray, ranks: np.ndarray | None = None) -> np.ndarray:
        """Cache `keys` and flag those seen earlier or, given ascending `ranks`, at a lower rank."""
        ranks = self._passed + np.arange(len(keys)) if ranks is None else ranks
        self._passed += len(keys)
        slots = (hash_fixed_width_bytes(keys) % len(self._keys)).astype(np.int64)

        def find_hits() -> np.ndarray:
            return (self._ranks[slots] < ranks) & (self._keys[slots] == keys)

        is_hit = find_hits()
        first_index_by_slot = np.full(len(self._keys), len(keys))
        np.minimum.at(first_index_by_slot, slots, np.arange(len(keys)))
        first_index_by_slot[slots[is_hit]] = len(keys)
        inserts = first_index_by_slot[first_index_by_slot < len(keys)]
        self._keys[slots[inserts]], self._ranks[slots[inserts]] = (
            keys[inserts],
            ranks[inserts],
        )
        return find_hits()


class LookupRequests(NamedTuple):
    """A batch's lookup requests, their target buckets, and any responses resolved locally."""

    questions: np.ndarray
    buckets: np.ndarray
    settled: np.ndarray


class DistributedLookup(ABC):
    """Base class for comparing document fragments across the corpus, with results per document.

    Each batch of documents emits lookup requests, which are bucketed to co-locate equal fragments.
    The responses are then regrouped by source batch, so group sizes are bounded in both shuffles.
    """

    buckets: int
    question: np.dtype
    answer: np.dtype
    report: str

    @abstractmethod
    def ask(self, batches: Batches) -> Iterator[LookupRequests]:
        """Yield a partition's lookup requests, one batch of complete documents at a time."""

    @abstractmethod
    def judge(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a bucket's requests that have a response, and those responses."""

    @abstractmethod
    def conclude(self, responses: np.ndarray) -> pa.RecordBatch:
        """Reduce a batch's responses to one row per affected document, in the `report` schema."""

    def run(self, documents: DataFrame, has_duplicate_ids: bool) -> DataFrame:
        """Return at most one result per document. `documents` must be sorted within partitions."""

        def emit_requests(batches: Batches) -> Batches:
            first_batch_id = TaskContext.get().partitionId() << 32
            for batch_id, requests in enumerate(
                self.ask(deduplicate_sorted_batches(batches)), first_batch_id
            ):
                blocks = to_blocks(requests.questions, requests.buckets)
                yield blocks.append_column("home", pa.repeat(batch_id, len(blocks)))
                if len(requests.settled):
                    block = requests.settled.tobytes()
                    yield pa.record_batch(
                        {"bucket": [~batch_id], "block": [block], "home": [batch_id]}
                    )

        def resolve_requests(blocks: pa.Table) -> pa.Table:
            if blocks["bucket"][0].as_py() < 0:
                return pa.table({"bucket": blocks["home"], "block": blocks["block"]})
            requests, counts = from_binary(blocks["block"], self.question)
            request_indices, responses = self.judge(requests)
            batch_ids = np.repeat(blocks["home"].to_numpy(), counts)
            return pa.table(to_blocks(responses, batch_ids[request_indices]))

        def aggregate_responses(blocks: pa.Table) -> pa.Table:
            return pa.table(self.conclude(from_binary(blocks["block"], self.answer)[0]))

        requests_df = documents.mapInArrow(
            emit_requests, f"{BLOCKS_SCHEMA}, home bigint"
        )
        responses_df = group_by_bucket(requests_df, self.buckets).applyInArrow(
            resolve_requests, BLOCKS_SCHEMA
        )
        results_df = responses_df.groupBy("bucket").applyInArrow(
            aggregate_responses, self.report
        )
        return (
            results_df.dropDuplicates(list(DOCUMENT_KEY))
            if has_duplicate_ids
            else results_df
        )
