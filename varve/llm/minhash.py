"""Word shingling, MinHash signatures, and an LSH forest index (Bawa et al., 2005)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.exchange import Batches
from varve.llm.links import EDGES_SCHEMA, build_star_edges
from varve.llm.texts import TokenizedBatch

_ENTRIES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "other": pa.int64(),
        "label": pa.binary(),
        "sketch": pa.binary(),
    }
)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the shingle count per text.

    Only ASCII letters are lower-cased. A text with fewer than `shingle_words` words has a single
    shingle, or none if it has no words.
    """
    words = TokenizedBatch.of(pc.ascii_lower(texts))
    word_counts = words.per_text()
    starts = arrays.counts_to_offsets(word_counts + shingle_words)
    padded_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded_hashes[arrays.concat_ranges(starts[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    return arrays.sort_and_deduplicate_groups(
        arrays.mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], counts)]), counts
    )


@dataclass(frozen=True)
class LshForest:
    """LSH forest in which each of the `trees` sorts all sets by its own `depth` MinHash values.

    Entries that share a prefix of `min_depth` values form a bucket. In a bucket of up to `reach`
    entries, every pair is a candidate. Members of an oversized bucket are flagged: a near-duplicate
    may fall outside the `reach` window, so the caller must run an exact search among them.

    With the defaults, two sets with similarity 0.8 share no bucket in any tree with probability
    8e-8, and are rejected by the sketch filter with probability below 1e-7. Neither probability
    depends on the other sets.
    """

    trees: int = 16
    depth: int = 8
    min_depth: int = 2
    reach: int = 8

    def __post_init__(self) -> None:
        if self.hashes % 4 or not 0 < self.trees <= 256 or self.reach < 1:
            raise ValueError(
                "need up to 256 trees, hashes in fours, and a positive reach"
            )

    @property
    def hashes(self) -> int:
        return self.trees * self.depth

    def signatures(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> dict[str, pa.Array]:
        """Return 16 bits of each MinHash value as `signature`, and another 2 bits as `sketch`."""
        high_bits = (shingles >> 32).astype(np.uint32)
        starts = arrays.counts_to_offsets(counts)[:-1][counts > 0]
        permuted = np.empty_like(high_bits)
        min_hashes = np.zeros((len(counts), self.hashes), np.uint32)
        for i, multiplier in enumerate(
            arrays.mix64(np.arange(self.hashes)).astype(np.uint32) | 1
        ):
            np.multiply(high_bits, multiplier, out=permuted)
            min_hashes[counts > 0, i] = np.minimum.reduceat(permuted, starts)
        mixed = arrays.mix64(min_hashes)
        bit_pairs = (mixed >> 62).reshape(len(counts), -1, 4) << np.arange(
            0, 8, 2, np.uint64
        )
        return {
            "signature": arrays.to_binary(mixed.astype(np.uint16)),
            "sketch": arrays.to_binary(bit_pairs.sum(axis=2).astype(np.uint8)),
        }

    def candidates(self, sets: DataFrame, threshold_percent: int) -> DataFrame:
        """Return edges connecting each set to its candidates, plus boundary rows for `across_partitions`.

        Candidates are dropped if their sketches rule out a similarity of `threshold_percent`. Spark
        range-partitions the sorted trees, so a dense key range is spread over as many tasks as it
        needs. Sets in oversized buckets are flagged with a self-loop.
        """
        band_width = 2 * self.depth
        labels = [
            F.concat(
                F.lit(bytes([tree])),
                F.substring("signature", tree * band_width + 1, band_width),
            )
            for tree in range(self.trees)
        ]
        entries = sets.select(
            "doc_id",
            F.lit(None).cast("bigint").alias("other"),
            F.explode(F.array(*labels)).alias("label"),
            "sketch",
        )

        def scan_partition(batches: Batches) -> Batches:
            tail, rows_seen = None, 0
            for batch in batches:
                if rows_seen < self.reach:
                    yield batch[: self.reach - rows_seen]
                rows_seen += len(batch)
                combined = batch if tail is None else pa.concat_batches([tail, batch])
                edges = self._links(combined, threshold_percent)
                nulls = pa.nulls(len(edges["other"]), pa.binary())
                yield pa.record_batch(
                    {**edges, "label": nulls, "sketch": nulls}, batch.schema
                )
                tail = combined[-self.reach :]
            if tail is not None:
                yield tail

        def cast_and_scan(batches: Batches) -> Batches:
            return scan_partition(batch.cast(_ENTRIES_SCHEMA) for batch in batches)

        sorted_entries = entries.orderBy("label", F.xxhash64("label", "doc_id"))
        return sorted_entries.mapInArrow(
            cast_and_scan, f"{EDGES_SCHEMA}, label binary, sketch binary"
        )

    def across_partitions(
        self, candidates_df: DataFrame, threshold_percent: int
    ) -> DataFrame:
        """Return the edges in materialized `candidates` output, plus those across partition boundaries."""

        def build_boundary_edges(boundary_rows: pa.Table) -> pa.Table:
            sorted_entries = boundary_rows.sort_by(
                [("label", "ascending"), ("tie", "ascending")]
            )
            return pa.table(self._links(sorted_entries, threshold_percent))

        boundary_rows = candidates_df.filter(F.col("other").isNull()).withColumns(
            {"tree": F.substring("label", 1, 1), "tie": F.xxhash64("label", "doc_id")}
        )
        local_edges = candidates_df.filter(F.col("other").isNotNull()).select(
            "doc_id", "other"
        )
        return local_edges.union(
            boundary_rows.groupBy("tree").applyInArrow(
                build_boundary_edges, EDGES_SCHEMA
            )
        )

    def _links(
        self, entries: pa.RecordBatch | pa.Table, threshold_percent: int
    ) -> dict[str, np.ndarray]:
        num_entries = len(entries)
        labels, sketches = (
            arrays.from_binary(entries[name], np.uint8)[0].reshape(num_entries, -1)
            for name in ("label", "sketch")
        )
        prefixes = labels[:, : 1 + 2 * self.min_depth]
        _, bucket_sizes = arrays.find_runs(arrays.changes(*prefixes.T))
        lookback_counts = np.minimum(arrays.concat_ranges(0, bucket_sizes), self.reach)
        left = arrays.counts_to_group_ids(lookback_counts)
        right = left - arrays.concat_ranges(1, lookback_counts)
        diff_bits = sketches[left] ^ sketches[right]
        mismatches = np.bitwise_count((diff_bits | diff_bits >> 1) & 0b01010101).sum(
            axis=1
        )
        is_candidate = mismatches <= self._most_disagreements(threshold_percent)
        ids = entries["doc_id"].to_numpy()
        edges = build_star_edges(ids[left[is_candidate]], ids[right[is_candidate]])
        overflow_ids = ids[np.repeat(bucket_sizes > self.reach, bucket_sizes)]
        return {
            name: np.append(endpoints, overflow_ids)
            for name, endpoints in edges.items()
        }

    def _most_disagreements(self, threshold_percent: int) -> float:
        """Return the sketch mismatch limit: the mean at the threshold plus six standard deviations."""
        mismatch_prob = 0.75 * (1 - threshold_percent / 100)
        return self.hashes * mismatch_prob + 6 * math.sqrt(
            self.hashes * mismatch_prob * (1 - mismatch_prob)
        )
