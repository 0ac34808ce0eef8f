"""Candidate generation for an exact Jaccard self-join on per-line token sets.

Tokens are ordered rarest first. A candidate pair must share a prefix token (prefix filter), have
similar sizes (length filter), and have enough tokens after the shared one (positional filter;
Xiao et al., 2008). Its bitmaps must also be within a small Hamming distance (bitmap filter;
Sandes, Teodoro and Melo, 2020). None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.exchange import (
    BLOCKS_SCHEMA,
    Batches,
    choose_bucket_count,
    group_by_bucket,
    count_cells,
    to_blocks,
)

SET_SCHEMA = "doc_id bigint, place bigint, size int, bitmap binary, prefix binary"
PAIR_SCHEMA = "doc_id bigint, place bigint, earlier_id bigint, earlier_place bigint"

_POSTING_DTYPE = np.dtype(
    [
        ("token", "u8"),
        ("bitmap", "u8", 2),
        ("doc_id", "i8"),
        ("place", "i8"),
        ("size", "i4"),
        ("position", "i4"),
        ("probes", "?"),
        ("indexed", "?"),
    ]
)
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as a percentage so bounds use integer arithmetic."""

    percent: int

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (100 * overlap >= self.percent * (size + other_size - overlap)) & (
            overlap > 0
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match for a set whose first shared token is at `position`."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def build_set_signatures(
    tokens: np.ndarray, sizes: np.ndarray, threshold: JaccardThreshold
) -> dict[str, pa.Array]:
    """Build the `size`, `bitmap` and `prefix` columns for non-empty sets sorted rarest token first."""
    bits = np.uint64(1) << (tokens >> 40 & 63)
    high_bits = arrays.sums(bits * (tokens >> 46 & 1), sizes, np.bitwise_xor)
    low_bits = arrays.sums(bits, sizes, np.bitwise_xor) ^ high_bits
    prefix_lengths = sizes - threshold.smallest_partner(sizes) + 1
    prefixes = tokens[
        arrays.concat_ranges(arrays.counts_to_offsets(sizes)[:-1], prefix_lengths)
    ]
    return {
        "size": pa.array(sizes, pa.int32()),
        "bitmap": arrays.to_binary(np.column_stack([low_bits, high_bits])),
        "prefix": arrays.to_binary(prefixes, prefix_lengths),
    }


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index on the prefix tokens of materialized `SET_SCHEMA` rows.

    Sets are ranked by `doc_id` and `place`. Tokens are hashed into buckets of about `bucket_size`
    postings. Buckets skewed by a frequent token are split into slices, so no task holds all of a
    long posting list.
    """

    sets: DataFrame
    similarity: JaccardThreshold
    cells: int
    bucket_size: int

    def likely_pairs(self) -> DataFrame:
        """Pair each set with a few earlier sets that pass all filters, as `PAIR_SCHEMA` rows.

        Every set that has a match is included, paired with nulls if the match may be in another slice.
        """
        single_partition = np.ones_like(self._slices)
        return self._pairs(
            self._postings(self.sets, single_partition, probes=True, indexed=True),
            False,
        )

    def all_pairs(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with every earlier set that passes all filters, as `PAIR_SCHEMA` rows."""
        slot_mask = self._count_postings(probes, self.cells, lambda counts: counts > 0)
        probe_partitions = self._parts(probes, len(self._slices))
        probe_df = self._postings(probes, probe_partitions, probes=True, indexed=False)
        index_df = self._postings(
            self.sets, probe_partitions, probes=False, indexed=True, only=slot_mask
        )
        return self._pairs(probe_df.union(index_df), True)

    @cached_property
    def _slices(self) -> np.ndarray:
        num_postings = (
            self.sets.agg(F.sum(F.octet_length("prefix")) / 8).first()[0] or 0
        )
        num_buckets = choose_bucket_count(
            self.sets.sparkSession, num_postings, self.bucket_size
        )
        return self._parts(self.sets, min(num_buckets, self.cells))

    def _parts(self, sets: DataFrame, num_buckets: int) -> np.ndarray:
        posting_counts = self._count_postings(sets, num_buckets)
        return np.maximum(1, posting_counts // self.bucket_size).astype(np.int64)

    def _count_postings(
        self,
        sets: DataFrame,
        num_buckets: int,
        transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> np.ndarray:
        num_slots = self.cells

        def assign_buckets(batches: Batches) -> Iterator[tuple]:
            for batch in batches:
                tokens, _ = arrays.from_binary(batch["prefix"], np.uint64)
                yield hash_tokens_to_slots(tokens, num_slots) % num_buckets, 1

        return count_cells(
            sets.select("prefix"), num_buckets, assign_buckets, transform
        )

    def _postings(
        self,
        sets: DataFrame,
        probe_partitions: np.ndarray,
        probes: bool,
        indexed: bool,
        only: np.ndarray | None = None,
    ) -> DataFrame:
        """Build posting blocks keyed by tile: a (bucket, index slice, probe partition) combination."""
        num_slots = self.cells
        plan = sets.sparkSession.sparkContext.broadcast(
            (self._slices, probe_partitions, only)
        )

        def build_postings(batches: Batches) -> Batches:
            slice_counts, partition_counts, slot_mask = plan.value
            for batch in batches:
                tokens, lengths = arrays.from_binary(batch["prefix"], np.uint64)
                slot = hash_tokens_to_slots(tokens, num_slots)
                bucket = slot % len(slice_counts)
                replica_counts = (partition_counts if indexed else slice_counts)[bucket]
                if slot_mask is not None:
                    replica_counts = replica_counts * slot_mask[slot]
                token_idx = arrays.counts_to_group_ids(replica_counts)
                row_idx = arrays.counts_to_group_ids(lengths)[token_idx]
                bucket = bucket[token_idx]
                columns = {
                    name: batch[name].to_numpy() for name in ("doc_id", "place", "size")
                }
                bitmap = arrays.from_binary(batch["bitmap"], np.uint64)[0].reshape(
                    -1, 2
                )
                postings = arrays.make_records(
                    _POSTING_DTYPE,
                    len(batch),
                    bitmap=bitmap,
                    probes=probes,
                    indexed=indexed,
                    **columns,
                ).take(row_idx)
                postings["token"] = tokens[token_idx]
                postings["position"] = arrays.concat_ranges(0, lengths)[token_idx]

                salt = arrays.mix64(
                    arrays.mix64(columns["doc_id"]).view(np.int64) + columns["place"]
                )
                salt = salt.view(np.int64)[row_idx]
                replica_id = arrays.concat_ranges(0, replica_counts)
                slice_id = salt % slice_counts[bucket] if indexed else replica_id
                partition_id = (
                    replica_id if indexed else salt % partition_counts[bucket]
                )
                tile_id = bucket + len(slice_counts) * (
                    slice_id + slice_counts[bucket] * partition_id
                )
                yield to_blocks(postings, tile_id)

        return sets.mapInArrow(build_postings, BLOCKS_SCHEMA)

    def _pairs(self, postings: DataFrame, exhaustive: bool) -> DataFrame:
        threshold = self.similarity
        is_split = self._slices > 1

        def probe_tile(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            tile = np.concatenate(
                [arrays.from_binary(b["block"], np.uint8)[0] for b in batches]
            )
            tile = tile.view(_POSTING_DTYPE)
            for probe_idx, match_idx in _find_candidate_pairs(
                tile, threshold, exhaustive
            ):
                yield _build_pair_batch(tile, probe_idx, match_idx)
            if not exhaustive and is_split[key[0].as_py() % len(is_split)]:
                yield _build_pair_batch(tile, np.arange(len(tile)), None)

        return (
            group_by_bucket(postings, int(self._slices.sum()))
            .applyInArrow(probe_tile, PAIR_SCHEMA)
            .distinct()
        )


def hash_tokens_to_slots(tokens: np.ndarray, num_slots: int) -> np.ndarray:
    """Map tokens to slots in a count table. `num_slots` must be a power of two."""
    return tokens.view(np.int64) & num_slots - 1


def _build_pair_batch(
    tile: np.ndarray, probe_idx: np.ndarray, match_idx: np.ndarray | None
) -> pa.RecordBatch:
    doc_ids = tile["doc_id"]
    places = tile["place"]
    nulls = pa.nulls(len(probe_idx), pa.int64())
    match_columns = (
        (nulls, nulls) if match_idx is None else (doc_ids[match_idx], places[match_idx])
    )
    names = ["doc_id", "place", "earlier_id", "earlier_place"]
    return pa.record_batch(
        [doc_ids[probe_idx], places[probe_idx], *match_columns], names
    )


def _find_candidate_pairs(
    tile: np.ndarray, threshold: JaccardThreshold, exhaustive: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of probes and earlier indexed postings that share a token and pass the filters.

    Posting lists are scanned in ranges that double in size. Unless `exhaustive` is set, a probe
    stops at the first range that contains a candidate and keeps only the closest one. This keeps
    the cost linear for large clusters of near-duplicates.
    """
    order = np.argsort(tile["token"])
    keys = np.cumsum(arrays.changes(tile["token"][order])) << 32 | tile["size"][order]
    size_order = np.argsort(keys, kind="stable")
    order, keys = order[size_order], keys[size_order]
    tile = tile.take(order)
    size = tile["size"].astype(np.int64)
    doc_ids = tile["doc_id"]
    places = tile["place"]
    low_bits, high_bits = tile["bitmap"].T.copy()
    max_match_size = threshold.largest_partner(size, tile["position"])

    indexed = np.flatnonzero(tile["indexed"])
    active = np.flatnonzero(tile["probes"])
    start = np.searchsorted(
        keys[indexed], keys - size + threshold.smallest_partner(size)
    )
    end = np.searchsorted(keys[indexed], keys - size + max_match_size, "right")
    scan_size = 32
    while len(active := active[start[active] < end[active]]):
        counts = np.minimum(end[active] - start[active], scan_size)
        for chunk in arrays.slice_by_size(counts, _PAIR_BATCH_SIZE):
            x = np.repeat(active[chunk], counts[chunk])
            y = indexed[arrays.concat_ranges(start[active[chunk]], counts[chunk])]
            distance = np.bitwise_count(low_bits[x] ^ low_bits[y]) + np.bitwise_count(
                high_bits[x] ^ high_bits[y]
            )
            within_bound = np.flatnonzero(
                distance <= threshold.most_differences(size[x], size[y])
            )
            x = x[within_bound]
            y = y[within_bound]
            distance = distance[within_bound]
            is_earlier = (doc_ids[y] < doc_ids[x]) | (doc_ids[y] == doc_ids[x]) & (
                places[y] < places[x]
            )
            candidates = np.flatnonzero(is_earlier & (size[x] <= max_match_size[y]))
            if not exhaustive:
                candidates = candidates[
                    np.lexsort([distance[candidates], x[candidates]])
                ]
                candidates = candidates[arrays.changes(x[candidates])]
                end[x[candidates]] = 0
            yield order[x[candidates]], order[y[candidates]]
        start[active] += counts
        scan_size *= 2
