"""Pack documents into fixed-length training sequences, keeping related documents separate.

Best-fit decreasing (Ding et al., 2024) never splits a document that fits in a sequence. In
addition, a sequence never holds two pieces from the same source or duplicate cluster, so that a
model can't copy from its own context.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import doc_id, text_or_empty
from varve.llm.exchange import Batches
from varve.llm.texts import (
    MEGABYTE,
    TokenizedBatch,
    split_batches_by_bytes,
    slice_texts_by_bytes,
)
from varve.sources.scratch import materialize

_TEXT_PIECES_SCHEMA = (
    "doc_id bigint, source string, cluster string, piece int, n_tokens int, text binary,"
    " serial bigint"
)
_ALL_BITS_MASK = -1


def pack_documents(
    docs: DataFrame,
    source: Column,
    cluster: Column,
    capacity: int = 1_024,
    shard_pieces: int = 4_096,
) -> DataFrame:
    """Split documents into pieces of at most `capacity` words and assign each piece to a bin.

    Returns one row per piece: `doc_id`, `source` and `cluster` (both cast to string), `piece`
    (zero-based), `n_tokens` (word count), `text`, `bin_id` and `bin_offset` (word offset within
    the bin). Concatenating a document's pieces reproduces its text. Bins are packed within random
    shards of about `shard_pieces` pieces, which spreads a skewed source or cluster evenly. A source
    with more pieces than there would otherwise be bins lowers bin utilisation.

    A null source or cluster never conflicts. Null or blank text produces one piece with no words
    and no bin. Duplicate rows and rows with a null id are packed normally, and ties are broken by
    ascending id. Empty input gives an empty result, and other columns are ignored.
    """
    numbered_docs = _add_serial_numbers(
        docs, source, cluster, text_or_empty().alias("text")
    )

    def split_documents(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, MEGABYTE):
            yield _split_into_pieces(batch, capacity)

    # Assume six bytes per word. A word takes at least two, which bounds the estimation error.
    estimated_pieces = F.sum(
        F.floor(F.octet_length(text_or_empty()) / (6 * capacity)) + 1
    )
    num_shards = math.ceil((docs.agg(estimated_pieces).first()[0] or 0) / shard_pieces)
    packed = _pack_pieces(
        numbered_docs.mapInArrow(split_documents, _TEXT_PIECES_SCHEMA),
        capacity,
        num_shards,
    )
    return packed.withColumn("text", F.col("text").cast("string"))


def pack_lengths(
    docs: DataFrame,
    length: Column,
    source: Column,
    cluster: Column,
    capacity: int = 1_024,
    shard_pieces: int = 4_096,
) -> DataFrame:
    """Pack like `pack_documents`, using a precomputed token count `length` from any tokenizer.

    No text is shuffled or returned. A null or negative length is treated as zero.
    """
    length = F.greatest(length.cast("bigint"), F.lit(0))
    last_piece = F.greatest(F.ceil(F.col("length") / capacity) - 1, F.lit(0)).cast(
        "int"
    )
    piece_size = F.least(
        F.col("length") - F.col("piece").cast("bigint") * capacity, F.lit(capacity)
    )
    pieces = (
        _add_serial_numbers(docs, source, cluster, length.alias("length"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumn("n_tokens", piece_size.cast("int"))
        .drop("length")
    )
    materialized = materialize(pieces)
    return _pack_pieces(
        materialized.rows, capacity, math.ceil(materialized.count / shard_pieces)
    )


def word_count() -> Column:
    """Return the number of words in `text`, using the same tokenization as `pack_documents`."""

    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            TokenizedBatch.of(texts[chunk]).per_text()
            for chunk in slice_texts_by_bytes(texts, MEGABYTE)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text_or_empty())


def _add_serial_numbers(
    docs: DataFrame, source: Column, cluster: Column, content: Column
) -> DataFrame:
    """Add a unique `serial` column, sorting first to keep it deterministic across task retries."""
    conflict_cols = [
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    ]
    projected = docs.select(doc_id(), *conflict_cols, content)
    sorted_docs = projected.sortWithinPartitions(*projected.columns)
    return sorted_docs.withColumn("serial", F.monotonically_increasing_id())


def _pack_pieces(pieces: DataFrame, capacity: int, num_shards: int) -> DataFrame:
    def pack_group(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity)

    shard_id = F.pmod(F.xxhash64("serial", "piece"), F.lit(max(1, num_shards)))
    schema = f"{pieces.drop('serial').schema.toNullable().toDDL()}, bin_id bigint, bin_offset int"
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_group, schema)
    )


def _split_into_pieces(batch: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    words = TokenizedBatch.of(batch["text"])
    word_counts = words.per_text()
    piece_counts = np.maximum(1, -(-word_counts // capacity))
    row_idx = arrays.counts_to_group_ids(piece_counts)
    piece_idx = arrays.concat_ranges(0, piece_counts)
    data, lengths = arrays.from_binary(batch["text"], np.uint8)
    starts = arrays.counts_to_offsets(lengths)[row_idx]
    is_continuation = piece_idx > 0
    first_word = (
        arrays.counts_to_offsets(word_counts)[row_idx[is_continuation]]
        + capacity * piece_idx[is_continuation]
    )
    starts[is_continuation] += (
        words.starts[first_word] - words.bounds[row_idx[is_continuation]]
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_idx)
                for name in ("doc_id", "source", "cluster")
            },
            "piece": piece_idx.astype(np.int32),
            "n_tokens": np.minimum(
                word_counts[row_idx] - capacity * piece_idx, capacity
            ).astype(np.int32),
            "text": arrays.to_binary(data, np.diff(starts, append=len(data))),
            "serial": batch["serial"].take(row_idx),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "serial")]
    shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
    sizes = shard["n_tokens"].to_numpy()
    conflict_cols = [
        shard[name].cast(pa.binary()).to_pylist() for name in ("source", "cluster")
    ]
    bitmaps = _build_bitmaps(list(zip(*conflict_cols))[: np.count_nonzero(sizes)])
    bins, (bin_indices, offsets) = OpenBins(capacity), np.zeros(
        (2, len(sizes)), np.int64
    )
    # Place the largest conflict group first, since each of its pieces needs a separate bin anyway.
    # If its small pieces were placed last, all other bins would already be full.
    for row in sorted(range(len(bitmaps)), key=lambda row: not bitmaps[row] & 1):
        bin_indices[row], offsets[row] = bins.place(int(sizes[row]), bitmaps[row])
    bin_ids = pa.array(shard["shard"].to_numpy() << 32 | bin_indices, mask=sizes == 0)
    packed = shard.drop_columns(["serial", "shard"]).append_column("bin_id", bin_ids)
    return packed.append_column(
        "bin_offset", pa.array(offsets, pa.int32(), mask=sizes == 0)
    )


def _build_bitmaps(rows: Sequence[tuple]) -> list[int]:
    """Return a bitmap per row with one bit per shared value; bit 0 is the most frequent value."""
    counts = Counter(
        entry for row in rows for entry in enumerate(row) if entry[1] is not None
    )
    bits = {
        entry: 1 << n
        for n, (entry, count) in enumerate(counts.most_common())
        if count > 1
    }
    return [sum(bits.get(entry, 0) for entry in enumerate(row)) for row in rows]


class OpenBins:
    """Open bins indexed by remaining capacity, each with a conflict bitmap of its contents.

    A segment tree over remaining capacity stores the bits shared by all bins under each node, so a
    search can skip any number of bins that hold the same dominant source in one step.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._common = [_ALL_BITS_MASK] * (2 * self._leaves)
        self._by_room: list[dict[int, int]] = [{} for _ in range(capacity + 1)]

    def place(self, size: int, bits: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting conflict-free bin; return the bin index and offset."""
        # Reserve bit 0 as a sentinel. No bin sets it, so it only appears in empty subtrees.
        bits <<= 1
        for free_space in self._rooms(size, bits | 1):
            bins = self._by_room[free_space]
            bin_idx = next(
                (bin_idx for bin_idx, bin_bits in bins.items() if not bin_bits & bits),
                None,
            )
            if bin_idx is not None:
                bits |= bins.pop(bin_idx)
                if not bins:
                    self._set_common(free_space, _ALL_BITS_MASK)
                break
            common_bits = _ALL_BITS_MASK
            for bin_bits in bins.values():
                common_bits &= bin_bits
            self._set_common(free_space, common_bits)
        else:
            bin_idx, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - size:
            self._by_room[remaining][bin_idx] = bits
            self._set_common(remaining, self._common[self._leaves + remaining] & bits)
        return bin_idx, self._capacity - free_space

    def _rooms(self, min_space: int, bits: int) -> Iterator[int]:
        """Yield free capacities from `min_space` up, skipping any whose bins are all known to conflict."""
        node = self._leaves + min_space
        while True:
            if not self._common[node] & bits:
                if node < self._leaves:
                    node *= 2
                    continue
                yield node - self._leaves
            while node & 1:
                node >>= 1
            if node == 0:
                return
            node += 1

    def _set_common(self, free_space: int, bits: int) -> None:
        node = self._leaves + free_space
        while node and self._common[node] != bits:
            self._common[node] = bits
            bits &= self._common[node ^ 1]
            node >>= 1
