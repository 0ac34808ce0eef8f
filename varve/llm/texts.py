"""Represent text batches as flat byte arrays and split them into words and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    counts_to_offsets,
    overlapping,
    slice_by_size,
    concat_ranges,
    sums,
)

MEGABYTE = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_texts_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices of about `target_bytes` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 16, target_bytes)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def lower_case(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing, replacing invalid UTF-8 bytes with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    return pc.utf8_lower(texts)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace.

    `data` holds each text followed by a newline, and `bounds` holds the offset of each text in `data`.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data, lengths = from_binary(terminated, np.uint8)
        is_word_byte = (data != ord(" ")) & (data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            data,
            counts_to_offsets(lengths),
            boundaries[0::2].copy(),
            boundaries[1::2].copy(),
        )

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.bounds))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count per line and the line count per text."""
        newline_offsets = np.flatnonzero(self.data == ord("\n"))
        word_counts = np.diff(np.searchsorted(self.starts, newline_offsets), prepend=0)
        return word_counts, np.diff(np.searchsorted(newline_offsets, self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        chunks = overlapping(np.append(self.data, np.zeros(8, np.uint8)), "<u8")

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            masked = chunks[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(masked + remaining.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) >> 3
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        word_idx = np.repeat(long_idx, extra_chunks)
        hashes[long_idx] += sums(
            hash_chunks(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
            extra_chunks,
        )
        return hashes
