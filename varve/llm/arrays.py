"""NumPy helpers for ragged arrays, stored as a flat array of values plus per-group counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

DIGEST_DTYPE = np.dtype("S16")


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each group."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sums(
    values: np.ndarray, counts: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each group with `ufunc`, returning zero for empty groups."""
    totals = np.zeros(len(counts), values.dtype)
    is_nonempty = counts > 0
    totals[is_nonempty] = ufunc.reduceat(
        values, counts_to_offsets(counts)[:-1][is_nonempty]
    )
    return totals


def compute_set_digests(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute an order-independent 128-bit digest for each group of hashes."""
    first = mix64(hashes)
    second = first * (first >> 29)
    return (
        np.column_stack([sums(first, counts), sums(second, counts)])
        .view(DIGEST_DTYPE)
        .ravel()
    )


def hash_fixed_width_bytes(values: np.ndarray) -> np.ndarray:
    """Hash fixed-width byte strings to 64 bits. The width must be a multiple of eight bytes."""
    words = (
        np.ascontiguousarray(values).view(np.uint64).reshape(-1, values.itemsize // 8)
    )
    return mix64((words ^ (words >> 32)) @ (mix64(np.arange(words.shape[1])) | 1))


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first entry and each one where a key differs from the previous."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the runs marked by `is_run_start`."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sort_and_deduplicate_groups(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group in place and return the deduplicated values and counts."""
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[:-1][counts > 0]] = True
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
    return values[is_first], counts - duplicate_counts


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices totalling at most `max_size` each. An oversized entry gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def overlapping(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view of `data` with one `dtype` value at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def to_binary(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array with one entry per group, or per value if `counts` is None."""
    offsets = (
        np.arange(len(values) + 1) if counts is None else counts_to_offsets(counts)
    )
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * byte_width), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into read-only values and their counts."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def make_records(dtype: np.dtype, count: int, **fields: np.ndarray | int) -> np.ndarray:
    """Create a structured array from the given fields, zero-filling the others."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators back to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
