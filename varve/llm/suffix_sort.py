"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Only a sample of the suffixes is ranked directly. The rest are sorted by prefix, one bucket at a
time. Ties are broken using the sample ranks, regardless of the length of the common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from varve.llm.arrays import changes, mix64, overlapping, find_runs

# Perfect difference cover: each nonzero residue is the difference of exactly one pair of members.
PERIOD = 21
DIFFERENCE_COVER = np.array([0, 1, 4, 14, 16])

_COVER_MASK = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_PREFIX_COUNTS = np.cumsum(_COVER_MASK) - _COVER_MASK


class SuffixSorter:
    """Sorts suffixes of the byte array `data`, holding about `bucket_size` sort keys at a time."""

    def __init__(self, data: np.ndarray, bucket_size: int = 1 << 15):
        self._length = len(data)
        self._bucket_size = bucket_size
        self._heads = overlapping(
            np.append(data, np.zeros(PERIOD, np.uint8)), f"S{PERIOD}"
        )
        self._rank_sample()

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array for the given start offsets, one bucket at a time.

        Suffixes that share their first `PERIOD` bytes are always in the same bucket.
        """
        for bucket, is_run_start in self._by_head(suffixes):
            tied_idx = _find_tied_entries(is_run_start)
            tied_suffixes = bucket[tied_idx]
            bucket[
                tied_idx[self._places(tied_suffixes, np.cumsum(is_run_start)[tied_idx])]
            ] = tied_suffixes
            yield bucket

    def _by_head(self, suffixes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets sorted by `PERIOD`-byte prefix, each with a mask of where the prefix changes."""
        if len(suffixes) == 0:
            return
        sample_idx = mix64(np.arange(16 * (len(suffixes) // self._bucket_size))) % len(
            suffixes
        )
        splitters = np.sort(self._heads[suffixes[sample_idx]])[8::16]
        chunks = np.array_split(suffixes, len(splitters) + 1)
        bucket_ids = np.concatenate(
            [np.searchsorted(splitters, self._heads[chunk]) for chunk in chunks]
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(len(splitters))), kind="stable"
        )
        for bucket in np.split(
            suffixes[order], find_runs(changes(bucket_ids[order]))[0][1:]
        ):
            prefixes = self._heads[bucket]
            prefix_order = np.argsort(prefixes)
            yield bucket[prefix_order], changes(prefixes[prefix_order])

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled offset plus a multiple of `PERIOD` is also in the sample.
        """
        sample = (
            np.arange(0, self._length, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        sample = sample[sample < self._length]
        self._ranks = np.zeros(len(sample), np.int32)
        if len(sample) == 0:
            return
        suffixes, is_run_start = map(np.concatenate, zip(*self._by_head(sample)))
        positions, step = np.arange(len(suffixes)), PERIOD
        while len(suffixes):
            ranks = np.maximum.accumulate(np.where(is_run_start, positions, 0))
            self._ranks[_sample_index(suffixes)] = ranks
            tied_idx = _find_tied_entries(is_run_start)
            keys = (ranks[tied_idx] << 33) + self._rank(suffixes[tied_idx] + step)
            order = np.argsort(keys, kind="stable")
            suffixes = suffixes[tied_idx[order]]
            is_run_start = changes(keys[order])
            positions = positions[tied_idx]
            step *= 2

    def _rank(self, offsets: np.ndarray) -> np.ndarray:
        """Look up the ranks of sampled suffixes.

        Offsets past the end of the data get decreasing negative ranks, so shorter suffixes sort first.
        """
        ranks = self._ranks.take(_sample_index(offsets), mode="clip")
        return np.where(offsets < self._length, ranks, self._length - 1 - offsets)

    def _places(self, suffixes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return each suffix's sorted position, given ascending IDs for the equal-prefix groups.

        Each shift ranks the suffixes it maps into the sample. Two suffixes with different residues
        are compared under exactly one shift, so counts of smaller suffixes can be summed over shifts.
        """
        residues = suffixes % PERIOD
        run_starts, counts = find_runs(changes(group_ids))
        positions = np.repeat(run_starts, counts)
        for shift in range(PERIOD):
            covered_idx = np.flatnonzero(np.roll(_COVER_MASK, -shift)[residues])
            positions[covered_idx] += _count_smaller(
                group_ids[covered_idx], self._rank(suffixes[covered_idx] + shift)
            )
        # Pairs with the same residue were counted once per cover member, so subtract the overcount.
        next_period_ranks = self._rank(suffixes + -residues % PERIOD)
        return positions - (len(DIFFERENCE_COVER) - 1) * _count_smaller(
            group_ids * PERIOD + residues, next_period_ranks
        )


def _sample_index(offsets: np.ndarray) -> np.ndarray:
    return (
        offsets // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_PREFIX_COUNTS[offsets % PERIOD]
    )


def _find_tied_entries(is_run_start: np.ndarray) -> np.ndarray:
    """Return the indices of entries in runs longer than one."""
    return np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))


def _count_smaller(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each entry, count the entries in its group with a smaller rank."""
    order = np.argsort((group_ids << 33) + ranks, kind="stable")
    run_starts, counts = find_runs(changes(group_ids[order]))
    smaller_counts = np.empty(len(order), np.int64)
    smaller_counts[order] = np.arange(len(order)) - np.repeat(run_starts, counts)
    return smaller_counts
