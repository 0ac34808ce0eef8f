"""Remove long byte substrings that also occur in an earlier document (Lee et al., 2022).

The corpus is too large for one suffix array, so it is sharded to co-locate identical substrings.
Each byte window is keyed by its anchor, or minimizer: the minimum hash of the shorter substrings
it contains (Roberts et al., 2004). Consecutive windows with the same anchor are shuffled together
as a segment.

1. Shuffle only the anchors to find segments that may also occur in another document.
2. Shuffle the bytes of those segments into shards, then use each shard's suffix array to find
   duplicate windows and the earliest document that contains each one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_SPANS_SCHEMA,
    SPANS_TYPE,
    Corpus,
    get_document_keys,
    sort_by_text_position,
    count_records_per_document,
    build_span_batch,
    text_or_empty,
    remove_spans,
)
from varve.llm.exchange import (
    LookupRequests,
    Batches,
    DistributedLookup,
    SeenKeyCache,
    choose_bucket_count,
)
from varve.llm.suffix_sort import PERIOD, SuffixSorter
from varve.llm.texts import MEGABYTE, split_batches_by_bytes
from varve.sources.scratch import materialize, passing_scratch

_ANCHORS_PER_BUCKET = 600_000
_SEGMENTS_PER_SHARD = 30_000
_WINDOW_BATCH_SIZE = 1 << 16

# (`bucket`, `anchor`) identifies an anchor; `weight` is the number of segments known to share it.
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("windows", "u2"),
        ("start", "i4"),
        ("weight", "u4"),
        ("bucket", "u4"),
        ("variant", "i4"),
        ("doc_id", "i8"),
    ]
)
# `origin` is the start offset of the span's segment. If `follows` is set, the segment duplicates
# an earlier one in the same document and `origin` is the start offset of that segment instead.
_SPAN_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("end", "i4"),
        ("origin", "i4"),
        ("follows", "?"),
        ("variant", "i4"),
        ("doc_id", "i8"),
    ]
)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = 50, hot_anchor: int = 5_000
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur under a smaller `doc_id`.

    The original texts are compared byte for byte as UTF-8; repeats within a document are ignored.
    To reduce skew, the windows of an anchor with more than `hot_anchor` segments are distributed
    individually across all shards. This does not affect the result.

    Every row is returned with `removed_spans`, the maximal removed byte ranges, and `kept_bytes`,
    which is binary because a removal may split a character. Existing columns with these names are
    replaced, and other columns pass through.

    Null text is treated as empty. Rows with a null ID are excluded from matching, and rows with
    the same ID are not deduplicated against each other. Texts are never truncated, and empty input
    produces an empty result.
    """
    if not PERIOD <= min_length <= 1_000:
        raise ValueError(f"min_length must be between {PERIOD} and 1000")
    spark = docs.sparkSession
    corpus = Corpus.of(docs)
    params = _WindowParams(min_length)
    estimated_anchors = 2 * corpus.size() / (params.most_windows + 1)
    with passing_scratch(spark, "segments") as scratch:
        finder = _SharedAnchorFinder(
            params, choose_bucket_count(spark, estimated_anchors, _ANCHORS_PER_BUCKET)
        )
        total_bytes = F.sum(F.octet_length("segments"))
        shared = materialize(
            finder.run(corpus.ranked(), corpus.ids_repeat), scratch, size=total_bytes
        )
        num_segments = (shared.figures["size"] or 0) / _SEGMENT_DTYPE.itemsize
        num_shards = choose_bucket_count(
            spark, num_segments, _SEGMENTS_PER_SHARD * 50 // min_length
        )
        # Materialize the excerpts to release the full-text shuffle before the segment shuffle starts.
        excerpts_df = materialize(
            _extract_shared_segments(corpus, shared.rows, params), scratch
        ).rows
        shared.folder.discard()
        finder = _DuplicateWindowFinder(params, num_shards, hot_anchor)
        sorted_df = excerpts_df.sortWithinPartitions(*DOCUMENT_KEY)
        duplicates = materialize(finder.run(sorted_df, corpus.ids_repeat))
    spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    kept_bytes = remove_spans(text_or_empty(), spans).cast("binary")
    annotated_df = corpus.with_finding(duplicates.rows, "removed_spans")
    return annotated_df.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes})


def _extract_shared_segments(
    corpus: Corpus, shared_df: DataFrame, params: _WindowParams
) -> DataFrame:
    """Return each document's shared segments, with `text` reduced to the bytes they cover."""

    def extract_bytes(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, MEGABYTE):
            data, lengths = arrays.from_binary(batch["text"], np.uint8)
            segments, counts = arrays.from_binary(batch["segments"], _SEGMENT_DTYPE)
            ends, added_lengths = params.reach(segments, counts)
            starts = (
                np.repeat(arrays.counts_to_offsets(lengths)[:-1], counts)
                + ends
                - added_lengths
            )
            text = arrays.to_binary(
                data[arrays.concat_ranges(starts, added_lengths)],
                arrays.sums(added_lengths, counts),
            )
            yield batch.drop_columns("text").append_column("text", text)

    candidates_df = corpus.texts().join(
        shared_df.hint("shuffle_hash"), list(DOCUMENT_KEY)
    )
    return candidates_df.mapInArrow(
        extract_bytes, f"{_SharedAnchorFinder.report}, text binary"
    )


@dataclass(frozen=True)
class _WindowParams:
    """Anchor and segment sizes derived from the window length."""

    window: int

    @property
    def anchor(self) -> int:
        """Anchor length: half a window, rounded down to a multiple of 8 bytes."""
        return self.window // 16 * 8

    @property
    def most_windows(self) -> int:
        return self.window - self.anchor + 1

    @property
    def width(self) -> int:
        """Size of a packed segment, including its window count in the last two bytes."""
        return (self.window + self.most_windows + 8) // 8 * 8

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor hash of each window in `data`."""
        words = arrays.overlapping(data, "<u8").copy()
        words ^= words >> 32
        count = len(data) - self.anchor + 1
        min_hashes = np.zeros(count, np.uint64)
        for start in range(0, self.anchor, 8):
            min_hashes += words[start : start + count]
            min_hashes *= arrays.GOLDEN_GAMMA
        covered = 1
        while step := min(covered, self.most_windows - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes

    def reach(
        self, segments: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's end offset and the number of new bytes it covers in its document."""
        ends = segments["start"] + segments["windows"] + (self.window - 1)
        previous_ends = np.roll(ends, 1)
        previous_ends[arrays.counts_to_offsets(counts)[:-1]] = 0
        return ends, ends - np.maximum(segments["start"], previous_ends)

    def contents(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Pack segments into strings of `width` bytes. `data` must be padded by `width` bytes."""
        contents = arrays.overlapping(data, f"S{self.width}")[starts]
        byte_matrix = contents.view(np.uint8).reshape(-1, self.width)
        byte_matrix *= self.used(window_counts)
        byte_matrix.view(np.uint16)[:, -1] = window_counts
        return contents

    def used(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each packed segment that belong to its windows."""
        return np.arange(self.width) < window_counts[:, None] + (self.window - 1)


@dataclass(frozen=True)
class _SharedAnchorFinder(DistributedLookup):
    """Finds segments whose anchor occurs more than once, along with the anchor's frequency."""

    shape: _WindowParams
    buckets: int

    question = answer = _SEGMENT_DTYPE
    report = "doc_id bigint, variant int, segments binary"

    def ask(self, batches: Batches) -> Iterator[LookupRequests]:
        """Emit one request per distinct anchor in each batch, weighted by its segment count."""
        for batch in split_batches_by_bytes(batches, 8 * MEGABYTE):
            anchors, segments = self._segments(batch)
            order = np.argsort(anchors)
            run_starts, counts = arrays.find_runs(arrays.changes(anchors[order]))
            segments["weight"][order[run_starts]] = counts
            needs_lookup = segments["weight"] > 0
            yield LookupRequests(
                segments.compress(needs_lookup),
                segments["bucket"][needs_lookup],
                segments.compress(~needs_lookup),
            )

    def _segments(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit anchors and segment records, with each window in exactly one segment."""
        params = self.shape
        data, lengths = arrays.from_binary(batch["text"], np.uint8)
        offsets = arrays.counts_to_offsets(lengths)
        window_ends = np.maximum(offsets[:-1], offsets[1:] - params.window + 1)
        is_run_start = np.zeros(len(data) + 1, bool)
        is_run_start[offsets] = True
        data = np.append(data, np.zeros(params.window, np.uint8))
        anchors = []
        for start in range(0, len(is_run_start), _WINDOW_BATCH_SIZE):
            window_anchors = params.anchors(
                data[start : start + _WINDOW_BATCH_SIZE + params.window - 1]
            )
            is_run_start[start : start + len(window_anchors)] |= arrays.changes(
                window_anchors
            )
            anchors.append(
                window_anchors[is_run_start[start : start + len(window_anchors)]]
            )

        starts, counts = arrays.find_runs(is_run_start)
        row_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
        ends = np.minimum(starts + counts, window_ends[row_idx])
        # Split long runs: periodic text can keep the same anchor beyond the maximum segment length.
        segment_counts = np.maximum(0, -((starts - ends) // params.most_windows))
        run_idx = arrays.counts_to_group_ids(segment_counts)
        starts = starts[run_idx] + params.most_windows * arrays.concat_ranges(
            0, segment_counts
        )
        row_idx = row_idx[run_idx]
        anchors = arrays.mix64(np.concatenate(anchors)[run_idx])
        return anchors, arrays.make_records(
            _SEGMENT_DTYPE,
            len(run_idx),
            anchor=anchors,
            bucket=(anchors >> 32) % self.buckets,
            windows=np.minimum(ends[run_idx] - starts, params.most_windows),
            start=starts - offsets[row_idx],
            **get_document_keys(batch, row_idx),
        )

    def judge(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = requests["anchor"].astype(np.int64) << 31 | np.arange(len(requests))
        keys.sort()
        order, (_, counts) = keys & (1 << 31) - 1, arrays.find_runs(
            arrays.changes(keys >> 31)
        )
        weights = np.empty(len(requests), np.int64)
        totals = arrays.sums(requests["weight"][order].astype(np.int64), counts)
        weights[order] = np.repeat(totals, counts)
        shared_idx = np.flatnonzero(weights > 1)
        responses = requests.take(shared_idx)
        responses["weight"] = np.minimum(weights[shared_idx], np.iinfo(np.uint32).max)
        return shared_idx, responses

    def conclude(self, responses: np.ndarray) -> pa.RecordBatch:
        anchors = responses["bucket"].astype(np.uint64) << 32 | responses["anchor"]
        segments = responses.take(np.argsort(anchors))
        _, counts = arrays.find_runs(
            arrays.changes(segments["bucket"], segments["anchor"])
        )
        segments["weight"] = np.repeat(
            arrays.sums(segments["weight"], counts, np.maximum), counts
        )
        segments = sort_by_text_position(segments)
        doc_keys, counts = count_records_per_document(segments)
        return pa.record_batch(
            {**doc_keys, "segments": arrays.to_binary(segments, counts)}
        )


@dataclass(frozen=True)
class _DuplicateWindowFinder(DistributedLookup):
    """Finds segment windows that also occur in a document with a smaller ID."""

    shape: _WindowParams
    buckets: int
    hot_anchor: int

    answer = _SPAN_DTYPE
    report = DOCUMENT_SPANS_SCHEMA

    @property
    def question(self) -> np.dtype:
        return np.dtype([("content", f"S{self.shape.width}"), ("span", _SPAN_DTYPE)])

    def ask(self, batches: Batches) -> Iterator[LookupRequests]:
        """Emit requests, skipping content this task already sent for the same or an earlier document."""
        params = self.shape
        seen_before = SeenKeyCache(self.question["content"])
        for batch in split_batches_by_bytes(batches, MEGABYTE):
            data, _ = arrays.from_binary(batch["text"], np.uint8)
            data = np.append(data, np.zeros(params.width, np.uint8))
            segments, counts = arrays.from_binary(batch["segments"], _SEGMENT_DTYPE)
            ends, added_lengths = params.reach(segments, counts)
            offsets = (
                arrays.counts_to_offsets(added_lengths)[1:] - ends + segments["start"]
            )
            contents = params.contents(data, offsets, segments["windows"])
            first_idx = _find_first_occurrences(
                contents, arrays.counts_to_group_ids(counts)
            )
            spans = arrays.make_records(
                _SPAN_DTYPE,
                len(segments),
                end=ends,
                origin=segments["start"][first_idx],
                follows=first_idx != np.arange(len(first_idx)),
                **{name: segments[name] for name in (*DOCUMENT_KEY, "start")},
            )
            needs_lookup = ~(spans["follows"] | seen_before(contents, spans["doc_id"]))
            is_hot = needs_lookup & (segments["weight"] > self.hot_anchor)
            is_regular = needs_lookup & ~is_hot
            window_requests = self._single_windows(data, offsets[is_hot], spans[is_hot])
            is_cached = seen_before(
                window_requests["content"], window_requests["span"]["doc_id"]
            )

            requests = (
                self._questions(contents[is_regular], spans[is_regular]),
                window_requests[~is_cached],
            )
            shard_keys = segments["anchor"][is_regular], arrays.hash_fixed_width_bytes(
                requests[1]["content"]
            )
            local_responses = np.concatenate(
                [spans[~needs_lookup], window_requests["span"][is_cached]]
            )
            yield LookupRequests(
                np.concatenate(requests),
                np.concatenate(shard_keys) % self.buckets,
                local_responses,
            )

    def _questions(self, contents: np.ndarray, spans: np.ndarray) -> np.ndarray:
        return arrays.make_records(
            self.question, len(spans), content=contents, span=spans
        )

    def _single_windows(
        self, data: np.ndarray, offsets: np.ndarray, spans: np.ndarray
    ) -> np.ndarray:
        """Build one request per window for the segments starting at `offsets` in `data`."""
        window_counts = spans["end"] - spans["start"] - (self.shape.window - 1)
        shifts = arrays.concat_ranges(0, window_counts)
        spans = np.repeat(spans, window_counts)
        spans["start"] += shifts
        spans["end"] = spans["start"] + self.shape.window
        contents = self.shape.contents(
            data, np.repeat(offsets, window_counts) + shifts, np.ones_like(shifts)
        )
        return self._questions(contents, spans)

    def judge(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = requests["span"]
        window_counts = spans["end"] - spans["start"] - (self.shape.window - 1)
        id_order = np.argsort(spans["doc_id"])
        contents, first_idx = np.unique(
            requests["content"][id_order], return_index=True
        )
        first_idx = id_order[first_idx]
        min_doc_ids = self._first_ids(
            contents, window_counts[first_idx], spans["doc_id"][first_idx]
        )

        content_idx = np.searchsorted(contents, requests["content"])
        min_doc_ids = min_doc_ids[
            arrays.concat_ranges(
                arrays.counts_to_offsets(window_counts[first_idx])[content_idx],
                window_counts,
            )
        ]
        duplicate_idx = np.flatnonzero(
            min_doc_ids < np.repeat(spans["doc_id"], window_counts)
        )
        window_offsets = arrays.counts_to_offsets(window_counts)
        duplicate_offsets = np.searchsorted(duplicate_idx, window_offsets)
        matched_idx = np.flatnonzero(np.diff(duplicate_offsets))
        # A segment has fewer windows than a window has bytes, so its duplicate windows form one span.
        responses = spans.take(matched_idx)
        shift = responses["start"] - window_offsets[matched_idx]
        responses["start"] = shift + duplicate_idx[duplicate_offsets[matched_idx]]
        responses["end"] = (
            shift
            + duplicate_idx[duplicate_offsets[matched_idx + 1] - 1]
            + self.shape.window
        )
        return matched_idx, responses

    def _first_ids(
        self, contents: np.ndarray, window_counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return, for each window, the smallest document ID among the segments that contain it."""
        params = self.shape
        data = contents.view(np.uint8).reshape(-1, params.width)[
            params.used(window_counts)
        ]
        lengths = window_counts + (params.window - 1)
        suffixes = arrays.concat_ranges(
            arrays.counts_to_offsets(lengths)[:-1], window_counts
        )
        sorter = SuffixSorter(data)
        windows = arrays.overlapping(data, f"S{params.window}")
        id_by_offset = np.repeat(doc_ids, lengths)
        for bucket in sorter.buckets(suffixes):
            _, counts = arrays.find_runs(arrays.changes(windows[bucket]))
            id_by_offset[bucket] = np.repeat(
                arrays.sums(id_by_offset[bucket], counts, np.minimum), counts
            )
        return id_by_offset[suffixes]

    def conclude(self, responses: np.ndarray) -> pa.RecordBatch:
        spans = sort_by_text_position(_propagate_duplicate_spans(responses))
        doc_offsets = np.cumsum(arrays.changes(spans["doc_id"], spans["variant"])) << 32
        max_ends = np.maximum.accumulate(doc_offsets + spans["end"])
        run_starts, counts = arrays.find_runs(
            doc_offsets + spans["start"] > np.append(0, max_ends[:-1])
        )
        return build_span_batch(
            spans.take(run_starts), arrays.sums(spans["end"], counts, np.maximum)
        )


def _find_first_occurrences(contents: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return the index of each segment's first occurrence within its document."""
    keys = arrays.hash_fixed_width_bytes(contents) + arrays.mix64(doc_idx)
    _, first_idx, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    first_idx = first_idx[group_ids]
    return np.where(contents[first_idx] == contents, first_idx, np.arange(len(keys)))


def _propagate_duplicate_spans(responses: np.ndarray) -> np.ndarray:
    """Copy each segment's duplicate span, if any, to its later occurrences in the same document."""
    keys = [responses[name] for name in ("origin", "variant", "doc_id")]
    order = np.lexsort([responses["start"], responses["follows"], *keys])
    spans, (run_starts, counts) = responses[order], arrays.find_runs(
        arrays.changes(*(k[order] for k in keys))
    )
    ends = arrays.sums(spans["end"] * ~spans["follows"], counts, np.maximum)
    shifts = (spans["start"] - spans["origin"]) * spans["follows"]
    spans["start"] = np.repeat(spans["start"][run_starts], counts) + shifts
    spans["end"] = np.repeat(ends, counts) + shifts
    return spans[np.repeat(ends > 0, counts)]
