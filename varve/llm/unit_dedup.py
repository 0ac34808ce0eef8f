"""Remove duplicate passages by hashing their paragraphs, lines or clauses."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import (
    DOCUMENT_SPANS_SCHEMA,
    SPANS_TYPE,
    Corpus,
    get_document_keys,
    sort_by_text_position,
    build_span_batch,
    remove_spans,
)
from varve.llm.exchange import (
    LookupRequests,
    Batches,
    DistributedLookup,
    SeenKeyCache,
    choose_bucket_count,
)
from varve.llm.texts import MEGABYTE, TokenizedBatch, lower_case, split_batches_by_bytes
from varve.sources.scratch import materialize

UNITS = ("paragraph", "line", "clause")

_CLAUSE_DELIMITER_MASK = np.isin(np.arange(256), list(b".,;:!?"))
_TEXT_BYTES_PER_BUCKET = 16 * MEGABYTE

# A unit's words span `start` to `end`; its trailing whitespace extends to `stop`.
_UNIT_LOCATION_DTYPE = np.dtype(
    [
        ("start", "i4"),
        ("end", "i4"),
        ("stop", "i4"),
        ("opens_line", "?"),
        ("closes_line", "?"),
        ("variant", "i4"),
        ("doc_id", "i8"),
    ]
)


def deduplicate_text_units(
    docs: DataFrame, unit: str = "clause", min_bytes: int = 50
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    A `unit` is a paragraph (delimited by blank lines), a line or a clause. Clauses split a line
    after each word ending in one of `.,;:!?`, which also catches passages pasted mid-line. Units
    are compared by their lowercased words. Occurrences are ordered by `doc_id`, then by position
    in the text.

    Short units repeat by chance, so a run of consecutive duplicates is removed only if it spans at
    least `min_bytes` from its first word to its last, however short the individual units are.
    Trailing whitespace is removed with the run, unless that would join two lines.

    Every row is returned with its deduplicated `text` and with `removed_spans`, the UTF-8 byte
    ranges removed from the original; an existing column of that name is replaced. Null or blank
    texts and rows without an id are unchanged. Duplicate rows count as one document and get the
    same result. Texts of any length are processed in full, other columns pass through, and empty
    input gives empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
    corpus = Corpus.of(docs)
    num_buckets = choose_bucket_count(
        docs.sparkSession, corpus.size(), _TEXT_BYTES_PER_BUCKET
    )
    finder = _DuplicateUnitFinder(unit, min_bytes, num_buckets)
    duplicate_spans = finder.run(corpus.ranked(), corpus.ids_repeat)
    annotated_df = corpus.with_finding(
        materialize(duplicate_spans).rows, "removed_spans"
    )
    spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    text = remove_spans(F.col("text").cast("string"), spans)
    return annotated_df.withColumns({"text": text, "removed_spans": spans})


@dataclass(frozen=True)
class _DuplicateUnitFinder(DistributedLookup):
    unit: str
    min_bytes: int
    buckets: int

    question = np.dtype(
        [("digest", arrays.DIGEST_DTYPE), ("place", _UNIT_LOCATION_DTYPE)]
    )
    answer = _UNIT_LOCATION_DTYPE
    report = DOCUMENT_SPANS_SCHEMA

    def ask(self, batches: Batches) -> Iterator[LookupRequests]:
        seen_before = SeenKeyCache(arrays.DIGEST_DTYPE)
        for batch in split_batches_by_bytes(batches, 2 * MEGABYTE):
            digests, locations = self._units(batch)
            is_duplicate = seen_before(digests)
            digests = digests[~is_duplicate]
            unresolved = locations.compress(~is_duplicate)
            requests = arrays.make_records(
                self.question, len(digests), digest=digests, place=unresolved
            )
            buckets = arrays.hash_fixed_width_bytes(digests) % self.buckets
            yield LookupRequests(requests, buckets, locations.compress(is_duplicate))

    def _units(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into units and return the digest and location of each."""
        words = TokenizedBatch.of(batch["text"])
        doc_indices = arrays.counts_to_group_ids(words.per_text())
        line_indices = arrays.counts_to_group_ids(words.lines()[0])
        is_unit_start = arrays.changes(doc_indices)
        is_unit_start[1:] |= np.diff(line_indices) > (
            1 if self.unit == "paragraph" else 0
        )
        if self.unit == "clause":
            is_unit_start[1:] |= _CLAUSE_DELIMITER_MASK[words.data[words.ends[:-1] - 1]]
        first_word, counts = arrays.find_runs(is_unit_start)
        last_word = first_word + counts - 1
        doc_indices = doc_indices[first_word]

        hashes = TokenizedBatch.of(lower_case(batch["text"])).hashes()
        positional_hashes = (
            hashes
            + arrays.concat_ranges(0, counts).view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        text_start = words.bounds[doc_indices]
        text_end = words.bounds[doc_indices + 1] - 1
        next_word_start = np.append(words.starts, len(words.data))[last_word + 1]
        is_line_start = np.append(arrays.changes(line_indices), True)
        locations = arrays.make_records(
            _UNIT_LOCATION_DTYPE,
            len(first_word),
            start=words.starts[first_word] - text_start,
            end=words.ends[last_word] - text_start,
            stop=np.minimum(next_word_start, text_end) - text_start,
            opens_line=is_line_start[first_word],
            closes_line=is_line_start[last_word + 1],
            **get_document_keys(batch, doc_indices),
        )
        return arrays.compute_set_digests(positional_hashes, counts), locations

    def judge(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        locations = requests["place"]
        digest_halves = np.ascontiguousarray(requests["digest"]).view(np.uint64)
        keys = [
            locations["start"],
            locations["variant"],
            locations["doc_id"],
            digest_halves[0::2],
            digest_halves[1::2],
        ]
        order = np.lexsort(keys)
        keys = [key[order] for key in keys]
        run_starts, counts = arrays.find_runs(arrays.changes(*keys[3:]))
        dense_rank = np.cumsum(arrays.changes(*keys))
        duplicate_indices = order[
            dense_rank > np.repeat(dense_rank[run_starts], counts)
        ]
        return duplicate_indices, locations.take(duplicate_indices)

    def conclude(self, responses: np.ndarray) -> pa.RecordBatch:
        units = sort_by_text_position(responses)
        is_run_start = arrays.changes(units["doc_id"], units["variant"])
        is_run_start[1:] |= units["start"][1:] != units["stop"][:-1]
        run_starts, counts = arrays.find_runs(is_run_start)
        run_ends = run_starts + counts - 1
        meets_min_bytes = (
            units["end"][run_ends] - units["start"][run_starts] >= self.min_bytes
        )
        first = units.take(run_starts[meets_min_bytes])
        last = units.take(run_ends[meets_min_bytes])
        joins_lines = last["closes_line"] & ~first["opens_line"]
        return build_span_batch(first, np.where(joins_lines, last["end"], last["stop"]))
