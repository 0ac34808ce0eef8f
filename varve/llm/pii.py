"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns match the standard formats. For all others, loose patterns generate overlapping
candidate spans, which boosted trees score by format and context and a per-type threshold filters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from varve.llm.boosting import BoostedTrees
from varve.llm.corpus import valid_utf8_text
from varve.llm.pii_features import extract_span_features
from varve.llm.pii_patterns import (
    PII_PREFILTER_PATTERN,
    PII_TYPES,
    Span,
    find_candidate_spans,
    find_strict_spans,
)
from varve.llm.texts import MEGABYTE, slice_texts_by_bytes

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "certain": pa.bool_(),
        }
    )
)
_CANDIDATE_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, list[Span]]],
        precision: float = 0.98,
        max_examples: int = 50_000,
    ) -> PiiDetector:
        """Train on up to `max_examples` texts, each labelled with all of its PII spans.

        Every third text is held out to calibrate the probabilities and to choose, for each PII
        type, the lowest threshold of at least 0.5 that meets the target `precision`.
        """
        features, labels, kinds, holdout_flags = [], [], [], []
        for idx, (text, true_spans) in enumerate(islice(examples, max_examples)):
            for span in find_candidate_spans(text):
                features.append(extract_span_features(text, span))
                labels.append(span in true_spans)
                kinds.append(span.kind)
                holdout_flags.append(idx % 3 == 0)
        if len(set(holdout_flags)) < 2:
            raise ValueError("the examples hold too few candidate spans to learn from")
        features, labels, kinds, holdout = map(
            np.array, (features, labels, kinds, holdout_flags)
        )
        trees = BoostedTrees.fit(features[~holdout], labels[~holdout]).calibrated(
            features[holdout], labels[holdout]
        )
        probabilities, labels, kinds = (
            trees.probabilities(features[holdout]),
            labels[holdout],
            kinds[holdout],
        )
        by_kind = {
            kind: (probabilities[kinds == kind], labels[kinds == kind])
            for kind in PII_TYPES
        }
        return cls(
            trees,
            {
                kind: _choose_threshold(*samples, precision)
                for kind, samples in by_kind.items()
            },
        )

    def find(self, docs: DataFrame, name: str = "pii") -> DataFrame:
        """Add or replace column `name` with the PII spans detected in `text`.

        Each span has a `kind`, `start` and `end` offsets in code points, a `probability`, and a
        `certain` flag for strict pattern matches. Strict matches of different types may overlap;
        other spans never do. Spans are ordered by start and kind. Null or empty text has no spans.
        Each row is scanned independently and without truncation, so duplicate rows get the same
        spans. Other columns pass through, and empty input gives an empty result.
        """
        return docs.withColumn(
            name,
            self._column(valid_utf8_text(), _FINDINGS_TYPE, lambda _, spans: spans),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the spans `find` detects in `text` with tags like `<EMAIL>`, preserving nulls."""
        redacted = self._column(valid_utf8_text(), pa.string(), _redact_spans)
        return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))

    def _column(
        self, text: Column, return_type: pa.DataType, transform: Callable[..., object]
    ) -> Column:
        """Build a column by applying `transform` to each text and its detected spans."""

        @F.arrow_udf(from_arrow_type(return_type))
        def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                chunks = [
                    batch[row_slice]
                    for row_slice in slice_texts_by_bytes(batch, 4 * MEGABYTE)
                ]
                results = [
                    pa.array(starmap(transform, self._scan(chunk)), return_type)
                    for chunk in chunks
                ]
                yield pa.concat_arrays(results)

        return detect_pii(text)

    def _scan(self, batch: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        texts = batch.to_pylist()
        passes_prefilter = pc.match_substring_regex(
            batch, PII_PREFILTER_PATTERN
        ).to_pylist()
        rows = (row for row in range(len(texts)) if passes_prefilter[row])
        candidates = (
            (row, span) for row in rows for span in find_candidate_spans(texts[row])
        )
        scored_spans = defaultdict(list)
        for chunk in batched(candidates, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [extract_span_features(texts[row], span) for row, span in chunk]
            )
            for (row, span), probability in zip(
                chunk, self.trees.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    scored_spans[row].append((probability, span))
        for row, text in enumerate(texts):
            yield text, (
                _select_spans(text, scored_spans[row]) if passes_prefilter[row] else []
            )


def _choose_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold meeting `precision`, or else infinity to reject all candidates."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return threshold
    return np.inf


def _select_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[tuple]:
    """Select all strict matches, then non-overlapping candidates by descending probability."""
    covered, findings = bytearray(len(text)), []

    def add_span(span: Span, probability: float, is_certain: bool) -> None:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
        findings.append((*span, probability, is_certain))

    for span in find_strict_spans(text):
        add_span(span, 1.0, True)
    for probability, span in sorted(scored_spans, reverse=True):
        if not any(covered[span.start : span.end]):
            add_span(span, probability, False)
    return sorted(findings, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in spans:
        if end > offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
            offset = end
    return "".join([*parts, text[offset:]])
