"""How the operators see a table of documents, and how their findings get back to its rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.arrays import changes, counts_to_offsets, find_runs

DOCUMENT_KEY = ("doc_id", "variant")
SPANS_TYPE = "array<struct<start: int, end: int>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id bigint, variant int, spans {SPANS_TYPE}"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """The column `text`, with null read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """`whole_text` with U+FFFD in place of any bytes that aren't UTF-8."""
    return F.make_valid_utf8(text_or_empty())


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class Corpus:
    """Documents, named and ranked by `doc_id` and then by `variant`.

    Rows with the same id and text are one document and get the same result. Where ids repeat,
    `variant` is a hash of the text that tells their documents apart. A row without an id has no
    rank, and is compared with no other.
    """

    docs: DataFrame
    ids_repeat: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Reads the ids, to spare all shuffles the hash when they are unique."""
        ids, distinct = docs.agg(F.count("doc_id"), F.count_distinct("doc_id")).first()
        return cls(docs, distinct < ids)

    @property
    def variant(self) -> Column:
        return F.hash(text_or_empty()) if self.ids_repeat else F.lit(0)

    def texts(self) -> DataFrame:
        """`doc_id`, `variant` and `text` of every row."""
        return self.docs.select(
            doc_id(), self.variant.alias("variant"), text_or_empty().alias("text")
        )

    def ranked(self) -> DataFrame:
        """The `texts` that have an id, in order within each partition.

        A task that is run again therefore gets the same batches, even after a shuffle.
        """
        return (
            self.texts()
            .filter(F.col("doc_id").isNotNull())
            .sortWithinPartitions(*DOCUMENT_KEY)
        )

    def size(self) -> int:
        """The bytes of all texts. Runs a job."""
        return self.docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0

    def with_finding(self, findings: DataFrame, name: str) -> DataFrame:
        """All rows of `docs`, with the third column of `findings` as `name`; null without one."""
        their_id, their_variant, value = [
            get_unused_column_name(self.docs, f"found_{n}") for n in range(3)
        ]
        # Findings grow with the corpus, so they are never broadcast; and texts need no sorting.
        theirs = findings.toDF(their_id, their_variant, value).hint("shuffle_hash")
        # Rows without an id match nothing, and are spread over all tasks by their text.
        our_id = F.coalesce(doc_id(), F.xxhash64(text_or_empty()))
        same = (our_id == F.col(their_id)) & (self.variant == F.col(their_variant))
        joined = self.docs.join(theirs, same & F.col("doc_id").isNotNull(), "left")
        return joined.withColumn(name, F.col(value)).drop(
            their_id, their_variant, value
        )


def deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Leave out the repeated rows of a partition that is in order."""
    previous = None
    for batch in filter(len, batches):
        ids, variants = (batch[name].to_numpy() for name in DOCUMENT_KEY)
        fresh = changes(ids, variants)
        fresh[0], previous = (ids[0], variants[0]) != previous, (ids[-1], variants[-1])
        yield batch if fresh.all() else batch.filter(fresh)


def get_document_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, np.ndarray]:
    """The `doc_id` and `variant` of some rows of a batch."""
    return {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}


def sort_by_text_position(found: np.ndarray) -> np.ndarray:
    """Sort records by document and `start`."""
    return found.take(np.lexsort([found["start"], found["variant"], found["doc_id"]]))


def count_records_per_document(
    found: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The documents of records in text order, and how many records each has."""
    firsts, counts = find_runs(changes(found["doc_id"], found["variant"]))
    return {name: found[name][firsts] for name in DOCUMENT_KEY}, counts


def build_span_batch(firsts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """`DOCUMENT_SPANS` from the records with which spans begin, and their ends."""
    documents, counts = count_records_per_document(firsts)
    bounds = [firsts["start"].astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.record_batch(
        {
            **documents,
            "spans": pa.ListArray.from_arrays(counts_to_offsets(counts), spans),
        }
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """What is left of a text without some ordered, disjoint ranges of its UTF-8 bytes."""

    def gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        kept = F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )
        return F.array_join(kept, "")

    # As the variable of a lambda, the text is turned into bytes once instead of once per span.
    cut = F.transform(F.array(text.cast("binary")), gaps)[0]
    return F.when(F.size(spans) > 0, cut).otherwise(text)
