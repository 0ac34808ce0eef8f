"""Remove lines that are near-duplicates of an earlier line in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import (
    DOCUMENT_KEY,
    Corpus,
    get_document_keys,
    deduplicate_sorted_batches,
)
from varve.llm.exchange import Batches, SeenKeyCache, count_cells
from varve.llm.set_join import (
    SET_SCHEMA,
    JaccardThreshold,
    PrefixIndex,
    build_set_signatures,
    hash_tokens_to_slots,
)
from varve.llm.texts import MEGABYTE, TokenizedBatch, lower_case, split_batches_by_bytes
from varve.operators.exclusion import KeySet
from varve.operators.joins import splittable_join
from varve.sources.folder import Folder
from varve.sources.scratch import MaterializedRows, materialize, passing_scratch

# `place` packs the document variant (high 32 bits) and line number (low 32 bits) into a sort key.
_LINE_KEY = ["doc_id", "place"]
_EARLIER_LINE_KEY = ["earlier_id", "earlier_place"]


def remove_similar_lines(
    docs: DataFrame,
    threshold_percent: int = 80,
    name: str = "removed_lines",
    frequency_bits: int = 22,
    bucket_size: int = 300_000,
) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line is at least `threshold_percent`.

    Lines are split on line feeds and compared as sets of lower-cased words. They are ordered by
    `doc_id`, then line number; a removed line can still match later ones. The result is exact.
    Word frequencies are counted in 2^`frequency_bits` cells, and each task holds about
    `bucket_size` postings; both settings only affect speed and memory.

    Every row is returned with the remaining lines in `text` and the zero-based numbers of the
    removed lines in column `name`, which is overwritten if it exists. Null texts, blank lines and
    rows with a null id are unchanged. Duplicate rows count as one document and get the same
    result. Lines of any length are compared in full, other columns pass through, and empty input
    gives an empty result.
    """
    if not 0 < threshold_percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    corpus = Corpus.of(docs)
    threshold = JaccardThreshold(threshold_percent)
    num_cells = 1 << frequency_bits
    with passing_scratch(docs.sparkSession, "lines") as scratch:
        lines = materialize(
            _build_line_sets(
                corpus, _estimate_word_frequencies(corpus, num_cells), threshold
            ),
            scratch,
        ).rows
        distinct_lines = lines.filter(~F.col("copy")).drop("copy")
        index = PrefixIndex(distinct_lines, threshold, num_cells, bucket_size)

        # Verify each line's best candidate first, since that resolves most lines with a match.
        likely_pairs = materialize(index.likely_pairs(), scratch)
        matched = _verify_candidate_pairs(likely_pairs, corpus, threshold, scratch)
        unresolved = (
            likely_pairs.rows.select(*_LINE_KEY)
            .distinct()
            .join(matched, _LINE_KEY, "left_anti")
        )
        unresolved = materialize(unresolved, scratch)
        if unresolved.count:
            probes = KeySet(unresolved.rows, _LINE_KEY, unresolved.count).matching(
                distinct_lines
            )
            remaining_pairs = materialize(
                index.all_pairs(materialize(probes, scratch).rows), scratch
            )
            matched = matched.union(
                _verify_candidate_pairs(remaining_pairs, corpus, threshold, scratch)
            )

        removed = lines.filter("copy").select(*_LINE_KEY).union(matched)
        removed_by_doc = materialize(_group_line_numbers_by_document(removed)).rows
    line_numbers = F.coalesce(name, F.array().cast("array<int>"))
    annotated = corpus.with_finding(removed_by_doc, name)
    return annotated.withColumns(
        {"text": _remove_lines(line_numbers), name: line_numbers}
    )


def _estimate_word_frequencies(corpus: Corpus, num_cells: int) -> np.ndarray:
    """Return the corpus-wide word frequency of each hash cell, log-scaled to the range 0-255."""

    def extract_cells(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, MEGABYTE // 4):
            yield hash_tokens_to_slots(
                TokenizedBatch.of(lower_case(batch["text"])).hashes(), num_cells
            ), 1

    def to_log_scale(counts: np.ndarray) -> np.ndarray:
        return np.minimum(6 * np.log2(counts + 1), 255).astype(np.uint8)

    return count_cells(
        corpus.texts().select("text"), num_cells, extract_cells, to_log_scale
    )


def _build_line_sets(
    corpus: Corpus, frequencies: np.ndarray, threshold: JaccardThreshold
) -> DataFrame:
    """Build a `SET_SCHEMA` row per non-blank line, with `copy` flagging repeats of a word set."""
    frequencies_bc = corpus.docs.sparkSession.sparkContext.broadcast(frequencies)

    def compute_signatures(batches: Batches) -> Batches:
        seen_before = SeenKeyCache(arrays.DIGEST_DTYPE, 1 << 16)
        for batch in split_batches_by_bytes(
            deduplicate_sorted_batches(batches), MEGABYTE // 2
        ):
            words = TokenizedBatch.of(lower_case(batch["text"]))
            hashes, (counts, lines_per_text) = words.hashes(), words.lines()
            frequency = frequencies_bc.value[
                hash_tokens_to_slots(hashes, len(frequencies_bc.value))
            ].astype(np.uint64)
            tokens, sizes = arrays.sort_and_deduplicate_groups(
                frequency << 56 | hashes << 8 >> 8, counts[counts > 0]
            )
            doc_keys = get_document_keys(
                batch, arrays.counts_to_group_ids(lines_per_text)[counts > 0]
            )
            line_numbers = arrays.concat_ranges(0, lines_per_text)[counts > 0]
            digests = arrays.compute_set_digests(tokens, sizes)
            yield pa.record_batch(
                {
                    "doc_id": doc_keys["doc_id"],
                    "place": doc_keys["variant"].astype(np.int64) << 32 | line_numbers,
                    **build_set_signatures(tokens, sizes, threshold),
                    "digest": arrays.to_binary(digests),
                    "copy": seen_before(digests),
                }
            )

    lines = corpus.ranked().mapInArrow(
        compute_signatures, f"{SET_SCHEMA}, digest binary, copy boolean"
    )
    # Salt duplicates already flagged within their task, so a frequent line doesn't become a hot key.
    salt = F.when(F.col("copy"), F.hash(*_LINE_KEY)).otherwise(0)
    digest_window = Window.partitionBy("digest", salt).orderBy(*_LINE_KEY)
    ranked = lines.withColumn(
        "copy", F.col("copy") | (F.rank().over(digest_window) > 1)
    )
    return ranked.drop("digest").withColumn(
        "prefix", F.when(~F.col("copy"), F.col("prefix"))
    )


def _verify_candidate_pairs(
    pairs: MaterializedRows,
    corpus: Corpus,
    threshold: JaccardThreshold,
    scratch: Folder,
) -> DataFrame:
    """Return the later line's key for pairs whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_similar(lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        sizes = np.zeros((3, len(lines)), np.int64)
        for row, pair in enumerate(zip(lower_case(lines), lower_case(earlier_lines))):
            words, earlier_words = (
                set(line.as_buffer().to_pybytes().split()) for line in pair
            )
            sizes[:, row] = len(words & earlier_words), len(words), len(earlier_words)
        return pa.array(threshold.holds(*sizes))

    candidates = pairs.rows.filter(F.col("earlier_id").isNotNull())
    line_keys = candidates.select(*_LINE_KEY).union(
        candidates.select(*_EARLIER_LINE_KEY)
    )
    texts = KeySet(line_keys.select("doc_id"), ["doc_id"], 2 * pairs.count).matching(
        corpus.texts()
    )
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    position = F.shiftleft(F.col("variant").cast("bigint"), 32) + F.col("number")
    lines = lines.select("doc_id", position.alias("place"), "line")
    lines = KeySet(line_keys, _LINE_KEY, 2 * pairs.count).matching(lines)
    lines = materialize(lines.distinct(), scratch).rows
    candidates = splittable_join(candidates, lines, _LINE_KEY, "inner")
    candidates = splittable_join(
        candidates,
        lines.toDF(*_EARLIER_LINE_KEY, "earlier_line"),
        _EARLIER_LINE_KEY,
        "inner",
    )
    matches = candidates.filter(is_similar("line", "earlier_line"))
    return materialize(matches.select(*_LINE_KEY).distinct(), scratch).rows


def _group_line_numbers_by_document(lines: DataFrame) -> DataFrame:
    variant = F.shiftright("place", 32).cast("int").alias("variant")
    line_number = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    return lines.groupBy("doc_id", variant).agg(
        F.sort_array(F.collect_set(line_number)).alias("lines")
    )


def _remove_lines(line_numbers: Column) -> Column:
    def concat_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    text = F.col("text").cast("string")
    cleaned = F.transform(F.array(F.split(text, "\n")), concat_remaining_lines)[0]
    return F.when(F.size(line_numbers) > 0, cleaned).otherwise(text)
