"""Encode text to SentencePiece token IDs and decode token IDs back to text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import doc_id, valid_utf8_text
from varve.llm.exchange import Batches
from varve.llm.piece_lattice import BoundedCache, Segmenter
from varve.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from varve.llm.texts import MEGABYTE, split_batches_by_bytes

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
_CONTINUATION_BITS = 0b10


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `token_ids` and `round_trip` flag.

    `round_trip` is true if the tokens decode to the original text. This holds unless the model
    collapses spaces, a character is out of vocabulary, or the text contains U+2581, which
    SentencePiece treats as a space.

    Null text is treated as empty and produces no tokens. Rows are encoded independently and
    without truncation, so null or duplicate document IDs have no effect. Empty input produces an
    empty result, and other columns are ignored.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, 4 * MEGABYTE):
            ids = get_codec().encode(batch["text"])
            round_trip = pc.equal(
                get_codec().decode(ids), batch["text"].cast(pa.binary())
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": round_trip}
            )

    texts_df = docs.select(doc_id(), valid_utf8_text().alias("text"))
    return texts_df.mapInArrow(
        encode_batches, "doc_id bigint, token_ids array<int>, round_trip boolean"
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing column of that name.

    Null lists and control pieces produce no text. Null or out-of-vocabulary IDs are decoded as
    the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(df.sparkSession, model)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            chunks = arrays.slice_by_size(_list_lengths(ids) + 1, MEGABYTE)
            yield pa.concat_arrays([get_codec().decode(ids[chunk]) for chunk in chunks])

    return df.withColumn(
        "text", F.make_valid_utf8(decode_batches("token_ids").cast("string"))
    )


def _broadcast_codec(spark: SparkSession, model: PieceModel) -> Callable[[], _Codec]:
    """Broadcast the model and return a getter that lazily builds one codec per worker.

    Workers reuse broadcast values across tasks, so storing the codec there preserves its word cache.
    """
    broadcast = spark.sparkContext.broadcast({"model": vars(model)})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(PieceModel(**broadcast.value["model"]))
        return broadcast.value["codec"]

    return get_codec


@dataclass
class _Codec:
    """Batch encoder and decoder for a SentencePiece model.

    Text is split into words between any two characters that are never adjacent in a vocabulary
    piece. Words can be segmented independently, so each distinct word is segmented only once.
    """

    model: PieceModel

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.model)

    @cached_property
    def _known_words(self) -> BoundedCache:
        return BoundedCache(self._segmenter, _MAX_CACHED_WORDS)

    @cached_property
    def _separate(self) -> np.ndarray:
        """Lookup table by little-endian byte pair: true if the second byte starts a new word."""
        is_boundary = np.arange(1 << 16) >> 14 != _CONTINUATION_BITS
        for piece, kind in zip(self.model.pieces, self.model.kinds):
            for first, second in pairwise(piece.encode() if kind == NORMAL else b""):
                is_boundary[second << 8 | first] = False
        return is_boundary

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes for each token ID, followed by the variants used at the start of a text."""
        surfaces = self.model.surfaces()
        trimmed = [
            (
                surface.removeprefix(b" ")
                if self.model.leading_space and kind == NORMAL
                else surface
            )
            for surface, kind in zip(surfaces, self.model.kinds)
        ]
        return pa.array(surfaces + trimmed)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, lengths = arrays.from_binary(self._normalised(texts), np.uint8)
        offsets = arrays.counts_to_offsets(lengths)
        byte_pairs = arrays.overlapping(np.insert(data, 0, 0), "<u2")
        is_word_start = self._separate.take(byte_pairs)
        is_word_start[offsets[:-1][lengths > 0]] = True
        word_starts, word_lengths = arrays.find_runs(is_word_start)
        words = pc.dictionary_encode(
            arrays.to_binary(data, word_lengths).view(pa.string())
        )

        cache = self._known_words
        segmenter = self._segmenter
        encoded = [
            cache[word] if len(word) <= _MAX_CACHED_WORD_LENGTH else segmenter(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded_words = pa.array(encoded, pa.binary()).take(words.indices)
        ids, counts = arrays.from_binary(encoded_words, np.int32)
        offsets = arrays.counts_to_offsets(counts)[
            np.searchsorted(word_starts, offsets)
        ]
        # Collapse consecutive unknown characters into a single token.
        unknown_idx = np.flatnonzero(ids == self.model.kinds.index(UNKNOWN))
        redundant_idx = np.setdiff1d(
            unknown_idx[1:][np.diff(unknown_idx) == 1], offsets
        )
        offsets -= np.searchsorted(redundant_idx, offsets)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, redundant_idx))

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.model.squeeze_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), "  +", " ")
        if self.model.leading_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def decode(self, token_lists: pa.Array) -> pa.Array:
        kinds = np.array(self.model.kinds)
        counts = _list_lengths(token_lists)
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(kinds)), ids, self.model.kinds.index(UNKNOWN)
        )
        non_control_idx = np.flatnonzero((kinds != CONTROL)[ids])
        offsets = np.searchsorted(non_control_idx, arrays.counts_to_offsets(counts))
        ids[non_control_idx[offsets[:-1][np.diff(offsets) > 0]]] += len(kinds)
        data, sizes = arrays.from_binary(self._surfaces.take(ids), np.uint8)
        return arrays.to_binary(data, arrays.sums(sizes, counts))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
