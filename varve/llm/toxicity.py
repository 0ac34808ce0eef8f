"""Score text toxicity with a bag-of-subwords model (Joulin et al., 2017; Bojanowski et al., 2017).

A word's embedding is the sum of its character n-gram embeddings, so an out-of-vocabulary spelling
still shares most of its n-grams with words seen in training. A text's embedding is the mean of its
word embeddings, which a linear softmax layer maps to a probability. Both layers are trained jointly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm import arrays
from varve.llm.corpus import doc_id, valid_utf8_text
from varve.llm.exchange import Batches, summarise_cells
from varve.llm.texts import MEGABYTE, split_batches_by_bytes, slice_texts_by_bytes
from varve.sources.scratch import materialize, passing_scratch

_NGRAM_LENGTHS = range(3, 9)
_HASH_BUCKET_BITS = 22
_MIN_DOC_FREQ = 3
_DOC_FREQ_DTYPE = np.dtype([("cell", "i4"), ("holders", "f4", 2)])
# Added to every text's word count so that a single word can't dominate a very short text.
_LENGTH_SMOOTHING_WORDS = 60
# A two-class softmax depends only on the margin: the toxic logit minus the clean logit.
_CLASS_CONTRAST = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most `examples_per_class` labelled documents are sampled per class, by a hash of their id.
    Only n-grams whose frequency differs significantly between the classes get an embedding; the
    millions of others would only cause overfitting.
    """

    examples_per_class: int = 10_000
    dimensions: int = 8
    epochs: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    `embeddings` has one row per hash in the sorted `ngrams`; `weights` has one column per class.
    """

    ngrams: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on `docs` joined on `doc_id` to `labels`, whose `toxic` column is 1 or 0.

        Null labels and ids are ignored, and conflicting labels resolve to toxic. Unless both
        classes have examples, every text gets the same score, which is 0.5 if there are no
        examples at all.
        """
        with passing_scratch(docs.sparkSession, "examples") as scratch:
            examples = materialize(
                _sample_training_examples(docs, labels, config), scratch
            ).rows
            ngrams, feature_scales = _select_informative_ngrams(examples)
            targets, doc_word_matrix, word_ngram_matrix = _build_training_matrices(
                examples, ngrams
            )

        # Scaling an n-gram down regularises it more, which limits the effect of spurious features.
        word_ngram_matrix = word_ngram_matrix._replace(
            values=feature_scales[word_ngram_matrix.columns]
        )
        arrays.release_freed_memory()
        embeddings, weights, bias = _fit_with_adam(
            doc_word_matrix, word_ngram_matrix, targets, config
        )
        del doc_word_matrix, word_ngram_matrix
        arrays.release_freed_memory()
        return cls(ngrams, embeddings * feature_scales[:, None], weights, bias)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each row's full `text` is toxic.

        Null and empty texts score the same as a text with no informative n-grams. The score
        depends only on the row's text, whatever its length, so duplicate rows get equal scores.
        Other columns pass through, and empty input gives empty output.
        """
        ngrams = self.ngrams
        bias = self.bias @ _CLASS_CONTRAST
        ngram_margins = self.embeddings @ self.weights @ _CLASS_CONTRAST

        @F.arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = _build_bucket_mask(_cells(ngrams))
            for batch in batches:
                scores = np.empty(len(batch))
                for chunk in slice_texts_by_bytes(batch, 4 * MEGABYTE):
                    doc_indices, word_ids, words = _tokenize(batch[chunk])
                    word_margins = _build_word_ngram_matrix(
                        words, ngrams, bucket_mask
                    ).times(ngram_margins)
                    lengths = np.bincount(doc_indices, minlength=len(batch[chunk]))
                    margins = _rates_per_hundred_words(
                        arrays.sums(word_margins[word_ids], lengths), lengths
                    )
                    scores[chunk] = _toxic_probability(margins + bias)
                yield pa.array(scores)

        return docs.withColumn(output_col, score_toxicity(valid_utf8_text()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    doc_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
        .limit(config.examples_per_class)
        for label in (0, 1)
    )
    texts = docs.select(doc_id(), valid_utf8_text().alias("text"))
    sampled_df = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    return sampled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's document index, each token's vocabulary index, and the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    doc_indices = arrays.counts_to_group_ids(pc.list_value_length(tokens).to_numpy())
    return doc_indices, encoded.indices.to_numpy(), encoded.dictionary


def _hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and n-gram hashes for each n-gram length, padding words as `<word>`."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    padded = pc.binary_join_element_wise("<", normalised, ">", "")
    joined = arrays.from_binary(padded, np.uint8)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    word_ids = arrays.counts_to_group_ids(lengths)
    remaining = -arrays.concat_ranges(-lengths, lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, _NGRAM_LENGTHS.stop):
        next_chars = code_points[length - 1 :]
        hashes[: len(next_chars)] += next_chars
        hashes *= arrays.GOLDEN_GAMMA
        if length in _NGRAM_LENGTHS:
            within_word = remaining >= length
            yield word_ids[within_word], hashes[within_word]


def _cells(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 64 - _HASH_BUCKET_BITS).view(np.int64)


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _HASH_BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


def _select_informative_buckets(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets with a positive log-ratio score, and each class's share of all counts."""

    def emit_bucket_counts(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, MEGABYTE // 2):
            doc_indices, word_ids, words = _tokenize(batch["text"])
            doc_indices, word_ids = _distinct_pairs(doc_indices, word_ids)
            labels = batch["toxic"].to_numpy().astype(np.int64)
            for token_indices, ngrams in _hash_char_ngrams(words.take(word_ids)):
                bucket_docs, buckets = _distinct_pairs(
                    doc_indices[token_indices], _cells(ngrams)
                )
                yield buckets << 1 | labels[bucket_docs], 1

    def filter_frequent_buckets(offset: int, counts: np.ndarray) -> pa.RecordBatch:
        doc_freqs = counts.reshape(-1, 2)
        frequent = np.flatnonzero(doc_freqs.sum(axis=1) >= _MIN_DOC_FREQ)
        records = arrays.make_records(
            _DOC_FREQ_DTYPE,
            len(frequent),
            cell=offset // 2 + frequent,
            holders=doc_freqs[frequent],
        )
        clean, toxic = doc_freqs.sum(axis=0, dtype=np.float64)
        return pa.record_batch(
            {"clean": [clean], "toxic": [toxic], "held": [records.tobytes()]}
        )

    def filter_informative_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch["held"]:
                records = np.frombuffer(block.as_py(), _DOC_FREQ_DTYPE)
                buckets = records["cell"][
                    _log_ratio_score(records["holders"].T, class_shares) > 0
                ]
                yield pa.record_batch({"cell": buckets})

    schema = "clean double, toxic double, held binary"
    summaries = summarise_cells(
        examples,
        2 << _HASH_BUCKET_BITS,
        emit_bucket_counts,
        filter_frequent_buckets,
        schema,
    )
    with passing_scratch(examples.sparkSession, "cells") as scratch:
        stored = materialize(
            summaries, scratch, clean=F.sum("clean"), toxic=F.sum("toxic")
        )
        totals = 1 + np.array(
            [[stored.figures[name] or 0] for name in ("clean", "toxic")]
        )
        class_shares = totals / totals.sum()
        selected = (
            stored.rows.select("held")
            .mapInArrow(filter_informative_buckets, "cell int")
            .toArrow()
        )
    return selected["cell"].to_numpy(), class_shares


def _select_informative_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-grams with a positive log-ratio score, and their max-normalised scores."""
    buckets, class_shares = _select_informative_buckets(examples)

    def count_doc_freqs(batches: Batches) -> Batches:
        bucket_mask = _build_bucket_mask(buckets)
        for batch in split_batches_by_bytes(batches, MEGABYTE):
            doc_indices, word_ids, words = _tokenize(batch["text"])
            doc_indices, word_ids = _distinct_pairs(doc_indices, word_ids)
            candidates, counts = _filter_ngrams(words, bucket_mask)
            ngrams, inverse = np.unique(candidates, return_inverse=True)
            ngram_ids = inverse[
                arrays.concat_ranges(
                    arrays.counts_to_offsets(counts)[word_ids], counts[word_ids]
                )
            ]
            doc_indices, ngram_ids = _distinct_pairs(
                np.repeat(doc_indices, counts[word_ids]), ngram_ids
            )
            ngram_class_ids = 2 * ngram_ids + batch["toxic"].to_numpy()[doc_indices]
            clean, toxic = (
                np.bincount(ngram_class_ids, minlength=2 * len(ngrams)).reshape(-1, 2).T
            )
            yield pa.record_batch(
                {"ngram": ngrams.view(np.int64), "clean": clean, "toxic": toxic}
            )

    partial_counts = examples.mapInArrow(
        count_doc_freqs, "ngram bigint, clean bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("ngram").sum("clean", "toxic").toArrow()
    ngrams, *doc_freqs = (column.to_numpy() for column in totals.columns)
    # Rescore per n-gram: some only passed because of a bucket collision with an informative one.
    ngrams, scores = ngrams.view(np.uint64), _log_ratio_score(
        np.array(doc_freqs), class_shares
    )
    order = np.argsort(ngrams)
    selected = order[scores[order] > 0]
    return ngrams[selected], scores[selected] / scores.max(initial=0)


def _log_ratio_score(doc_freqs: np.ndarray, class_shares: np.ndarray) -> np.ndarray:
    """Return the absolute log ratio of the two class rates, minus two standard errors."""
    smoothed = doc_freqs + 4 * class_shares
    clean_log_rate, toxic_log_rate = np.log(smoothed / class_shares)
    lower_bound = np.abs(toxic_log_rate - clean_log_rate) - 2 * np.sqrt(
        (1 / smoothed).sum(axis=0)
    )
    return lower_bound * (doc_freqs.sum(axis=0) >= _MIN_DOC_FREQ)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[arrays.changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _filter_ngrams(
    words: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams whose bucket is set in `bucket_mask`, grouped by word, and per-word counts."""
    matches = [
        (word[hit := bucket_mask[_cells(ngram)]], ngram[hit])
        for word, ngram in _hash_char_ngrams(words)
    ]
    word_ids, ngrams = map(np.concatenate, zip(*matches))
    return ngrams[np.argsort(word_ids, kind="stable")], np.bincount(
        word_ids, minlength=len(words)
    )


def _rates_per_hundred_words(totals: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Convert per-text totals to rates per hundred words, with length smoothing."""
    return 100 * totals / (word_counts + _LENGTH_SMOOTHING_WORDS)


class _SparseMatrix(NamedTuple):
    """CSR-style sparse matrix with `width` columns and `counts[i]` stored values in row `i`."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return arrays.sums(vector[self.columns] * self.values, self.counts)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.counts) * self.values, self.width
        )


def _build_word_ngram_matrix(
    words: pa.Array, ngrams: np.ndarray, bucket_mask: np.ndarray
) -> _SparseMatrix:
    """Count each of the sorted `ngrams` in each word; `bucket_mask` must mark their buckets."""
    candidates, counts = _filter_ngrams(words, bucket_mask)
    columns = np.searchsorted(ngrams, candidates)
    is_known = ngrams.take(columns, mode="clip") == candidates
    counts = arrays.sums(is_known.astype(np.int64), counts)
    columns = columns[is_known]
    return _SparseMatrix(counts, columns, np.ones(len(columns)), len(ngrams))


def _build_training_matrices(
    examples: DataFrame, ngrams: np.ndarray
) -> tuple[np.ndarray, _SparseMatrix, _SparseMatrix]:
    """Return the labels, the document-by-word rate matrix and the word-by-n-gram count matrix.

    Their product, the document-by-n-gram rate matrix, is many times larger and is never
    materialized. Words that contain the same selected `ngrams` are treated as one word.
    """

    def extract_features(batches: Batches) -> Batches:
        bucket_mask = _build_bucket_mask(_cells(ngrams))
        names = ["key", "toxic", "parts", "rates"]
        for batch in split_batches_by_bytes(batches, 2 * MEGABYTE):
            doc_indices, word_ids, words = _tokenize(batch["text"])
            counts, columns, *_ = _build_word_ngram_matrix(words, ngrams, bucket_mask)
            keys = arrays.sums(arrays.mix64(columns), counts).view(np.int64)
            keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            word_ngrams = arrays.to_binary(columns.astype(np.int32), counts).take(
                first_indices
            )
            null_labels, null_rates = (
                pa.nulls(len(keys), dtype) for dtype in (pa.int32(), pa.binary())
            )
            yield pa.record_batch([keys, null_labels, word_ngrams, null_rates], names)

            pairs = (doc_indices << 32 | inverse[word_ids])[counts[word_ids] > 0]
            pairs, occurrences = np.unique(pairs, return_counts=True)
            pair_docs, pair_words = np.divmod(pairs, 1 << 32)
            rates = _rates_per_hundred_words(
                occurrences, np.bincount(doc_indices)[pair_docs]
            ).astype(np.float32)
            pairs_per_doc = np.bincount(pair_docs, minlength=len(batch))
            doc_features = [
                arrays.to_binary(values, pairs_per_doc)
                for values in (keys[pair_words], rates)
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["toxic"], *doc_features], names
            )

    features_df = examples.mapInArrow(
        extract_features, "key bigint, toxic int, parts binary, rates binary"
    )
    is_word = F.col("toxic").isNull()
    vocab = (
        features_df.filter(is_word)
        .select("key", "parts")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    columns, counts = arrays.from_binary(vocab["parts"], np.int32)
    word_ngram_matrix = _SparseMatrix(
        counts, columns.astype(np.int64), np.ones(len(columns)), len(ngrams)
    )

    doc_features = features_df.filter(~is_word).toArrow().sort_by("key")
    keys, counts = arrays.from_binary(doc_features["parts"], np.int64)
    rates, _ = arrays.from_binary(doc_features["rates"], np.float32)
    doc_word_matrix = _SparseMatrix(
        counts, np.searchsorted(vocab["key"].to_numpy(), keys), rates, len(vocab)
    )
    return doc_features["toxic"].to_numpy(), doc_word_matrix, word_ngram_matrix


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of the toxic class."""
    return np.exp(-np.logaddexp(0, -margins))


def _fit_with_adam(
    doc_word_matrix: _SparseMatrix,
    word_ngram_matrix: _SparseMatrix,
    targets: np.ndarray,
    config: TrainingConfig,
) -> list[np.ndarray]:
    """Minimise cross-entropy loss with Adam and return the embeddings, weights and bias."""
    rng = np.random.default_rng(config.seed)
    shapes = (word_ngram_matrix.width, config.dimensions), (config.dimensions, 2)
    embeddings, weights = (rng.normal(0, 0.01, shape) for shape in shapes)
    parameters = [embeddings, weights, bias := np.zeros(2)]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for epoch in range(config.epochs):
        margin_weights = weights @ _CLASS_CONTRAST
        margins = (
            doc_word_matrix.times(word_ngram_matrix.times(embeddings @ margin_weights))
            + bias @ _CLASS_CONTRAST
        )
        errors = (_toxic_probability(margins) - targets) / max(1, len(targets))
        ngram_gradient = word_ngram_matrix.transposed_times(
            doc_word_matrix.transposed_times(errors)
        )
        gradients = [
            np.outer(ngram_gradient, margin_weights) + config.weight_decay * embeddings,
            np.outer(ngram_gradient @ embeddings, _CLASS_CONTRAST)
            + config.weight_decay * weights,
            errors.sum() * _CLASS_CONTRAST,
        ]
        learning_rate = config.learning_rate * (1 - epoch / config.epochs)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
    return parameters
