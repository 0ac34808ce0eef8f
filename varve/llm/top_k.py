"""Exact top-k inner product search over sparse integer vectors, using term-at-a-time scoring."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm import arrays

_HIT_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score bigint"
_QUERY_BATCH_SIZE = 128
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each `embedding` to a sparse integer vector, returning `vec_id` and `postings`.

    Each posting holds a component's index (`term`) and its `weight`, floor(scale * x). Zero weights
    are omitted. Rows with a null id or vector, or a null or non-finite component, are dropped.
    """

    def is_invalid(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)

    def to_posting(x: Column, term: Column) -> Column:
        return F.struct(
            term.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        )

    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & ~F.exists("embedding", is_invalid)
    )
    postings = F.filter(
        F.transform("embedding", to_posting), lambda entry: entry["weight"] != 0
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), postings.alias("postings"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    query_block: int = 1_024,
    corpus_block: int = 16_384,
) -> DataFrame:
    """Return the `k` corpus vectors with the highest inner product for each query.

    Both inputs use the schema returned by `quantise`. The output has `query_id`, `rank` (1-based),
    `vec_id` and `score`. The inputs are split into blocks of roughly `query_block` and
    `corpus_block` rows. A task holds one block of each, so neither input has to fit in memory.

    Ties are broken by ascending `vec_id`. Rows with the query's own id are excluded; all others
    are candidates, even if they share no term with it. Queries are deduplicated, but each
    duplicate candidate row gets its own rank. Scores that overflow 64 bits are clipped. The result
    is empty if either input is, and other columns are ignored.
    """

    def assign_blocks(df: DataFrame, block_size: int) -> tuple[Column, Column]:
        num_blocks = max(1, math.ceil(df.count() / block_size))
        all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return F.pmod(F.hash("key"), F.lit(num_blocks)), all_block_ids

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        return _search_block(
            _InvertedIndexBlock.of(query_table), _InvertedIndexBlock.of(corpus_table), k
        )

    query_df = queries.select("vec_id", "postings").distinct()
    query_df = query_df.withColumn("key", F.xxhash64("vec_id", "postings"))
    # Unique ids spread duplicate rows across blocks; sorting keeps the ids stable on task retries.
    candidates = corpus.select("vec_id", "postings").sortWithinPartitions(
        "vec_id", "postings"
    )
    candidates = candidates.withColumn("key", F.monotonically_increasing_id())
    query_block_id, all_query_blocks = assign_blocks(query_df, query_block)
    corpus_block_id, all_corpus_blocks = assign_blocks(corpus, corpus_block)
    left = query_df.select(
        "*", query_block_id.alias("row"), all_corpus_blocks.alias("column")
    )
    right = candidates.select(
        "*", all_query_blocks.alias("row"), corpus_block_id.alias("column")
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))

    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = tiles.applyInArrow(search, _HIT_SCHEMA).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _InvertedIndexBlock:
    """Inverted index over vectors sorted by id, mapping each term to row indices and weights."""

    ids: np.ndarray
    keys: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    longest: float

    @classmethod
    def of(cls, vectors: pa.Table) -> _InvertedIndexBlock:
        vectors = vectors.sort_by("vec_id")
        counts = pc.list_value_length(vectors["postings"]).to_numpy()
        postings = pc.list_flatten(vectors["postings"])
        terms, weights = (field.to_numpy() for field in postings.flatten())
        max_norm = math.sqrt(
            arrays.sums(weights.astype(float) ** 2, counts).max(initial=0)
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = arrays.counts_to_group_ids(counts)[order]
        weights = weights[order]
        term_starts, _ = arrays.find_runs(arrays.changes(terms))
        posting_lists = zip(
            np.split(rows, term_starts[1:]), np.split(weights, term_starts[1:])
        )
        by_term = dict(zip(terms[term_starts].tolist(), posting_lists))
        return cls(
            vectors["vec_id"].to_numpy(), vectors["key"].to_numpy(), by_term, max_norm
        )


def _search_block(
    queries: _InvertedIndexBlock, corpus: _InvertedIndexBlock, k: int
) -> pa.Table:
    # The product of the norms bounds every partial sum, so the narrowest dtype that fits is exact.
    bound = max(1, queries.longest) * max(1, corpus.longest)
    safe_dtypes = (
        dt for dt in (np.int16, np.int32, np.int64) if 2 * bound < np.iinfo(dt).max
    )
    dtype = next(safe_dtypes, object)
    hits = [np.zeros((3, 0), np.int64)]
    for offset in range(
        0, len(queries.ids) if len(corpus.ids) else 0, _QUERY_BATCH_SIZE
    ):
        ids = queries.ids[offset : offset + _QUERY_BATCH_SIZE]
        scores = np.zeros((len(corpus.ids), len(ids)), dtype)
        for term in queries.lists.keys() & corpus.lists.keys():
            (query_rows, query_weights), (rows, weights) = (
                queries.lists[term],
                corpus.lists[term],
            )
            start, end = np.searchsorted(query_rows, [offset, offset + len(ids)])
            if start < end:
                batch_weights = np.zeros(len(ids), dtype)
                batch_weights[query_rows[start:end] - offset] = query_weights[
                    start:end
                ].astype(dtype)
                scores[rows] += weights.astype(dtype)[:, None] * batch_weights
        if dtype is object:
            scores = np.clip(scores, _LOWEST + 1, _HIGHEST).astype(np.int64)
        query, row, score = _select_top_k(
            scores.T.copy(), ids[:, None] == corpus.ids, k
        )
        hits.append(np.stack([offset + query, row, score]))
    query, row, score = np.concatenate(hits, axis=1)
    names = ["query_id", "query_key", "vec_id", "score"]
    return pa.table(
        [queries.ids[query], queries.keys[query], corpus.ids[row], score], names
    )


def _select_top_k(
    scores: np.ndarray, exclude_mask: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of the top `k` unmasked scores in each row.

    Ties are broken by ascending column index.
    """
    scores[exclude_mask] = sentinel = np.iinfo(scores.dtype).min
    kth = max(0, scores.shape[1] - k)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, kth], sentinel + 1)
    row, column = np.nonzero(scores >= thresholds[:, None])
    order = np.lexsort([-scores[row, column], row])
    top_indices = order[arrays.concat_ranges(0, np.bincount(row)) < k]
    return (
        row[top_indices],
        column[top_indices],
        scores[row[top_indices], column[top_indices]],
    )
