from __future__ import annotations

import math
import random
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_multiset
from varve.llm.top_k import quantise, top_k


def brute_force(rows: list[tuple], k: int) -> Counter:
    def is_valid(vector: list | None) -> bool:
        return vector is not None and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and is_valid(vector)
    ]
    vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    expected = Counter()
    for query_id, query in {entry for entry in vectors if entry[0] % 4 == 0}:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        scores = [(-max(1 - 2**63, min(score, 2**63 - 1)), n) for score, n in scores]
        ranked = enumerate(sorted(scores)[:k], 1)
        expected.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        )
    return expected


@pytest.mark.parametrize(
    ("count", "size"), [(400, 0.02), (90, 9.0), (60, 1e6), (3, 1e12)]
)
def test_top_k_matches_brute_force(spark, count, size):
    rng = random.Random(count)
    values = (rng.choice([0, size * rng.uniform(-1, 1)]) for _ in range(6 * count))
    rows = list(enumerate(batched(values, 6)))
    edge_cases = [None, [], [0.0] * 6, [math.nan], [1.0, None], [math.inf], [0.5] * 9]
    rows += [*zip(range(-4, -99, -4), edge_cases), *rows[:2], (None, [1.0])]
    ids, embeddings = zip(*rows)
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embeddings, "key": ids})
    )
    vectors_df = quantise(embeddings_df.repartition(3), 64)
    result_df = top_k(
        vectors_df.filter(F.col("vec_id") % 4 == 0), vectors_df, 10, 40, 50
    )
    assert collect_multiset(result_df, "*") == brute_force(rows, 10)
