from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import TextGenerator, collect_multiset, create_documents_df
from varve.llm import confirmation
from varve.llm.corpus import Corpus
from varve.llm.minhash import compute_shingle_sets
from varve.sources.scratch import passing_scratch


def test_template_is_joined_once_per_bucket_not_per_document(spark, monkeypatch):
    original_join = confirmation.splittable_join
    join_row_counts = []

    def spy_join(df, *args):
        join_row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(confirmation, "splittable_join", spy_join)
    template = " ".join(f"word{n}" for n in range(100))
    texts_df = Corpus(
        create_documents_df(spark, [(n, f"{template} own{n}") for n in range(400)]),
        False,
    ).texts()
    with passing_scratch(spark, "leads") as scratch:
        candidates = collect_multiset(
            confirmation.find_prefix_candidates(texts_df, 4, 80, scratch),
            "doc_id",
            "other",
        )
    assert candidates == Counter((n, 0) for n in range(1, 400))
    assert max(join_row_counts) <= 400 * 20


def test_prefixes_are_the_rarest_shared_shingles(spark):
    generator = TextGenerator(1)
    original = " ".join(generator.words(60))
    texts = (
        [generator.edited(original, n % 5) for n in range(4)]
        + [""] * 20
        + ["a lone text"]
    )
    shingle_sets = [
        compute_shingle_sets(pa.array([text]), 4)[0].view(np.int64).tolist()
        for text in texts
    ]
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected = Counter(
        (doc_id, shingle, rank)
        for doc_id, shingles in enumerate(shingle_sets)
        for rank, shingle in enumerate(sorted(shingles, key=lambda s: (doc_freq[s], s)))
        if doc_freq[shingle] > 1 and 100 * (len(shingles) - rank) >= 80 * len(shingles)
    )
    texts_df = Corpus(create_documents_df(spark, list(enumerate(texts))), False).texts()
    with passing_scratch(spark, "leads") as scratch:
        actual = collect_multiset(
            confirmation._compute_prefixes(texts_df, 4, 80, scratch),
            "doc_id",
            "shingle",
            "unshared",
        )
    assert actual == expected != Counter()
