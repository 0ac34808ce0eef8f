from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    Document,
    TextGenerator,
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm import arrays, confirmation, links
from varve.llm.confirmation import SimilarityVerifier
from varve.llm.minhash import LshForest, compute_shingle_sets
from varve.llm.near_dedup import NearDuplicateDetector

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows: list[Document], shingle_size: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            set_a
            and None not in (id_a, id_b)
            and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    )


@pytest.mark.parametrize(
    ("length", "slice_documents", "few_blocks"), [(5, 500, 32), (4, 12, 32), (3, 30, 0)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, length, slice_documents, few_blocks
):
    monkeypatch.setattr(links, "_LINKS_PER_TASK", 20 * slice_documents)
    monkeypatch.setattr(confirmation, "_FEW_BLOCKS", few_blocks)
    generator = TextGenerator(length)
    base = generator.text(120)
    chain = [generator.text(100)]
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 2))
    cluster = [generator.edited(base, edits % 6) for edits in range(150)]
    rows = make_edge_case_corpus(length) + list(enumerate(cluster + chain, 10_000))
    groups_df = NearDuplicateDetector(length, slice_documents=slice_documents).groups(
        create_documents_df(spark, rows)
    )
    assert collect_multiset(groups_df, *COLUMNS) == brute_force(rows, length)


def test_large_candidate_groups_with_sparse_matches_scale_linearly(spark, monkeypatch):
    def make_text(prefix: object, count: int) -> str:
        return " ".join(f"{prefix}-{i}" for i in range(count))

    def record_load(self, members, tile, load):
        loads.append(load)
        return original_method(self, members, tile, load)

    loads = []
    original_method = SimilarityVerifier._links_in_tiles
    monkeypatch.setattr(SimilarityVerifier, "_links_in_tiles", record_load)
    original = make_text("original", 100)
    template = make_text("template", 100)
    similar_to_original_only = [
        f"{original} {make_text(f'copy{n}', 14)}" for n in range(400)
    ]
    similar_within_pair_only = [
        f"{template} {make_text(f'pair{n // 2}', 14)} {n}" for n in range(400)
    ]
    rows = TextGenerator(1).numbered(
        [original, *similar_to_original_only, *similar_within_pair_only]
    )
    groups_df = NearDuplicateDetector(slice_documents=10).groups(
        create_documents_df(spark, rows)
    )
    assert collect_multiset(groups_df, *COLUMNS) == brute_force(rows, 5)
    assert 10 * sum(loads) < 4 * len(rows)


def test_finds_pair_separated_by_longer_documents_in_every_lsh_tree(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}-{i}" for i in range(count))

    def compute_labels(texts: list[str]) -> np.ndarray:
        signatures = forest.signatures(*compute_shingle_sets(pa.array(texts), 1))[
            "signature"
        ]
        return arrays.from_binary(signatures, np.uint16)[0].reshape(
            len(texts), forest.trees, -1
        )

    forest = LshForest()
    rng = np.random.default_rng(1)
    passage = make_text("passage", 100)
    pairs = (
        [f"{passage} {make_text(f'{side}{n}', 12)}" for side in "ab"]
        for n in range(1_000)
    )
    pair = next(
        pair for pair in pairs if np.not_equal(*compute_labels(pair)).any(axis=1).all()
    )
    fillers = np.array(make_text("filler", 3_000).split())
    longer_texts = []
    # In each tree, make each text of the pair collide with 20 longer texts that share its label.
    for text in pair:
        preserves_label = (
            compute_labels([f"{text} {word}" for word in fillers])
            == compute_labels([text])
        ).all(axis=2)
        for mask in preserves_label.T.repeat(20, axis=0):
            longer_texts.append(
                " ".join([text, *rng.choice(fillers[mask], 400, replace=False)])
            )
    rows = list(enumerate(pair + longer_texts))
    dropped_df = (
        NearDuplicateDetector(shingle_words=1)
        .groups(create_documents_df(spark, rows))
        .filter("NOT kept")
    )
    assert collect_multiset(dropped_df, "doc_id", "component_id") == Counter([(1, 0)])


def test_finds_all_pairs_at_threshold_and_none_below(spark):
    rows = []
    for pair in range(600):
        words = [f"{pair}-{i}" for i in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    dropped_df = (
        NearDuplicateDetector()
        .groups(create_documents_df(spark, rows))
        .filter("NOT kept")
    )
    assert sorted(row.doc_id for row in dropped_df.collect()) == list(
        range(1, 1_200, 4)
    )


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    text = TextGenerator(1).text(200_000)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, ""),
        (5, ""),
        (None, "a"),
        (None, "a"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "dropped") == Counter(
        (n, "mine") for n in (2, 4, 5, None, None)
    )
