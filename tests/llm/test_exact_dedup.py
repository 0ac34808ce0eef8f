from __future__ import annotations

from collections import Counter

from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm import exact_dedup
from varve.llm.exact_dedup import find_exact_duplicates


def test_groups_match_brute_force_even_with_saturated_prefilter(spark, monkeypatch):
    prefix = "s" * 1_000_000
    rows = make_edge_case_corpus(1) + [
        (-99, prefix + "a"),
        (-98, prefix + "b"),
        (-97, prefix + "a"),
        (None, "z"),
    ]
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[doc_id, canonical_id, len(group_ids), doc_id == canonical_id] += 1
    assert (
        collect_multiset(find_exact_duplicates(create_documents_df(spark, rows)), "*")
        == expected
    )
    monkeypatch.setattr(exact_dedup, "_SCREEN_KEYS", 1)
    assert (
        collect_multiset(
            find_exact_duplicates(create_documents_df(spark, rows), prefix_chars=1), "*"
        )
        == expected
    )


def test_plan_has_no_python_udfs_and_does_not_shuffle_text(spark, small_lake, capsys):
    find_exact_duplicates(
        spark.read.parquet(f"{small_lake}/documents.parquet")
    ).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert not any(
        keyword in plan_nodes[0] for keyword in ("Python", "Arrow", "Pandas")
    )
    assert not any("text#" in node for node in plan_nodes[1:] if "Exchange" in node)
