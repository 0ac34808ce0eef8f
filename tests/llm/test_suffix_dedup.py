from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    Document,
    TextGenerator,
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm.suffix_dedup import deduplicate_substrings
from varve.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter


def brute_force(rows: list[Document], length: int) -> Counter:
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in rows:
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            window = data[start : start + length]
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    expected = Counter()
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        expected[
            doc_id,
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        ] += 1
    return expected


def test_difference_cover_contains_each_distance_once():
    distances = sorted(
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER if a != b
    )
    assert distances == list(range(1, PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 30, b"\0" * 45]), max_size=14
    )
)
def test_sorts_suffixes_with_long_common_prefixes(parts):
    data = b"".join(parts)
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), bucket_size=16)
    suffix_array = [
        start for bucket in sorter.buckets(np.arange(len(data))) for start in bucket
    ]
    assert suffix_array == sorted(range(len(data)), key=lambda start: data[start:])


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(50, 5_000), (50, 3), (21, 10), (100, 10)]
)
def test_removed_spans_match_brute_force(spark, length, hot_anchor):
    rows = make_edge_case_corpus(length + hot_anchor)
    cleaned_df = deduplicate_substrings(
        create_documents_df(spark, rows), length, hot_anchor
    )
    assert collect_multiset(
        cleaned_df, "doc_id", "removed_spans", "kept_bytes"
    ) == brute_force(rows, length)
    assert collect_multiset(cleaned_df, "variant", "found_2") == {
        ("mine", "mine"): len(rows)
    }


def test_checks_each_occurrence_of_passage_repeated_within_document(spark):
    passage = TextGenerator(1).text(60)
    rows = [
        (1, passage[40:160]),
        (2, f"{passage} | {passage} / {passage}"),
        (3, passage * 2),
    ]
    for hot_anchor in (1, 1_000):
        cleaned_df = deduplicate_substrings(
            create_documents_df(spark, rows), hot_anchor=hot_anchor
        )
        assert collect_multiset(
            cleaned_df, "doc_id", "removed_spans", "kept_bytes"
        ) == brute_force(rows, 50)


def test_long_single_byte_run_is_fully_removed(spark):
    rows = [(1, "a" * 50), (2, "b" + "a" * 2_000_000 + "c")]
    cleaned_df = deduplicate_substrings(create_documents_df(spark, rows))
    assert collect_multiset(cleaned_df, "doc_id", "kept_bytes") == {
        (1, b"a" * 50): 1,
        (2, b"bc"): 1,
    }
