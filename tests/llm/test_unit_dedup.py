from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.support import (
    Document,
    TextGenerator,
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm.unit_dedup import UNITS, deduplicate_text_units

SPLIT_PATTERNS = {
    "paragraph": rb"\s*\n\s*\n\s*",
    "line": rb"\s*\n\s*",
    "clause": rb"\s*\n\s*|(?<=[.,;:!?])\s+",
}


def brute_force(rows: list[Document], unit: str) -> Counter:
    seen, retained_words = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        units, data, end = [], text.encode(), 0
        for part in filter(None, re.split(SPLIT_PATTERNS[unit], data.strip())):
            words = tuple(part.decode().lower().encode().split())
            start = data.index(part, end)
            end = start + len(part)
            units.append((words in seen, start, end))
            seen.add(words)
        retained_words[doc_id] = []
        for is_duplicate, run in groupby(units, lambda entry: entry[0]):
            _, starts, ends = zip(*run)
            passage = data[starts[0] : ends[-1]]
            if not is_duplicate or len(passage) < 50:
                retained_words[doc_id] += passage.split()
    return Counter(
        (doc_id, tuple(retained_words.get(doc_id, (text or "").encode().split())))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("unit", UNITS)
def test_retained_words_match_brute_force(spark, unit):
    original_texts = dict(make_edge_case_corpus(1))
    rows = list(original_texts.items())
    rows += [*rows[:9], (None, rows[0][1])]
    deduped_rows = deduplicate_text_units(
        create_documents_df(spark, rows), unit
    ).collect()
    actual = Counter(
        (row.doc_id, tuple((row.text or "").encode().split())) for row in deduped_rows
    )
    assert actual == brute_force(rows, unit)
    for row in filter(lambda row: row.removed_spans, deduped_rows):
        data = bytearray(original_texts[row.doc_id].encode())
        for start, end in reversed(row.removed_spans):
            del data[start:end]
        assert data.decode() == row.text


def test_preserves_line_breaks_and_short_duplicates(spark):
    passage = "This made-up sentence is long enough to count as a passage."
    rows = [
        (1, f"Hello.\n{passage}"),
        (2, f"One.\n{passage.upper()}\nTwo."),
        (3, f"Three. {passage}\nFour.\nHello."),
        (4, passage.replace(" ", "  ")),
        (5, None),
    ]
    deduped_df = deduplicate_text_units(create_documents_df(spark, rows))
    expected = [
        rows[0],
        (2, "One.\nTwo."),
        (3, "Three. \nFour.\nHello."),
        (4, ""),
        (5, None),
    ]
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = " ".join(TextGenerator(2).words(300_000))
    deduped_df = deduplicate_text_units(
        create_documents_df(spark, [(1, f"a\n{passage}"), (1, f"b\n{passage}")])
    )
    assert sorted(len(row.removed_spans) for row in deduped_df.collect()) == [0, 1]


def test_removes_duplicate_list_of_short_clauses(spark):
    item_list = ", ".join(f"item{i}" for i in range(60))
    rows = [(1, item_list), (2, f"Before.\n{item_list}\nAfter."), (3, item_list)]
    deduped_df = deduplicate_text_units(create_documents_df(spark, rows))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [rows[0], (2, "Before.\nAfter."), (3, "")]
    )


def test_whitespace_between_clauses_counts_toward_min_length(spark):
    at_minimum = f"{'a' * 24}, {'b' * 24}"
    below_minimum = f"{'c' * 24}, {'d' * 23}"
    rows = [(1, at_minimum), (2, below_minimum), (3, below_minimum), (4, at_minimum)]
    deduped_df = deduplicate_text_units(create_documents_df(spark, rows))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [*rows[:3], (4, "")]
    )
