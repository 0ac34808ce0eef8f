from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    Document,
    TextGenerator,
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm.line_dedup import remove_similar_lines


def brute_force(rows: list[Document], percent: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            tokens = frozenset(line.lower().encode().split())
            if tokens and any(
                100 * len(tokens & s) >= percent * len(tokens | s) for s in seen
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.add(tokens)
        results[doc_id] = (doc_id, "\n".join(kept_lines), tuple(removed_indices))
    return Counter(results.get(doc_id, (doc_id, text, ())) for doc_id, text in rows)


@pytest.mark.parametrize(
    ("percent", "bucket_size"), [(80, 300_000), (80, 60), (55, 300)]
)
def test_removed_lines_match_brute_force(spark, percent, bucket_size):
    generator = TextGenerator(percent, vocabulary=40)
    common_line = " ".join(TextGenerator(1).words(20))
    long_line = " ".join(TextGenerator(2).words(600))
    texts = [text for _, text in make_edge_case_corpus(3)]
    texts += [generator.edited(common_line, edits % 6) for edits in range(300)]
    texts += [generator.edited(long_line, 6 * edits) for edits in range(20)]
    texts += [generator.text(60) for _ in range(60)]
    rows = generator.numbered(texts)
    rows += [*rows[:9], (None, common_line)]
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, rows), percent, bucket_size=bucket_size
    )
    assert collect_multiset(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == brute_force(rows, percent)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e\n\na b c"),
        (3, "b c d e"),
        (4, "p\nq"),
        (4, "r\nq"),
    ]
    actual = collect_multiset(
        remove_similar_lines(create_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual >= Counter([rows[0], (2, "\na b c"), (3, "")])
    assert sum(text.endswith("q") for _, text in actual) == 1
