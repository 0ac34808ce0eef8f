"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_multiset, create_documents_df
from varve.llm.boosting import BoostedTrees
from varve.llm.pii import PiiDetector
from varve.llm.pii_examples import generate_synthetic_examples
from varve.llm.pii_patterns import find_candidate_spans, find_strict_spans

FRAGMENTS = [
    *"a.@-+ (0",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111 1111",
    "11111111",
    "\n",
    "é",
    "0007.",
]


@pytest.fixture(scope="module")
def detector() -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples())


def find_reference_matches(text: str) -> list[tuple]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(get_reversed_digits(value))
        )
        return 14 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_strict_patterns_match_reference_regexes(text):
    assert list(find_strict_spans(text)) == find_reference_matches(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1(", "a.", " at ", "f:", "0"])
def test_patterns_avoid_catastrophic_backtracking(unit):
    start_time = time.process_time()
    text = unit * 100_000 + "@1.1.1.1"
    assert sum(
        1 for _ in (*find_strict_spans(text), *find_candidate_spans(text))
    ) < len(text)
    assert time.process_time() - start_time < 5


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (9_000, 3))
    true_probs = np.where((features[:, 0] > 6) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(features[:6_000], labels[:6_000], trees=8, depth=3)
    trees = trees.calibrated(features[6_000:], labels[6_000:])
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03


def test_high_precision_and_recall_on_unseen_sentences(spark, detector):
    examples = list(generate_synthetic_examples(2_000, seed=1))
    detected_df = detector.find(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    )
    predicted = {
        (row.doc_id, *span[:3]) for row in detected_df.collect() for span in row.pii
    }
    expected = {
        (n, *span)
        for n, (_, labeled_spans) in enumerate(examples)
        for span in labeled_spans
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_redacts_only_plain_and_obfuscated_pii(spark, detector):
    non_pii_text = (
        "Version 2.0 of 2024-07-01 cost 1 250 000; look at this. Order 48213377."
    )
    cases = [
        ("🙂 kim@example.com, 192.0.2.1", "🙂 <EMAIL>, <IP>"),
        ("Write to kim [at] example [dot] org today", "Write to <EMAIL> today"),
        ("Call (212) 555-0142 or +1 (212) 555-0199.", "Call <PHONE> or <PHONE>."),
        ("x +1 (208) 555-0177 4111111111111111 y", "x <PHONE> <CARD> y"),
        ("from 2001:db8::8a2e:70 on", "from <IP> on"),
        ("word " * 400_000 + "a@example.com", "word " * 400_000 + "<EMAIL>"),
        *[(text, text) for text in (non_pii_text, non_pii_text, "", None)],
    ]
    docs = create_documents_df(spark, [(None, text) for text, _ in cases])
    assert collect_multiset(detector.redact(docs), "text", "pii") == Counter(
        (text, "mine") for _, text in cases
    )
