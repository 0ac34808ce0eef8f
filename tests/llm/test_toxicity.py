"""Tests for the toxicity model. The insults and their misspellings are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import TextGenerator, create_documents_df
from varve.llm.toxicity import ToxicityModel, TrainingConfig

INSULTS = ["zworbling", "quaxxoth", "vyjjuwump"]
LABELS = "doc_id bigint, toxic int"


def generate_text(writer: TextGenerator, insults: list[str], num_words: int) -> str:
    words = writer.words(num_words)
    for _ in range(2 + num_words // 50 if insults else 0):
        words.insert(writer.chance.randrange(len(words)), writer.chance.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def writer() -> TextGenerator:
    return TextGenerator(1)


@pytest.fixture(scope="module")
def model(spark, writer) -> ToxicityModel:
    rows = [
        (n, generate_text(writer, INSULTS * (n % 8 == 0), 5 + n % 200))
        for n in range(800)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(803)] + [(1, None), (None, 1), (0, 0)]
    docs = create_documents_df(
        spark, [*rows, *rows[:9], (801, None), (802, ""), (None, "a")]
    )
    return ToxicityModel.fit(
        docs, spark.createDataFrame(labels, LABELS), TrainingConfig(500)
    )


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    scored_df = model.score(create_documents_df(spark, list(enumerate(texts)))).select(
        "doc_id", "score"
    )
    return np.array([score for _, score in sorted(scored_df.collect())])


def test_classifies_unseen_texts_accurately(spark, model, writer):
    texts = [generate_text(writer, INSULTS * (n % 2), 3 + n) for n in range(400)]
    assert ((scores(spark, model, texts) >= 0.7) == np.arange(400) % 2).mean() > 0.98


def test_detects_unseen_misspellings_via_ngrams(spark, model, writer):
    misspellings = ["zworblingg", "QUAXXOTHS!", "vvyjjuwump"]
    texts = [generate_text(writer, misspellings, 20) for _ in range(50)]
    assert (scores(spark, model, texts) >= 0.7).mean() > 0.9


def test_detects_rare_words_in_large_lexicon(spark):
    def make_lexicon(alphabet: str, size: int) -> list[str]:
        return ["".join(generator.chance.choices(alphabet, k=9)) for _ in range(size)]

    generator = TextGenerator(2)
    common = make_lexicon("bdgjkqvwxyz", 60)
    rare = make_lexicon("αβγδεζηθικλ", 40)
    lexicons = [common] * 900 + [rare] * 200 + [[]] * 2_000
    docs = create_documents_df(
        spark,
        [
            (n, generate_text(generator, lexicon, 50))
            for n, lexicon in enumerate(lexicons)
        ],
    )
    labels_df = spark.createDataFrame(
        [(n, int(bool(lexicon))) for n, lexicon in enumerate(lexicons)], LABELS
    )
    model = ToxicityModel.fit(docs, labels_df)
    texts = [generate_text(generator, rare * (n % 2), 50) for n in range(200)]
    assert ((scores(spark, model, texts) >= 0.7) == np.arange(200) % 2).mean() > 0.98


def test_scores_full_text_and_treats_blank_text_as_non_toxic(spark, model, writer):
    long_text = generate_text(writer, [], 200_000)
    actual = scores(
        spark,
        model,
        [long_text + " quaxxoth" * 8_000, long_text, None, "", " ", "x" * 500_000],
    )
    assert actual[0] > 0.7 > actual[1:].max()
    assert actual[2] == actual[3] == actual[4] > 0


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(0, 0)], 0, 0.1)]
)
def test_score_is_constant_when_labels_are_missing_a_class(spark, labels, low, high):
    docs = create_documents_df(spark, [(0, "some words")])
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABELS))
    (score,) = set(scores(spark, model, ["some words", "others", None]))
    assert low <= score <= high
