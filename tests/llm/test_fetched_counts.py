"""Check that count tables are not collected to the driver. The insult used here is synthetic."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

from tests.llm.support import TextGenerator, create_documents_df
from varve.llm.line_dedup import remove_similar_lines
from varve.llm.texts import MEGABYTE
from varve.llm.toxicity import ToxicityModel, TrainingConfig


def measure_peak_bytes(action: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_fitting_small_model_uses_bounded_driver_memory(spark):
    generator = TextGenerator(1)
    docs = create_documents_df(
        spark,
        [(n, " ".join(generator.words(9)) + " quaxxoth" * (n % 2)) for n in range(80)],
    )
    labels_df = spark.range(80).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert (
        measure_peak_bytes(
            lambda: ToxicityModel.fit(docs, labels_df, TrainingConfig(epochs=5))
        )
        < 16 * MEGABYTE
    )


def test_word_frequency_ranking_uses_bounded_driver_memory(spark):
    docs = create_documents_df(spark, [(1, "a b c d"), (2, "a b c d e")])
    assert measure_peak_bytes(lambda: remove_similar_lines(docs)) < 16 * MEGABYTE
