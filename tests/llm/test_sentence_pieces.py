from __future__ import annotations

import os
from array import array
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm.piece_lattice import Segmenter
from varve.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from varve.llm.sentence_pieces import decode, encode


@pytest.fixture(scope="module")
def model_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    return PieceModel(
        ["<unk>", *scores], [0, *scores.values()], [UNKNOWN] + [NORMAL] * len(scores)
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, small_lake, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    model = PieceModel.load(model_file)
    texts = [
        row.text
        for row in spark.read.parquet(f"{small_lake}/documents.parquet").collect()
    ]
    texts += [
        "  two" + " " * 37 + "x ",
        "<s>🙂</s><0x41>\U0010ffff",
        "=" * 100_001,
        "नमस्ते 世界",
    ]
    rows = make_edge_case_corpus(1) + list(enumerate(texts))
    encoded_df = encode(create_documents_df(spark, rows), model)
    expected = Counter(
        (n, tuple(reference.encode(t or "")), True, t or "") for n, t in rows
    )
    assert collect_multiset(decode(encoded_df, model), "*") == expected


def test_literal_whitespace_marker_is_flagged_as_failed_round_trip(spark, model_file):
    encoded_df = encode(
        create_documents_df(spark, [(1, "a▁b"), (2, "a b")]),
        PieceModel.load(model_file),
    )
    marker_row, plain_row = sorted(encoded_df.collect())
    assert (marker_row.token_ids, marker_row.round_trip, plain_row.round_trip) == (
        plain_row.token_ids,
        False,
        True,
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    model = PieceModel.load(model_file)
    word_id = model.pieces.index(" the")
    invalid_byte_id = model.byte_ids()[0xFF]
    cases = [
        (None, ""),
        ([], ""),
        ([1, word_id, word_id, 2], "the the"),
        ([invalid_byte_id], "�"),
    ]
    cases += [([word_id, None, 99_999], "the ⁇  ⁇ ")]
    cases_df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    assert all(row.text == row.expected for row in decode(cases_df, model).collect())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_unigram_model_finds_optimal_segmentation(multi_char_scores, text):
    scores = {"a": -3, "b": -2, **multi_char_scores}

    def get_best_score(suffix: str) -> float:
        matches = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (scores[piece] + get_best_score(suffix[len(piece) :]) for piece in matches),
            default=0,
        )

    model = make_unigram_model(scores)
    path = [model.pieces[token_id] for token_id in array("i", Segmenter(model)(text))]
    assert ("".join(path), sum(map(scores.get, path))) == (text, get_best_score(text))


def test_pieces_can_span_words_and_consecutive_unknowns_are_merged(spark):
    model = replace(
        make_unigram_model({" ": -1, "a": -1, "a a": -1}), squeeze_spaces=True
    )
    (row,) = encode(create_documents_df(spark, [(1, " a  a ?? ")]), model).collect()
    assert [model.pieces[token_id] for token_id in row.token_ids] == [
        " ",
        "a a",
        " ",
        "<unk>",
    ]
    assert not row.round_trip
