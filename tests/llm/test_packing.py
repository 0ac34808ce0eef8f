from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    TextGenerator,
    collect_multiset,
    create_documents_df,
    make_edge_case_corpus,
)
from varve.llm.packing import OpenBins, pack_documents, pack_lengths, word_count


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from([13, 16]),
    st.lists(st.tuples(st.integers(1, 13), st.integers(0, 9))),
)
def test_assigns_each_piece_to_best_fit_compatible_bin(capacity, pieces):
    bins = OpenBins(capacity)
    free_space = {}
    bin_masks = {}
    for size, conflict_mask in pieces * 3:
        candidates = [
            free_space[n]
            for n in free_space
            if free_space[n] >= size and not bin_masks[n] & conflict_mask
        ]
        bin_id, offset = bins.place(size, conflict_mask)
        assert (
            free_space.get(bin_id, capacity)
            == min(candidates, default=capacity)
            == capacity - offset
        )
        assert not bin_masks.get(bin_id, 0) & conflict_mask
        free_space[bin_id], bin_masks[bin_id] = (
            capacity - offset - size,
            bin_masks.get(bin_id, 0) | conflict_mask,
        )


def test_packs_every_word_once_without_bin_conflicts(spark):
    rows = make_edge_case_corpus(1)
    source = F.nullif(F.least(F.abs("doc_id") % 12, F.lit(8)), F.lit(0))
    pieces = pack_documents(
        create_documents_df(spark, rows), source, F.hash("text"), 64, 100
    ).collect()

    texts, bins = defaultdict(dict), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        texts[piece.doc_id, piece.cluster][piece.piece] = piece.text
        bins[piece.bin_id].append(piece)
        assert piece.n_tokens == len(piece.text.encode().split())
    doc_keys = [(piece.doc_id, piece.cluster) for piece in pieces if piece.piece == 0]
    reassembled = Counter((key[0], "".join(texts[key].values())) for key in doc_keys)
    assert reassembled == Counter((doc_id, text or "") for doc_id, text in rows)

    assert {piece.n_tokens for piece in bins.pop(None)} == {0}
    for bin_pieces in bins.values():
        positions = sorted(
            p.bin_offset + i for p in bin_pieces for i in range(p.n_tokens)
        )
        assert positions == list(range(min(64, len(positions))))
        for column in ("source", "cluster"):
            values = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))


def test_pack_lengths_and_pack_documents_split_identically(spark):
    docs = create_documents_df(spark, make_edge_case_corpus(2))
    conflict_keys = (F.col("doc_id") % 7, F.lit(None))
    columns = ["doc_id", "source", "piece", "n_tokens", F.isnull("bin_id")]
    by_length_df = pack_lengths(docs, word_count(), *conflict_keys, 50)
    assert collect_multiset(by_length_df, *columns) == collect_multiset(
        pack_documents(docs, *conflict_keys, 50), *columns
    )


def test_bins_are_nearly_full_unless_all_documents_share_a_source(spark):
    generator = TextGenerator(1)
    docs = create_documents_df(
        spark,
        generator.numbered(generator.text(size % 100 + 1) for size in range(2_000)),
    )

    def count_bins(source) -> int:
        packed_df = pack_lengths(docs, word_count(), source, F.lit(None), 128)
        return packed_df.select("bin_id").distinct().count()

    assert count_bins(F.least(F.abs("doc_id") % 30, F.lit(20))) < 1.03 * 101_000 / 128
    assert count_bins(F.lit("only")) == 2_000
