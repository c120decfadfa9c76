from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roofatlas.llm.packing import (
    Packing,
    find_candidate_cuts,
    find_optimal_cuts,
    pack_pieces,
    pack_sequences,
)
from roofatlas.llm.queries import TRAINING_TOKENIZER, packed_pieces
from roofatlas.llm.tokenizer import TokenizerFile, Tokens
from tests.llm.corpora import (
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    packed,
    generate_text,
)

SMALL_PACKING = Packing(end_id=2, length=200, shard_bytes=20_000, stretch_bytes=8000)
ROWS = edge_case_rows() + [(100 + n, generate_text(n, 10 + 7 * n)) for n in range(40)]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load(TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces(spark, tokenizer):
    rows = pack_pieces(
        make_documents_df(spark, ROWS, clashing=True), tokenizer, SMALL_PACKING
    ).collect()
    return sorted(rows, key=lambda piece: (piece.sequence_id, piece.offset))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_optimal_cut_cost_matches_naive_dynamic_programming(candidates):
    positions = [0, *accumulate(gap for gap, _ in candidates)]
    penalties = [0, *(penalty for _, penalty in candidates)]
    min_costs = [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        min_costs.append(
            penalty
            + min(
                cost + 10 - (position - start)
                for cost, start in zip(min_costs, positions)
                if position - start <= 10
            )
        )
    cuts = find_optimal_cuts(np.array(positions), np.array(penalties), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 10
    assert (10 - np.diff(cuts)).sum() + sum(
        penalties[positions.index(cut)] for cut in cuts
    ) == min_costs[-1]


def test_cut_penalties_prefer_document_then_sentence_then_word_boundaries():
    tokens = Tokens(
        np.zeros(30), offsets=np.array([0, 8, 30]), sentence_ends=np.array([3, 8, 12])
    )
    positions, penalties = find_candidate_cuts(tokens, Packing(2, sentence_step=8))
    assert dict(zip(positions, penalties)) == {
        0: 0,
        3: 32,
        8: 0,
        12: 32,
        20: 96,
        28: 96,
        30: 0,
    }


def test_pieces_cover_every_token_once_and_preserve_order(pieces):
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append([piece.doc_id, piece.doc_tokens, b""])
        assert documents[-1][:2] == [piece.doc_id, piece.doc_tokens]
        assert (len(documents[-1][2]), len(piece.ids)) == (
            4 * piece.start,
            4 * piece.length,
        )
        documents[-1][2] += piece.ids
    expected = [
        (doc_id, [*reference_token_ids(TRAINING_TOKENIZER, text), 2])
        for doc_id, text in ROWS
    ]
    assert Counter(map(tuple, documents)) == Counter(
        (doc_id, len(ids), packed(ids)) for doc_id, ids in expected
    )
    assert [row[0] for row in documents] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3


def test_sequences_are_contiguous_pieces_followed_by_padding(spark, tokenizer, pieces):
    sequences = {
        row.sequence_id: row
        for row in pack_sequences(
            make_documents_df(spark, ROWS), tokenizer, SMALL_PACKING, 7
        ).collect()
    }
    for sequence_id, sequence_pieces in groupby(
        pieces, lambda piece: piece.sequence_id
    ):
        content = b""
        for piece in sequence_pieces:
            assert 4 * piece.offset == len(content)
            content += piece.ids
        _, n_tokens, ids = sequences.pop(sequence_id)
        assert len(ids) == (
            n_tokens if n_tokens.bit_count() == 1 else SMALL_PACKING.length
        )
        assert packed(ids) == content + packed([7] * (len(ids) - n_tokens))
    assert not sequences


def test_splits_heavily_duplicated_row_across_shards(spark, tokenizer):
    actual = pack_pieces(
        make_documents_df(spark, [(1, generate_text(1, 100))] * 90),
        tokenizer,
        SMALL_PACKING,
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in actual}) == 3
    assert sum(piece.start == 0 for piece in actual) == 90


def test_query_has_low_padding_overhead(spark, sample_folder):
    lengths = [
        row[1]
        for row in packed_pieces(spark, sample_folder)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.975 * 4096


def test_empty_table(spark, tokenizer):
    assert (
        pack_pieces(make_documents_df(spark, []), tokenizer, SMALL_PACKING).collect()
        == []
    )
