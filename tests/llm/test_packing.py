"""Test packing plans against optimality conditions, and packed token ids against the input."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.packing import assemble_sequences, pack_pieces
from ordermill.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_exact_fits,
    plan_layouts,
    plan_slots,
    solve_nnls,
)
from tests.llm.support import (
    documents,
    decode_token_ids,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

_COUNTS = st.sampled_from([0, 0, 1, 2, 7, 100, 10**9])
_HISTOGRAMS = st.lists(_COUNTS, min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def test_enumerates_combinations_that_exactly_fill_the_window():
    expected = [[2, 2, 1], [3, 1, 1], [3, 2, 0], [4, 1, 0], [5, 0, 0]]
    assert sorted(enumerate_exact_fits(5).tolist()) == expected


@settings(deadline=None, database=None)
@given(_HISTOGRAMS)
def test_nnls_solution_satisfies_kkt_conditions(histogram):
    combinations = enumerate_exact_fits(len(histogram) - 1)
    repeats = solve_nnls(combinations, histogram)
    slots = np.array(
        [np.bincount(row, row > 0, len(histogram)) for row in combinations]
    )
    gradient = slots @ (histogram - repeats @ slots)
    tolerance = 1e-6 * max(histogram.max(), 1)
    assert (repeats >= 0).all() and (gradient < tolerance).all()
    assert (np.abs(gradient[repeats > 0]) < tolerance).all()


@settings(deadline=None, database=None)
@given(_HISTOGRAMS)
def test_plan_has_one_slot_per_piece_and_never_exceeds_the_window(histogram):
    slots = np.zeros_like(histogram)
    for sizes, count in plan_layouts(histogram).items():
        assert count > 0 and 0 < sum(sizes) < len(histogram)
        np.add.at(slots, list(sizes), count)
    assert slots.tolist() == histogram.tolist()


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_layouts(histogram) == {(4, 3, 3): 600}
    assert pack_best_fit_decreasing(histogram).total() == 700


def test_edge_case_tokens_are_packed_exactly_once(
    spark, tokenizer_file, encode, as_if_large
):
    rows = [
        *edge_case_rows(),
        *[(100 + n, prose(n, 1 + n % 97)) for n in range(300)],
        *[(9, "")] * 200,
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    pieces = pack_pieces(
        input_df, tokenizer_file, end_id=1, window=256, grain=2
    ).collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 1]
        starts = range(0, len(ids), 256)
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 256]) for start in starts
        )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, *decode_token_ids(p.ids)) for p in pieces
        )
        == expected
    )

    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            seq_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 256
    )
    assert sum(seq_lengths.values()) > 0.98 * 256 * len(seq_lengths)


@settings(deadline=None, database=None)
@given(_HISTOGRAMS, st.integers(0, 4))
def test_slots_cover_each_piece_once_and_large_gaps_total_under_one_window(
    histogram, max_gap
):
    histogram, window = np.minimum(histogram, 100), len(histogram) - 1
    positions_by_size = defaultdict(list)
    seq_lengths = Counter()
    for slot in plan_slots(plan_layouts(histogram), window, max_gap):
        positions = range(slot.first, slot.end)
        positions_by_size[slot.size] += positions
        seq_lengths.update(
            slot.first_sequence + (pos - slot.origin) // slot.room for pos in positions
        )
    assert positions_by_size == {
        size: [*range(size * n)] for size, n in enumerate(histogram) if n
    }
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    gaps = window - np.array(list(seq_lengths.values()))
    assert (gaps >= 0).all() and gaps[gaps > max_gap].sum() < window


def test_slot_count_does_not_grow_with_piece_count():
    small, large = (
        plan_slots(Counter({(6,): count}), 10, max_gap=0) for count in (100, 10**12)
    )
    assert len(small) == len(large) == 2


def test_splitting_fills_gaps_caused_by_length_skew(
    spark, tokenizer_file, encode, as_if_large
):
    edge_rows = [
        (n, text)
        for n, (_, text, *_) in enumerate(edge_case_rows())
        if len(text or "") < 10_000
    ]
    rows = [*edge_rows, *[(100 + n, prose(n, 1 + n % 97)) for n in range(200)]]
    rows += [(1000 + n, " a b c d e f g" * 20) for n in range(300)]
    input_df = with_clashing_columns(documents(spark, rows))
    pieces = pack_pieces(
        input_df, tokenizer_file, end_id=1, window=256, grain=2, max_gap=4
    )
    pieces = pieces.collect()

    ids_by_doc = defaultdict(list)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert ids_by_doc == {doc_id: [*encode(text), 1] for doc_id, text in rows}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and 0 < piece.length == len(piece.ids) // 4
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 256
    )
    assert sum(seq_lengths.values()) > 0.98 * 256 * len(seq_lengths)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer_file, encode
):
    rows = [(1, " a" * 8), (2, " b" * 7), (3, " c")]
    pieces_df = pack_pieces(
        documents(spark, rows), tokenizer_file, end_id=1, window=12, grain=1
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=70_000, window=12)
        .orderBy("length")
        .collect()
    )
    a, b, c = encode(" a b c")
    assert [
        (row.length, decode_token_ids(row.ids), row.doc_ids, row.offsets)
        for row in sequences
    ] == [
        (8, [b] * 7 + [1], [2], [0]),
        (11, [a] * 8 + [1, c, 1, 70_000], [1, 3], [0, 9]),
    ]


def test_packing_handles_empty_input_and_rejects_invalid_arguments(
    spark, tokenizer_file
):
    assert pack_pieces(documents(spark, []), tokenizer_file, end_id=1).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        pack_pieces(documents(spark, []), tokenizer_file, end_id=1, window=10, grain=4)
    with pytest.raises(ValueError, match="negative"):
        pack_pieces(documents(spark, []), tokenizer_file, end_id=1, max_gap=-1)
