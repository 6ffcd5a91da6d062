"""Exact-match and round-trip tests for tokenization, grammar compression and the token store."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordermill.llm.batches import split_text_batches
from ordermill.llm.grammar import Grammar, pack_bits, unpack_bits
from ordermill.llm.token_store import read_documents, read_range, write_token_store
from ordermill.llm.tokens import Encoder
from tests.llm.support import (
    documents,
    decode_token_ids,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

_EDGE_CASE_FRAGMENTS = [*"ab Z'.1\n\t\r\x1c\x85\xa0é世😀   　", "'s", "<|endoftext|>"]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]]


@settings(max_examples=400, deadline=None, database=None)
@given(_TEXTS_STRATEGY)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert _encode_texts(encoder, texts) == [[*encode(text), 7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr("ordermill.llm.tokens._MAX_KNOWN_FRAGMENTS", 10)
    for seed in range(3):
        assert _encode_texts(encoder, [prose(seed)]) == [[*encode(prose(seed)), 7]]


def test_full_cache_retains_recurring_fragments(tokenizer_file, encode, monkeypatch):
    monkeypatch.setattr("ordermill.llm.tokens._MAX_KNOWN_FRAGMENTS", 20)
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoder._tokenizer = spy = Mock(wraps=encoder._tokenizer)
    for chunk in range(10):
        text = "".join(f" ({chunk}.{n})" for n in range(12)) + " (...)"
        assert _encode_texts(encoder, [text]) == [[*encode(text), 7]]
    assert (
        sum(call.args[0].count(" (...)") for call in spy.encode_batch_fast.mock_calls)
        == 1
    )


def test_single_words_bypass_pre_tokenizer(tokenizer_file, encode):
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoder._tokenizer = spy = Mock(wraps=encoder._tokenizer)
    text = "Plain größer слово 漢字 2024 (1) end"
    assert _encode_texts(encoder, [text]) == [[*encode(text), 7]]
    assert [call.args[0] for call in spy.encode_batch_fast.mock_calls] == [[" (1)"]]


def test_unicode_words_match_reference_encoding(encoder, encode):
    text = "".join(f" {char}e{char}{char}s" for char in map(chr, range(0xD800)))
    assert _encode_texts(encoder, [text]) == [[*encode(text), 7]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    definition = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    text = "It's  ONE text,\nnot 2."
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert _encode_texts(Encoder(definition), [text, ""]) == [[*expected, 7], [7]]


def test_only_single_text_chunks_may_exceed_max_bytes():
    batch = pa.record_batch({"text": ["aa", "", "bb", "c" * 9, None, "d"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_text_batches([batch[:0], batch], max_bytes=4)
    ]
    assert chunks == [["aa", "", "bb"], ["c" * 9], [None, "d"]]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 50_000, 2**31 - 1]), max_size=300), st.data()
)
def test_grammar_expands_any_range_to_original_ids(ids, data):
    grammar = Grammar.compress(np.array(ids * 3, np.uint32))
    start, stop = sorted(data.draw(st.integers(0, 3 * len(ids))) for _ in range(2))
    assert grammar.expand(0, 3 * len(ids)).tolist() == ids * 3
    assert grammar.expand(start, stop).tolist() == (ids * 3)[start:stop]


def test_most_frequent_pair_is_replaced_first_and_rules_nest():
    grammar = Grammar.compress(
        np.array([1, 2, 3, 4, 1, 2, 3, 5, 1, 2, 3, 6, 2, 3], np.uint32)
    )
    assert grammar.rules.tolist() == [[2, 3], [1, 7]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [8, 4, 8, 5, 8, 6, 7]


def test_sparse_repeated_passages_compress_to_one_symbol_each():
    passage = np.arange(1000)
    filler = np.arange(1000, 301_000)
    ids = np.concatenate(
        [part for chunk in np.split(filler, 3) for part in (passage, chunk)]
    )
    grammar = Grammar.compress(ids.astype(np.uint32))
    assert len(grammar.sequence) == len(filler) + 3
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(1, 4))
def test_compression_leaves_no_pair_with_three_non_overlapping_occurrences(
    ids, repeats
):
    grammar = Grammar.compress(np.array(ids * repeats, np.uint32))
    symbols = "".join(map(chr, grammar.sequence))
    assert all(symbols.count(symbols[i : i + 2]) < 3 for i in range(len(symbols) - 1))
    assert grammar.expand(0, len(ids) * repeats).tolist() == ids * repeats


def test_grammar_size_is_logarithmic_for_single_repeated_id():
    grammar = Grammar.compress(np.zeros(1 << 16, np.uint32))
    assert len(grammar.rules) + len(grammar.sequence) < 20


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trips(values):
    assert unpack_bits(pack_bits(np.array(values, np.int64))).tolist() == values


def test_edge_cases_round_trip_in_id_order(
    spark, tmp_path, tokenizer_file, encode, as_if_large
):
    rows = [*edge_case_rows(), *[(100 - n, prose(n, 60)) for n in range(40)]]
    input_df = with_clashing_columns(documents(spark, rows))
    write_token_store(
        input_df, str(tmp_path), tokenizer_file, end_id=0, shard_tokens=500
    )
    stored = sorted(
        read_documents(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in stored] == [*doc_ids, None, None]
    expected = [(str(row[0]), [*encode(row[1]), 0]) for row in rows]
    assert sorted(
        (str(row.doc_id), decode_token_ids(row.ids)) for row in stored
    ) == sorted(expected)
    token_stream = []
    for row in stored:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.ids) // 4)
        token_stream += decode_token_ids(row.ids)

    filtered_rows = read_documents(spark, str(tmp_path), only=range(8, 70)).collect()
    assert sorted(filtered_rows) == [
        row for row in stored if row.doc_id in range(8, 70)
    ]
    end = len(token_stream)
    for start, stop in [
        (0, 1),
        (450, end - 900),
        (end - 3, end + 9),
        (5, 5),
        (end, end + 1),
    ]:
        actual = sorted(read_range(spark, str(tmp_path), start, stop).collect())
        assert (
            decode_token_ids(b"".join(row.ids for row in actual))
            == token_stream[start:stop]
        )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.5 * end


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    write_token_store(documents(spark, []), str(tmp_path), tokenizer_file, end_id=0)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert read_range(spark, str(tmp_path), 0, 10).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "a")]), str(tmp_path), tokenizer_file, end_id=0
        )
