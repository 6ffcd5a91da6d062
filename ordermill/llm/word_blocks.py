"""Blocks of a few million tokens, for batched word and bigram lookups in distributed tables.

A block sends each distinct word and bigram once, in a packed message (the ``parcel`` column), and
responses are routed back to the block. Shuffle bytes per token are therefore nearly independent of
corpus and vocabulary size.

Words are identified by hash until they have an id. The ids of the most frequent words (the *head*)
are broadcast. All other words are looked up in the *tail* table and are unknown if not found.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from ordermill.llm import parcels
from ordermill.llm.batches import (
    Batches,
    batch_by_size,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
)
from ordermill.llm.corpus import select_id_and_text
from ordermill.llm.words import BOUNDARY, RESERVED_IDS, TokenizedTexts
from ordermill.sources.scratch import LARGE_ROW_OPTIONS, materialized

# Message types (the ``subject`` column): tail words, head-only bigrams, bigrams with a tail word.
WORDS, HEAD_PAIRS, OUTSIDE_PAIRS = range(3)

_BLOCK_TOKENS = 2_500_000
_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_tokens long, n_words long, n_pairs long, "
    "words array<long>, uses array<long>, codes binary"
)
_ROUTED_MESSAGE_SCHEMA = (
    f"{parcels.PARCEL_SCHEMA}, block long, corpus long, subject long"
)


def materialize_token_blocks(*corpora: DataFrame) -> AbstractContextManager[DataFrame]:
    """Tokenize whole documents once and materialize one row per ``block`` of each ``corpus``.

    ``words`` holds the hashes of the block's ``n_words`` distinct words, and ``uses`` their counts.
    ``n_tokens`` includes one end-of-text token per entry in ``doc_ids``. ``n_pairs`` is the number
    of distinct bigrams.
    """
    corpus_dfs = (
        map_batches(
            select_id_and_text(df), _tokenize_into_blocks, _BLOCK_SCHEMA
        ).withColumn("corpus", lit(corpus_id))
        for corpus_id, df in enumerate(corpora)
    )
    blocks = reduce(DataFrame.union, corpus_dfs).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialized(blocks, options=LARGE_ROW_OPTIONS)


def get_response_values(
    message_type: int, responses: pa.Table, width: int
) -> np.ndarray:
    """Unpack the values in one block's lookup responses of the given message type."""
    return parcels.unpack_lookup_results(
        responses.filter(pc.equal(responses["subject"], message_type)), width
    )


@dataclass(frozen=True)
class VocabularyEncoder:
    """Maps a block's words to vocabulary ids and its bigrams to keys.

    ``head`` holds the hashes of the words whose ids follow the reserved ids. In a block's *local
    ids*, its tail words come next, in lookup response order. Responses come from ``buckets``
    buckets and have ``width`` values, the id first. A bigram's key is ``history * stride + word``.
    """

    head: Broadcast
    stride: int
    buckets: int
    width: int

    def ask_tail(self, blocks: DataFrame, tail: DataFrame) -> DataFrame:
        """Look up all non-head words in ``tail``, a table of hashes, ids and additional values."""

        def build_requests(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                yield _add_routing_columns(
                    parcels.pack_by_bucket(self.buckets, self._words(block)[1]),
                    block,
                    WORDS,
                )

        requests = map_batches(
            blocks.select("block", "corpus", "words"),
            build_requests,
            _ROUTED_MESSAGE_SCHEMA,
        )
        return parcels.look_up_packed_keys(requests, tail, self.buckets)

    def send_pairs(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        pack: Callable[[np.ndarray], pa.RecordBatch],
    ) -> DataFrame:
        """Build messages from each block's bigram keys, calling ``pack`` once per message type.

        Only bigrams with a tail word are shuffled, to cogroup them with the tail ``responses``.
        """

        def pack_head_bigrams(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                bigrams, message_types = self.pairs(block)
                history, word = bigrams.compress(message_types == HEAD_PAIRS, axis=1)
                yield _add_routing_columns(
                    pack(history * self.stride + word), block, HEAD_PAIRS
                )

        def extract_tail_bigrams(batches: Batches) -> Batches:
            for block in _iter_rows(batches):
                bigrams, message_types = self.pairs(block)
                pending = bigrams.compress(message_types == OUTSIDE_PAIRS, axis=1)
                message = {
                    "bucket": 0,
                    "n_rows": pending.shape[1],
                    "parcel": parcels.compress(pending),
                }
                yield _add_routing_columns(
                    pa.RecordBatch.from_pylist([message]), block, OUTSIDE_PAIRS
                )

        def pack_tail_bigrams(pending: pa.Table, responses: pa.Table) -> pa.Table:
            (message,) = pending.to_pylist()
            bigrams = parcels.decompress(message["parcel"], 2, message["n_rows"])
            keys = self.keys(
                bigrams, get_response_values(WORDS, responses, self.width)[0]
            )
            return pa.table(_add_routing_columns(pack(keys), pending, OUTSIDE_PAIRS))

        blocks = blocks.drop("doc_ids", "uses")
        pending = map_batches(
            blocks, extract_tail_bigrams, _ROUTED_MESSAGE_SCHEMA
        ).groupBy("block")
        resolved = pending.cogroup(responses.groupBy("block")).applyInArrow(
            pack_tail_bigrams, _ROUTED_MESSAGE_SCHEMA
        )
        return map_batches(blocks, pack_head_bigrams, _ROUTED_MESSAGE_SCHEMA).union(
            resolved
        )

    def pairs(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the local-id bigram ending at each word or text end, and its message type."""
        codes = parcels.decompress(
            block["codes"][0].as_py(), block["n_tokens"][0].as_py() + 1
        )
        ids = self._words(block)[0].take(codes)
        is_tail = ids >= len(self.head.value) + RESERVED_IDS
        message_types = np.where(
            is_tail[:-1] | is_tail[1:], np.int8(OUTSIDE_PAIRS), HEAD_PAIRS
        )
        return np.array([ids[:-1], ids[1:]]), message_types

    def keys(self, bigrams: np.ndarray, tail_ids: np.ndarray) -> np.ndarray:
        """Convert bigrams of local ids to global bigram keys."""
        ids = np.concatenate([np.arange(len(self.head.value) + RESERVED_IDS), tail_ids])
        return ids.take(bigrams[0]) * self.stride + ids.take(bigrams[1])

    def _words(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's mapping from codes to local ids, and the hashes of its tail words."""
        hashes = block["words"][0].values.to_numpy()
        head = self.head.value
        ids = (
            pc.index_in(hashes, pa.array(head))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        tail_indices = np.flatnonzero(ids < 0)
        tail_indices = tail_indices[np.argsort(hashes[tail_indices])]
        tail_indices = tail_indices[
            parcels.argsort_by_bucket(self.buckets, hashes[tail_indices])
        ]
        ids[tail_indices] = len(head) + np.arange(len(tail_indices))
        return (
            np.concatenate([np.arange(RESERVED_IDS), ids + RESERVED_IDS]),
            hashes[tail_indices],
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _add_routing_columns(
    packed: pa.RecordBatch, block: pa.Table, message_type: int
) -> pa.RecordBatch:
    routing = {name: block[name][0].as_py() for name in ("block", "corpus")} | {
        "subject": message_type
    }
    for name, value in routing.items():
        packed = packed.append_column(
            name, pa.array(np.full(len(packed), value, np.int64))
        )
    return packed


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
    return hashes.view(np.int64) & np.iinfo(np.int64).max


def _tokenize_into_blocks(batches: Batches) -> Batches:
    chunks = (
        (chunk["doc_id"].to_pylist(), TokenizedTexts.of(chunk["text"], verbatim=True))
        for chunk in split_text_batches(batches)
    )
    for group in batch_by_size(
        chunks, _BLOCK_TOKENS, lambda chunk: len(chunk[0]) + len(chunk[1].codes)
    ):
        yield _build_block(
            [doc_id for ids, _ in group for doc_id in ids],
            [words for _, words in group],
        )


def _build_block(
    doc_ids: list[int | None], chunks: list[TokenizedTexts]
) -> pa.RecordBatch:
    starts = lengths_to_offsets([len(words.distinct) for words in chunks])[:-1]
    hashes = np.concatenate([_hash_words(words.distinct) for words in chunks])
    hashes, merged_codes = np.unique(hashes, return_inverse=True)
    parts = zip(starts, chunks, strict=True)
    codes = np.concatenate(
        [merged_codes[start:].take(words.codes) for start, words in parts]
    )
    word_counts = np.bincount(codes)
    # Assign the smallest codes to the most frequent words for better compression.
    order = np.argsort(-word_counts, kind="stable")
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(words.offsets) for words in chunks])
    )
    codes = np.insert((np.argsort(order) + RESERVED_IDS).take(codes), offsets, BOUNDARY)
    bigrams = np.sort(codes[:-1] * (len(hashes) + RESERVED_IDS) + codes[1:])
    list_cols = {"words": hashes[order], "uses": word_counts[order]}
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_tokens": [len(bigrams)],
            "n_words": [len(hashes)],
            "n_pairs": [np.count_nonzero(bigrams[:-1] != bigrams[1:]) + 1],
            **{
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in list_cols.items()
            },
            "codes": [parcels.compress(codes)],
        }
    )
