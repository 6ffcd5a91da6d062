"""Text encoding with a Hugging Face ``tokenizers`` tokenizer file."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm.batches import (
    to_binary_array,
    get_byte_view,
    lengths_to_offsets,
    take_rows,
)

# Operators serialize token ids to bytes using this dtype.
ID_TYPE = np.dtype("<u4")

_MAX_KNOWN_FRAGMENTS = 1_500_000
_MAX_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 2048
_WORDS_PER_TEXT = 64

# Matches fragments that the byte-level pre-tokenizer does not split. These Latin, Greek, Cyrillic,
# kana, Han and Hangul ranges are letters in every Unicode version it might use.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣"
_SINGLE_WORD_PATTERN = rf"^ ?([{_LETTERS}]+|[0-9]+)$"

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_PRECEDE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def broadcast_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer JSON (a few megabytes) so executors do not need the file."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


class Encoder:
    """Encodes texts to the same ids as the wrapped tokenizer, without special tokens.

    Special token strings inside a text are treated as plain text. A byte-level BPE tokenizer never
    merges across word boundaries, so each distinct fragment is encoded once and cached, which is
    many times faster. Other tokenizers encode the full texts directly.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _respects_word_boundaries(json.loads(definition))
        self._separator = (
            _find_separator_char(self._tokenizer) if self._by_fragment else None
        )
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known = pa.array([], pa.string())
        self._uses = np.zeros(0, np.float32)
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._by_fragment:
            ids, offsets = self._look_up(texts)
        else:
            ids, offsets = _tokenize(self._tokenizer, texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_byte_view(texts)
        boundaries = _find_fragment_boundaries(data, text_offsets)
        fragments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        cache_rows = self._learn(fragments.dictionary)
        distinct_encodings = take_rows(self._ids, self._offsets, cache_rows)
        ids, offsets = take_rows(*distinct_encodings, fragments.indices.to_numpy())
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct fragment, encoding and caching any misses."""
        if (
            len(self._known) > _MAX_KNOWN_FRAGMENTS
            or self._known.nbytes > _MAX_CACHE_BYTES
        ):
            self._forget()
        positions = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        rows = np.full(len(fragments), -1)
        rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        self._uses += positions >= 0
        is_miss = rows < 0
        misses = fragments.filter(is_miss)
        rows[is_miss] = len(self._known) + np.arange(len(misses))
        ids, offsets = self._encode_fragments(misses)
        self._known = pa.concat_arrays([self._known, misses])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.float32)])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return rows

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of the fragments.

        Single words skip regex splitting and are batched with a separator byte that never merges.
        """
        is_word = pc.match_substring_regex(fragments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self._separator is None or not is_word.any():
            return _tokenize(self._tokenizer, fragments)
        delimited = pc.binary_join_element_wise(
            fragments.filter(is_word), "", self._separator
        )
        data, word_offsets = get_byte_view(delimited)
        texts = to_binary_array(
            data, np.append(word_offsets[:-1:_WORDS_PER_TEXT], len(data))
        )
        word_ids, _ = _tokenize(self._unsplit, texts.view(pa.string()))
        word_ends = np.flatnonzero(word_ids == word_ids[-1])

        ids, offsets = _tokenize(self._tokenizer, fragments.filter(~is_word))
        rows = (
            np.where(
                is_word, len(offsets) - 1 + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        offsets = np.concatenate(
            [offsets, len(ids) + word_ends - np.arange(len(word_ends))]
        )
        return take_rows(
            np.concatenate([ids, np.delete(word_ids, word_ends)]), offsets, rows
        )

    def _forget(self) -> None:
        """Evict the least frequently used fragments until the cache is at most half full.

        Usage is counted once per chunk. The remaining counts are halved so that old usage decays.
        """
        most_used = np.argsort(-self._uses, kind="stable")[: _MAX_KNOWN_FRAGMENTS // 2]
        sizes = pc.binary_length(self._known).to_numpy()[most_used]
        retained = most_used[np.cumsum(sizes) <= _MAX_CACHE_BYTES // 2]
        self._known, self._uses = self._known.take(retained), self._uses[retained] / 2
        self._ids, self._offsets = take_rows(self._ids, self._offsets, retained)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's encoder, so its fragment cache is reused across tasks."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.zeros(0, ID_TYPE)], []
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        batch_ids = [encoding.ids for encoding in encodings]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), ID_TYPE))
        lengths += map(len, batch_ids)
    return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _find_separator_char(tokenizer: Tokenizer) -> str | None:
    """Return a control character that only occurs as a standalone token, if there is one."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    model = tokenizer.model
    if not isinstance(model, BPE):
        return None
    if (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    joined_tokens = "".join(vocabulary)
    for character in map(chr, range(0x20)):
        [(symbol, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(character)
        if symbol in vocabulary and joined_tokens.count(symbol) == 1:
            return character
    return None


def _respects_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _find_fragment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the byte-level pre-tokenizer is guaranteed to split.

    These fall at text boundaries, between an ASCII letter and a following ASCII non-letter, and
    before a space or newline that follows non-whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = (
        np.flatnonzero(((data[2:] == 0x20) | (data[2:] == 0x0A)) & ~is_boundary[2:-1])
        + 2
    )
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    is_boundary[spaces] = (last > 0x20) & (
        (last < 0x80) | ~_MAY_PRECEDE_SPACE_END[second_last]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
