"""Word tokenization and bigram extraction for the n-gram models."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import take_rows

# The first two vocabulary ids are reserved for out-of-vocabulary words and text boundaries.
UNKNOWN, BOUNDARY = 0, 1
RESERVED_IDS = 2

_PUNCTUATION = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``distinct`` and ``offsets`` delimit texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, verbatim: bool) -> Self:
        """Tokenize into lowercase alphanumeric words; ``verbatim`` keeps case and punctuation."""
        split_texts = pc.utf8_split_whitespace(texts)
        # Dictionary-encode so the regex runs only once per distinct whitespace-delimited span.
        spans = split_texts.flatten().dictionary_encode()
        if verbatim:
            spaced = pc.replace_substring_regex(spans.dictionary, _PUNCTUATION, r" \0 ")
        else:
            spaced = pc.replace_substring_regex(
                pc.utf8_lower(spans.dictionary), _PUNCTUATION, " "
            )
        parts = pc.ascii_split_whitespace(spaced)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        words = parts.flatten().filter(is_word).dictionary_encode()
        span_offsets = np.concatenate([[0], np.cumsum(is_word)])[
            parts.offsets.to_numpy()
        ]
        codes, offsets = take_rows(
            words.indices.to_numpy(), span_offsets, spans.indices.to_numpy()
        )
        return cls(words.dictionary, codes, offsets[split_texts.offsets.to_numpy()])

    def bigrams(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a bigram key for each word and text end, along with per-text offsets.

        Keys are encoded as ``previous_id * id_count + id``.
        """
        indices = pc.index_in(self.distinct, vocabulary.cast(self.distinct.type))
        ids = (
            indices.fill_null(UNKNOWN - RESERVED_IDS).to_numpy().astype(np.int64)
            + RESERVED_IDS
        )
        ids = np.insert(ids[self.codes], self.offsets, BOUNDARY)
        keys = ids[:-1] * (len(vocabulary) + RESERVED_IDS) + ids[1:]
        return keys, self.offsets + np.arange(len(self.offsets))
