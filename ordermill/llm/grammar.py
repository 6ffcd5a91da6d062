"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000).

The original algorithm replaces one pair at a time. This version runs in vectorized passes, each
replacing every occurrence of a frequent pair that is more frequent than the two pairs it overlaps.
Passes repeat until no pair is frequent enough to become a rule.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np

from ordermill.llm.batches import lengths_to_offsets
from ordermill.llm.tokens import ID_TYPE

# Storing a rule costs two symbols and a length, so it must save three symbols to break even.
_MIN_RULE_USES = 3


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + i`` expands to ``rules[i]``.
    """

    terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Self:
        """Build a grammar whose sequence expands to ``token_ids``. Ids must be below 2^31."""
        n_terminals = int(token_ids.max(initial=0)) + 1
        grammar = cls(
            n_terminals, np.zeros((0, 2), ID_TYPE), np.zeros(0, np.int64), token_ids
        )
        symbols = token_ids.copy()
        keep_mask = np.ones(len(token_ids), bool)
        # Indices of the left and right symbols of each candidate pair.
        left = np.arange(len(token_ids) - 1)
        right = np.arange(1, len(token_ids))
        while len(left):
            next_symbol = n_terminals + len(grammar.rules)
            ranks = _rank_pairs(symbols, left, right, next_symbol)
            # Prune rare pairs: a rule is no more frequent than its parts, so no frequent pair
            # can ever span a rare one.
            frequent = np.flatnonzero(ranks)
            left = left[frequent]
            right = right[frequent]
            ranks = ranks[frequent]
            overlaps_next = _mark_overlapping_pairs(left, right)
            pair_indices, rule_ids = _select_rule_occurrences(ranks, overlaps_next)

            pair_by_rule = np.empty(rule_ids.max(initial=-1) + 1, np.int64)
            pair_by_rule[rule_ids] = pair_indices
            rules = np.column_stack(
                [symbols[left[pair_by_rule]], symbols[right[pair_by_rule]]]
            )
            grammar = grammar._with_rules(rules)
            symbols[left[pair_indices]] = next_symbol + rule_ids
            keep_mask[right[pair_indices]] = False
            overlap_indices = pair_indices[overlaps_next[pair_indices]]
            left[overlap_indices + 1] = left[overlap_indices]
            left = np.delete(left, pair_indices)
            right = np.delete(right, pair_indices)
        return replace(grammar, sequence=symbols[keep_mask])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        token_ids = np.empty(stop - start, ID_TYPE)
        while len(symbols) and len(token_ids):
            is_rule = symbols >= self.terminals
            terminal_indices = np.flatnonzero(~is_rule)
            nonterminal_indices = np.flatnonzero(is_rule)
            token_ids[positions[terminal_indices]] = symbols[terminal_indices]
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_indices]
            right_starts = positions + self._lengths(left)
            needs_left = right_starts > 0
            needs_right = right_starts < len(token_ids)
            symbols = np.concatenate([left[needs_left], right[needs_right]])
            positions = np.concatenate(
                [positions[needs_left], right_starts[needs_right]]
            )
        return token_ids

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths(self.sequence))

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        lengths = np.concatenate([[1], self.expansion_lengths])
        return lengths.take(
            symbols.astype(np.int64) - (self.terminals - 1), mode="clip"
        )

    def _with_rules(self, rules: np.ndarray) -> Self:
        lengths = np.concatenate(
            [self.expansion_lengths, self._lengths(rules).sum(axis=1)]
        )
        return replace(
            self, rules=np.concatenate([self.rules, rules]), expansion_lengths=lengths
        )


def pack_bits(values: np.ndarray) -> bytes:
    """Encode integers below 2^32 as a four-byte count followed by one bit plane per bit in use."""
    values = values.astype(ID_TYPE).ravel()
    byte_planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T)
    bits = range(int(values.max(initial=0)).bit_length())
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8)).tobytes() for bit in bits
    ]
    return b"".join([len(values).to_bytes(4, "little"), *bit_planes])


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_bits``."""
    count = int.from_bytes(packed[:4], "little")
    byte_planes = np.zeros((4, count), np.uint8)
    bit_planes = np.frombuffer(packed, np.uint8)[4:].reshape(
        -1, max((count + 7) // 8, 1)
    )
    for bit, plane in enumerate(bit_planes):
        byte_planes[bit // 8] |= np.unpackbits(plane, count=count) * (1 << bit % 8)
    return byte_planes.T.ravel().view(ID_TYPE)


def _mark_overlapping_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    overlaps = np.zeros(len(left), bool)
    overlaps[:-1] = right[:-1] == left[1:]
    return overlaps


def _rank_pairs(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, symbol_count: int
) -> np.ndarray:
    """Return each pair's rank by ascending frequency, or 0 if it is too rare for a rule."""
    left_symbols = symbols[left]
    right_symbols = symbols[right]
    pair_keys = left_symbols.astype(np.uint64)
    pair_keys *= np.uint64(symbol_count)
    pair_keys += right_symbols
    # In a run of identical symbols, only every second pair can be replaced.
    run_indices = np.flatnonzero(left_symbols == right_symbols)
    overlapping_keys = pair_keys[
        run_indices[
            _mark_alternate_overlaps(run_indices, _mark_overlapping_pairs(left, right))
        ]
    ]
    pair_keys, sort_indices = _sort_with_indices(
        pair_keys, (symbol_count**2).bit_length()
    )
    group_starts = np.flatnonzero(
        np.concatenate([[True], pair_keys[1:] != pair_keys[:-1]])
    )
    group_sizes = np.diff(group_starts, append=len(pair_keys))
    counts = group_sizes.copy()
    np.subtract.at(
        counts,
        np.searchsorted(group_starts, np.searchsorted(pair_keys, overlapping_keys)),
        1,
    )
    # Break ties randomly, or a repeated sequence of ascending ids would merge one pair per pass.
    frequent = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= _MIN_RULE_USES)
    )
    _, count_order = _sort_with_indices(
        counts[frequent].astype(np.uint64), len(pair_keys).bit_length()
    )
    group_ranks = np.zeros(len(counts), np.int32)
    group_ranks[frequent[count_order]] = np.arange(1, len(frequent) + 1)
    ranks = np.empty(len(pair_keys), np.int32)
    ranks[sort_indices] = np.repeat(group_ranks, group_sizes)
    return ranks


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted keys and their original indices.

    Packing each key and its index into one integer makes the sort several times faster.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        indices = np.argsort(keys, kind="stable")
        return keys[indices], indices
    keys <<= np.uint64(index_bits)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    indices = (keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
    keys >>= np.uint64(index_bits)
    return keys, indices


def _select_rule_occurrences(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rule ids of the pair occurrences to replace.

    A pair must outrank its overlapping neighbours in at least ``_MIN_RULE_USES`` positions.
    """
    is_local_max = np.ones(len(ranks), bool)
    is_local_max[:-1] = ~overlaps_next[:-1] | (ranks[:-1] >= ranks[1:])
    is_local_max[1:] &= ~overlaps_next[:-1] | (ranks[1:] >= ranks[:-1])
    indices = np.flatnonzero(is_local_max)
    indices = indices[~_mark_alternate_overlaps(indices, overlaps_next)]
    is_rule = np.bincount(ranks[indices]) >= _MIN_RULE_USES
    indices = indices[is_rule[ranks[indices]]]
    return indices, np.cumsum(is_rule)[ranks[indices]] - 1


def _mark_alternate_overlaps(
    indices: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return a mask over ``indices`` marking every second pair in each run of overlapping pairs."""
    continues_run = (np.diff(indices, prepend=-2) == 1) & overlaps_next[indices - 1]
    return (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) & 1 == 1
