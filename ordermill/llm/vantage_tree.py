"""Vantage-point trees for finding all near-duplicate pairs among distinct 64-bit fingerprints.

Each node partitions its *primary* points by Hamming distance to a vantage point. By the triangle
inequality, two close fingerprints have nearly the same distance to it, so only points near the
boundary need to be copied to the other side as *replicas*. The upper levels of a tree route
fingerprints to shards, and the lower levels are built within each shard.

Distances between random 64-bit values vary so little that over half of all fingerprints would lie
within three bits of each boundary. However, a pair within the search radius is within half that
radius in at least one 32-bit half. Each half therefore gets its own tree, which compares only those
bits and has a boundary region less than half as wide.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_UINT64_MASK = (1 << 64) - 1
HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)

_VANTAGE_CANDIDATES = 4
# Fall back to all 64 bits if a 32-bit split leaves under this fraction of primaries on one side.
_MIN_BALANCE = 0.1
_MAX_LEAF_POINTS = 96
_LEAF_BLOCK_SIZE = 8192


@dataclass(frozen=True)
class Split:
    """A partition of points by Hamming distance to ``vantage`` over the bits in ``mask``.

    Points within ``threshold`` are inside. A matching pair differs in at most ``reach`` of the
    masked bits.
    """

    vantage: int
    mask: int
    threshold: int
    reach: int

    def sides(
        self, points: np.ndarray, is_primary: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return a selection mask and the selected points' primary flags, for inside then outside.

        When two primaries are separated, only the inner one is replicated, so the pair is compared
        exactly once.
        """
        distances = _distances(points, self.vantage, self.mask).astype(np.int16)
        is_inside = distances <= self.threshold
        to_inside = is_inside | (
            ~is_primary & (distances <= self.threshold + self.reach)
        )
        to_outside = distances > self.threshold - self.reach
        return [
            (to_inside, is_primary[to_inside]),
            (to_outside, (is_primary & ~is_inside)[to_outside]),
        ]


# The upper levels of a tree: either a shard id, or a split with its inside and outside subtrees.
Router = int | tuple[Split, "Router", "Router"]


def build_router(
    sample: np.ndarray,
    half: int,
    radius: int,
    max_per_shard: int,
    shard_ids: Iterator[int],
) -> Router:
    """Split a sample of distinct fingerprints until no shard has more than ``max_per_shard``."""
    if len(sample) <= max(max_per_shard, 1):
        return next(shard_ids)
    split = _choose_split(sample, half, radius)
    inside, outside = (
        build_router(
            sample[selected][child_is_primary], half, radius, max_per_shard, shard_ids
        )
        for selected, child_is_primary in split.sides(
            sample, np.ones(len(sample), bool)
        )
    )
    return split, inside, outside


def route_points(
    router: Router, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard id, point indices and primary flags for each shard that receives points."""
    stack = [(router, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, indices, is_primary = stack.pop()
        if isinstance(node, int):
            yield node, indices, is_primary
            continue
        split, *children = node
        sides = split.sides(points[indices], is_primary)
        for child, (selected, child_is_primary) in zip(children, sides, strict=True):
            if len(child_is_primary):
                stack.append((child, indices[selected], child_is_primary))


def find_close_pairs(
    points: np.ndarray, is_primary: np.ndarray, half: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of indices for a shard's pairs within ``radius`` that include a primary point.

    To avoid duplicates, a pair is emitted only for the first half in which it is close.
    """
    stack = [(np.arange(len(points)), is_primary)]
    while stack:
        indices, is_primary = stack.pop()
        primaries = indices[is_primary]
        if len(primaries) > _MAX_LEAF_POINTS:
            split = _choose_split(points[primaries], half, radius)
            sides = split.sides(points[indices], is_primary)
            stack += [
                (indices[selected], child_is_primary)
                for selected, child_is_primary in sides
            ]
            continue
        for start in range(0, len(indices), _LEAF_BLOCK_SIZE):
            block = indices[start : start + _LEAF_BLOCK_SIZE]
            differences = points[block, None] ^ points[primaries]
            rows, columns = np.nonzero(np.bitwise_count(differences) <= radius)
            in_first_half = (
                _distances(differences[rows, columns], 0, HALF_MASKS[0]) <= radius // 2
            )
            left, right = block[rows], primaries[columns]
            is_new = (~is_primary[start + rows] | (left < right)) & (
                in_first_half == (half == 0)
            )
            if is_new.any():
                yield left[is_new], right[is_new]


def _distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))


def _choose_split(points: np.ndarray, half: int, radius: int) -> Split:
    balance, split = _most_balanced_split(points, HALF_MASKS[half], radius // 2)
    return (
        split
        if balance >= _MIN_BALANCE
        else _most_balanced_split(points, _UINT64_MASK, radius)[1]
    )


def _most_balanced_split(
    points: np.ndarray, mask: int, radius: int
) -> tuple[float, Split]:
    """Return ``(balance, split)`` for the best median split among a few vantage points.

    Balance is the fraction of points on the smaller side.
    """
    candidates = []
    for vantage in points[:: -(-len(points) // _VANTAGE_CANDIDATES)].tolist():
        inside_fraction = np.cumsum(
            np.bincount(_distances(points, vantage, mask))
        ) / len(points)
        balance = np.minimum(inside_fraction, 1 - inside_fraction)
        candidates.append(
            (balance.max(), Split(vantage, mask, int(balance.argmax()), radius))
        )
    return max(candidates, key=lambda candidate: candidate[0])
