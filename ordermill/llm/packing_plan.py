"""Build a sequence packing plan from a histogram of piece sizes.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Cost scales with the number of sizes, not the number of pieces.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

# Maps each layout (the piece sizes in one sequence) to the number of sequences that use it.
Layouts = Counter[tuple[int, ...]]


class Slot(NamedTuple):
    """The range ``[first, end)`` within the concatenation of all pieces of one ``size``.

    Starting at ``origin``, consecutive blocks of length ``room`` map to consecutive sequences,
    beginning with ``first_sequence``. No piece is split if the offsets and ``room`` are all
    multiples of ``size``.
    """

    size: int
    first: int
    end: int
    origin: int
    room: int
    first_sequence: int


def plan_layouts(histogram: np.ndarray) -> Layouts:
    """Return layouts with exactly one slot per piece, given piece counts in ``histogram[size]``.

    The window size is the histogram's last index. Combinations of up to three sizes that exactly
    fill the window get the repeat counts that best fit the histogram. Pieces left over after
    rounding are packed greedily.
    """
    combinations = enumerate_exact_fits(len(histogram) - 1)
    combinations = combinations[
        ((histogram > 0)[combinations] | (combinations == 0)).all(axis=1)
    ]
    repeats = solve_nnls(combinations, histogram)

    layouts, remaining = Layouts(), histogram.copy()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = tuple(int(size) for size in combinations[index] if size)
        available = min(
            remaining[size] // num_slots for size, num_slots in Counter(sizes).items()
        )
        layouts[sizes] = count = int(min(np.rint(repeats[index]), available))
        np.subtract.at(remaining, list(sizes), count)
    return layouts + pack_best_fit_decreasing(remaining)


def enumerate_exact_fits(window: int) -> np.ndarray:
    """Return all size triples a >= b >= c >= 0 that sum to ``window``; 0 means no piece."""
    middle, smallest = np.tril_indices(window // 2 + 1)
    combinations = np.column_stack([window - middle - smallest, middle, smallest])
    return combinations[combinations[:, 0] >= middle]


def solve_nnls(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return non-negative repeat counts that minimize the squared error against the histogram.

    Uses the Lawson-Hanson active-set method. Unlike gradient methods, it selects no more
    combinations than there are sizes, which keeps the error from rounding the counts small.
    """
    active_set = _ActiveSet(histogram.astype(float))
    tolerance = 1e-7 * max(histogram.max(), 1)
    sizes = np.ascontiguousarray(combinations.T)
    for _ in range(10 * len(histogram) if len(combinations) else 0):
        gains = active_set.residual()[sizes].sum(axis=0)
        best = int(gains.argmax())
        slot_counts = np.bincount(
            combinations[best], combinations[best] > 0, len(histogram)
        )
        if gains[best] <= tolerance or not active_set.add(best, slot_counts):
            break
        active_set.settle()
    repeats = np.zeros(len(combinations))
    repeats[active_set.members] = active_set.repeats
    return repeats


def pack_best_fit_decreasing(histogram: np.ndarray) -> Layouts:
    """Pack pieces using best-fit decreasing, processing identical sequences as a group."""
    window = len(histogram) - 1
    bins_by_space: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in histogram]
    bins_by_space[window].append(((), int(histogram.sum())))
    for size in range(window, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            space = next(
                space for space in range(size, window + 1) if bins_by_space[space]
            )
            sizes, count = bins_by_space[space].pop()
            per_bin = min(space // size, remaining)
            num_filled = min(count, remaining // per_bin)
            bins_by_space[space - per_bin * size].append(
                (sizes + (size,) * per_bin, num_filled)
            )
            if num_filled < count:
                bins_by_space[space].append((sizes, count - num_filled))
            remaining -= per_bin * num_filled
    layouts = Layouts()
    for groups in bins_by_space[:window]:
        for sizes, count in groups:
            layouts[sizes] += count
    return layouts


def plan_slots(layouts: Layouts, window: int, max_gap: int) -> list[Slot]:
    """Assign sequence IDs and return the slots that map pieces of each size to sequences.

    Minimizes the number of sequences with a gap larger than ``max_gap`` by removing some of them
    and splitting their pieces to fill the rest. The number of slots is independent of the layouts'
    repeat counts.
    """
    surplus = _select_layouts_to_redistribute(layouts, window, max_gap)
    slots = []
    gaps = []
    offsets = Counter()
    sequence_id = 0

    def add_slot(
        size: int, length: int, capacity: int, first_sequence: int, used: int = 0
    ) -> None:
        start = offsets[size]
        slots.append(
            Slot(size, start, start + length, start - used, capacity, first_sequence)
        )
        offsets[size] += length

    for sizes, count in sorted((layouts - surplus).items()):
        for size, num_pieces in Counter(sizes).items():
            add_slot(size, count * num_pieces * size, num_pieces * size, sequence_id)
        if (gap := window - sum(sizes)) > max_gap:
            gaps.append((gap, sequence_id, count))
        sequence_id += count

    unassigned = Counter()
    for sizes, count in surplus.items():
        for size in sizes:
            unassigned[size] += count * size
    for gap, first_sequence, count in sorted(gaps, reverse=True):
        used = 0
        while unassigned and used < gap * count:
            size = max(unassigned)
            length = min(unassigned[size], gap * count - used)
            add_slot(size, length, gap, first_sequence, used)
            unassigned -= Counter({size: length})
            used += length
    return slots


def _select_layouts_to_redistribute(
    layouts: Layouts, window: int, max_gap: int
) -> Layouts:
    """Select as many of the emptiest sequences as fit into the others' gaps over ``max_gap``."""
    underfilled = sorted(
        (sum(sizes), sizes) for sizes in layouts if window - sum(sizes) > max_gap
    )
    num_removable = (
        sum((window - used) * layouts[sizes] for used, sizes in underfilled) // window
    )
    surplus = Layouts()
    for _, sizes in underfilled:
        surplus[sizes] = min(layouts[sizes], num_removable)
        num_removable -= surplus[sizes]
    return +surplus


class _ActiveSet:
    """The selected combinations and their incrementally updated inverse Gram matrix."""

    def __init__(self, target: np.ndarray):
        self.members: list[int] = []
        self.repeats = np.zeros(0)
        self._target = target
        self._slots = np.zeros((len(target), len(target)))
        self._inverse = np.zeros((len(target), len(target)))

    def residual(self) -> np.ndarray:
        return self._target - self.repeats @ self._slots[: len(self.members)]

    def add(self, member: int, slot_counts: np.ndarray) -> bool:
        """Add a combination with zero repeats, or return False if it is linearly dependent."""
        count = len(self.members)
        dot_products = self._slots[:count] @ slot_counts
        projection = self._inverse[:count, :count] @ dot_products
        schur_complement = slot_counts @ slot_counts - dot_products @ projection
        if schur_complement < 1e-9:
            return False
        border = np.append(projection, -1)
        self._inverse[: count + 1, : count + 1] += np.outer(
            border, border / schur_complement
        )
        self._slots[count] = slot_counts
        self.members.append(member)
        self.repeats = np.append(self.repeats, 0)
        return True

    def settle(self) -> None:
        """Step toward the least-squares solution, dropping members whose repeats reach zero."""
        while count := len(self.members):
            step = self._inverse[:count, :count] @ (
                self._slots[:count] @ self.residual()
            )
            step_limits = np.divide(
                self.repeats, -step, out=np.full(count, np.inf), where=step < 0
            )
            blocking_index = int(step_limits.argmin())
            self.repeats = np.maximum(
                self.repeats + min(step_limits[blocking_index], 1) * step, 0
            )
            if step_limits[blocking_index] > 1:
                return
            self._drop(blocking_index)

    def _drop(self, index: int) -> None:
        """Remove the member at ``index`` and move the last member into its position."""
        last = len(self.members) - 1
        inverse = self._inverse[: last + 1, : last + 1]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        for array in (inverse, inverse.T, self._slots, self.repeats, self.members):
            array[index] = array[last]
            array[last] = 0
        self.members, self.repeats = self.members[:last], self.repeats[:last]
