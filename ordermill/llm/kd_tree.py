"""A KD-tree for maximum inner product search over one shard of integer vectors.

The bounding box corner furthest along the query gives an upper bound on a node's scores. Nodes are
visited best-first by that bound for a batch of queries at once, and a branch is pruned for a query
as soon as its bound cannot beat the query's k-th hit. Ties are broken by ascending id.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max
# Sentinel for an empty result slot. Real scores are clamped to at least NO_SCORE + 1.
NO_SCORE = -_INT64_MAX - 1
_LEAF_SIZE = 128


@dataclass(frozen=True)
class Node:
    """A minimum bounding box with either two children or, for a leaf, the vectors it contains."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    children: tuple["Node", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_kd_tree(ids: np.ndarray, vectors: np.ndarray) -> Node:
    """Build a KD-tree by splitting at the median of the widest dimension, breaking ties by id."""
    low = vectors.min(axis=0)
    high = vectors.max(axis=0)
    if len(ids) <= _LEAF_SIZE:
        return Node(low, high, ids.min(), ids=ids, vectors=vectors)
    split_dim = (high.astype(float) - low.astype(float)).argmax()
    halves = np.array_split(np.lexsort((ids, vectors[:, split_dim])), 2)
    return Node(
        low,
        high,
        ids.min(),
        tuple(build_kd_tree(ids[half], vectors[half]) for half in halves),
    )


class TopKSearch:
    """The running top-k ``scores`` and ``ids`` for each query, sorted best first.

    A hit must beat the query's threshold. This starts as the k-th hit found elsewhere and becomes
    this search's own k-th hit once it has k results.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ):
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.comparisons = 0
        self._own_ids, self._vectors = ids, vectors
        self._by_sign = np.hstack([np.minimum(vectors, 0), np.maximum(vectors, 0)])
        self._bars = thresholds.copy()
        self._bar_ids = threshold_ids.copy()

    def visit(self, root: Node) -> None:
        """Search one tree and merge its hits into the results, excluding each query's own id."""
        # Doubles are exact, and fast, as long as no sum can reach 2^53.
        max_abs_coord = np.abs(
            np.concatenate([root.low, root.high]).astype(float)
        ).max()
        max_l1_norm = np.abs(self._vectors.astype(float)).sum(axis=1).max(initial=0)
        dtype = float if max_abs_coord * max_l1_norm < 2**52 else object
        vectors = self._vectors.astype(dtype)
        signed_parts = self._by_sign.astype(dtype)

        tie_breaker = count()
        all_query_indices = np.arange(len(vectors))
        frontier = [
            (
                0,
                0,
                next(tie_breaker),
                root,
                all_query_indices,
                np.full(len(vectors), _INT64_MAX),
            )
        ]
        while frontier:
            *_, node, query_indices, upper_bounds = heapq.heappop(frontier)
            query_indices = query_indices[
                self._beats_bar(query_indices, upper_bounds[:, None], node.least_id)[
                    :, 0
                ]
            ]
            if not len(query_indices):
                continue
            if not node.children:
                self._take_hits(
                    query_indices,
                    _compute_inner_products(vectors[query_indices], node.vectors.T),
                    node.ids,
                )
            for child in node.children:
                upper_bounds = _compute_inner_products(
                    signed_parts[query_indices], np.concatenate([child.low, child.high])
                )
                priority = -int(upper_bounds.max()), child.least_id, next(tie_breaker)
                heapq.heappush(
                    frontier, (*priority, child, query_indices, upper_bounds)
                )

    def _beats_bar(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self._bars[query_indices, None]
        threshold_ids = self._bar_ids[query_indices, None]
        return (scores > thresholds) | ((scores == thresholds) & (ids < threshold_ids))

    def _take_hits(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self.comparisons += scores.size
        is_hit = self._beats_bar(query_indices, scores, ids) & (
            ids != self._own_ids[query_indices, None]
        )
        has_hits = is_hit.any(axis=1)
        query_indices = query_indices[has_hits]
        scores = np.where(is_hit[has_hits], scores[has_hits], NO_SCORE)
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)
        filled_queries = query_indices[self.scores[query_indices, -1] != NO_SCORE]
        self._bars[filled_queries], self._bar_ids[filled_queries] = (
            self.scores[filled_queries, -1],
            self.ids[filled_queries, -1],
        )


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products as int64, clamping to +/- ``_INT64_MAX`` on overflow."""
    products = queries @ candidates.astype(queries.dtype)
    if products.dtype == object:
        products = np.clip(products, -_INT64_MAX, _INT64_MAX)
    return products.astype(np.int64)
