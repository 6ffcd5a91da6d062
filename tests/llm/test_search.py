"""Test top-k search against brute-force scoring of all pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermill.llm import kd_tree
from ordermill.llm.search import quantize, top_k_search
from tests.llm.support import row_multiset

_INT64_MAX = 2**63 - 1


def _vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.selectExpr("*", "'x' AS row", "'x' AS shard", "'x' AS score")


def _expected_top_k(candidates, queries, k):
    def drop_nulls(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    expected = Counter()
    for query_id, query in drop_nulls(queries):
        hits = [
            (
                -max(
                    min(sum(map(int.__mul__, query, vector)), _INT64_MAX), -_INT64_MAX
                ),
                vec_id,
            )
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(hits)[:k], start=1):
            expected[query_id, rank, vec_id, -neg_score] += 1
    return expected


def _search(tree, queries, bar=kd_tree.NO_SCORE):
    sentinel_ids = np.full(len(queries), -1)
    search = kd_tree.TopKSearch(
        sentinel_ids, queries, np.full(len(queries), bar), sentinel_ids, k=5
    )
    search.visit(tree)
    return search


def test_prunes_nodes_that_cannot_reach_the_top_k():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (20_000, 3))
    queries = rng.integers(-9, 9, (40, 3))
    tree = kd_tree.build_kd_tree(np.arange(len(vectors)), vectors)
    search = _search(tree, queries)

    assert (search.ids == np.argsort(-queries @ vectors.T, kind="stable")[:, :5]).all()
    assert search.comparisons < 0.2 * len(vectors) * len(queries)
    assert _search(tree, queries, bar=30_000).comparisons == 0


def test_scans_only_the_lowest_ids_among_duplicate_vectors():
    tree = kd_tree.build_kd_tree(
        np.arange(10_000)[::-1], np.ones((10_000, 4), np.int64)
    )
    search = _search(tree, np.ones((1, 4), np.int64))
    assert search.ids.tolist() == [[0, 1, 2, 3, 4]] and search.comparisons <= 128


def test_search_across_shards_and_blocks_matches_brute_force(spark, as_if_large):
    vectors = np.random.default_rng(2).integers(-3, 4, (3000, 5)).tolist()
    rows = [
        (n, [3, 3, 0, 0, 1] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    result_df = top_k_search(
        _vectors(spark, rows), _vectors(spark, rows[::50]), 10, 160, 25
    )
    assert row_multiset(result_df) == _expected_top_k(rows, rows[::50], 10)


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [1]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40 + 1, 2**40, 1]),
        (7, [2**40 + 1, -(2**40), 5]),
        (8, [_INT64_MAX, -_INT64_MAX - 1]),
    ]
    result_df = top_k_search(_vectors(spark, rows), _vectors(spark, rows), 10)
    assert row_multiset(result_df) == _expected_top_k(rows, rows, 10)


@pytest.mark.parametrize(
    ("candidates", "queries"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_candidates_or_queries_return_no_hits(spark, candidates, queries):
    assert (
        top_k_search(_vectors(spark, candidates), _vectors(spark, queries), 3).collect()
        == []
    )


def test_quantize_scales_and_floors_components_and_nulls_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [
        vector for (vector,) in df.select(quantize(col("embedding"), 1024)).collect()
    ]
    assert actual == [[512, -1, 0], [], None, None, None, None]
