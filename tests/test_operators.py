"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from ordermill.operators import joins
from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.operators.graph import connected_components, page_rank
from ordermill.operators.near_duplicates import one_edit_links
from ordermill.operators.ordering import with_running_totals, repeat_rows
from ordermill.operators.sampling import stratified_sample
from tests.support import collect_sorted_rows


def _create_dataframe(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows, strict=True), strict=True)))
    )


def _find_connected_components(edges):
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    edges = [(a, b) for a, b in edges if a != b]
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def _is_one_edit_apart(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def test_running_totals_span_partitions_of_skewed_group(spark, many_partitions):
    choice = random.Random(3).choice
    rows = [
        (choice([1, 1, 1, 2, 3, None]), choice([5, 5, 5, *range(-4, 9)]))
        for _ in range(600)
    ]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted(value for row_group, value in rows if row_group == group)
        expected += [
            (group, value, n + 1, sum(values[: n + 1]), values[n - 1] if n else None)
            for n, value in enumerate(values)
        ]

    result_df = with_running_totals(
        _create_dataframe(spark, rows, "g", "v"),
        ["g"],
        ["v"],
        {"sum": "v"},
        {"last": "v"},
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_running_totals_over_all_rows(spark, many_partitions):
    values = sorted(Decimal(n % 37 - 5) / 4 for n in range(200))
    expected = zip(
        values, itertools.count(1), itertools.accumulate(values), [None, *values]
    )

    df = _create_dataframe(spark, [(value,) for value in reversed(values)], "v")
    assert collect_sorted_rows(
        with_running_totals(df, [], ["v"], {"sum": "v"}, {"last": "v"})
    ) == list(expected)


def test_repeat_rows_handles_counts_above_per_task_limit(spark):
    counts = [(1,), (4,), (5,), (8,), (9,)]
    result_df = repeat_rows(_create_dataframe(spark, counts, "n"), "n", "i", per_task=4)
    assert collect_sorted_rows(result_df) == [
        (n, i) for (n,) in counts for i in range(1, n + 1)
    ]


def test_history_is_pruned_unless_key_ranges_exceed_broadcast_limit(spark, monkeypatch):
    history_df = spark.range(-20_000, 20_000)
    batch_df = _create_dataframe(spark, [(-1,), (9_000,)], "id")

    def get_retained_keys():
        return {
            key
            for (key,) in collect_sorted_rows(
                joins.prune_history(history_df, batch_df, "id", 40_000, 2)
            )
        }

    assert get_retained_keys() == {*range(-4096, 0), *range(8192, 12288)}
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 1)
    assert len(get_retained_keys()) == 40_000


@pytest.mark.parametrize("batch_size", [0, 1, 60])
def test_pruned_history_retains_all_batch_keys(spark, batch_size):
    rng = random.Random(2)
    keys = [-(2**63), 2**63 - 1, *[rng.randint(-(10**7), 10**7) for _ in range(900)]]
    history_df = _create_dataframe(spark, [(key,) for key in keys], "id")
    batch_df = _create_dataframe(
        spark, [(key,) for key in [*keys[:batch_size], None]], "id"
    )

    pruned_df = joins.prune_history(
        history_df, batch_df.selectExpr("bigint(id)"), "id", len(keys), batch_size
    )
    retained_keys = {key for (key,) in collect_sorted_rows(pruned_df)}
    assert (
        set(keys[:batch_size]) <= retained_keys and len(retained_keys) <= 2 * batch_size
    )


def test_filter_by_batch_keys_applies_only_within_broadcast_limit(spark, monkeypatch):
    df = spark.range(10)
    batch_df = _create_dataframe(spark, [(3,), (3,), (42,), (None,)], "id")
    assert collect_sorted_rows(joins.filter_by_batch_keys(df, batch_df, "id", 4)) == [
        (3,)
    ]
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 3)
    assert joins.filter_by_batch_keys(df, batch_df, "id", 4) is df


@pytest.mark.parametrize("without", [joins.without_keys_of, joins.few_without_keys_of])
def test_anti_join_keeps_unmatched_rows_including_duplicates(spark, without):
    df = _create_dataframe(
        spark, [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")], "id", "v"
    )
    existing_keys_df = _create_dataframe(spark, [(2,), (2,), (4,)], "id")
    assert collect_sorted_rows(without(df, existing_keys_df, "id")) == [
        (1, "a"),
        (1, "a"),
        (3, "d"),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(999, leaf) for leaf in range(700, 900)],
        *[(rng.randint(-90, -1), rng.randint(-90, -1)) for _ in range(50)],
        (5000, 5000),
    ]
    assert dict(
        collect_sorted_rows(
            connected_components(_create_dataframe(spark, edges, "a", "b"))
        )
    ) == _find_connected_components(edges)


@pytest.mark.parametrize("edges_per_piece", [1, 100])
def test_page_rank_matches_power_iteration(spark, edges_per_piece):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    graph = spark.range(5).toDF("node"), _create_dataframe(
        spark, edges, "source", "target", "weight"
    )
    ranked_df = page_rank(
        *graph, iterations=7, damping=0.85, edges_per_piece=edges_per_piece
    )
    assert [
        score for _, score in collect_sorted_rows(ranked_df, "node", "score")
    ] == pytest.approx(scores, 1e-12)


def test_one_edit_links_connects_strings_within_edit_distance_one(spark):
    rng = random.Random(7)
    rows = []
    for blocking_key in range(300):
        text = "".join(rng.choices("ab😀 ", k=rng.choice([0, 1, 3, 4, 9, 10, 40])))
        for _ in range(3):
            rows.append((len(rows), blocking_key, text))
            for _ in range(rng.randint(1, 2)):
                position = rng.randint(0, len(text))
                width = rng.randint(0, 1)
                text = (
                    text[:position]
                    + rng.choice(["", "a", "😀"])
                    + text[position + width :]
                )
    pairs = itertools.combinations(rows, 2)
    expected = [
        (a[0], b[0])
        for a, b in pairs
        if a[1] == b[1] and _is_one_edit_apart(a[2], b[2])
    ]

    texts_df = _create_dataframe(spark, rows, "id", "family", "name")
    edges = collect_sorted_rows(
        one_edit_links(texts_df, "id", "name", within=["family"])
    )
    assert {(b, a) for a, b in edges} <= set(expected)
    assert _find_connected_components(edges) == _find_connected_components(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 40_000, 2)
    bloom_filter = build_filter(keys_df, "id", 20_000)
    might_contain = dict(
        collect_sorted_rows(
            probe_filter(spark.range(40_000), "id", bloom_filter, "maybe")
        )
    )
    assert all(might_contain[key] for key in range(0, 40_000, 2))
    assert sum(might_contain[key] for key in range(1, 40_000, 2)) < 0.005 * 20_000


def test_stratified_sample_is_deterministic_per_seed_and_samples_duplicates_proportionally(
    spark,
):
    df = spark.range(3_001).selectExpr(
        "id < 3000 AS stratum", "if(id % 3 = 0, 0, id) AS v"
    )
    sample = collect_sorted_rows(stratified_sample(df, ["stratum"], 10, seed=1))

    assert [row[:3] for row in sample] == [
        (False, 1, 1),
        *[(True, n + 1, 10) for n in range(300)],
    ]
    assert 70 < sum(value == 0 for *_, value in sample) < 130
    # A negative margin makes the first pass sample too few rows, forcing a retry.
    resampled_df = stratified_sample(
        df.repartition(3), ["stratum"], 10, seed=1, margin=-0.9
    )
    assert collect_sorted_rows(resampled_df) == sample
    assert collect_sorted_rows(stratified_sample(df, ["stratum"], 10, seed=2)) != sample
