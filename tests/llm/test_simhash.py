"""Test SimHash fingerprints, similar pairs and duplicate groups against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ordermill.llm.vantage_tree import find_close_pairs, build_router, route_points
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    split_words,
)


def _reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def _reference_groups(fingerprints, radius):
    groups = []
    for value in set(fingerprints):
        matches = [
            g
            for g in groups
            if any((value ^ other).bit_count() <= radius for other in g)
        ]
        groups = [g for g in groups if g not in matches] + [{value}.union(*matches)]
    return {value: group_id for group_id, group in enumerate(groups) for value in group}


def _clustered_points():
    """Generate random points, neighbor chains, a dense cluster and points with equal low bits."""
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(1500)]
    for _ in range(1000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        points.append(rng.choice(points) ^ flip_mask)
    points += [
        points[0] ^ (rng.getrandbits(64) & 0x0101010101010107) for _ in range(400)
    ]
    points += [rng.getrandbits(14) << 40 for _ in range(600)]
    return np.unique(np.array(points, np.uint64))


def _brute_force_close_pairs(points, radius):
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    )
    return Counter(
        map(frozenset, zip(points[left].tolist(), points[right].tolist(), strict=True))
    )


def _iter_shards(points, sample, radius, per_shard):
    shard_ids = count()
    for half in (0, 1):
        router = build_router(sample, half, radius, per_shard, shard_ids)
        for _, indices, is_resident in route_points(router, points):
            yield half, points[indices], is_resident


def _build_corpus():
    """Build edge-case rows, exact duplicates and an edit chain with dissimilar endpoints."""
    rows = edge_case_rows()
    words = prose(9, 300).split(" ")
    for step in range(60):
        words[step * 4] = f"edit{step}"
        rows.append((200 - step, " ".join(words)))
    return [*rows, *[(300 + n, prose(10).upper()) for n in range(40)], (400, prose(10))]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_sharded_search_finds_every_close_pair_exactly_once(radius):
    points, actual = _clustered_points(), Counter()
    for half, members, is_resident in _iter_shards(
        points, points[::10], radius, per_shard=20
    ):
        for left, right in find_close_pairs(members, is_resident, half, radius):
            endpoints = members[left].tolist(), members[right].tolist()
            actual.update(map(frozenset, zip(*endpoints, strict=True)))
    assert actual == _brute_force_close_pairs(points, radius)


def test_shards_are_balanced_with_bounded_replication():
    points = np.unique(np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64))
    shards = list(_iter_shards(points, points[::25], 3, per_shard=32))
    assert sum(is_resident.sum() for *_, is_resident in shards) == 2 * len(points)
    assert max(is_resident.sum() for *_, is_resident in shards) < len(points) / 25
    assert sum(len(members) for _, members, _ in shards) < 8 * len(points)


@pytest.mark.parametrize("shard_size", [100, 10])
def test_finds_pairs_across_shards_and_blocks(spark, as_if_large, shard_size):
    points = _clustered_points()[::2]
    values = [*points.view(np.int64).tolist() * 2, None]
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    pairs_df = find_similar_fingerprint_pairs(fingerprints_df, 3, shard_size)
    actual = Counter(
        frozenset(value % 2**64 for value in pair) for pair in pairs_df.collect()
    )
    assert actual == _brute_force_close_pairs(points, 3)


def test_groups_edge_cases_exact_duplicates_and_edit_chains(spark, as_if_large):
    rows = _build_corpus()
    fingerprints = [_reference_fingerprint(row[1]) for row in rows]
    group_ids = _reference_groups(fingerprints, 3)
    doc_ids_by_group = defaultdict(list)
    for row, value in zip(rows, fingerprints, strict=True):
        doc_ids_by_group[group_ids[value]] += [] if row[0] is None else [row[0]]
    expected = Counter(
        (row[0], value, min(doc_ids_by_group[group_ids[value]], default=None))
        for row, value in zip(rows, fingerprints, strict=True)
    )

    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), shard_size=5
    )
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    ]
    assert Counter(actual) == expected
    same_group_pairs = [
        (a, b) for a in group_ids for b in group_ids if group_ids[a] == group_ids[b]
    ]
    assert max((a ^ b).bit_count() for a, b in same_group_pairs) > 3


def test_deduplication_keeps_one_complete_row_per_group(spark):
    input_df = with_clashing_columns(documents(spark, _build_corpus()))
    group_ids = _reference_groups(
        [_reference_fingerprint(row[1]) for row in _build_corpus()], 3
    )
    deduped_df = drop_near_duplicates(input_df)
    deduped_rows = row_multiset(deduped_df)

    assert deduped_df.columns == input_df.columns and deduped_rows <= row_multiset(
        input_df
    )
    groups = [
        group_ids[_reference_fingerprint(row[1])] for row in deduped_rows.elements()
    ]
    assert sorted(groups) == sorted(set(group_ids.values()))
    assert {row[0] for row in deduped_rows if 300 <= (row[0] or 0) <= 400} == {300}


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
