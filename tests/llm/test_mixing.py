"""Apportionment against handing out seats one by one, and mixes against worked examples."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from ordermill.llm.mixing import (
    mix_sources,
    allocate_sainte_lague,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)


def _make_sized_documents(sizes):
    """Documents of ten words each, with these total sizes by source."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    return [(number, "w " * 10, "en", source) for number, source in enumerate(sources)]


@pytest.mark.parametrize("seed", range(2))
def test_seats_go_to_the_highest_quotients(spark, seed):
    chance = random.Random(seed)
    votes = {f"s{n}": chance.choice([1, 3, 3, 5, 9, 1000]) for n in range(2 + 7 * seed)}
    seats = dict.fromkeys(votes, 0)
    expected = Counter()
    for house in range(400):
        expected.update(
            (source, votes[source], house, won) for source, won in seats.items()
        )
        seats[
            max(
                votes, key=lambda source: Fraction(votes[source], 2 * seats[source] + 1)
            )
        ] += 1

    columns = list(zip(*expected, strict=True))[:3]
    houses = spark.createDataFrame(pa.table(columns, ["source", "votes", "house"]))
    assert row_multiset(allocate_sainte_lague(houses)) == expected


def test_what_small_sources_cannot_supply_is_shared_again_and_again(spark, as_if_large):
    # Of 9,000 words by weights 3, 1, 2, 3, "B" cannot supply 3,000, and then "é" not 2,933.
    rows = documents(
        spark, _make_sized_documents({"B": 100, "a": 1000, "é": 1300, None: 3600})
    )
    mix = mix_sources(
        rows, round_robin_weights([3, 1, 2]), 1.5, 2, block_words=50, shard_blocks=45
    )
    placements = mix.placements.collect()
    taken = Counter()
    for row in placements:
        taken[row.source] += row.taken

    targets = {"B": 200, "a": 1550, "é": 2600, None: 4650}
    assert {row.source: row.target for row in placements} == pytest.approx(targets)
    assert taken == targets and {row.taken for row in placements} == {10, 20}
    blocks = Counter()
    for quota in mix.quotas.collect():
        blocks[quota.shard] += quota.blocks
        assert abs(quota.blocks - targets[quota.source] / 200) <= 1
    assert blocks == dict.fromkeys(range(4), 45)


def test_spans_fill_the_quotas_with_the_words_taken(spark):
    rows = [
        (n, "w " * (n * 7 % 45), "en", [None, "a", "a", "b"][n % 4]) for n in range(120)
    ]
    weights = weights_by_name({"a": 1, None: 2})
    mix = mix_sources(
        documents(spark, rows), weights, 1, 3, block_words=8, shard_blocks=20
    )
    by_document = Counter()
    by_quota = Counter()
    used = Counter()
    for span in mix.spans().collect():
        by_document[span.doc_id] += span.words
        by_quota[span.shard, span.source] += span.words
        used.update(
            (span.doc_id, span.epoch, span.start + word) for word in range(span.words)
        )

    placements = mix.placements.collect()
    assert by_document == {
        row.document.doc_id: row.taken for row in placements if row.taken
    }
    assert by_quota == {
        (row.shard, row.source): 8 * row.blocks for row in mix.quotas.collect()
    }
    assert set(used.values()) == {1} and {source for _, source in by_quota} == {
        "a",
        None,
    }


def test_the_selection_follows_the_seed_and_not_the_partitioning(spark, configure):
    rows = documents(spark, _make_sized_documents({"a": 2000}))

    def chosen(rows, seed):
        return row_multiset(
            mix_sources(
                rows, round_robin_weights([1]), 0.5, 1, 10, seed=seed
            ).documents()
        )

    first = chosen(rows, seed=1)
    configure({"spark.sql.shuffle.partitions": "2"})
    assert first.total() == 100 and first == chosen(rows.repartition(3), 1) != chosen(
        rows, 2
    )


def test_odd_rows_are_mixed_like_any_other(spark):
    rows = with_clashing_columns(documents(spark, edge_case_rows()))
    mix = mix_sources(
        rows, round_robin_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )
    placements = mix.placements.collect()
    by_source = defaultdict(list)
    for row in placements:
        assert (
            row.size == len(split_words(row.document.text))
            and 0 <= row.taken <= 2 * row.size
        )
        by_source[row.source].append(row)

    assert Counter(tuple(row.document) for row in placements) == row_multiset(rows)
    for members in by_source.values():
        assert members[0].source_size == sum(row.size for row in members)
        # A source is off by its own rounding and its share of all roundings, half a block each.
        share = members[0].target / sum(
            others[0].target for others in by_source.values()
        )
        missed = abs(sum(row.taken for row in members) - members[0].target)
        assert missed <= 32 * (1 + share * len(by_source))
    copies = Counter()
    for row in placements:
        copies[tuple(row.document)] += row.size and int(row.taken / row.size + 0.5)
    assert row_multiset(mix.documents()) == +copies


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_nothing_to_mix_gives_an_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), round_robin_weights([1]))
    assert [(row.target, row.taken) for row in mix.placements.collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().collect() == []
