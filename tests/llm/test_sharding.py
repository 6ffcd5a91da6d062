"""Test the balance and stability of the Maglev lookup table, and shard assignment."""

from collections import Counter

import pytest
from xxhash import xxh64_digest

from ordermill.llm import sharding
from ordermill.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_rows,
    with_clashing_columns,
)


def test_maglev_table_is_filled_round_robin_in_preference_order(monkeypatch):
    # The preference lists for shards 0, 1 and 2 are 3 0 4 1 5 2 6, 0 2 4 6 1 3 5 and 3 4 5 6 0 1 2.
    digests = {b"first": [3, 0, 3], b"stride": [3, 1, 0]}
    monkeypatch.setattr(
        sharding, "_digest", lambda shard, purpose: digests[purpose][shard]
    )
    assert build_maglev_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]


def test_table_is_balanced_and_removing_a_shard_remaps_few_other_slots():
    before = build_maglev_table(range(50))
    after = build_maglev_table([n for n in range(50) if n != 17])
    assert set(Counter(before).values()) == {1310, 1311}
    n_remapped = sum(
        old != new for old, new in zip(before, after, strict=True) if old != 17
    )
    assert n_remapped < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), ([1, 1], 7), ([1], 9), (range(8), 7)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_assigns_shards_by_table_lookup_without_a_shuffle(spark, as_if_large, capsys):
    sharded_df = assign_shards(spark.range(500), ["id"], range(5), 503)
    table = build_maglev_table(range(5), 503)
    for row in sharded_df.collect():
        key_hash = int.from_bytes(
            xxh64_digest(row.id.to_bytes(8, "little"), 42), signed=True
        )
        assert (row.slot, row.shard) == (key_hash % 503, table[key_hash % 503])
    sharded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd rows", "no rows"])
def test_every_row_is_written_to_its_shard(spark, tmp_path, rows):
    rows = with_clashing_columns(documents(spark, rows))
    stale_df = rows.selectExpr("*", "'old' AS shard", "'old' AS slot")
    sharded_df = assign_shards(stale_df, ["doc_id", "text"], [10, 20, 30], 101)
    write_shards(sharded_df, f"{tmp_path}/shards")

    stored_df = spark.read.schema(sharded_df.schema).parquet(f"{tmp_path}/shards")
    assert row_multiset(stored_df) == row_multiset(sharded_df) and row_multiset(
        stored_df.drop("shard", "slot")
    ) == row_multiset(rows)
    assert {row.shard for row in stored_df.collect()} <= {10, 20, 30}
