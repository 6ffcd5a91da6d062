"""Shard assignment with Maglev consistent hashing (Eisenbud et al., 2016)."""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

DEFAULT_TABLE_SIZE = 65_537
# The table is broadcast, so cap it at tens of megabytes (two integers per slot).
MAX_TABLE_SIZE = 4_000_000


def build_maglev_table(
    shards: Sequence[int], table_size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build a prime-sized lookup table that maps each slot to a shard.

    Each shard has its own permutation of the slots, defined by an offset and a stride. Shards claim
    their next free slot in round-robin order, so their slot counts differ by at most one. The
    permutations are independent, so adding or removing a shard remaps little more than that shard's
    slots, provided there are roughly 100 or more slots per shard.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("there must be at least one shard, and none twice")
    if not len(shards) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"the table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}"
        )
    cursors = {shard: _digest(shard, b"first") % table_size for shard in shards}
    strides = {
        shard: _digest(shard, b"stride") % (table_size - 1) + 1 for shard in shards
    }
    table: list = [None] * table_size
    for shard in islice(cycle(sorted(shards)), table_size):
        slot = cursors[shard]
        while table[slot] is not None:
            slot = (slot + strides[shard]) % table_size
        table[slot], cursors[shard] = shard, slot
    return table


def build_lookup_df(
    spark: SparkSession, shards: Sequence[int], table_size: int = DEFAULT_TABLE_SIZE
) -> DataFrame:
    """Return the ``build_maglev_table`` result as a DataFrame of ``slot`` and ``shard``."""
    shard_by_slot = from_json(
        lit(str(build_maglev_table(shards, table_size))), "array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    key: Sequence[str | Column],
    shards: Sequence[int],
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the ``shard`` that owns it.

    Uses a broadcast join, so there is no shuffle. Rows with equal keys, including null keys, go to
    the same shard, so add another key column if hot keys are likely. No rows are filtered out, and
    empty input gives empty output. Existing ``slot`` and ``shard`` columns are replaced.
    """
    lookup = broadcast(build_lookup_df(df.sparkSession, shards, table_size))
    slot = pmod(xxhash64(*key), lit(table_size)).cast("int")
    return df.withColumn("slot", slot).drop("shard").join(lookup, "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output partitioned by shard. A large shard may span several tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _digest(shard: int, personalization: bytes) -> int:
    return int.from_bytes(
        blake2b(str(shard).encode(), digest_size=8, person=personalization).digest()
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(number % factor for factor in range(2, isqrt(number) + 1))
