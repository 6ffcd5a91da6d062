"""Exact top-k search by inner product, with a KD-tree per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
)

from ordermill.llm import kd_tree
from ordermill.llm.batches import prepare_session
from ordermill.operators.ordering import top_per_key
from ordermill.operators.partitioning import hash_repartition
from ordermill.sources.scratch import IterationCheckpointer, materialized

_HIT_SCHEMA = "query long, query_id long, vec_id long, score long"
# The cumulative number of searched shards grows by this factor each round.
_ROUND_GROWTH_FACTOR = 16


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize components to floor(scale * x), or return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    all_finite = forall(
        doubles, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_size: int = 65_536,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. The score is the inner product, ranks
    start at 1, and ties are broken by ascending id. Rows with the query's own id are excluded.

    Candidates are hash-partitioned into shards and queries into blocks, so a task holds about
    ``shard_size`` candidates and ``block_size`` queries even when many vectors are duplicates.
    Shards are searched in rounds of increasing size. Each query's current k-th score is the
    threshold for the next round: it enables pruning from the tree root, and only hits that beat it
    are returned.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Scores
    that overflow 64 bits saturate at +/-(2^63 - 1). Neither candidates nor queries are
    deduplicated. A query with fewer than ``k`` candidates returns all of them, or no rows if there
    are none. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    prepare_session(spark)
    with materialized(_add_row_ids(vectors)) as vectors, materialized(
        _add_row_ids(queries)
    ) as queries:
        num_shards = max(
            -(-vectors.count() // shard_size), spark.sparkContext.defaultParallelism
        )
        num_blocks = max(-(-queries.count() // block_size), 1)
        vectors = vectors.select(
            "vec_id", "vector", _hash_bucket(num_shards).alias("shard")
        )
        queries = queries.select(
            col("row").alias("query"),
            "vec_id",
            "vector",
            _hash_bucket(num_blocks).alias("block"),
        )
        checkpointer, hits, num_searched = (
            IterationCheckpointer(),
            spark.createDataFrame([], _HIT_SCHEMA).limit(0),
            0,
        )
        hits = hits.withColumn("position", lit(0))
        while num_searched < num_shards:
            shard_range = range(
                num_searched,
                min(max(num_searched * _ROUND_GROWTH_FACTOR, 1), num_shards),
            )
            thresholds = hits.filter(col("position") == k)
            thresholds = thresholds.selectExpr(
                "query", "score AS bar", "vec_id AS bar_id"
            )
            new_hits = _search_round(
                vectors,
                queries.join(thresholds, "query", "left"),
                shard_range,
                num_blocks,
                k,
            )
            merged = hits.drop("position").unionByName(new_hits)
            hits = checkpointer.materialize(
                top_per_key(merged, ["query"], [desc("score"), "vec_id"], k)
            )
            num_searched = shard_range.stop
    return hits.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _add_row_ids(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_rows = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_rows.withColumn("row", monotonically_increasing_id())


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("row"), lit(num_buckets))


def _explode_range(values: range) -> Column:
    return explode(expr(f"sequence({values.start}L, {values.stop - 1}L)"))


def _search_round(
    vectors: DataFrame, queries: DataFrame, shard_range: range, num_blocks: int, k: int
) -> DataFrame:
    """Cogroup each shard in ``shard_range`` with each query block and search every pair."""
    candidates = vectors.filter(
        col("shard").between(shard_range.start, shard_range.stop - 1)
    )
    candidates, queries = (
        hash_repartition(df, "shard", "block").groupBy("shard", "block")
        for df in (
            candidates.withColumn("block", _explode_range(range(num_blocks))),
            queries.withColumn("shard", _explode_range(shard_range)),
        )
    )
    return candidates.cogroup(queries).applyInArrow(
        partial(_search_shard, k), _HIT_SCHEMA
    )


def _search_shard(k: int, candidates: pa.Table, queries: pa.Table) -> pa.Table:
    lengths = [
        pc.list_value_length(table["vector"]).to_numpy()
        for table in (candidates, queries)
    ]
    dimensions = np.concatenate(lengths).max(initial=1)
    search = kd_tree.TopKSearch(
        queries["vec_id"].to_numpy(),
        _to_matrix(queries, dimensions),
        queries["bar"].fill_null(kd_tree.NO_SCORE).to_numpy(),
        queries["bar_id"].fill_null(0).to_numpy(),
        k,
    )
    if len(candidates) and len(queries):
        search.visit(
            kd_tree.build_kd_tree(
                candidates["vec_id"].to_numpy(), _to_matrix(candidates, dimensions)
            )
        )
    query_indices, hit_indices = np.nonzero(search.scores != kd_tree.NO_SCORE)
    return pa.table(
        {
            "query": queries["query"].take(query_indices),
            "query_id": queries["vec_id"].take(query_indices),
            "vec_id": search.ids[query_indices, hit_indices],
            "score": search.scores[query_indices, hit_indices],
        }
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(table), dimensions), np.int64)
    has_value = (
        np.arange(dimensions)
        < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
