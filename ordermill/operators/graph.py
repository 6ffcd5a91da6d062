"""Graph algorithms as iterative joins. Each checkpoint is kept until the next one is written."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
)

from ordermill.operators.joins import skew_safe_join
from ordermill.operators.partitioning import hash_repartition
from ordermill.sources.scratch import IterationCheckpointer, cached, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    ``links`` has exactly two columns, the endpoints of an undirected edge. This is the alternating
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge
    count never grows, and a path of n nodes converges in about log n iterations.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.materialize(edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.materialize(_small_star(_large_star(edges)).distinct())
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_safe_join(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_piece: int = 100_000,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, starting from uniform scores.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``. Edges are partitioned
    once, and each iteration shuffles only the scores to join them. Broadcasting would route all
    scores through the driver on every iteration.

    A dangling node distributes its score across all nodes. This needs no extra edges: scores sum
    to 1, so any mass not propagated along an edge is redistributed uniformly.
    """
    node_count = max(nodes.count(), 1)
    source_stats = materialize(
        edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("outflow"),
            ceil(count("*") / edges_per_piece).alias("pieces"),
        )
    )
    max_partitions = edges.count() // edges_per_piece + 1
    transitions = hash_repartition(
        _transition_weights(edges, source_stats, damping),
        "node",
        "piece",
        at_most=max_partitions,
    )

    contributions = source_stats.selectExpr("node", "pieces", "0D AS received")
    base_score = 1 / node_count
    checkpointer = IterationCheckpointer()
    with cached(transitions.sortWithinPartitions("node", "piece")) as transitions:
        for _ in range(iterations):
            # Keep the changing literal on the scores side so the edge-side code compiles only once.
            scores = contributions.selectExpr(
                "node",
                "explode(sequence(0, pieces - 1)) AS piece",
                f"received + {base_score}D AS score",
            )
            observation = Observation()
            contributions = checkpointer.materialize(
                transitions.join(scores.hint("merge"), ["node", "piece"], "left")
                .groupBy("target", "target_pieces")
                .agg(expr("sum(share * score)"))
                .toDF("node", "pieces", "received")
                .observe(observation, expr("coalesce(sum(received), 0D) AS total"))
            )
            base_score = (1 - observation.get["total"]) / node_count
    ranked = nodes.join(contributions, "node", "left")
    return ranked.selectExpr("node", f"coalesce(received, 0) + {base_score}D AS score")


def _transition_weights(
    edges: DataFrame, source_stats: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's ``share`` of its source's score, salting high-degree nodes by ``piece``.

    Every source also gets a zero-weight self-loop so that it survives the aggregation by target.
    """
    hubs = source_stats.filter("pieces > 1").selectExpr(
        "node AS target", "pieces AS target_pieces"
    )
    transitions = skew_safe_join(
        edges.withColumnRenamed("source", "node"), source_stats, "node"
    )
    transitions = skew_safe_join(transitions, hubs, "target", "left").selectExpr(
        "node",
        "pmod(xxhash64(target), pieces) AS piece",
        "target",
        "coalesce(target_pieces, 1) AS target_pieces",
        f"{damping}D * weight / outflow AS share",
    )
    return transitions.union(
        source_stats.selectExpr("node", "0L", "node", "pieces", "0D")
    )
