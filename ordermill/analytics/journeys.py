"""Purchase sequence analytics: product transitions, clustering and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from ordermill.functions.money import sum_money
from ordermill.operators.graph import connected_components, page_rank
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.ordering import with_running_totals, top_per_key
from ordermill.sources.scratch import materialize


def count_product_transitions(report: DataFrame) -> DataFrame:
    """Count transitions between different products in consecutive orders by the same customer."""
    sort_columns = ["order_date", "order_id", "product_id"]
    orders = report.select("customer_id", *sort_columns)
    return (
        with_running_totals(
            orders,
            ["customer_id"],
            sort_columns,
            previous={"previous_id": "product_id"},
        )
        .filter("previous_id <> product_id")
        .groupBy("previous_id", "product_id")
        .count()
        .toDF("product_id", "next_product_id", "transitions")
    )


def get_top_next_purchases(report: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's most frequent next purchases and their share of its transitions."""
    transitions = materialize(count_product_transitions(report))
    outgoing_totals = transitions.groupBy("product_id").agg(
        F.sum("transitions").alias("leaving")
    )
    return (
        _get_top_transitions(transitions, top_n)
        .join(outgoing_totals, "product_id")
        .selectExpr(
            "product_id",
            "position",
            "next_product_id",
            "transitions",
            "transitions / leaving AS share",
        )
    )


def product_families(
    report: DataFrame, products: DataFrame, min_transitions: int = 2
) -> DataFrame:
    """Cluster products into families by linking each to its most frequent next purchase.

    Each family is a connected component, identified by its lowest product ID. A product with no
    edges forms its own family.
    """
    frequent_transitions = count_product_transitions(report).filter(
        f"transitions >= {min_transitions}"
    )
    edges = _get_top_transitions(frequent_transitions, 1).select(
        "product_id", "next_product_id"
    )
    revenue = report.groupBy("product_id").agg(
        sum_money("sales_amount").alias("revenue")
    )
    members = materialize(
        products.select("product_id")
        .distinct()
        .join(
            connected_components(edges).toDF("product_id", "least"),
            "product_id",
            "left",
        )
        .join(revenue, "product_id", "left")
        .selectExpr("product_id", "coalesce(least, product_id) AS family_id", "revenue")
    )
    family_totals = members.groupBy("family_id").agg(
        count("*").alias("family_size"), sum_money("revenue").alias("family_revenue")
    )
    assignments = products.join(members, "product_id").select("product_id", "family_id")
    return skew_safe_join(assignments, family_totals, "family_id")


def compute_product_pagerank(
    report: DataFrame, products: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank and weighted in- and out-degree in the transition graph."""
    edges = materialize(
        count_product_transitions(report).toDF("source", "target", "weight")
    )
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, ins, outs)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("ins").alias("ins"), F.sum("outs").alias("outs")
    )
    nodes = products.selectExpr("product_id AS node").distinct()
    scores = page_rank(nodes, edges, iterations, damping)
    return scores.join(degrees, "node", "left").selectExpr(
        "node AS product_id",
        "coalesce(ins, 0) AS transitions_in",
        "coalesce(outs, 0) AS transitions_out",
        "score",
    )


def _get_top_transitions(transitions: DataFrame, top_n: int) -> DataFrame:
    return top_per_key(
        transitions, ["product_id"], [desc("transitions"), "next_product_id"], top_n
    )
