"""Recommend products that a customer has not bought yet.

A product's score is the probability that the customer's next purchase is in its category, times the
product's share of that category's buyers. The first factor is the customer's category distribution,
smoothed with the global distribution so that a single purchase does not dominate it.

Ranking by score equals ranking by popularity within a category, and also across all categories the
customer has never bought from. Candidates can therefore be taken from the top of a few popularity
rankings, identified by the ``shelf`` column, without scoring every customer-product pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, expr, lit

from ordermill.operators.joins import as_lookup, skew_safe_join, global_aggregate
from ordermill.operators.ordering import (
    with_sliced_running_totals,
    repeat_rows,
    top_per_key,
)
from ordermill.operators.partitioning import hash_repartition
from ordermill.sources.scratch import materialize

_CATEGORY_RANK_COLUMNS = ("shelf", "position")


def with_one_category(products: DataFrame) -> DataFrame:
    """Return the dimension with one category per product id, even if an id has several keys."""
    min_categories = products.groupBy("product_id").agg(
        F.min("category").alias("category")
    )
    return materialize(
        skew_safe_join(products.drop("category"), min_categories, "product_id")
    )


def exclude_last_days(report: DataFrame, days: int) -> DataFrame:
    """Drop the report's last ``days`` days so that they can serve as a holdout set."""
    max_order_date = global_aggregate(report, F.max("order_date"))
    return report.filter(datediff(max_order_date, "order_date") >= days)


def recommend(
    history: DataFrame, count: int = 10, prior_purchases: float = 10.0
) -> DataFrame:
    """Return the top ``count`` products in ``history`` that each customer has not ordered.

    ``prior_purchases`` is the weight of the global category distribution, as a pseudo-count.
    Each product must have a single category; use ``with_one_category`` to ensure this.
    """
    purchases = materialize(
        history.select("customer_id", "product_id", "category").distinct()
    )
    # Each product is ranked within its category and globally (where `shelf` is null).
    ranking_purchases = purchases.withColumn(
        "shelf", expr("explode(array(xxhash64(category), NULL))")
    )

    popularity = ranking_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    rankings = with_sliced_running_totals(
        popularity, ["shelf"], [desc("buyers"), "product_id"]
    )
    affinities = _category_affinities(
        ranking_purchases, rankings, count, prior_purchases
    )

    # A ranking has `count` new products scoring at least as high as the one at `depth`. The highest
    # such score is a lower bound for the top results, so prune anything below it before the shuffle.
    lookup = as_lookup(rankings)
    cutoffs = skew_safe_join(
        affinities.withColumn("position", col("depth")),
        lookup,
        _CATEGORY_RANK_COLUMNS,
        "left",
    )
    threshold = F.max(_score()).over(Window.partitionBy("customer_id"))
    affinities = hash_repartition(cutoffs, "customer_id").select(
        *affinities.columns, threshold.alias("floor")
    )

    candidates = (
        skew_safe_join(
            repeat_rows(affinities, "depth", "position"), lookup, _CATEGORY_RANK_COLUMNS
        )
        .filter(_score() >= coalesce("floor", lit(0)))
        .groupBy("customer_id", "product_id")
        .agg(F.max(_score()).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_products = top_per_key(
        candidates, ["customer_id"], [desc("score"), "product_id"], count
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def _category_affinities(
    ranking_purchases: DataFrame,
    rankings: DataFrame,
    count: int,
    prior_purchases: float,
) -> DataFrame:
    """Compute the weight (``pull``) and search ``depth`` of each ranking a customer bought from."""
    ranking_totals = materialize(
        rankings.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    )
    purchase_counts = ranking_purchases.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    # At most `owned` of a ranking's top `owned + count` products have already been purchased.
    return materialize(
        skew_safe_join(purchase_counts, ranking_totals, "shelf")
        .withColumn(
            "all_buyers", global_aggregate(ranking_totals, F.max("shelf_buyers"))
        )
        .selectExpr(
            "customer_id",
            "shelf",
            f"owned + {count} AS depth",
            f"{prior_purchases}D / all_buyers + if(shelf IS NULL, 0, owned / shelf_buyers) AS pull",
        )
    )


def _score() -> Column:
    return col("pull") * col("buyers")
