"""Product category prediction from the words in product names.

The model is multinomial naive Bayes. Its word counts are stored in a DataFrame, so it scales with
the catalogue and does not need to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
)

from ordermill.entities import PRODUCTS
from ordermill.operators.joins import skew_safe_join, global_aggregate
from ordermill.operators.ordering import first_per_key
from ordermill.operators.partitioning import hash_repartition
from ordermill.operators.staging import latest_per_id
from ordermill.operators.validation import classify
from ordermill.sources.scratch import materialize

_WORD = r"[\p{L}\p{N}]+"


def infer_categories(
    products_raw: DataFrame,
    n_folds: int = 5,
    smoothing: float = 0.5,
    broadcast_counts: int = 500_000,
) -> DataFrame:
    """Return each named product's ``given_category``, if any, and its ``suggested_category``.

    Predictions are out-of-fold: each fold is scored by a model trained on the other folds. This
    prevents label leakage, so a suggestion that differs from the given category is worth reviewing.
    At most ``broadcast_counts`` word counts are broadcast and the rest use a shuffle join. This
    limit does not affect the results.
    """
    named_products = classify(products_raw, PRODUCTS).dropna(
        subset=["product_id", "product_name"]
    )
    products = materialize(
        latest_per_id(named_products, PRODUCTS).select(
            *PRODUCTS.fields,
            expr(f"int(pmod(xxhash64(product_id), {n_folds})) AS fold"),
            array_distinct(
                regexp_extract_all(lower("product_name"), lit(_WORD), 0)
            ).alias("words"),
        )
    )
    other_folds = expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    examples = products.filter("category IS NOT NULL").withColumn("fold", other_folds)
    category_stats = materialize(
        examples.groupBy("fold", "category").agg(
            count("*").alias("examples"), F.sum(size("words")).alias("category_words")
        )
    )
    predictions = _predict_category(
        products, examples, category_stats, smoothing, broadcast_counts
    )
    fallback_categories = first_per_key(
        category_stats, ["fold"], [desc("examples"), "category"]
    )
    return skew_safe_join(
        products.join(predictions, "product_id", "left"),
        fallback_categories.selectExpr("fold", "category AS commonest"),
        "fold",
        "left",
    ).selectExpr(
        "product_id",
        "product_name",
        "category AS given_category",
        "coalesce(likeliest, commonest) AS suggested_category",
    )


def _predict_category(
    products: DataFrame,
    examples: DataFrame,
    category_stats: DataFrame,
    smoothing: float,
    broadcast_counts: int,
) -> DataFrame:
    """Return each product's top category among those whose examples share a word with its name."""
    word_counts = materialize(
        products.selectExpr("explode(words) AS word").groupBy("word").count()
    )
    vocab_size, total_count = word_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    # Bound the broadcast size: fewer than n words can each exceed 1/n of all occurrences, and each
    # word has at most one count per fold and category.
    max_words = broadcast_counts // max(category_stats.count(), 1)
    frequent_words = word_counts.filter(col("count") * max_words > total_count).select(
        "word"
    )
    # Words unseen in a category add a constant to every score, apart from the normalization term.
    evidence = (
        _word_counts(products, examples, broadcast(frequent_words))
        .groupBy("product_id", "fold", "length", "category")
        .agg(expr(f"sum(log1p(count / {smoothing}D)) AS evidence"))
    )
    scored = evidence.join(category_stats, ["fold", "category"]).selectExpr(
        "product_id",
        "category AS likeliest",
        f"ln(examples) + evidence - length * ln(category_words + {smoothing}D * {vocab_size})"
        " AS score",
    )
    # Round scores down so that floating-point summation order does not affect tie-breaking.
    sort_order = [desc(floor(col("score") * 1e9)), "likeliest"]
    return first_per_key(scored, ["product_id"], sort_order).drop("score")


def _word_counts(
    products: DataFrame, examples: DataFrame, frequent_words: DataFrame
) -> DataFrame:
    """Return one row per product, word and ``category`` containing that word, with its ``count``.

    Rows fan out by category only after repartitioning by product. Counts for ``frequent_words``
    are broadcast, and counts for all other words are joined as one array per word.
    """

    def collect_word_counts(join_type: str, output_col: str) -> DataFrame:
        return (
            examples.selectExpr("fold", "category", "explode(words) AS word")
            .join(frequent_words, "word", join_type)
            .groupBy("fold", "word", "category")
            .count()
            .groupBy("fold", "word")
            .agg(collect_list(struct("category", "count")).alias(output_col))
        )

    names = products.selectExpr("product_id", "fold", "size(words) AS length", "words")
    rare_counts = (
        names.withColumn("word", explode("words"))
        .join(frequent_words, "word", "left_anti")
        .join(collect_word_counts("left_anti", "rare").hint("merge"), ["fold", "word"])
        .drop("word", "words")
    )
    return (
        hash_repartition(
            names.unionByName(rare_counts, allowMissingColumns=True), "product_id"
        )
        .withColumn("word", explode_outer("words"))
        .join(
            broadcast(collect_word_counts("left_semi", "frequent")),
            ["fold", "word"],
            "left",
        )
        .selectExpr("product_id", "fold", "length", "inline(coalesce(rare, frequent))")
    )
