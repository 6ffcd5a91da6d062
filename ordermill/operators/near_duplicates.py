"""Match strings within edit distance 1 without pairwise comparison.

Two strings are within one edit if and only if both match a pattern with a single wildcard, which
stands for zero or one character. For example, ``anna``, ``anja`` and ``ana`` all match ``an_a``.
Each string is expanded into its patterns, and strings that share a pattern are near-duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermill.operators.joins import as_lookup
from ordermill.operators.partitioning import hash_repartition
from ordermill.sources.scratch import materialize


def one_edit_links(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return edges connecting nodes with equal ``within`` values and text at most one edit apart.

    An edit inserts, deletes or replaces one code point. Each node is linked only to the minimum
    node for each of its patterns, which yields the same connected components as linking all pairs.
    """
    patterns = _wildcard_hashes(
        hash_repartition(df, node_col), node_col, text_col, within
    )
    shared_patterns = (
        patterns.groupBy("hash_1", "hash_2")
        .agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
        .filter("least < greatest")
        .drop("greatest")
    )
    matches = patterns.join(
        as_lookup(materialize(shared_patterns)), ["hash_1", "hash_2"]
    )
    return matches.filter("node <> least").select("node", "least")


def _wildcard_hashes(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return each ``node`` with a 128-bit hash of every wildcard pattern that its text matches.

    Hashing the whole string for every wildcard position would take quadratic time. Instead, each
    pattern of length n is split into blocks of about sqrt(n) characters, and the text outside the
    wildcard's block is hashed once per block.
    """
    # `filled` is 1 if the wildcard matches one character, and 0 if it matches the empty string.
    variants = df.selectExpr(
        f"{node_col} AS node",
        f"{text_col} AS text",
        *within,
        "explode(array(0, 1)) AS filled",
    ).withColumn("size", expr("length(text) + 1 - filled"))
    blocks = (
        variants.filter("size > 0")
        .withColumn("step", expr("int(ceil(sqrt(size)))"))
        .withColumn("start", expr("explode(sequence(0, size - 1, step))"))
        .withColumn("width", expr("least(step, size - start)"))
    )
    context_args = ", ".join([*within, "size", "start", "left(text, start)"])
    context_args += ", substring(text, start + width + filled)"
    wildcard_positions = blocks.selectExpr(
        "node",
        "filled",
        "width",
        "substring(text, start + 1, width - 1 + filled) AS block",
        *[f"xxhash64({seed}, {context_args}) AS outside_{seed}" for seed in (1, 2)],
    ).withColumn("hole", expr("explode(sequence(0, width - 1))"))
    block_args = "hole, left(block, hole), substring(block, hole + 1 + filled)"
    return wildcard_positions.selectExpr(
        "node",
        *[f"xxhash64(outside_{seed}, {block_args}) AS hash_{seed}" for seed in (1, 2)],
    )
