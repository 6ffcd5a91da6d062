"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of shards, each with the same number of blocks. Blocks (seats) are apportioned
among sources, so every shard gets integer quotas that approximate the overall mix proportions.
Each source fills its blocks from its *stream*: its documents concatenated in seeded random order,
repeated per epoch. At most one document per source is truncated, at the end of its last block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermill.llm.corpus import WORD_PATTERN, text_or_empty
from ordermill.operators.joins import as_lookup, skew_safe_join
from ordermill.operators.partitioning import get_shuffle_partition_count
from ordermill.sources.scratch import materialize

# Targets are computed in a single task with one row per source, so the source count is capped.
MAX_SOURCES = 1_000_000

# Maps the source name column to a weight column. Evaluated on a table with one row per source.
WeightFunction = Callable[[Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a function that looks up weights by source name, falling back to ``default``."""

    def get_weight(source: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), value) for name, value in weights.items()
        ]
        return coalesce(*cases, lit(default))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(
            lit([float(value) for value in weights]), source_index % len(weights)
        )

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """The result of ``mix_sources``.

    Attributes:
        quotas: The number of ``blocks`` per ``source`` and ``shard``, and the range
            ``[first_word, end_word)`` that they cover in the source's stream.
        placements: One row per input row, with the original row as the ``document`` struct, its
            ``source``, ``size`` and stream ``offset``, the source's ``source_size`` and ``target``,
            and the number of words ``taken`` from the document across all epochs.
    """

    quotas: DataFrame
    placements: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row once per sampled copy, rounding partial copies half up."""
        n_copies = expr("CAST((2 * taken + size) div (2 * size) AS int)")
        sampled = self.placements.filter("taken > 0")
        return sampled.select(inline(array_repeat("document", n_copies)))

    def spans(self) -> DataFrame:
        """Return the exact spans in each ``shard``: ``doc_id``, ``start`` word and ``words``."""
        # Bin the range join, with bins about one quota long, to spread each source across tasks.
        bin_sizes = self.quotas.groupBy("source").agg(
            expr("max(end_word - first_word) AS cell_size")
        )
        copies = (
            self.placements.filter("taken > 0")
            .withColumn("epoch", expr("explode(sequence(0, (taken - 1) div size))"))
            .withColumn("copy_start", expr("epoch * source_size + offset"))
            .withColumn(
                "copy_end", expr("copy_start + least(size, taken - epoch * size)")
            )
            .select("document.doc_id", "source", "epoch", "copy_start", "copy_end")
        )

        def explode_into_bins(
            ranges: DataFrame, start_col: str, end_col: str
        ) -> DataFrame:
            bin_id = expr(
                f"explode(sequence({start_col} div cell_size, ({end_col} - 1) div cell_size))"
            )
            return skew_safe_join(ranges, bin_sizes, "source").withColumn(
                "cell", bin_id
            )

        matched = skew_safe_join(
            explode_into_bins(copies, "copy_start", "copy_end"),
            explode_into_bins(self.quotas, "first_word", "end_word").drop("cell_size"),
            ["source", "cell"],
        ).filter("cell = greatest(copy_start, first_word) div cell_size")
        return matched.selectExpr(
            "shard",
            "source",
            "doc_id",
            "epoch",
            "greatest(first_word - copy_start, 0) AS start",
            "least(copy_end, end_word) - greatest(copy_start, first_word) AS words",
        ).filter("words > 0")


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 64,
    shard_blocks: int = 1 << 20,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, capped at ``max_epochs`` epochs.

    The budget is split across sources by weight. Any shortfall is redistributed by weight among the
    remaining sources, or dropped if all are exhausted. The plan depends on the seed but not on
    partitioning. It stores a quota per source and shard, so use large shards with many sources.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled, and
    long text spans multiple blocks. Duplicate rows and rows with null or duplicate ids are treated
    as ordinary documents. Quotient ties are broken by source name. Empty input produces an empty
    mix. Other columns are preserved in the ``document`` struct, so their names cannot collide.
    """
    # Compute running totals in buckets of the stream order to parallelize even the largest source.
    bucket_bits = (4 * get_shuffle_partition_count(documents)).bit_length()
    bucketed_docs = documents.select(
        struct("*").alias("document"),
        "source",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    source_window = Window.partitionBy("source").orderBy("bucket")
    buckets = materialize(
        bucketed_docs.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("bucket_offset", F.sum("words").over(source_window) - col("words"))
    )

    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix can weigh at most {MAX_SOURCES} sources")
    weighted_sources = sources.withColumn(
        "weight", weight_fn(col("source")).cast("double")
    )
    targets = materialize(
        _compute_source_targets(weighted_sources, budget_share, max_epochs)
    )
    quotas = materialize(_compute_shard_quotas(targets, block_words, shard_blocks))

    stream_ends = quotas.groupBy("source").agg(F.max("end_word").alias("stream_end"))
    streams = skew_safe_join(targets, broadcast(stream_ends), "source", "left")
    bucket_window = Window.partitionBy("source", "bucket").orderBy("draw")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local_offsets = bucketed_docs.withColumn(
        "offset", F.sum("size").over(cumulative_window) - col("size")
    )
    with_stream_offsets = skew_safe_join(
        with_local_offsets, as_lookup(buckets), ["source", "bucket"]
    ).withColumn("offset", expr("bucket_offset + offset"))
    full_epoch_words = "size * (stream_end div source_size)"
    partial_epoch_words = "least(size, greatest(stream_end % source_size - offset, 0))"
    placements = skew_safe_join(
        with_stream_offsets, broadcast(streams), "source"
    ).selectExpr(
        "document",
        "source",
        "size",
        "offset",
        "source_size",
        "target",
        f"if(stream_end IS NULL, 0, {full_epoch_words} + {partial_epoch_words}) AS taken",
    )
    return MixPlan(quotas, placements)


def allocate_sainte_lague(votes: DataFrame) -> DataFrame:
    """Add a ``seats`` column that apportions each ``house`` (seat total) by source ``votes``.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5 and so on. With n sources,
    rounding a source's share of house - n/2 seats gives a lower bound on its allocation, and its
    share of house + n/2 gives an upper bound. Only the few quotients between the bounds are ranked.
    """
    house_window = Window.partitionBy("house")
    vote_share = col("votes") / F.sum("votes").over(house_window)
    margin = count("*").over(house_window) / 2
    seat_bounds = votes.select(
        struct("*").alias("row"),
        "house",
        greatest(floor(vote_share * (col("house") - margin)), lit(0)).alias("certain"),
        (floor(vote_share * (col("house") + margin)) + 1).alias("possible"),
    ).withColumn("open", col("house") - F.sum("certain").over(house_window))
    candidate_seats = seat_bounds.withColumn(
        "seat", expr("explode(sequence(certain + 1, possible))")
    )
    quotient = expr("row.votes / (2 * seat - 1)")
    rank = row_number().over(
        house_window.orderBy(quotient.desc(), asc_nulls_last("row.source"))
    )
    return (
        candidate_seats.withColumn("is_won", rank <= col("open"))
        .groupBy("house", "row", "certain")
        .agg((col("certain") + count_if("is_won")).alias("seats"))
        .select("row.*", "seats")
    )


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(weight * level, supply)``.

    Sources are exhausted in order of supply / weight. Each source yields a candidate level by
    assuming that all earlier sources are exhausted, and the shared level is the maximum candidate.
    """
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(try_divide("supply", "weight"), "source")
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    preceding_supply = F.sum("supply").over(exhaustion_window) - col("supply")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(exhaustion_window)
        + col("weight")
    )
    level = try_divide(budget - preceding_supply, remaining_weight)
    target = least(col("weight") * F.max("level").over(global_window), col("supply"))
    return (
        sources.withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("supply", expr(f"if(weight > 0, source_size * {max_epochs}, 0)"))
        .withColumn("level", level)
        .select("source", "source_size", "supply", target.alias("target"))
    )


def _compute_shard_quotas(
    targets: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Compute per-shard quotas as the increase in each source's cumulative block allocation.

    Sainte-Laguë is house-monotone, so an allocation never shrinks as the total grows. Blocks beyond
    a source's supply are dropped.
    """
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / block_words
    ).cast("long")
    shard_ids = expr(f"sequence(0, greatest(blocks - 1, 0) div {shard_blocks})")
    shard_votes = (
        targets.filter("target > 0")
        .select(
            "source",
            "supply",
            col("target").alias("votes"),
            total_blocks.alias("blocks"),
        )
        .withColumn("shard", explode(shard_ids))
        .withColumn("house", expr(f"least((shard + 1) * {shard_blocks}, blocks)"))
    )
    source_window = Window.partitionBy("source").orderBy("shard")
    return (
        allocate_sainte_lague(shard_votes)
        .withColumn("end_word", expr(f"least(seats * {block_words}, supply)"))
        .withColumn("first_word", lag("end_word", 1, 0).over(source_window))
        .filter("first_word < end_word")
        .withColumn(
            "blocks", expr(f"(end_word - first_word - 1) div {block_words} + 1")
        )
        .select("shard", "source", "blocks", "first_word", "end_word")
    )
