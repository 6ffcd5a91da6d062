"""Join helpers for skewed data.

A table is broadcast only if it has been counted or Spark knows it to be small. In other joins,
adaptive query execution (AQE) splits skewed partitions across tasks. This is automatic when two
tables are joined directly after being scanned; these helpers cover the other cases.
"""

import heapq
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from ordermill.sources.scratch import materialize

# Broadcast row limit for tables with a few numeric columns, roughly tens of megabytes.
_MAX_BROADCAST_ROWS = 1_000_000
# Integer keys are compared in ranges of 2^12 before being compared individually.
_RANGE_BITS = 12
# Ranges are grouped into clusters of 2^8, which are merged into a few spans for predicate pushdown.
_CLUSTER_BITS = 8
_MAX_CLUSTERS = 10_000
_MAX_SPANS = 16
# Pruning is worth the extra pass over the batch only above this ratio of history to batch rows.
_MIN_HISTORY_RATIO = 10


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    Spark does not split a skewed partition if that would add a shuffle, which happens when an
    aggregation before or after the join groups by the join key. A null-safe comparison is hashed
    differently from the plain key, so this join always gets its own shuffles and can be split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def without_keys_of(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` against ``known`` on ``key``. Either side may be skewed."""
    return skew_safe_join(rows, known.select(key).distinct(), key, "left_anti")


def few_without_keys_of(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Anti-join two large tables on an integer key, shuffling as few rows as possible.

    Rows whose key range is absent from ``known`` skip the shuffle, unless there are too many ranges
    to broadcast. For the remaining rows, missing keys are computed from the key columns alone.
    Those rows are shuffled only if many keys are missing.
    """
    keys = rows.selectExpr(key, "false AS is_known").union(
        known.selectExpr(key, "true")
    )
    id_range = shiftright(key, _RANGE_BITS)
    shared_ranges = materialize(
        keys.groupBy(id_range.alias("_id_range"))
        .agg(expr("min(is_known) <> max(is_known) AS is_shared"))
        .filter("is_shared")
        .select("_id_range")
    )
    disjoint_rows = rows.limit(0)
    if shared_ranges.count() <= _MAX_BROADCAST_ROWS:
        join_args = broadcast(shared_ranges), id_range.eqNullSafe(col("_id_range"))
        disjoint_rows = rows.join(*join_args, "left_anti")
        rows = rows.join(*join_args, "left_semi")
        keys = keys.join(*join_args, "left_semi")
    missing_keys = (
        keys.groupBy(key)
        .agg(F.max("is_known").alias("is_known"))
        .filter("NOT is_known")
    )
    return disjoint_rows.union(
        skew_safe_join(rows, materialize(missing_keys.select(key)), key, "left_semi")
    )


def as_lookup(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized numeric table for joining with exploded rows.

    Spark's size estimates ignore ``explode``, so without a hint it might broadcast the exploded
    side. The table is broadcast if it is small enough; otherwise a sort-merge join is used.
    """
    return df.hint("broadcast" if df.count() <= _MAX_BROADCAST_ROWS else "merge")


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_count: int
) -> DataFrame:
    """Filter ``table`` to the batch's keys, or return it unchanged if the batch is too large.

    An outer or anti join cannot broadcast its preserved side, so without this filter even the
    smallest micro-batch would shuffle the whole table.
    """
    if batch_count > _MAX_BROADCAST_ROWS:
        return table
    return table.join(broadcast(batch.select(key)), key, "left_semi")


def prune_history(
    history: DataFrame, batch: DataFrame, key: str, history_count: int, batch_count: int
) -> DataFrame:
    """Prune ``history``, keeping at least every row whose integer key occurs in ``batch``.

    Ids increase monotonically, so a day's orders fall into a few id ranges. These are merged into
    spans and pushed down to the Parquet scan to skip older history. The scanned rows are then
    filtered to the exact ranges before the shuffle. If the ids are too scattered, ``history`` is
    returned unchanged.
    """
    if history_count <= _MIN_HISTORY_RATIO * batch_count:
        return history
    id_range = shiftright(key, _RANGE_BITS)
    ranges = batch.select(id_range.alias("id_range")).distinct().dropna()
    clusters = (
        ranges.groupBy(shiftright("id_range", _CLUSTER_BITS))
        .agg(F.min("id_range"), F.max("id_range"), count("*").alias("ranges"))
        .take(_MAX_CLUSTERS + 1)
    )
    if (
        len(clusters) > _MAX_CLUSTERS
        or sum(row.ranges for row in clusters) > _MAX_BROADCAST_ROWS
    ):
        return history
    span_predicates = [
        f"{key} >= {first << _RANGE_BITS}L AND {key} <= {((last + 1) << _RANGE_BITS) - 1}L"
        for first, last in _coalesce_spans(
            sorted((first, last) for _, first, last, _ in clusters)
        )
    ]
    return history.filter(" OR ".join(span_predicates) or "false").join(
        broadcast(ranges), id_range == col("id_range"), "left_semi"
    )


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, usable with any DataFrame."""
    return rows.agg(aggregate).scalar()


def _coalesce_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, inclusive spans into at most ``_MAX_SPANS``, preserving the widest gaps."""
    if not spans:
        return []
    gaps = [(left[1], right[0]) for left, right in pairwise(spans)]
    widest_gaps = heapq.nlargest(_MAX_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([spans[0][0], *chain(*widest_gaps), spans[-1][1]])
    return list(zip(bounds[::2], bounds[1::2], strict=True))
