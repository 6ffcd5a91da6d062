"""Ranks, row numbers and running totals for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ordermill.functions.expressions import typed_literal
from ordermill.operators.joins import skew_safe_join, global_aggregate
from ordermill.operators.partitioning import (
    get_shuffle_partition_count,
    hash_repartition,
)
from ordermill.sources.scratch import materialize

Order = Sequence[Column | str]


def descending(*columns: str) -> list[Column]:
    return [desc(column) for column in columns]


def top_per_key(
    df: DataFrame, by: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so even a hot key contributes at most
    ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_key(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, by, order, 1).drop("position")


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add row numbers, running totals and lagged values, splitting large groups across tasks.

    Every row gets a 1-based ``position`` within its group. ``totals`` maps output column names to
    the columns to sum up to and including the current row; ``previous`` maps output column names to
    the columns to lag by one row. If ``by`` is empty, all rows form one group.

    Groups larger than the average shuffle partition are split into slices. All others use a regular
    window and are shuffled once. Materialize the result if you use it more than once.
    """
    totals = dict(totals or {})
    previous = dict(previous or {})
    if not by:
        return with_sliced_running_totals(df, by, order, totals, previous)

    group_sizes = df.groupBy(*by).agg(count("*").alias("_size"))
    rows_per_task = global_aggregate(
        group_sizes, F.sum("_size")
    ) / get_shuffle_partition_count(df)
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys = broadcast(
        materialize(group_sizes.filter(col("_size") > rows_per_task).select(*by))
    )
    window_cols = _window_columns(
        Window.partitionBy(*by).orderBy(*order), totals, previous
    )
    if hot_keys.isEmpty():
        return df.select("*", *window_cols)
    regular, skewed = (
        skew_safe_join(df, hot_keys, by, how) for how in ("left_anti", "left_semi")
    )
    skewed_totals = with_sliced_running_totals(
        materialize(skewed), by, order, totals, previous
    )
    return regular.select("*", *window_cols).unionByName(skewed_totals)


def with_sliced_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``with_running_totals`` for a few large groups, materializing the per-slice results.

    Rows are range-partitioned into slices of roughly equal size, and a window runs within each.
    Groups that cross a slice boundary are then adjusted using offsets from the preceding slices.
    """
    totals, previous = dict(totals or {}), dict(previous or {})

    # The source partition id is a tiebreaker that lets rows with equal sort keys span slices. Unlike
    # a random salt, it is stable across task retries. Repartitioning by id keeps one slice per task;
    # the window's own shuffle could hash several slices into the same partition.
    sliced = (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*by, *order, "_source")
        .withColumn("_slice", spark_partition_id())
        .repartitionById(get_shuffle_partition_count(df), "_slice")
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    # Range boundaries are sampled, so materialize to give both reads below the same boundaries.
    partials = materialize(
        sliced.select(
            *df.columns,
            "_slice",
            lead("_slice").over(slice_window).isNull().alias("_is_last"),
            *_window_columns(slice_window, totals, previous),
        )
    )

    sum_cols = ["position", *totals]
    with_offsets = (
        _with_group_offsets(partials, by, sum_cols, previous)
        if by
        else _with_global_offsets(partials, sum_cols, previous)
    )
    return with_offsets.selectExpr(
        *df.columns,
        *[
            f"coalesce({name}, 0) + coalesce(_carried.{name}, 0) AS {name}"
            for name in sum_cols
        ],
        *[f"if(position = 1, _carried.{name}, {name}) AS {name}" for name in previous],
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, per_task: int = 100_000
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), adding a 1-based ``index_col``.

    Rows with more than ``per_task`` repeats are first split into chunks distributed across tasks.
    """

    def explode_range(first: str, last: str) -> Column:
        return explode(expr(f"sequence(CAST({first} AS bigint), {last})"))

    small_repeats = df.filter(f"{count_col} <= {per_task}").withColumn(
        index_col, explode_range("1", count_col)
    )
    chunks = df.filter(f"{count_col} > {per_task}").withColumn(
        "_first", explode(expr(f"sequence(1, {count_col}, {per_task})"))
    )
    large_repeats = hash_repartition(chunks, *chunks.columns).withColumn(
        index_col,
        explode_range("_first", f"least(_first + {per_task - 1}, {count_col})"),
    )
    return small_repeats.unionByName(large_repeats.drop("_first"))


def _window_columns(
    window: WindowSpec, totals: Mapping[str, str], previous: Mapping[str, str]
) -> list[Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [
        row_number().over(window).cast("long").alias("position"),
        *[
            zeroifnull(F.sum(source).over(running_window)).alias(name)
            for name, source in totals.items()
        ],
        *[lag(source).over(window).alias(name) for name, source in previous.items()],
    ]


def _with_group_offsets(
    partials: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Add a ``_carried`` struct with the group's totals and last values from preceding slices."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *[F.sum(name).over(preceding).alias(name) for name in sum_cols],
        *[
            F.last(source).over(preceding).alias(name)
            for name, source in previous.items()
        ],
    )
    offsets = partials.filter("_is_last").select(
        *by, "_slice", offset_struct.alias("_carried")
    )
    # At most one group crosses each slice boundary, so this has fewer rows than there are partitions.
    boundary_offsets = offsets.filter("_carried.position IS NOT NULL")
    return skew_safe_join(
        partials, broadcast(boundary_offsets), [*by, "_slice"], "left"
    )


def _with_global_offsets(
    partials: DataFrame, sum_cols: Sequence[str], previous: Mapping[str, str]
) -> DataFrame:
    """Add ``_carried`` for a single group, collecting only one row per slice to the driver."""
    last_rows = {row["_slice"]: row for row in partials.filter("_is_last").collect()}
    running_state = {**dict.fromkeys(sum_cols, 0), **dict.fromkeys(previous)}
    slice_offsets = []
    for slice_id in range(max(last_rows, default=0) + 1):
        slice_offsets.append(running_state)
        if last_row := last_rows.get(slice_id):
            running_state = {
                name: running_state[name] + (last_row[name] or 0) for name in sum_cols
            }
            running_state.update(
                {name: last_row[source] for name, source in previous.items()}
            )

    def offset_column(name: str) -> Column:
        data_type = partials.schema[name].dataType
        values = array(
            *[typed_literal(state[name], data_type) for state in slice_offsets]
        )
        return get(values, "_slice").alias(name)

    return partials.withColumn("_carried", struct(*map(offset_column, running_state)))
