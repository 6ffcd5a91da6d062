"""Approximate analytics using mergeable sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from ordermill.entities import ORDERS
from ordermill.functions.parsing import parse_integer
from ordermill.functions.times import truncate_to_month
from ordermill.operators.bloom import FILTER_COLUMNS, build_filter, probe_filter
from ordermill.operators.joins import global_aggregate
from ordermill.operators.series import fill_gaps
from ordermill.operators.validation import valid_rows
from ordermill.plans.reporting import read_report
from ordermill.schemas import DATE, FACT_ORDER, INTEGER, TEXT, TableSpec
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

BUYER_SKETCHES = TableSpec(
    "reporting",
    "buyer_sketches",
    {"order_month": DATE, "category": TEXT, "orders": INTEGER, "buyers": "binary"},
)
LOADED_ORDER_FILTER = TableSpec("core", "loaded_order_filter", FILTER_COLUMNS)

# A HyperLogLog sketch of 2^14 buckets takes at most 16 KiB and has a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error below 0.05% of the total rows.
_MAX_TRACKED_KEYS = 6_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512


def buyer_sketches(report: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers per month and category."""
    return report.groupBy(
        truncate_to_month("order_date").alias("order_month"), "category"
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
    )


def store_buyer_sketches(warehouse: Warehouse) -> None:
    """Rebuild the buyer sketch table from the current report for ``estimate_distinct_buyers``."""
    warehouse.table(BUYER_SKETCHES).replace(buyer_sketches(read_report(warehouse)))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of month and category, using only the sketches."""
    return sketches.cube("order_month", "category").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
    )


def estimate_rolling_active_customers(
    facts: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active customers for every date over each trailing window in ``window_days``.

    The facts are scanned once to build one sketch per day. Each sketch is then exploded to the
    dates whose windows include it.
    """
    daily_sketches = materialize(
        facts.groupBy("order_date").agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_key", _HLL_BITS).alias("customers"),
        )
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, customers, NULL)))"
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    rolling_counts = (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .withColumn("sales_date", date_add("order_date", "age"))
        .filter(
            col("sales_date") <= global_aggregate(daily_sketches, F.max("order_date"))
        )
        .groupBy("sales_date")
        .agg(expr("sum(if(age = 0, orders, 0)) AS orders"), *estimates)
    )
    return fill_gaps(rolling_counts, [], "sales_date")


def estimate_order_value_percentiles(report: DataFrame) -> DataFrame:
    """Compute min, max and approximate p50, p90 and p99 order values per region and category."""
    percentiles = percentile_approx(
        "sales_amount", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return report.groupBy("region", "category").agg(
        count("*").alias("orders"),
        F.min("sales_amount").alias("min_amount"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ],
        F.max("sales_amount").alias("max_amount"),
    )


def find_heavy_hitters(orders_raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customer and product IDs that appear in at least ``min_share`` of the raw order rows.

    Each task shuffles one sketch per field instead of the IDs. To avoid false negatives, the cutoff
    is lowered to 75% of ``min_share``.
    """
    cutoff = 0.75 * min_share
    fields = ["customer_id", "product_id"]
    parsed_ids = array(*[parse_integer(col(name)) for name in fields])
    sketches = (
        orders_raw.select(posexplode(parsed_ids).alias("field", "id"))
        .filter("id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_KEYS}) AS sketch"),
            expr("count(*) AS total_rows"),
        )
        .groupBy("field")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
            expr("sum(total_rows) AS total_rows"),
        )
    )
    # At most 1 / cutoff IDs can reach the cutoff.
    frequent_items = expr(f"approx_top_k_estimate(sketch, {int(1 / cutoff) + 1})")
    return (
        sketches.select("field", "total_rows", inline(frequent_items))
        .filter(f"count >= {cutoff} * total_rows")
        .select(
            get(lit(fields), "field").alias("field_name"),
            col("item").alias("parsed_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def store_loaded_order_filter(warehouse: Warehouse) -> None:
    """Store a Bloom filter of all loaded order IDs.

    ``flag_possibly_loaded_orders`` uses the filter in this and later runs.
    """
    facts = warehouse.read(FACT_ORDER)
    warehouse.table(LOADED_ORDER_FILTER).replace(
        build_filter(facts, "order_id", facts.count())
    )


def flag_possibly_loaded_orders(
    orders_raw: DataFrame, loaded_order_filter: DataFrame
) -> DataFrame:
    """Flag each valid incoming order ID with ``maybe_loaded``. False guarantees the order is new."""
    incoming = valid_rows(orders_raw, ORDERS).groupBy("order_id")
    incoming = incoming.agg(count("*").alias("deliveries"))
    return probe_filter(incoming, "order_id", loaded_order_filter, "maybe_loaded")
