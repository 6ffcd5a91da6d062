"""Raw order audits: reconciliation, duplicate deliveries, arrival lag and missing orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    shiftright,
    struct,
)

from ordermill.entities import ORDERS
from ordermill.functions.money import sum_money
from ordermill.functions.parsing import parse_integer
from ordermill.functions.times import truncate_to_day, truncate_to_week
from ordermill.operators.joins import skew_safe_join, without_keys_of
from ordermill.operators.ordering import with_running_totals, first_per_key
from ordermill.operators.staging import latest_per_id, latest_valid_per_id
from ordermill.operators.validation import (
    UNACCOUNTED,
    VALID,
    classify,
    has_verdict,
    valid_rows,
)


def reconcile_orders(
    orders_raw: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarize raw order row counts and amounts by load date and outcome in the next run.

    All valid rows are first counted as superseded, then each order's latest row is reassigned to
    its actual outcome. This avoids ranking all duplicates of an order in a single partition.
    """
    load_date = truncate_to_day("load_timestamp").alias("load_date")
    agg_exprs = [
        count("*").alias("row_count"),
        sum_money("sales_amount").alias("sales_amount"),
    ]
    initial_totals = (
        classify(orders_raw, ORDERS)
        .groupBy(
            load_date, expr(f"if(verdict = '{VALID}', 'superseded', verdict) AS fate")
        )
        .agg(*agg_exprs)
    )

    existing_orders = (
        staged.selectExpr("order_id", "true AS is_staged")
        .unionByName(facts.selectExpr("order_id", "false AS is_staged"))
        .groupBy("order_id")
        .agg(F.max("is_staged").alias("is_staged"))
    )
    outcome = expr(
        "CASE is_staged WHEN true THEN 'already_staged' WHEN false THEN 'already_loaded' "
        "ELSE 'new' END"
    )
    adjustments = (
        latest_valid_per_id(orders_raw, ORDERS)
        .join(existing_orders, "order_id", "left")
        .groupBy(load_date, outcome.alias("fate"))
        .agg(*agg_exprs)
        .selectExpr(
            "load_date",
            "stack(2, fate, row_count, sales_amount, 'superseded', -row_count, -sales_amount)",
        )
    )
    return (
        initial_totals.union(adjustments)
        .groupBy("load_date", "fate")
        .agg(F.sum("row_count").alias("row_count"), agg_exprs[1])
        .filter("row_count > 0")
    )


def batch_overlap(orders_raw: DataFrame) -> DataFrame:
    """For each file pair, count the orders first seen in one and resent or changed in the other."""
    versions = (
        valid_rows(orders_raw, ORDERS)
        .groupBy(*ORDERS.fields, "file_name")
        .agg(F.min("load_timestamp").alias("load_timestamp"))
    )
    # Most orders appear in only one file, so filter them out before the later shuffles.
    first_files = (
        versions.groupBy("order_id")
        .agg(
            expr("min((load_timestamp, file_name)).file_name AS first_file"),
            expr("min(file_name) < max(file_name) AS is_resent"),
        )
        .filter("is_resent")
    )
    # Each window partition has at most one row per file, regardless of duplicates. Both uses of
    # `versions` need all its columns, so Spark parses and shuffles the data only once.
    version_window = Window.partitionBy(*ORDERS.fields)
    first_sent_at = expr("min(if(file_name = first_file, load_timestamp, NULL))")
    return (
        skew_safe_join(versions, first_files, "order_id")
        .withColumn("differs", first_sent_at.over(version_window).isNull())
        .filter("file_name <> first_file")
        .groupBy("first_file", col("file_name").alias("other_file"), "order_id")
        .agg(F.max("differs").alias("differs"))
        .groupBy("first_file", "other_file")
        .agg(
            count("*").alias("shared_orders"),
            count_if("differs").alias("changed_orders"),
        )
    )


def find_ignored_corrections(orders_raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Find staged orders that differ from their latest valid raw row, and report the deltas."""
    latest_raw = latest_valid_per_id(orders_raw, ORDERS).select(
        "order_id", struct(*ORDERS.attributes).alias("sent"), "file_name"
    )
    diff_exprs = [
        expr(f"if(sent.{name} <> {name}, '{name}', NULL)") for name in ORDERS.attributes
    ]
    return (
        skew_safe_join(staged, latest_raw, "order_id")
        .withColumn("changed_fields", concat_ws(",", *diff_exprs))
        .filter("changed_fields <> ''")
        .selectExpr(
            "order_id",
            "changed_fields",
            "sent.quantity - quantity AS quantity_change",
            "sent.sales_amount - sales_amount AS amount_change",
            "file_name",
        )
    )


def compute_arrival_lag(orders_raw: DataFrame) -> DataFrame:
    """Summarize the lag in days from order date to first valid raw row, by load week.

    Percentiles are exact. They are computed from a histogram of lags, whose size depends on the
    date range rather than the number of orders.
    """
    first_arrivals = first_per_key(
        valid_rows(orders_raw, ORDERS), ["order_id"], ["load_timestamp", "order_date"]
    )
    load_date = truncate_to_day("load_timestamp")
    lag_histogram = first_arrivals.groupBy(
        truncate_to_week(load_date).alias("week_start"),
        datediff(load_date, "order_date").alias("lag"),
    ).agg(count("*").alias("n"))
    week_window = Window.partitionBy("week_start")
    return (
        lag_histogram.withColumn("up_to", F.sum("n").over(week_window.orderBy("lag")))
        .withColumn("total", F.sum("n").over(week_window))
        .groupBy("week_start")
        .agg(
            expr("sum(n) AS orders"),
            expr("sum(if(lag > 1, n, 0)) AS late_orders"),
            expr("sum(if(lag < 0, n, 0)) AS future_orders"),
            expr("min(lag) FILTER (WHERE 2 * up_to >= total) AS median_lag"),
            expr("min(lag) FILTER (WHERE 100 * up_to >= 95 * total) AS p95_lag"),
            expr("max(lag) AS max_lag"),
        )
    )


def vanished_orders(orders_raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Find orders that are neither loaded nor quarantined because their quantity is unparsable.

    Returns the latest such row for each order that has no valid row and is not staged.
    """
    unaccounted = classify(orders_raw, ORDERS).filter(has_verdict(UNACCOUNTED))
    with_raw_quantity = unaccounted.withColumn("quantity", col("original.quantity"))
    accepted_ids = (
        valid_rows(orders_raw, ORDERS)
        .select("order_id")
        .union(staged.select("order_id"))
    )
    return (
        without_keys_of(
            latest_per_id(with_raw_quantity, ORDERS), accepted_ids, "order_id"
        )
        .withColumnRenamed("quantity", "quantity_text")
        .drop("verdict", "original")
    )


def find_id_gaps(
    orders_raw: DataFrame, staged: DataFrame, facts: DataFrame, min_length: int = 10
) -> DataFrame:
    """Find gaps of at least ``min_length`` ids between the order ids present in any layer.

    The source system occasionally skips an id, but a long gap suggests a missing file.
    """
    ids = orders_raw.select(parse_integer(col("order_id")).alias("id"))
    ids = ids.union(staged.select("order_id")).union(facts.select("order_id"))
    # Each bucket is too narrow to contain a qualifying gap, so only its min and max ids matter.
    bucket_bounds = (
        ids.groupBy(shiftright("id", min_length.bit_length() - 1))
        .agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
        .filter("least IS NOT NULL")
        .select("least", "greatest")
    )
    return (
        with_running_totals(
            bucket_bounds, [], ["least"], previous={"id_before": "greatest"}
        )
        .withColumn(
            "missing_ids", expr("CAST(least AS decimal(19,0)) - (id_before + 1)")
        )
        .filter(f"missing_ids >= {min_length}")
        .selectExpr(
            "id_before + 1 AS first_missing",
            "least - 1 AS last_missing",
            "CAST(missing_ids AS decimal(20,0)) AS missing_ids",
        )
    )
