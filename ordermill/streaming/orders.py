"""Streaming jobs over raw orders: validation, deduplication and customer matching."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ordermill.entities import CUSTOMERS, ORDERS
from ordermill.functions.money import sum_money
from ordermill.functions.times import truncate_to_day
from ordermill.operators.joins import skew_safe_join, filter_by_batch_keys
from ordermill.operators.validation import (
    UNACCOUNTED,
    VALID,
    VERDICTS,
    classify,
    has_verdict,
    build_reject_records,
    valid_rows,
    verdict_counts,
)
from ordermill.schemas import (
    DATE,
    DIM_CUSTOMER,
    INTEGER,
    LINEAGE,
    MONEY_TOTAL,
    ORDERS_RAW,
    ORDERS_STG,
    REJECTED_RECORDS,
    TEXT,
    TIMESTAMP,
    Partition,
    TableSpec,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import TableStream
from ordermill.streaming.running_table import IncrementalAggregateTable

_COUNT_COLUMNS = [f"{verdict}_rows" for verdict in VERDICTS]
# Order ids increase over time, so a batch touches only a few partitions of 2^20 ids each.
_RANGE_BITS = 20

CLEAN_ORDERS = TableSpec("staging", "clean_orders", {**ORDERS_STG.columns, **LINEAGE})
UNACCOUNTED_ORDERS = TableSpec("audit", "unaccounted_orders", ORDERS_RAW.columns)
VALIDATION_COUNTS = TableSpec(
    "audit",
    "validation_counts",
    {
        "load_date": DATE,
        **dict.fromkeys(_COUNT_COLUMNS, INTEGER),
        "valid_amount": MONEY_TOTAL,
    },
    partition=Partition("load_year", "year(load_date)", replaced=True),
)
FIRST_DELIVERIES = TableSpec(
    "staging",
    "first_deliveries",
    {
        **ORDERS_STG.columns,
        "first_loaded_at": TIMESTAMP,
        "deliveries": INTEGER,
        "file_name": TEXT,
    },
    partition=Partition.by_id_range("order_id", _RANGE_BITS),
)
# First-seen timestamp of each order, or of the customer itself when ``order_id`` is null.
SIGHTINGS = TableSpec(
    "staging",
    "sightings",
    {"customer_id": INTEGER, "order_id": INTEGER, "seen_at": TIMESTAMP},
    partition=Partition.by_id_range("coalesce(order_id, customer_id)", _RANGE_BITS),
)


def start_validation(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Route raw orders to the clean, rejected or unaccounted table and count them by verdict."""
    outputs = [CLEAN_ORDERS, UNACCOUNTED_ORDERS, VALIDATION_COUNTS]
    stream = TableStream(warehouse, "order_validation", [ORDERS_RAW], outputs)
    return stream.start(
        stream.follow(ORDERS_RAW), partial(_write_by_verdict, warehouse), every
    )


def validation_counts(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the table of row counts by verdict and total valid amount per load date."""

    def combine(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("load_date").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            sum_money("valid_amount").alias("valid_amount"),
        )

    return IncrementalAggregateTable(warehouse.table(VALIDATION_COUNTS), combine)


def start_deduplication(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep each order's first valid delivery and count all valid ones, with no lateness limit."""
    stream = TableStream(warehouse, "order_dedup", [ORDERS_RAW], [FIRST_DELIVERIES])
    deliveries_df = valid_rows(stream.follow(ORDERS_RAW), ORDERS).selectExpr(
        *ORDERS.fields,
        "load_timestamp AS first_loaded_at",
        "1L AS deliveries",
        "file_name",
    )
    return stream.start(deliveries_df, first_deliveries(warehouse).add, every)


def first_deliveries(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the deduplicated orders table, equivalent to running staging after every raw load."""

    def combine(deliveries_df: DataFrame) -> DataFrame:
        # Keep the earliest load, breaking ties the same way as a staging load.
        negated_load_time = expr("TIMESTAMP_NTZ '1970-01-01' - first_loaded_at")
        candidate = struct(
            negated_load_time, "file_name", *ORDERS.attributes, "first_loaded_at"
        )
        return (
            deliveries_df.groupBy("order_id")
            .agg(
                F.max(candidate).alias("first"), F.sum("deliveries").alias("deliveries")
            )
            .select("order_id", "first.*", "deliveries")
            .select(*FIRST_DELIVERIES.columns)
        )

    return IncrementalAggregateTable(warehouse.table(FIRST_DELIVERIES), combine)


def start_customer_matching(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Record first-seen timestamps for customers missing from the dimension and for their orders.

    A stream-stream join would need a watermark to bound the wait, and would send all orders for a
    hot customer key to one task. The two streams are unioned into the sightings table instead.
    """
    stream = TableStream(
        warehouse, "customer_matching", [ORDERS_RAW, CUSTOMERS.raw], [SIGHTINGS]
    )
    raw_orders_df = stream.follow(ORDERS_RAW)
    raw_customers_df = stream.follow(CUSTOMERS.raw)
    seen_at = "load_timestamp AS seen_at"
    orders_df = valid_rows(raw_orders_df, ORDERS).selectExpr(
        "customer_id", "order_id", seen_at
    )
    customers_df = valid_rows(raw_customers_df, CUSTOMERS).selectExpr(
        "customer_id", seen_at
    )
    dimension_df = warehouse.read(DIM_CUSTOMER).select("customer_id")

    def write_unmatched(batch: DataFrame, label: str) -> None:
        with materialized(batch, warehouse.spark) as events_df:
            known_df = filter_by_batch_keys(
                dimension_df, events_df, "customer_id", events_df.count()
            )
            _sightings(warehouse).add(
                skew_safe_join(events_df, known_df, "customer_id", "left_anti"), label
            )

    combined_df = orders_df.unionByName(customers_df, allowMissingColumns=True)
    return stream.start(combined_df, write_unmatched, every)


def orders_ahead_of_customers(warehouse: Warehouse) -> DataFrame:
    """Return orders that arrived before their customer, with status and days waited if released."""
    first_seen_df = _sightings(warehouse).read()
    orders_df = first_seen_df.filter("order_id IS NOT NULL").withColumnRenamed(
        "seen_at", "order_seen_at"
    )
    customers_df = first_seen_df.filter("order_id IS NULL").selectExpr(
        "customer_id", "seen_at AS customer_seen_at"
    )
    return (
        skew_safe_join(orders_df, customers_df, "customer_id", "left")
        .filter("customer_seen_at IS NULL OR customer_seen_at > order_seen_at")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_seen_at",
            "customer_seen_at",
            "if(customer_seen_at IS NULL, 'waiting', 'released') AS status",
            "datediff(date(customer_seen_at), date(order_seen_at)) AS wait_days",
        )
    )


def _write_by_verdict(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Write each row to the table for its verdict and update the validation counts.

    The batch is parsed twice, once for the valid rows and once for the few invalid ones, because
    that is cheaper than caching it.
    """
    classified_df = classify(batch, ORDERS)
    clean_table = warehouse.table(CLEAN_ORDERS)
    valid_df = clean_table.written_by(
        [clean_table.append(classified_df.filter(has_verdict(VALID)), label)]
    )
    invalid_df = classified_df.filter(~has_verdict(VALID)).select(
        "verdict", "original", *LINEAGE
    )
    with materialized(invalid_df, warehouse.spark) as stored_invalid_df:
        counts_df = (
            valid_df.withColumn("verdict", lit(VALID))
            .unionByName(stored_invalid_df, allowMissingColumns=True)
            .groupBy(truncate_to_day("load_timestamp").alias("load_date"))
            .agg(*verdict_counts(), sum_money("sales_amount").alias("valid_amount"))
        )
        unaccounted_df = stored_invalid_df.filter(has_verdict(UNACCOUNTED)).select(
            "original.*", *LINEAGE
        )
        outputs = [
            (
                warehouse.table(REJECTED_RECORDS).append,
                build_reject_records(stored_invalid_df, ORDERS),
            ),
            (warehouse.table(UNACCOUNTED_ORDERS).append, unaccounted_df),
            (validation_counts(warehouse).add, counts_df),
        ]
        run_concurrently(
            warehouse.spark, [partial(write, df, label) for write, df in outputs]
        )


def _sightings(warehouse: Warehouse) -> IncrementalAggregateTable:
    def combine(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("customer_id", "order_id").agg(
            F.min("seen_at").alias("seen_at")
        )

    return IncrementalAggregateTable(warehouse.table(SIGHTINGS), combine)
