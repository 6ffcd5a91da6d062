"""Streaming jobs taking ``(spark, location)``. Each processes available data and returns a result.

Jobs write to a new warehouse or a clone and never modify ``location``. The ingestion jobs
replay their input files from the deliveries captured in ``feed_lines``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from ordermill.audit import backlog
from ordermill.audit.raw_layer import ingest_history
from ordermill.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    Entity,
    union_per_entity,
)
from ordermill.functions.times import timestamp_literal, utc_now
from ordermill.plans.core_load import load_dimensions
from ordermill.plans.daily_run import run_daily
from ordermill.plans.jobs import TRIAL_TIME
from ordermill.plans.reporting import read_report
from ordermill.schemas import FEED_LINES, RAW_TABLES
from ordermill.session import run_concurrently
from ordermill.sources.feed_replay import FeedReplay
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import core, orders, sales, stalls
from ordermill.streaming.ingest import FileIngest
from ordermill.streaming.runner import await_streams


def ingest_customers(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the customer files into an empty raw table, as strings with file lineage."""
    return _ingest_all_files(spark, location, CUSTOMERS)


def ingest_products(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the product files into an empty raw table, as strings with file lineage."""
    return _ingest_all_files(spark, location, PRODUCTS)


def ingest_orders(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the order files into an empty raw table, as strings with file lineage."""
    return _ingest_all_files(spark, location, ORDERS)


def stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Append all three feeds to the existing raw layer and return row counts per file."""
    warehouse = Warehouse(spark, location).clone()
    replay = FeedReplay(warehouse.read(FEED_LINES))
    replay.deliver()
    _ingest_delivered_files(warehouse, replay, ENTITIES)
    return union_per_entity(lambda feed: ingest_history(warehouse.read(feed.raw))).drop(
        "last_load_time"
    )


def stream_load_once(
    spark: SparkSession, location: str, entity: Entity = ORDERS
) -> DataFrame:
    """Return the rows ingested by a restart on the last day, with earlier files still present."""
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES), [entity])
    warehouse = Warehouse.create(spark, tables=[entity.raw])
    raw_table = warehouse.table(entity.raw)
    replay.deliver(replay.waves()[:-1])
    _ingest_delivered_files(warehouse, replay, [entity], as_of_arrival=True)
    version = raw_table.version()
    replay.deliver()
    _ingest_delivered_files(warehouse, replay, [entity], as_of_arrival=True)
    return raw_table.written_by(raw_table.commits()[version:])


def ingest_restart(spark: SparkSession, location: str) -> DataFrame:
    """Count rows ingested per file in three runs: first day, remaining days, and no new files."""
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES))
    warehouse = Warehouse.create(spark, tables=RAW_TABLES)
    tables = {feed: warehouse.table(feed.raw) for feed in ENTITIES}
    days, ingested_dfs = replay.waves(), []
    for run_number, run_days in enumerate([days[:1], days[1:], []], start=1):
        replay.deliver(run_days)
        start_versions = {feed: table.version() for feed, table in tables.items()}
        _ingest_delivered_files(warehouse, replay, ENTITIES)
        ingested_dfs += [
            table.written_by(table.commits()[start_versions[feed] :]).selectExpr(
                f"'{feed.folder}' AS folder",
                "file_name",
                f"{run_number} AS landed_in_run",
            )
            for feed, table in tables.items()
        ]
    combined_df = reduce(DataFrame.unionByName, ingested_dfs)
    return combined_df.groupBy(*combined_df.columns).agg(count("*").alias("row_count"))


def ingest_backlog(
    spark: SparkSession,
    location: str,
    halt: datetime = datetime(2024, 12, 31, 3),
    now: datetime = TRIAL_TIME,
) -> DataFrame:
    """Simulate ingestion stopping at ``halt`` while files keep arriving, and report the backlog."""
    arrival = col("arrival")
    phase = when(arrival > timestamp_literal(now), "future").when(
        arrival < timestamp_literal(halt), "before"
    )
    replay = FeedReplay(
        Warehouse(spark, location).read(FEED_LINES), wave=phase.otherwise("after")
    )
    warehouse = Warehouse.create(spark, tables=RAW_TABLES)
    ingests = [
        FileIngest(
            warehouse, feed, replay.inbox, replay.csv_format, replay.arrivals(feed)
        )
        for feed in ENTITIES
    ]
    replay.deliver(["before"])
    await_streams(*[ingest.start() for ingest in ingests])
    replay.deliver(["after"])
    checks = [partial(backlog.ingest_backlog, ingest, now) for ingest in ingests]
    return reduce(DataFrame.unionByName, run_concurrently(spark, checks))


def files_to_report(spark: SparkSession, location: str) -> DataFrame:
    """Run the full pipeline for each delivery day in a new warehouse, and return the report."""
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES))
    warehouse = Warehouse.create(spark)
    for day in replay.waves():
        replay.deliver([day])
        _ingest_delivered_files(warehouse, replay, ENTITIES, as_of_arrival=True)
        run_daily(warehouse, incremental=True)
    return read_report(warehouse)


def stream_order_validation(spark: SparkSession, location: str) -> DataFrame:
    """Route raw orders to the clean, reject and unaccounted tables; return the daily counts."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(orders.start_validation(warehouse))
    return orders.validation_counts(warehouse).read()


def stream_order_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate orders, returning the first valid record and the delivery count for each."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(orders.start_deduplication(warehouse))
    return orders.first_deliveries(warehouse).read().drop("file_name")


def stream_orders_await_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders ingested before their customer record, with their wait times."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(orders.start_customer_matching(warehouse))
    return orders.orders_ahead_of_customers(warehouse)


def stream_customer_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the raw customer stream and return the updated dimension."""
    return _dimension_after_upserts(spark, location, CUSTOMERS)


def stream_product_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the raw product stream and return the updated dimension."""
    return _dimension_after_upserts(spark, location, PRODUCTS)


def stream_fact_load(spark: SparkSession, location: str) -> DataFrame:
    """Load staged orders into the fact table and return them with a loaded or waiting status."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(core.start_fact_load(warehouse))
    return core.fact_load_outcome(warehouse)


def waiting_order_release(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders deferred by the fact stream that load once the dimensions are merged."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(core.start_fact_load(warehouse))
    load_dimensions(warehouse, utc_now())
    return core.release_waiting_orders(warehouse).drop("load_timestamp")


def stream_weekly_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return weekly sales per category, with past weeks updated for late-arriving orders."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(sales.start_weekly_sales(warehouse))
    return sales.weekly_sales(warehouse).read()


def stream_buying_spells(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps of more than 30 days."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(sales.start_buying_spells(warehouse))
    return sales.buying_spells(warehouse).read()


def stream_feed_stalls(
    spark: SparkSession, location: str, limit: timedelta = stalls.STALL_THRESHOLD
) -> DataFrame:
    """Return each feed's ingestion gaps longer than ``limit``."""
    warehouse = Warehouse(spark, location).clone()
    await_streams(stalls.start_stall_watch(warehouse, limit=limit))
    return warehouse.read(stalls.FEED_STALLS)


def _dimension_after_upserts(
    spark: SparkSession, location: str, entity: Entity
) -> DataFrame:
    warehouse = Warehouse(spark, location).clone(keep=[entity.raw, entity.core])
    await_streams(core.start_dimension_upsert(warehouse, entity=entity))
    return warehouse.read(entity.core)


def _ingest_all_files(spark: SparkSession, location: str, entity: Entity) -> DataFrame:
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES), [entity])
    replay.deliver()
    warehouse = Warehouse.create(spark, tables=[entity.raw])
    _ingest_delivered_files(warehouse, replay, [entity])
    return warehouse.read(entity.raw)


def _ingest_delivered_files(
    warehouse: Warehouse,
    replay: FeedReplay,
    feeds: Sequence[Entity],
    as_of_arrival: bool = False,
) -> None:
    """Ingest all delivered files, running the feeds concurrently."""
    queries = []
    for feed in feeds:
        arrivals_df = replay.arrivals(feed) if as_of_arrival else None
        ingest = FileIngest(
            warehouse, feed, replay.inbox, replay.csv_format, arrivals_df
        )
        queries.append(ingest.start())
    await_streams(*queries)
