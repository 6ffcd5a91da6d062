"""Streaming updates to the star schema, as an alternative to the daily batch load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from ordermill.entities import CUSTOMERS, DIMENSIONS, ORDERS, Entity
from ordermill.operators.joins import (
    prune_history,
    filter_by_batch_keys,
    without_keys_of,
)
from ordermill.operators.star import (
    has_both_keys,
    merge_dimension,
    build_new_facts,
    with_dimension_keys,
)
from ordermill.operators.validation import valid_rows
from ordermill.plans.core_load import get_max_fact_keys, read_dimensions
from ordermill.schemas import FACT_ORDER, INTEGER, ORDERS_STG, TableSpec
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import TableStream, is_same_stream, stream_of

WAITING_ORDERS = TableSpec(
    "staging",
    "waiting_orders",
    {**ORDERS_STG.columns, "customer_key": INTEGER, "product_key": INTEGER},
)

_FACT_LOAD = "fact_load"


def start_dimension_upsert(
    warehouse: Warehouse, every: str | None = None, entity: Entity = CUSTOMERS
) -> StreamingQuery:
    """Upsert the latest valid raw record for each customer or product into its dimension.

    The streaming state holds the latest record per ID, so a late-arriving older record never
    overwrites a newer one. ``updated_at`` is set to the record's load timestamp.
    """
    stream = TableStream(warehouse, f"{entity.folder}_upsert", [entity.raw])
    dim_table = warehouse.existing(entity.core)
    max_fact_key = get_max_fact_keys(warehouse)[entity]
    latest_record = F.max(struct("load_timestamp", "file_name", *entity.attributes))
    latest_df = (
        valid_rows(stream.follow(entity.raw), entity)
        .groupBy(entity.key)
        .agg(latest_record.alias("newest"))
        .select(entity.key, "newest.*")
        .withColumnRenamed("load_timestamp", "updated_at")
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # The merge reads its source repeatedly, but a batch must update the state only once.
        with materialized(batch_df, warehouse.spark) as source_df:
            version = dim_table.version()
            merged_df = merge_dimension(
                dim_table.read(), source_df, entity, max_fact_key
            )
            dim_table.replace(merged_df, label, based_on=version)

    return stream.start(latest_df, upsert_batch, every, "update")


def start_fact_load(
    warehouse: Warehouse, every: str | None = None, live: bool = False
) -> StreamingQuery:
    """Append staged orders to the fact table, deferring those with an unknown customer or product.

    Orders are matched against snapshots of the facts and dimensions from when the stream started,
    so the result is independent of batch boundaries. As in the daily load, staged rows that share
    a new ID are all loaded. Use ``live`` when running alongside other writers: each batch then
    re-reads the tables, picks up new customers and products, and skips orders loaded by others.
    """
    stream = TableStream(warehouse, _FACT_LOAD, [ORDERS_STG], [WAITING_ORDERS])
    fact_table = warehouse.table(FACT_ORDER)
    waiting_table = warehouse.table(WAITING_ORDERS)
    snapshots = (
        None if live else [stream.pinned(feed.core) for feed in (ORDERS, *DIMENSIONS)]
    )

    def load_batch(batch_df: DataFrame, label: str) -> None:
        version = fact_table.version()
        batch_size = batch_df.count()
        other_commits = (
            c for c in fact_table.commits() if not is_same_stream(c, label)
        )
        fact_df, *dim_dfs = snapshots or [
            fact_table.read(other_commits),
            *read_dimensions(warehouse),
        ]
        loaded_df = prune_history(
            fact_df, batch_df, "order_id", fact_table.row_count(), batch_size
        )
        lookup_dfs = [
            filter_by_batch_keys(dim_df, batch_df, entity.key, batch_size)
            for entity, dim_df in zip(DIMENSIONS, dim_dfs, strict=True)
        ]
        keyed_df = with_dimension_keys(
            without_keys_of(batch_df, loaded_df, "order_id"), *lookup_dfs, how="left"
        )
        with materialized(keyed_df, warehouse.spark) as df:
            writes = [
                partial(
                    fact_table.append,
                    df.filter(has_both_keys()),
                    label,
                    based_on=version,
                ),
                partial(waiting_table.append, df.filter(~has_both_keys()), label),
            ]
            run_concurrently(warehouse.spark, writes)

    return stream.start(stream.follow(ORDERS_STG), load_batch, every)


def fact_load_outcome(warehouse: Warehouse) -> DataFrame:
    """Return the orders processed by the fact stream, with status ``loaded`` or ``waiting``."""
    fact_table = warehouse.table(FACT_ORDER)
    loaded_df = fact_table.written_by(
        c for c in fact_table.commits() if stream_of(c) == _FACT_LOAD
    )
    columns = [name for name in FACT_ORDER.columns if name != "load_timestamp"]
    return loaded_df.selectExpr(*columns, "'loaded' AS status").unionByName(
        warehouse.read(WAITING_ORDERS).selectExpr(*columns, "'waiting' AS status")
    )


def release_waiting_orders(warehouse: Warehouse) -> DataFrame:
    """Load the waiting orders whose customer and product now exist, and return the new facts.

    Run this while the fact stream is stopped. If it fails between its two writes, rerun it.
    """
    fact_table = warehouse.table(FACT_ORDER)
    waiting_table = warehouse.table(WAITING_ORDERS)
    fact_version = fact_table.version()
    waiting_version = waiting_table.version()
    waiting_df = waiting_table.read().select(*ORDERS_STG.columns)
    dim_dfs = read_dimensions(warehouse)

    def read_facts() -> DataFrame:
        row_counts = fact_table.row_count(), waiting_table.row_count()
        return prune_history(fact_table.read(), waiting_df, "order_id", *row_counts)

    commit = fact_table.append(
        build_new_facts(waiting_df, read_facts(), *dim_dfs), based_on=fact_version
    )
    remaining_df = without_keys_of(waiting_df, read_facts(), "order_id")
    waiting_table.replace(
        with_dimension_keys(remaining_df, *dim_dfs, "left"), based_on=waiting_version
    )
    return fact_table.written_by([commit])
