"""Tests that streams match their reference SQL regardless of row order, batching and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.catalog import STREAMS, TABLES
from ordermill.plain_sql import load_sql
from ordermill.plans.core_load import load_dimensions
from ordermill.plans.jobs import TRIAL_TIME
from ordermill.schemas import (
    CUSTOMERS_RAW,
    DIM_CUSTOMER,
    FACT_ORDER,
    INTEGER,
    ORDERS_RAW,
    ORDERS_STG,
    RAW_TABLES,
    REJECTED_RECORDS,
    Partition,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import core, orders, runner, sales
from ordermill.streaming.runner import await_streams, start_stream
from ordermill.streaming.running_table import IncrementalAggregateTable
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_input_files,
    query_duckdb,
    collect_sorted_rows,
)

# Stream name -> (source tables, reference SQL name, function that reads the result).
_CASES = {
    "order_validation": (
        [ORDERS_RAW],
        "stream_order_validation",
        TABLES["validation_counts"],
    ),
    "order_dedup": ([ORDERS_RAW], "stream_order_dedup", TABLES["first_deliveries"]),
    "customer_matching": (
        [ORDERS_RAW, CUSTOMERS_RAW],
        "stream_orders_await_customers",
        TABLES["orders_ahead_of_customers"],
    ),
    "fact_load": ([ORDERS_STG], "stream_fact_load", core.fact_load_outcome),
    "weekly_sales": ([FACT_ORDER], "stream_weekly_sales", TABLES["weekly_sales"]),
    "buying_spells": ([FACT_ORDER], "stream_buying_spells", TABLES["buying_spells"]),
    "feed_stalls": (RAW_TABLES, "stream_feed_stalls", TABLES["feed_stalls"]),
}


@pytest.fixture
def in_three_waves(spark, warehouse_with, configure, monkeypatch):
    """Return a function that streams shuffled rows in three batches, yielding the warehouse after each.

    The stream restarts for each batch. The second batch fails after its write and is replayed.
    """
    configure({"spark.sql.shuffle.partitions": "2"})
    tables = generate_edge_case_tables(seed=1)

    def start_failing_stream(checkpoint, name, df, write_batch, *options):
        def write_and_fail(batch_df, label):
            write_batch(batch_df, label)
            raise OSError("stopped before the progress was saved")

        return start_stream(checkpoint, name, df, write_and_fail, *options)

    def run_batches(name, source_specs):
        static_tables = {
            spec: rows for spec, rows in tables.items() if spec not in source_specs
        }
        location = warehouse_with(static_tables).location
        for batch_index in range(3):
            warehouse = Warehouse(spark, location)
            for spec in source_specs:
                warehouse.table(spec).append(
                    create_dataframe(
                        spark, spec, tables[spec][batch_index::3]
                    ).coalesce(2)
                )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(runner, "start_stream", start_failing_stream)
                    with pytest.raises(
                        StreamingQueryException, match="before the progress"
                    ):
                        await_streams(STREAMS[name](warehouse))
            await_streams(STREAMS[name](warehouse))
            yield warehouse

    return run_batches


@pytest.mark.parametrize("name", _CASES)
def test_stream_result_is_independent_of_batching(in_three_waves, locations, name):
    source_specs, sql_name, read_result = _CASES[name]
    *_, warehouse = in_three_waves(name, source_specs)
    expected = query_duckdb(locations["awkward"], load_sql(sql_name))
    assert_same_rows(read_result(warehouse), expected)
    if name not in ("customer_matching", "fact_load"):
        assert_same_rows(
            pq.read_table(get_input_files(read_result(warehouse))), expected
        )


@pytest.mark.parametrize("name", [name for name in _CASES if name != "fact_load"])
def test_stream_handles_source_overwrite_and_compaction(
    spark, warehouse_with, locations, configure, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    (source_specs, sql_name, read_result), tables = _CASES[
        name
    ], generate_edge_case_tables(seed=1)
    warehouse = warehouse_with(tables)
    await_streams(STREAMS[name](warehouse))
    for batch_index in range(2):
        for table in map(warehouse.table, source_specs):
            write = table.append if batch_index else table.replace
            write(
                create_dataframe(
                    spark, table.spec, tables[table.spec][batch_index::2]
                ).coalesce(1)
            )
            table.compact()
        await_streams(STREAMS[name](warehouse))
    assert_same_rows(
        read_result(warehouse), query_duckdb(locations["awkward"], load_sql(sql_name))
    )


def test_running_stream_fails_when_source_is_rewritten(spark, warehouse_with):
    fact_row = [1, 1, 1, "2024-01-05", 2, "3.00", "2024-01-06"]
    warehouse = warehouse_with({FACT_ORDER: [fact_row]})
    query = sales.start_buying_spells(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        warehouse.table(FACT_ORDER).truncate()
        warehouse.table(FACT_ORDER).append(
            create_dataframe(spark, FACT_ORDER, [fact_row])
        )
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            query.awaitTermination(120)
    finally:
        query.stop()
    await_streams(sales.start_buying_spells(warehouse))
    assert collect_sorted_rows(sales.buying_spells(warehouse).read(), "orders") == [
        (1,)
    ]


@pytest.mark.parametrize("live", [False, True])
def test_fact_stream_reads_dimension_updates_only_in_live_mode(
    spark, warehouse_with, locations, live
):
    tables = generate_edge_case_tables(seed=1)
    warehouse = warehouse_with({**tables, ORDERS_STG: []})
    await_streams(core.start_fact_load(warehouse, live=live))
    load_dimensions(warehouse, TRIAL_TIME)
    warehouse.table(ORDERS_STG).append(
        create_dataframe(spark, ORDERS_STG, tables[ORDERS_STG])
    )
    await_streams(core.start_fact_load(warehouse, live=live))

    if live:
        expected = query_duckdb(locations["awkward"], load_sql("load_core"))
        assert_same_rows(
            warehouse.read(FACT_ORDER), expected.select(["order_id", "customer_key"])
        )
    else:
        expected = query_duckdb(locations["awkward"], load_sql("stream_fact_load"))
        assert_same_rows(core.fact_load_outcome(warehouse), expected)


def test_upserts_preserve_surrogate_keys_and_ignore_stale_late_rows(
    in_three_waves, locations
):
    keys = set()
    for warehouse in in_three_waves("customers_upsert", [CUSTOMERS_RAW]):
        dimension_df = warehouse.read(DIM_CUSTOMER)
        previous_keys = keys
        keys = set(collect_sorted_rows(dimension_df, "customer_key", "customer_id"))
        assert previous_keys <= keys

    expected = query_duckdb(locations["awkward"], load_sql("stream_customer_upsert"))
    assert_same_rows(dimension_df, expected.drop_columns("customer_key"))
    assert (
        len(dict(keys))
        == pq.read_table(get_input_files(dimension_df)).num_rows
        == expected.num_rows
    )
    orphans_sql = "SELECT customer_key FROM fact_order ANTI JOIN dim_customer USING (customer_key)"
    orphan_keys = {
        key
        for (key,) in collect_sorted_rows(
            query_duckdb(locations["awkward"], orphans_sql)
        )
    }
    assert orphan_keys and not orphan_keys & dict(keys).keys()


def test_fact_stream_writes_no_duplicates_after_checkpoint_loss(
    spark, locations, monkeypatch
):
    warehouse = Warehouse(spark, locations["awkward"]).clone()
    await_streams(core.start_fact_load(warehouse))
    monkeypatch.setattr(
        warehouse, "progress_folder", lambda name: f"{warehouse.location}/fresh"
    )
    await_streams(core.start_fact_load(warehouse))
    load_dimensions(warehouse, TRIAL_TIME)
    core.release_waiting_orders(warehouse)

    expected = query_duckdb(locations["awkward"], load_sql("load_core"))
    assert_same_rows(
        warehouse.read(FACT_ORDER), expected.select(["order_id", "sales_amount"])
    )


def test_validation_routes_every_row_to_exactly_one_table(spark, locations):
    warehouse = Warehouse(spark, locations["awkward"]).clone(keep=[ORDERS_RAW])
    await_streams(orders.start_validation(warehouse))

    def query_expected(sql):
        return query_duckdb(locations["awkward"], sql)

    typed_sql = load_sql("orders_typed")
    unaccounted_sql = f"SELECT file_name, load_timestamp FROM ({typed_sql}) WHERE verdict = 'unaccounted'"
    read = warehouse.read
    assert_same_rows(
        read(orders.CLEAN_ORDERS), query_expected(load_sql("orders_clean"))
    )
    assert_same_rows(read(REJECTED_RECORDS), query_expected(load_sql("orders_rejects")))
    assert_same_rows(read(orders.UNACCOUNTED_ORDERS), query_expected(unaccounted_sql))


def test_incremental_aggregate_rewrites_only_affected_partitions(spark, warehouse_with):
    partition = Partition.by_id_range("id", range_bits=4)
    spec = TableSpec(
        "audit", "seen", {"id": INTEGER, "n": INTEGER}, partition=partition
    )
    table = warehouse_with({}).table(spec)
    aggregate = IncrementalAggregateTable(
        table, lambda df: df.groupBy("id").sum("n").toDF("id", "n")
    )
    for start, end in [(-16, 40), (39, 41), (39, 41), (0, 0)]:
        aggregate.add(
            spark.range(start, end).selectExpr("id", "1L AS n"), f"batch-{start}"
        )

    assert [commit.row_count for commit in table.commits()] == [56, 9, 0]
    assert collect_sorted_rows(aggregate.read()) == [
        (row_id, 1 + (row_id == 39)) for row_id in range(-16, 41)
    ]
