"""Test the daily pipeline from the raw layer to the report with three days of synthetic data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.audit.steps import step_health
from ordermill.entities import CUSTOMERS, ORDERS, PRODUCTS
from ordermill.plans import jobs
from ordermill.plans.core_load import ORDER_BACKLOG, load_core
from ordermill.plans.daily_run import STEP_HISTORY, run_daily
from ordermill.plans.incremental_load import IncrementalLoad
from ordermill.plans.recovery import remove_later_landings
from ordermill.plans.staging_load import load_feed
from ordermill.schemas import (
    CUSTOMERS_STG,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDERS_RAW,
    ORDERS_STG,
    PRODUCTS_STG,
    REJECTED_RECORDS,
    RUN_LOG,
)
from ordermill.sources.stored_table import ConcurrentWriteError, StoredTable
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    fail_next_write,
    before_next_commit,
    create_dataframe,
    collect_sorted_rows,
)

_FEED_LINES_BY_DAY = {
    1: {
        CUSTOMERS: ["1, Ada , north ", "2,Bo,south", "x,Cy,east", "3,  ,west", "4,Di,"],
        PRODUCTS: [
            "10, Pen ,Office",
            "11,Mug,kitchen",
            ",Lamp,Home",
            "12,,Home",
            "13,Desk,",
        ],
        ORDERS: [
            "100,1,10,2024-01-05,2,20.00",
            "101,2,11,01/06/2024,1,0",
            "102,9,10,2024-01-06,1,5.00",  # Late-arriving dimension: the customer arrives on day 2.
            "abc,1,10,2024-01-06,1,5.00",
            "103,,10,2024-01-06,1,5.00",
            "104,1,n/a,2024-01-06,1,5.00",
            "105,1,10,2024-02-30,1,5.00",
            "106,1,10,2024-01-06,0.4,5.00",
            "107,1,10,2024-01-06,1,-0.01",
            "108,1,10,2024-01-06,1,10000000000",
            "109,1,10,2024-01-06,,5.00",  # Null quantity: neither valid nor rejected.
        ],
    },
    2: {
        CUSTOMERS: ["1,Ada,west", "9,Eve,east"],
        PRODUCTS: ["11,Mug,Home"],
        ORDERS: ["100,1,10,2024-01-05,9,90.00", "111,2,10,07-JAN-2024,2.5,10.005"],
    },
    3: {
        CUSTOMERS: ["1,Ada,north"],
        ORDERS: ["112,1,11,2024-01-08,1,4.00", "0112,1,11,2024-01-08,2,8.00"],
    },
    4: {},
}


def _build_raw_rows(day):
    lineage = [f"day{day}.csv", datetime(2024, 2, day, 3)]
    return {
        feed.raw: [
            [*[field or None for field in line.split(",")], *lineage] for line in lines
        ]
        for feed, lines in _FEED_LINES_BY_DAY[day].items()
    }


@pytest.mark.parametrize(
    ("incremental", "order_counts", "reject_rows"),
    [
        (False, [(3, 7), (5, 7), (7, 7), (7, 7)], [13, 26, 39, 52]),
        (True, [(3, 7), (2, 0), (2, 0), (0, 0)], [13, 13, 13, 13]),
    ],
)
def test_consecutive_daily_runs(
    spark, warehouse_with, incremental, order_counts, reject_rows
):
    location = warehouse_with({}).location
    expected_row_counts = {
        CUSTOMERS_STG: [2, 4, 5, 5],
        DIM_CUSTOMER: [2, 3, 3, 3],
        PRODUCTS_STG: [2, 3, 3, 3],
        DIM_PRODUCT: [2, 2, 2, 2],
        ORDERS_STG: [3, 4, 5, 5],
        FACT_ORDER: [2, 4, 5, 5],
        REJECTED_RECORDS: reject_rows,
    }
    for index, day in enumerate(_FEED_LINES_BY_DAY):
        warehouse = Warehouse(spark, location)
        for spec, rows in _build_raw_rows(day).items():
            warehouse.table(spec).append(create_dataframe(spark, spec, rows))
        *_, orders, core = run_daily(
            warehouse, datetime(2024, 2, day, 6), incremental
        ).loads

        assert (orders.rows_processed, orders.rows_rejected) == order_counts[index]
        assert (core.rows_processed, core.rows_rejected) == ([2, 2, 1, 0][index], 0)
        for spec, expected in expected_row_counts.items():
            assert warehouse.table(spec).row_count() == expected[index], (
                day,
                spec.name,
            )

    assert collect_sorted_rows(spark.table("sales_report")) == [
        (100, date(2024, 1, 5), 1, "Ada", "NORTH", 10, "Pen", "Office", 2, 20),
        (101, date(2024, 1, 6), 2, "Bo", "SOUTH", 11, "Mug", "Home", 1, 0),
        (102, date(2024, 1, 6), 9, "Eve", "EAST", 10, "Pen", "Office", 1, 5),
        (
            111,
            date(2024, 1, 7),
            2,
            "Bo",
            "SOUTH",
            10,
            "Pen",
            "Office",
            3,
            Decimal("10.01"),
        ),
        (112, date(2024, 1, 8), 1, "Ada", "NORTH", 11, "Mug", "Home", 2, 8),
    ]
    keys = collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "customer_id", "customer_key"
    )
    assert keys == [(1, 1), (2, 2), (9, 3)]
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "status") == [("SUCCESS",)] * 16
    assert ('{"customer_id":"4","customer_name":"Di"}',) in collect_sorted_rows(
        warehouse.read(REJECTED_RECORDS), "raw_data"
    )


def test_failed_load_is_logged_aborts_run_and_succeeds_on_retry(
    warehouse_with, monkeypatch
):
    warehouse = warehouse_with(_build_raw_rows(1))
    run_time = datetime(2024, 2, 1, 6)
    fail_next_write(monkeypatch, warehouse.table(PRODUCTS_STG))
    with pytest.raises(OSError):
        run_daily(warehouse, run_time)
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG), "layer_name", "status", "error_message"
    ) == [
        ("CUSTOMERS_STAGING", "SUCCESS", None),
        ("PRODUCTS_STAGING", "FAILED", "disk went away"),
    ]

    result = run_daily(warehouse, run_time)
    assert [load.message for load in result.loads] == [
        "CUSTOMERS STAGING LOAD SUCCESS",
        "PRODUCTS STAGING LOAD SUCCESS",
        "ORDERS STAGING LOAD SUCCESS",
        "CORE LOAD SUCCESS",
    ]
    assert result.summary == (
        "EXECUTION SUMMARY\n\nCustomers Processed: 2\nProducts Processed: 2\n"
        "Orders Processed: 3\nRejected Records: 7\nPipeline Status: SUCCESS"
    )
    assert (result.summary,) in collect_sorted_rows(
        warehouse.read(STEP_HISTORY), "message"
    )
    steps = collect_sorted_rows(
        warehouse.read(STEP_HISTORY), "start_time", "attempt", "name", "state"
    )
    assert [step[1:] for step in steps] == [
        (1, "load_staging", "FAILED"),
        (2, "load_staging", "SUCCEEDED"),
        (2, "load_dim_fact", "SUCCEEDED"),
        (2, "refresh_reporting", "SUCCEEDED"),
        (2, "run_summary", "SUCCEEDED"),
    ]


def test_restart_before_fact_load_does_not_lose_or_duplicate_orders(
    spark, warehouse_with
):
    history = jobs.daily_run_restart(
        spark, warehouse_with(_build_raw_rows(1)).location
    ).collect()
    assert [(*step[:3], bool(step.error_message), *step[4:]) for step in history] == [
        (1, "load_staging", "SUCCEEDED", False, 3, 0, 0, 13),
        (1, "load_dim_fact", "FAILED", True, 3, 2, 0, 13),
        (2, "load_staging", "SUCCEEDED", False, 3, 2, 0, 26),
        (2, "load_dim_fact", "SUCCEEDED", False, 3, 2, 2, 26),
        (2, "refresh_reporting", "SUCCEEDED", False, 3, 2, 2, 26),
        (2, "run_summary", "SUCCEEDED", False, 3, 2, 2, 26),
    ]


@pytest.mark.parametrize(
    "contested", [ORDERS_STG, FACT_ORDER], ids=lambda spec: spec.name
)
def test_slower_concurrent_run_fails_without_duplicating_orders(
    spark, warehouse_with, monkeypatch, contested
):
    slow_writer = warehouse_with(_build_raw_rows(1))
    fast_writer = Warehouse(spark, slow_writer.location)
    before_next_commit(
        monkeypatch, slow_writer.table(contested), lambda: run_daily(fast_writer)
    )
    with pytest.raises(ConcurrentWriteError):
        run_daily(slow_writer)

    assert collect_sorted_rows(slow_writer.read(ORDERS_STG), "order_id") == [
        (100,),
        (101,),
        (102,),
    ]
    assert collect_sorted_rows(slow_writer.read(FACT_ORDER), "order_id") == [
        (100,),
        (101,),
    ]


def test_incremental_load_does_not_reuse_surrogate_keys_of_orphaned_facts(
    spark, warehouse_with
):
    def build_orphaned_fact(customer_key):
        return [
            customer_key,
            customer_key,
            1,
            "2024-01-05",
            1,
            "1.00",
            datetime(2024, 1, 6),
        ]

    def load_customer(customer_id):
        row = [customer_id, "Ada", "NORTH", 1]
        warehouse.table(CUSTOMERS_STG).append(
            create_dataframe(spark, CUSTOMERS_STG, [row])
        )
        load_core(warehouse, incremental=True)

    warehouse = warehouse_with({FACT_ORDER: [build_orphaned_fact(40)]})
    load_core(warehouse, incremental=True)
    load_customer(1)
    warehouse.table(FACT_ORDER).append(
        create_dataframe(spark, FACT_ORDER, [build_orphaned_fact(70)])
    )
    load_customer(2)
    assert collect_sorted_rows(warehouse.read(DIM_CUSTOMER), "customer_key") == [
        (41,),
        (71,),
    ]


def test_incremental_load_after_repair_does_not_skip_orders_or_duplicate_rejects(
    spark, warehouse_with
):
    def append_raw_orders(file_name, day, *order_ids):
        rows = [
            [n, 1, 1, "2024-01-05", 1, 1, file_name, datetime(2024, 2, day)]
            for n in order_ids
        ]
        warehouse.table(ORDERS_RAW).append(create_dataframe(spark, ORDERS_RAW, rows))

    warehouse = warehouse_with({})
    append_raw_orders("a.csv", 5, "1", "bad")
    IncrementalLoad(warehouse, ORDERS).run()
    append_raw_orders("a.csv", 6, "1", "bad")
    append_raw_orders("back-dated.csv", 2, "2", "worse")
    remove_later_landings(warehouse, ORDERS)
    IncrementalLoad(warehouse, ORDERS).run()

    assert collect_sorted_rows(warehouse.read(ORDERS_STG), "order_id") == [(1,), (2,)]
    assert warehouse.read(REJECTED_RECORDS).count() == 2


def test_step_health_reports_failures_missing_from_run_log(warehouse_with):
    def raise_error(_):
        raise OSError("refused")

    warehouse = warehouse_with(_build_raw_rows(1))
    first_run_time = datetime(2024, 2, 1, 4, 59)
    run_daily(warehouse, first_run_time)
    with pytest.raises(OSError):
        run_daily(warehouse, datetime(2024, 2, 1, 5), notify=raise_error)
    with pytest.raises(OSError):
        run_daily(warehouse, datetime(2024, 2, 1, 6), before_facts=raise_error)

    assert collect_sorted_rows(step_health(warehouse.read(STEP_HISTORY))) == [
        (1, "load_staging", "SUCCEEDED", 2, 0, datetime(2024, 2, 1, 6), None, 7),
        (2, "load_dim_fact", "FAILED", 2, 1, datetime(2024, 2, 1, 5), "refused", 2),
        (3, "refresh_reporting", "NOT_STARTED", 1, 0, datetime(2024, 2, 1, 5), None, 0),
        (4, "run_summary", "NOT_STARTED", 1, 1, first_run_time, "refused", 0),
    ]


def test_strict_load_also_quarantines_unparseable_quantities(warehouse_with):
    result = load_feed(warehouse_with(_build_raw_rows(1)), ORDERS, strict=True)
    assert (result.rows_processed, result.rows_rejected) == (3, 8)


@pytest.mark.parametrize(
    "broken", [ORDERS_STG, REJECTED_RECORDS], ids=lambda spec: spec.name
)
def test_partially_written_batch_is_completed_before_next_batch(
    spark, warehouse_with, monkeypatch, broken
):
    warehouse = warehouse_with(_build_raw_rows(1))
    fail_next_write(monkeypatch, warehouse.table(broken))
    with pytest.raises(OSError):
        IncrementalLoad(warehouse, ORDERS).run()

    warehouse.table(ORDERS_RAW).append(
        create_dataframe(spark, ORDERS_RAW, _build_raw_rows(2)[ORDERS_RAW])
    )
    load = IncrementalLoad(Warehouse(spark, warehouse.location), ORDERS)
    load.run()

    staged = collect_sorted_rows(
        load.staged_rows(), "order_id", "quantity", "staged_in_run"
    )
    assert staged == [(100, 2, 1), (101, 1, 1), (102, 1, 1), (111, 3, 2)]
    assert warehouse.read(REJECTED_RECORDS).count() == 7
    counters = collect_sorted_rows(
        warehouse.read(RUN_LOG), "rows_processed", "rows_rejected"
    )
    assert counters == [(None, None), (2, 0), (3, 7)]


@pytest.mark.parametrize(
    "rewrite",
    [StoredTable.compact, lambda table: table.replace(table.read())],
    ids=["compacted", "replaced"],
)
def test_small_batch_is_deduplicated_against_full_history(
    spark, warehouse_with, monkeypatch, rewrite
):
    def build_order(order_id, customer_id=1):
        return [order_id, customer_id, 1, "2024-01-05", 1, "1.00"]

    load_time = datetime(2024, 1, 6)
    existing_ids = range(-50_000, 50_000, 1_000)
    warehouse = warehouse_with(
        {
            DIM_CUSTOMER: [[1, 1, "Ada", "NORTH", load_time]],
            DIM_PRODUCT: [[1, 1, "Pen", "Office", load_time]],
            ORDERS_STG: [build_order(order_id) for order_id in existing_ids],
            FACT_ORDER: [
                [*build_order(order_id), load_time] for order_id in [*existing_ids, 7]
            ],
        }
    )
    load_core(warehouse, incremental=True)

    incoming = [
        build_order(-49_000),
        build_order(7),
        build_order(8),
        build_order(60_000),
        build_order(60_001, customer_id=2),
    ]
    raw_df = create_dataframe(
        spark, ORDERS_RAW, [[*row, "a.csv", load_time] for row in incoming]
    )
    warehouse.table(ORDERS_RAW).append(raw_df)
    IncrementalLoad(warehouse, ORDERS).run()
    fail_next_write(monkeypatch, warehouse.table(ORDER_BACKLOG))
    with pytest.raises(OSError):
        load_core(warehouse, incremental=True)
    rewrite(warehouse.table(ORDERS_STG))
    load_core(warehouse, incremental=True)

    def get_order_ids(spec):
        return [
            order_id
            for (order_id,) in collect_sorted_rows(warehouse.read(spec), "order_id")
        ]

    assert get_order_ids(ORDERS_STG) == sorted([*existing_ids, 7, 8, 60_000, 60_001])
    assert get_order_ids(FACT_ORDER) == sorted([*existing_ids, 7, 8, 60_000])
    assert get_order_ids(ORDER_BACKLOG) == [60_001]

    warehouse.table(CUSTOMERS_STG).append(
        create_dataframe(spark, CUSTOMERS_STG, [[2, "Bo", "SOUTH", 1]])
    )
    rewrite(warehouse.table(ORDERS_STG))
    assert load_core(warehouse, incremental=True).rows_processed == 1
    assert get_order_ids(ORDER_BACKLOG) == []
