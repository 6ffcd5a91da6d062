"""Tests for report exports, the materialized summary and repairs to upstream tables."""

import csv
from datetime import date, datetime

from ordermill.entities import ORDERS
from ordermill.plans import recovery
from ordermill.plans.core_load import load_core, rebuild
from ordermill.plans.mending import replay_quarantine
from ordermill.plans.reporting import (
    SalesSummary,
    export_report,
    publish_to_catalog,
    read_report,
    read_report_between,
)
from ordermill.plans.staging_load import load_feed
from ordermill.schemas import FACT_ORDER, ORDERS_RAW, SALES_REPORT
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    get_input_files,
    query_duckdb,
    collect_sorted_rows,
)


def test_exported_report_round_trips_through_python_csv_reader(
    spark, locations, tmp_path
):
    report_df = read_report(Warehouse(spark, locations["awkward"]))
    export_report(report_df, str(tmp_path))

    rows = []
    for path in tmp_path.glob("order_month=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == list(SALES_REPORT.columns)
        assert {f"order_month={record[1][:8]}01" for record in records} == {
            path.parent.name
        }
        rows += records
    assert_same_rows(create_arrow_table(SALES_REPORT, rows), report_df)


def test_reexport_overwrites_only_affected_month_partitions(spark, tmp_path):
    def export_sales(*sales):
        rows = [
            [1, order_date, 1, "Ada", "N", 1, "Pen", "C", 1, amount]
            for order_date, amount in sales
        ]
        manifest_df = export_report(
            create_dataframe(spark, SALES_REPORT, rows), str(tmp_path)
        )
        return collect_sorted_rows(manifest_df, "order_month", "revenue")

    export_sales(("2024-01-05", "1.00"), ("2024-02-05", "2.00"))
    assert export_sales(("2024-02-06", "5.00")) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 1), 5),
    ]
    assert len(list(tmp_path.glob("_exports/*/replaced/order_month=2024-02-01"))) == 1


def test_summary_refresh_is_idempotent_and_rewrites_only_affected_months(
    spark, warehouse_with
):
    def make_fact_row(order_date, load_day):
        return [1, 1, 1, order_date, 2, "3.00", datetime(2024, 3, load_day)]

    warehouse = warehouse_with(
        {FACT_ORDER: [make_fact_row("2024-01-05", 1), make_fact_row("2024-02-05", 1)]}
    )
    summary = SalesSummary(warehouse)
    summary.refresh()
    january_path, february_path = summary.table.paths()

    warehouse.table(FACT_ORDER).append(
        create_dataframe(spark, FACT_ORDER, [make_fact_row("2024-01-05", 2)])
    )
    summary.refresh()
    summary.refresh()

    assert (
        january_path not in summary.table.paths()
        and february_path in summary.table.paths()
    )
    assert collect_sorted_rows(summary.changes_since(datetime(2024, 3, 2))) == [
        (date(2024, 1, 5), 1, 2, 4, 6, "updated"),
        (date(2024, 2, 5), 1, 1, 2, 3, "unchanged"),
    ]


def test_summary_reflects_retried_loads_and_deduplication(spark, warehouse_with):
    fact_row = [1, 1, 1, "2024-01-05", 2, "3.00", datetime(2024, 3, 1)]
    warehouse = warehouse_with({FACT_ORDER: [fact_row]})
    fact_table = warehouse.table(FACT_ORDER)
    summary = SalesSummary(warehouse)

    def refresh_and_get_revenue():
        summary.refresh()
        return collect_sorted_rows(summary.table.read(), "revenue")

    assert refresh_and_get_revenue() == [(3,)]
    fact_table.append(create_dataframe(spark, FACT_ORDER, [fact_row]))
    fact_table.compact()
    assert refresh_and_get_revenue() == [(6,)]
    recovery.deduplicate_facts(warehouse)
    assert refresh_and_get_revenue() == [(3,)]


def test_other_sessions_read_report_snapshot_until_republished(spark, locations):
    warehouse = Warehouse(spark, locations["awkward"]).clone()
    publish_to_catalog(warehouse, "published_report")
    published_df = read_report(warehouse)
    for _ in range(2):
        load_core(warehouse)

    assert_same_rows(spark.newSession().table("published_report"), published_df)
    publish_to_catalog(warehouse, "published_report")
    assert_same_rows(
        spark.newSession().table("published_report"), read_report(warehouse)
    )
    publish_to_catalog(warehouse.clone(keep=[]), "published_report")
    assert spark.table("published_report").dtypes == published_df.dtypes
    assert spark.table("published_report").isEmpty()


def test_date_range_report_prunes_fact_partitions(spark, locations):
    warehouse = rebuild(Warehouse(spark, locations["awkward"]))
    filtered_df = read_report_between(warehouse, date(2023, 3, 2), date(2023, 3, 31))
    scanned_partitions = {
        path.parent.name
        for path in get_input_files(filtered_df)
        if FACT_ORDER.name in path.parts
    }
    assert (
        scanned_partitions == {"order_month=2023-03-01"} and not filtered_df.isEmpty()
    )
    report_df = read_report(warehouse)
    assert_same_rows(
        filtered_df,
        report_df.filter("order_date BETWEEN '2023-03-02' AND '2023-03-31'"),
    )


def test_quarantine_replay_recovers_each_missing_repairable_order_once(warehouse_with):
    # These malformed orders are synthetic test data.
    raw_orders = [
        ["1", "1", "1", "2024/03/09", "1", "$1 299.00"],
        ['"2"', "1", "1", "2024-03-09", "2\t", "5.00"],
        ["3", "1", "1", "2024-03-09", "1", "5.00 EUR"],
        ["4", "1", "1", "2024-03-09", "1", "$9.00"],
        ["4", "1", "1", "2024-03-09", "1", "7.00"],
        ["5", "1", "1", "2024-03-09", "1", "1250 300"],
        ["6", "1", "1", "2024-03-09", "1", "12.50 100"],
        ["7", "1", "1", "2024-03-09", "1", "1 234 567"],
    ]
    warehouse = warehouse_with(
        {ORDERS_RAW: [[*row, "a.csv", "2024-03-10"] for row in raw_orders]}
    )
    load_feed(warehouse, ORDERS)
    assert [replay_quarantine(warehouse).count() for _ in range(2)] == [3, 0]

    load_feed(warehouse, ORDERS)
    staged_rows = collect_sorted_rows(
        warehouse.read(ORDERS.staging), "order_id", "quantity", "sales_amount"
    )
    assert staged_rows == [(1, 1, 1299), (2, 2, 5), (4, 1, 7), (7, 1, 1_234_567)]


def test_recovery_keeps_earliest_loads_and_facts_and_is_idempotent(spark, locations):
    location = locations["awkward"]
    warehouse = Warehouse(spark, location).clone()
    for expect_changes in (True, False):
        assert (
            recovery.remove_later_landings(warehouse, ORDERS).isEmpty()
            != expect_changes
        )
        assert recovery.deduplicate_facts(warehouse).isEmpty() != expect_changes

    earliest_loads_sql = """FROM orders_raw
        QUALIFY load_timestamp = min(load_timestamp) OVER (PARTITION BY file_name)"""
    earliest_facts_sql = """SELECT order_id, min(load_timestamp) AS load_timestamp
        FROM fact_order GROUP BY order_id"""
    assert_same_rows(
        warehouse.read(ORDERS_RAW), query_duckdb(location, earliest_loads_sql)
    )
    assert_same_rows(
        warehouse.read(FACT_ORDER), query_duckdb(location, earliest_facts_sql)
    )
    assert [
        len(warehouse.table(spec).commits()) for spec in (ORDERS_RAW, FACT_ORDER)
    ] == [1, 1]
