"""Tests for corrections, archiving, erasure and the change feed. Names and orders are synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest

from ordermill.entities import CUSTOMERS, ENTITIES, ORDERS
from ordermill.plans.archive import ARCHIVES, archive_balance, archive_raw_rows
from ordermill.plans.core_load import rebuild
from ordermill.plans.corrections import FACT_CORRECTIONS, apply_corrections
from ordermill.plans.daily_run import run_daily
from ordermill.plans.erasure import erase_expired_customers
from ordermill.plans.report_changes import REPORT_CHANGES, ReportChanges
from ordermill.plans.reporting import read_report
from ordermill.schemas import (
    CUSTOMERS_RAW,
    CUSTOMERS_STG,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDERS_RAW,
    ORDERS_STG,
    REJECTED_RECORDS,
)
from ordermill.sources.warehouse import Warehouse
from tests.support import assert_same_rows, fail_next_write, collect_sorted_rows

_THEN = datetime(2024, 1, 6)
_LATER = datetime(2024, 2, 6)


def test_corrections_are_applied_and_recorded_once_after_failure(warehouse_with):
    facts = [
        [order_id, 1, 1, "2024-01-05", 1, "5.00", _THEN] for order_id in (1, 1, 2, 3, 4)
    ]
    warehouse = warehouse_with(
        {
            DIM_CUSTOMER: [
                [1, 10, "Ada", "NORTH", _THEN],
                [2, 20, "Bo", "SOUTH", _THEN],
            ],
            DIM_PRODUCT: [[1, 30, "Pen", "Office", _THEN]],
            FACT_ORDER: facts,
            ORDERS_RAW: [
                [1, 20, 30, "2024-01-05", 3, "4.00", "fix.csv", _THEN],
                [1, 20, 30, "never", 9, "9.00", "invalid.csv", _LATER],
                ["02", "10.0", 30, "1/5/2024", 1, "5", "respelled.csv", _LATER],
                [3, 10, 30, "2024-01-05", 2, "6.00", "older.csv", _THEN],
                [3, 99, 30, "2024-01-05", 2, "6.00", "unknown customer.csv", _LATER],
                [5, 10, 30, "2024-01-05", 2, "6.00", "not loaded.csv", _LATER],
            ],
        }
    )
    original_rows = collect_sorted_rows(warehouse.read(FACT_ORDER))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        fail_next_write(patch, warehouse.table(FACT_ORDER))
        apply_corrections(warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER)) == original_rows

    result_df = apply_corrections(warehouse)
    assert collect_sorted_rows(
        result_df, "order_id", "customer_key", *result_df.columns[-3:]
    ) == [
        (1, 2, "corrected", 2, -1),
        (1, 2, "corrected", 2, -1),
        (2, 1, "unchanged", 0, 0),
        (3, 1, "held", 0, 0),
        (4, 1, "unchanged", 0, 0),
    ]
    assert_same_rows(result_df, warehouse.read(FACT_ORDER))
    assert ("corrected",) not in collect_sorted_rows(
        apply_corrections(warehouse), "outcome"
    )
    audit_rows = collect_sorted_rows(
        warehouse.read(FACT_CORRECTIONS), "old_quantity", "new_quantity", "file_name"
    )
    assert audit_rows == [(1, 3, "fix.csv")] * 2


def test_archiving_retains_latest_row_per_id_and_all_recent_rows(warehouse_with):
    rows = [["7", "Ada", "n", "a.csv", _THEN]] * 2 + [["8", "Bo", "s", "a.csv", _THEN]]
    rows += [["x", "Cy", "e", "a.csv", _THEN], ["08", "Bo", "w", "b.csv", _LATER]]
    warehouse = warehouse_with(
        {CUSTOMERS_RAW: [*rows, ["7", " ", "n", "b.csv", _LATER]]}
    )
    archive_raw_rows(warehouse, CUSTOMERS, cutoff=_LATER)

    assert collect_sorted_rows(warehouse.read(CUSTOMERS_RAW), "customer_id") == [
        ("08",),
        ("7",),
        ("7",),
    ]
    reconciliation_rows = collect_sorted_rows(archive_balance(warehouse, CUSTOMERS))
    assert reconciliation_rows == [
        (date(2024, 1, 1), 1, 2, 1),
        (date(2024, 2, 1), 2, 0, 0),
    ]


def test_archive_retry_preserves_rows_and_rebuild_results(
    spark, locations, monkeypatch
):
    source = Warehouse(spark, locations["awkward"])
    warehouse = source.clone()
    fail_next_write(monkeypatch, warehouse.table(ORDERS_RAW))
    with pytest.raises(OSError):
        archive_raw_rows(warehouse, ORDERS, _THEN)
    for entity in (*ENTITIES, ORDERS):
        archive_raw_rows(warehouse, entity, _LATER)

    assert warehouse.table(ARCHIVES[ORDERS]).version() == 2
    archived_df = warehouse.read(ARCHIVES[ORDERS]).drop("verdict")
    assert_same_rows(
        warehouse.read(ORDERS_RAW).union(archived_df), source.read(ORDERS_RAW)
    )
    assert_same_rows(read_report(rebuild(warehouse)), read_report(rebuild(source)))


def test_erasure_redacts_only_names_across_all_layers(warehouse_with):
    rejected_payload = {
        "customer_id": "+1",
        "customer_name": 'A "B"',
        "more": {"customer_name": [1]},
    }
    warehouse = warehouse_with(
        {
            DIM_CUSTOMER: [[n, n, f"Name {n}", "NORTH", _THEN] for n in (1, 2, 3)],
            FACT_ORDER: [[n, n, 1, "2023-12-31", 1, "5.00", _THEN] for n in (1, 2)],
            ORDERS_STG: [
                [3, 2, 1, "2024-01-01", 1, "5.00"],
                [4, 9, 1, "2020-01-01", 1, "5.00"],
            ],
            CUSTOMERS_STG: [
                [1, "Ada", "NORTH", 1],
                [1, "Ada", "NORTH", 1],
                [9, "Cy", "EAST", 1],
            ],
            CUSTOMERS_RAW: [
                ["001", "Ada", None, "a.csv", _LATER],
                ["1", " ", "north", "a.csv", _LATER],
                ["X1", "Ada", "north", "a.csv", _LATER],
                ["1", "Ada", None, "old.csv", _THEN],
            ],
            REJECTED_RECORDS: [
                ["r1", "CUSTOMERS_RAW", json.dumps(rejected_payload), "bad", _THEN],
                ["r2", "ORDERS_RAW", json.dumps(rejected_payload), "bad", _THEN],
                ["r3", "CUSTOMERS_RAW", '{"customer_id": "1"}', "bad", _THEN],
            ],
        }
    )
    archive_raw_rows(warehouse, CUSTOMERS, cutoff=_LATER)
    for _ in range(2):
        erasure = erase_expired_customers(warehouse, cutoff=date(2024, 1, 1))
        assert collect_sorted_rows(erasure.customers) == [
            (1, date(2023, 12, 31), 1, 2, 1, 1)
        ]

    def get_customer_names(spec):
        return [
            name
            for (name,) in collect_sorted_rows(warehouse.read(spec), "customer_name")
        ]

    assert get_customer_names(DIM_CUSTOMER) == ["ERASED", "Name 2", "Name 3"]
    assert get_customer_names(CUSTOMERS_STG) == ["Cy", "ERASED", "ERASED"]
    assert get_customer_names(CUSTOMERS_RAW) == [" ", "Ada", "ERASED"]
    assert get_customer_names(ARCHIVES[CUSTOMERS]) == ["ERASED"]
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_RECORDS), "reject_id", "raw_data"
    )
    assert [json.loads(payload) for _, payload in rejected_rows] == [
        {**rejected_payload, "customer_name": "ERASED"},
        rejected_payload,
        {"customer_id": "1"},
    ]
    assert f"{warehouse.location}/dim_customer.parquet" in erasure.superseded_paths


def test_published_changes_keep_report_replica_in_sync(spark, locations, monkeypatch):
    warehouse = Warehouse(spark, locations["awkward"]).clone()
    replica = Counter(collect_sorted_rows(read_report(warehouse)))

    def apply_and_verify_changes(day):
        changes = collect_sorted_rows(
            warehouse.read(REPORT_CHANGES).filter(f"day(run_time) = {day}")
        )
        for *row, change_type, row_count, _ in changes:
            replica[tuple(row)] += (
                -row_count if change_type == "update_before" else row_count
            )
        assert replica == Counter(collect_sorted_rows(read_report(warehouse)))
        return len(changes)

    fail_next_write(monkeypatch, warehouse.table(FACT_ORDER))
    with pytest.raises(OSError):
        run_daily(warehouse, datetime(2025, 1, 1), publish_changes=True)
    for day in (1, 2):
        run_daily(warehouse, datetime(2025, 1, day), publish_changes=True)
    assert apply_and_verify_changes(1) > 0 and apply_and_verify_changes(2) == 0

    apply_corrections(warehouse)
    ReportChanges(warehouse).publish(datetime(2025, 1, 3))
    assert apply_and_verify_changes(3) > 0
