"""Test audits, analyses and regressions against hand-computed results. All data is synthetic.

Tables are written one row per line, with ``|`` as the delimiter and ``-`` for null.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest

from ordermill import schemas
from ordermill.catalog import JOBS
from tests.support import collect_sorted_rows, write_tables


def _parse_rows(text):
    rows = [
        [value.strip() for value in line.split("|")]
        for line in text.strip().splitlines()
    ]
    return [[None if value == "-" else value for value in row] for row in rows]


_DIMENSIONS = {
    schemas.DIM_CUSTOMER: _parse_rows("""
        1 | 1 | Ann  | NORTH | 2020-01-01
        2 | 2 | Anne | NORTH | 2020-01-01
        3 | 3 | Ann  | SOUTH | 2020-01-01
        4 | 4 | anke | NORTH | 2020-01-01
        5 | 5 | Bo   | NORTH | 2020-01-01"""),
    schemas.DIM_PRODUCT: _parse_rows("""
        1 | 10 | Pen  | Office | 2020-01-01
        2 | 20 | Ink  | Office | 2020-01-01
        3 | 30 | Mug  | Home   | 2020-01-01
        4 | 40 | Lamp | Home   | 2020-01-01"""),
}


def _star(facts):
    return {
        **_DIMENSIONS,
        schemas.FACT_ORDER: [[*row, "2024-07-01"] for row in _parse_rows(facts)],
    }


# The report totals 100.00. Order 6 is duplicated, and order 7 has no matching customer.
_SALES_TABLES = _star("""
    1 | 1 | 3 | 2023-12-02 | 1 |  5.00
    2 | 1 | 1 | 2023-12-02 | 2 | 20.00
    3 | 2 | 1 | 2023-12-31 | 1 | 10.00
    4 | 2 | 2 | 2024-01-01 | 1 | 15.00
    5 | 1 | 2 | 2024-03-01 | 1 | 25.00
    6 | 3 | 1 | 2024-03-01 | 1 | 12.50
    6 | 3 | 1 | 2024-03-01 | 1 | 12.50
    7 | 9 | 4 | 2024-06-01 | 1 | 99.00""")
_EXPECTED_SALES_RESULTS = {
    # Products ranked above the mug account for exactly 95% of revenue.
    "product_abc_classes": """
        10 | 1 | 55 |  55 | A
        20 | 2 | 40 |  95 | A
        30 | 3 |  5 | 100 | C""",
    "top_products": """
        NORTH | Home   | 1 | 30 | Mug | 1 | 1 |  5
        NORTH | Office | 1 | 20 | Ink | 2 | 2 | 40
        NORTH | Office | 2 | 10 | Pen | 2 | 3 | 30
        SOUTH | Office | 1 | 10 | Pen | 2 | 2 | 25""",
    "dormant_products": """
        30 | Mug  | Home | 2023-12-02 | 90 | 1 | 5
        40 | Lamp | Home | -          | -  | 0 | 0""",
    "category_affinity": """
        Home   | Office | 1 | 1/5 | 1   | 1
        Office | Home   | 1 | 1/5 | 1/5 | 1""",
    # February has no sales, so March growth is null rather than measured against January.
    "category_growth": """
        Home   | 2023-12-01 |  5 | 1/7 | -    | -
        Office | 2023-12-01 | 30 | 6/7 | -    | -
        Office | 2024-01-01 | 15 | 1   | -1/2 | -
        Office | 2024-03-01 | 50 | 1   | -    | -""",
    "next_product_purchases": """
        10 | 1 | 20 | 2 | 1
        30 | 1 | 10 | 1 | 1""",
    "product_families": """
        10 | 10 | 2 | 95
        20 | 10 | 2 | 95
        30 | 30 | 1 |  5
        40 | 40 | 1 |  0""",
    # The PageRank scores converge to the proportions 1 + 0.85, 1 + 0.85 * 1.85, 1 and 1.
    "product_journey_rank": """
        10 | 1 | 2 | 18500/64225
        20 | 2 | 0 | 25725/64225
        30 | 0 | 1 | 10000/64225
        40 | 0 | 0 | 10000/64225""",
    "customer_lifetime_value": """
        1 | NORTH | 3 | 3 | 50 | 2023-12-02 | 2024-03-01 | 16.67 | Office
        2 | NORTH | 2 | 2 | 25 | 2023-12-31 | 2024-01-01 | 12.50 | Office
        3 | SOUTH | 2 | 1 | 25 | 2024-03-01 | 2024-03-01 | 12.50 | Office
        4 | NORTH | 0 | 0 |  0 | -          | -          | -     | -
        5 | NORTH | 0 | 0 |  0 | -          | -          | -     | -""",
    "customer_order_sequence": """
        1 | 1 | 1 | 2023-12-02 |  5.00 | -  |  5.00
        1 | 2 | 2 | 2023-12-02 | 20.00 | 0  | 25.00
        1 | 3 | 5 | 2024-03-01 | 25.00 | 90 | 50.00
        2 | 1 | 3 | 2023-12-31 | 10.00 | -  | 10.00
        2 | 2 | 4 | 2024-01-01 | 15.00 | 1  | 25.00
        3 | 1 | 6 | 2024-03-01 | 12.50 | -  | 12.50
        3 | 2 | 6 | 2024-03-01 | 12.50 | 0  | 25.00""",
    "customer_rfm_scores": """
        1 |  0 | 3 | 50 | 2 | 4 | 4
        2 | 60 | 2 | 25 | 1 | 1 | 1
        3 |  0 | 2 | 25 | 2 | 1 | 1""",
    "cohort_retention": """
        2023-12-01 | 0 | 2 | 2 | 35 | 1
        2023-12-01 | 1 | 2 | 1 | 15 | 1/2
        2023-12-01 | 2 | 2 | 0 |  0 | 0
        2023-12-01 | 3 | 2 | 1 | 25 | 1/2
        2024-03-01 | 0 | 1 | 1 | 25 | 1""",
    "customer_activity_flows": """
        2023-12-01 | 2 | 2 | 0 | 0 | 0
        2024-01-01 | 1 | 0 | 1 | 0 | 1
        2024-02-01 | 0 | 0 | 0 | 0 | 1
        2024-03-01 | 2 | 1 | 0 | 1 | 0""",
    # "Ann" and "anke" are two edits apart but match transitively: "Anne" is one edit from each.
    "duplicate_customer_groups": """
        1 | Ann  | NORTH | 1 | 3
        2 | Anne | NORTH | 1 | 3
        4 | anke | NORTH | 1 | 3""",
    # The slope is -ln(2) ln(5/4) / (2 ln(5/4)^2 + ln(5/3)^2).
    "price_elasticity": """
        Home   | 1 | 1 | -
        Office | 6 | 2 | -0.42901""",
}

_SINGLE_MONTH_TABLES = _star("""
    1 | 1 | 1 | 2024-01-01 | 2 | 20.00
    2 | 1 | 3 | 2024-01-31 | 1 |  5.00""")
_EXPECTED_CUBE = """
    2024-01-01 | NORTH | Office | 1 | 1 | 2 | 20
    2024-01-01 | NORTH | Home   | 1 | 1 | 1 |  5
    2024-01-01 | NORTH | -      | 2 | 1 | 3 | 25
    2024-01-01 | -     | Office | 1 | 1 | 2 | 20
    2024-01-01 | -     | Home   | 1 | 1 | 1 |  5
    2024-01-01 | -     | -      | 2 | 1 | 3 | 25
    -          | NORTH | Office | 1 | 1 | 2 | 20
    -          | NORTH | Home   | 1 | 1 | 1 |  5
    -          | NORTH | -      | 2 | 1 | 3 | 25
    -          | -     | Office | 1 | 1 | 2 | 20
    -          | -     | Home   | 1 | 1 | 1 |  5
    -          | -     | -      | 2 | 1 | 3 | 25"""

_YEAR_BOUNDARY_TABLES = _star("""
    1 | 1 | 1 | 2023-12-26 | 1 | 10.00
    2 | 1 | 1 | 2024-01-02 | 1 |  1.00""")
_EXPECTED_TREND = """
    NORTH | 2023-12-26 | 1 | 10 | 10 | 10
    NORTH | 2023-12-27 | 0 |  0 | 10 | 10
    NORTH | 2023-12-28 | 0 |  0 | 10 | 10
    NORTH | 2023-12-29 | 0 |  0 | 10 | 10
    NORTH | 2023-12-30 | 0 |  0 | 10 | 10
    NORTH | 2023-12-31 | 0 |  0 | 10 | 10
    NORTH | 2024-01-01 | 0 |  0 | 10 |  0
    NORTH | 2024-01-02 | 1 |  1 |  1 |  1"""

# The median unit price is 3.00. Prices of exactly a third or three times that are not outliers.
_PRICE_TABLES = _star("""
    1 | 1 | 1 | 2024-01-01 | 1 |  0.99
    2 | 1 | 1 | 2024-01-01 | 1 |  1.00
    3 | 1 | 1 | 2024-01-01 | 2 |  5.99
    4 | 1 | 1 | 2024-01-01 | 1 |  4.00
    5 | 1 | 1 | 2024-01-01 | 1 |  9.00
    6 | 1 | 1 | 2024-01-01 | 2 | 18.01
    7 | 1 | 1 | 2024-01-01 | 0 | 50.00""")
_EXPECTED_OUTLIERS = """
    1 | 10 | 1 |  0.99 | 0.99 | 3 | low
    6 | 10 | 2 | 18.01 | 9.01 | 3 | high"""

# Demand starts at 20 units and falls by one unit per day.
_DAYS = [date(2024, 1, 1) + timedelta(day) for day in range(42)]
_DECLINING_SALES_TABLES = _star(
    "\n".join(f"{n} | 1 | 1 | {_DAYS[n]} | {20 - n} | 1" for n in range(14))
)
_EXPECTED_FORECAST = "\n".join(
    f"Office | {_DAYS[n]} | {max(20 - n, 0)} | -1" for n in range(14, 42)
)

_RUN_LOG_TABLES = {schemas.RUN_LOG: _parse_rows("""
        a | CUSTOMERS_STAGING | SUCCESS | 1000 | 1 | -    | 2024-01-01 05:00    | 2024-01-01 05:10
        b | ORDERS_STAGING    | SUCCESS | 7    | 2 | -    | 2024-01-01 05:30    | 2024-01-01 06:00
        c | ORDERS_STAGING    | FAILED  | -    | 3 | full | 2024-01-01 06:00    | 2024-01-01 06:00
        d | CORE              | FAILED  | -    | - | down | 2024-01-01 05:59:59 | 2024-01-01 06:10
        e | CORE              | success | 1    | 0 | -    | 2024-01-01 06:20    | 2024-01-01 06:30
        f | CORE              | SUCCESS | 4    | 0 | -    | 2024-01-01 06:20    | 2024-01-01 06:40
        g | VACUUM            | SUCCESS | 0    | 0 | -    | 2024-01-01 06:50    | 2024-01-01 07:00
        """)}
_EXPECTED_RUN_LOG_RESULTS = {
    "latest_run_per_layer": """
        CUSTOMERS_STAGING | 1000 | 1
        ORDERS_STAGING    |    0 | 3
        PRODUCTS_STAGING  |    0 | 0""",
    "run_summary": r"1000 | 0 | 0 | 3 | EXECUTION SUMMARY\n\nCustomers Processed: 1000\n"
    r"Products Processed: 0\nOrders Processed: 0\nRejected Records: 3\nPipeline Status: SUCCESS",
    "run_log_history": """
        1 | VACUUM            | SUCCESS | 0    | 0 | 2024-01-01 06:50    | 2024-01-01 07:00
        2 | CORE              | SUCCESS | 4    | 0 | 2024-01-01 06:20    | 2024-01-01 06:40
        3 | CORE              | success | 1    | 0 | 2024-01-01 06:20    | 2024-01-01 06:30
        4 | CORE              | FAILED  | -    | - | 2024-01-01 05:59:59 | 2024-01-01 06:10
        5 | ORDERS_STAGING    | FAILED  | -    | 3 | 2024-01-01 06:00    | 2024-01-01 06:00
        6 | ORDERS_STAGING    | SUCCESS | 7    | 2 | 2024-01-01 05:30    | 2024-01-01 06:00
        7 | CUSTOMERS_STAGING | SUCCESS | 1000 | 1 | 2024-01-01 05:00    | 2024-01-01 05:10""",
    # Run c started exactly an hour before the last run ended; run d started one second before c.
    "recent_step_history": """
        1 | CORE           | SUCCESS | -    | 2024-01-01 06:20
        2 | CORE           | success | -    | 2024-01-01 06:20
        3 | ORDERS_STAGING | FAILED  | full | 2024-01-01 06:00""",
    "step_history_by_name": """
        1 | f | CORE | SUCCESS | -    | 2024-01-01 06:20    | 2024-01-01 06:40
        2 | e | CORE | success | -    | 2024-01-01 06:20    | 2024-01-01 06:30
        3 | d | CORE | FAILED  | down | 2024-01-01 05:59:59 | 2024-01-01 06:10""",
    "load_outages": """
        CORE           | 1 | 2 | 2024-01-01 05:59:59 | down | 2024-01-01 06:40 | 2401
        ORDERS_STAGING | 1 | 1 | 2024-01-01 06:00    | full | -                | -""",
}

# 7 January 2024 is a Sunday. Order 1 is corrected, order 2 only reformatted, and order 3 duplicated.
_LAYER_TABLES = {
    schemas.ORDERS_RAW: _parse_rows("""
        1  | 1 | 10 | 2024-01-05 | 1   | 5.00 | a.csv | 2024-01-07
        2  | 1 | 10 | 2024-01-08 | 1   | 4.00 | a.csv | 2024-01-07
        01 | 1 | 10 | 2024-01-05 | 2   | 9.00 | b.csv | 2024-01-08
        2  | 1 | 10 | 1/8/2024   | 1   | 4    | b.csv | 2024-01-08
        3  | 2 | 10 | 2024-01-07 | 1   | 3.00 | b.csv | 2024-01-08
        3  | 2 | 10 | 2024-01-07 | 1   | 3.00 | b.csv | 2024-01-08
        5  | 1 | 10 | 2024-01-05 | two | 2.00 | b.csv | 2024-01-08
        4  | 1 | 10 | 2024-01-05 | 1   | -1   | c.csv | 2024-01-08"""),
    schemas.ORDERS_STG: _parse_rows("""
        1 | 1 | 10 | 2024-01-05 | 1 | 5.00
        6 | 9 | 10 | 2024-01-03 | 1 | 1.00
        7 | 9 | 90 | 2024-01-02 | 1 | 2.00
        8 | 9 | 10 | 2024-01-01 | 1 | 8.00"""),
    schemas.FACT_ORDER: _parse_rows("""
        2 | 1 | 1 | 2024-01-08 | 1 |  4.00 | 2024-01-07
        8 | 7 | 1 | 2024-01-01 | 0 |  8.00 | 2024-01-07
        8 | 7 | 7 | 2024-01-01 | 1 | -8.00 | 2024-01-08"""),
    schemas.CUSTOMERS_RAW: _parse_rows("""
        1 | Ann | north | a.csv | 2024-01-07
        1 | Ann | west  | b.csv | 2024-01-08 23:00
        1 | Ann | West  | b.csv | 2024-01-09"""),
    schemas.CUSTOMERS_STG: _parse_rows("""
        1 | Ann | NORTH | 1
        1 | Ann | WEST  | 2
        1 | Ann | EAST  | 2
        2 | Bo  | SOUTH | 1"""),
    **{spec: rows[:1] for spec, rows in _DIMENSIONS.items()},
}
_EXPECTED_LAYER_RESULTS = {
    "layer_row_counts": """
        CUSTOMERS | CORE    | 1
        CUSTOMERS | RAW     | 3
        CUSTOMERS | STAGING | 4
        ORDERS    | CORE    | 3
        ORDERS    | RAW     | 8
        ORDERS    | STAGING | 4
        PRODUCTS  | CORE    | 1
        PRODUCTS  | RAW     | 0
        PRODUCTS  | STAGING | 0""",
    "ingest_history": """
        CUSTOMERS | a.csv | 1 | 2024-01-07
        CUSTOMERS | b.csv | 2 | 2024-01-09
        ORDERS    | a.csv | 2 | 2024-01-07
        ORDERS    | b.csv | 5 | 2024-01-08
        ORDERS    | c.csv | 1 | 2024-01-08""",
    "file_quality_report": """
        CUSTOMERS | a.csv | 1 | 1 | 0 | 0 | 0   | false
        CUSTOMERS | b.csv | 2 | 2 | 0 | 0 | 0   | false
        ORDERS    | a.csv | 2 | 2 | 0 | 0 | 0   | false
        ORDERS    | b.csv | 5 | 4 | 0 | 1 | 1/5 | false
        ORDERS    | c.csv | 1 | 0 | 1 | 0 | 1   | true""",
    "order_reconciliation": """
        2024-01-07 | superseded     | 2 |  9
        2024-01-08 | already_staged | 1 |  9
        2024-01-08 | already_loaded | 1 |  4
        2024-01-08 | new            | 1 |  3
        2024-01-08 | superseded     | 1 |  3
        2024-01-08 | unaccounted    | 1 |  2
        2024-01-08 | rejected       | 1 | -1""",
    "batch_overlap": "a.csv | b.csv | 2 | 1",
    "id_spelling_collisions": "ORDERS | 1 | 2 | 2 | 01 | 1",
    "ignored_order_corrections": "1 | quantity,sales_amount | 1 | 4 | b.csv",
    "order_arrival_lag": """
        2024-01-01 | 2 | 1 | 1 | -1 | 2 | 2
        2024-01-08 | 1 | 0 | 0 |  1 | 1 | 1""",
    "orders_waiting": """
        CUSTOMERS |  9 | 2 | 1 | 3 | 2024-01-02
        PRODUCTS  | 90 | 1 | 0 | 2 | 2024-01-02""",
    "core_integrity_audit": """
        duplicate_order_id    | 3 | 1 | false
        missing_customer      | 3 | 2 | false
        missing_product       | 3 | 1 | false
        missing_from_report   | 3 | 2 | false
        nonpositive_quantity  | 3 | 1 | false
        negative_amount       | 3 | 1 | false
        loaded_before_ordered | 3 | 1 | false
        differs_from_staging  | 3 | 2 | false""",
    "dimension_change_preview": """
        CUSTOMERS | 1 | region        | update | NORTH | WEST  | 2
        CUSTOMERS | 2 | customer_name | insert | -     | Bo    | 1
        CUSTOMERS | 2 | region        | insert | -     | SOUTH | 1""",
    "customer_version_history": """
        1 | 1 | Ann | NORTH | 2024-01-07       | 2024-01-08 23:00
        1 | 2 | Ann | WEST  | 2024-01-08 23:00 | -""",
    # Order 1 predates every customer version, and order 2 was placed on the day the region changed.
    "region_sales_restatement": """
        NORTH | WEST | 1 | 1 | 9
        WEST  | WEST | 1 | 1 | 4""",
}

_CUSTOMER_NAMES = [None, "", "  ", " é😀", "b", "b", "B", "B"]
_NAME_VARIANT_TABLES = {
    schemas.CUSTOMERS_RAW: [
        ["1", name, None, "a.csv", "2024-01-01"] for name in _CUSTOMER_NAMES
    ]
}
_EXPECTED_PROFILE = """
    customers_raw | customer_id   | 8 | 0 | 0 | 0 | 1 | 1 | 1 | 8
    customers_raw | customer_name | 8 | 1 | 2 | 1 | 5 | 3 | B | 2
    customers_raw | region        | 8 | 8 | 0 | 0 | 0 | - | - | 0
    products_raw  | product_id    | 0 | 0 | 0 | 0 | 0 | - | - | 0
    products_raw  | product_name  | 0 | 0 | 0 | 0 | 0 | - | - | 0
    products_raw  | category      | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | order_id      | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | customer_id   | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | product_id    | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | order_date    | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | quantity      | 0 | 0 | 0 | 0 | 0 | - | - | 0
    orders_raw    | sales_amount  | 0 | 0 | 0 | 0 | 0 | - | - | 0"""

_QUARANTINE_TABLES = {
    schemas.REJECTED_RECORDS: _parse_rows("""
        r2 | ORDERS_RAW   | {"order_id":"1","quantity":0}      | bad  | 2024-01-02
        r1 | ORDERS_RAW   | {"order_id":"1","quantity":0}      | bad  | 2024-01-02
        r0 | ORDERS_RAW   | {"order_id":"1","quantity":0}      | bad  | 2024-01-03
        r3 | ORDERS_RAW   | {"order_id":"02","quantity":" "}   | bad  | 2024-01-03
        r4 | ORDERS_RAW   | {"order_id":"3","quantity":"many"} | Bad  | 2024-01-02
        r5 | ORDERS_RAW   | {"order_id":"4","quantity":"1"}    | bad  | 2024-01-02
        r6 | PRODUCTS_RAW | ["no object"]                      | bad  | 2024-01-01"""),
    schemas.ORDERS_STG: _parse_rows("3 | 1 | 1 | 2024-01-01 | 1 | 1"),
    schemas.FACT_ORDER: _parse_rows("""
        1 | 1 | 1 | 2024-01-01 | 1 | 1 | 2024-01-02
        2 | 1 | 1 | 2024-01-01 | 1 | 1 | 2024-01-02"""),
}
_EXPECTED_QUARANTINE_RESULTS = {
    "reject_summary": """
        ORDERS_RAW   | Bad | 1
        ORDERS_RAW   | bad | 5
        PRODUCTS_RAW | bad | 1""",
    "reject_field_breakdown": """
        ORDERS_RAW   | quantity     | out_of_range | 3 | 2024-01-03
        ORDERS_RAW   | quantity     | blank        | 1 | 2024-01-03
        ORDERS_RAW   | quantity     | unparsable   | 1 | 2024-01-02
        ORDERS_RAW   | customer_id  | missing      | 6 | 2024-01-03
        ORDERS_RAW   | product_id   | missing      | 6 | 2024-01-03
        ORDERS_RAW   | order_date   | missing      | 6 | 2024-01-03
        ORDERS_RAW   | sales_amount | missing      | 6 | 2024-01-03
        PRODUCTS_RAW | product_id   | missing      | 1 | 2024-01-01
        PRODUCTS_RAW | product_name | missing      | 1 | 2024-01-01
        PRODUCTS_RAW | category     | missing      | 1 | 2024-01-01""",
    "reject_log_compaction": """
        r1 | ORDERS_RAW | {"order_id":"1","quantity":0}      | bad | 2024-01-02 | 2024-01-03 | 3 | 2
        r3 | ORDERS_RAW | {"order_id":"02","quantity":" "}   | bad | 2024-01-03 | 2024-01-03 | 1 | 1
        r4 | ORDERS_RAW | {"order_id":"3","quantity":"many"} | Bad | 2024-01-02 | 2024-01-02 | 1 | 1
        r5 | ORDERS_RAW | {"order_id":"4","quantity":"1"}    | bad | 2024-01-02 | 2024-01-02 | 1 | 1
        r6 | PRODUCTS_RAW | ["no object"]                    | bad | 2024-01-01 | 2024-01-01 | 1 | 1
        """,
    "rejected_order_recovery": """
        1 | 3 | 2024-01-02 | 2024-01-02 | recovered
        2 | 1 | 2024-01-03 | 2024-01-02 | loaded_earlier
        3 | 1 | 2024-01-02 | -          | staged
        4 | 1 | 2024-01-02 | -          | lost""",
}

_FEED_FILE_TABLES = {schemas.FEED_LINES: _parse_rows("""
        a.csv | customers | 3 | CUSTOMER_ID,customer_name,region | 2024-01-01
        a.csv | customers | 4 | 1,Ann,north                      | 2024-01-01
        a.csv | customers | 7 | 2,"Bo, Jr",south                 | 2024-01-01
        a.csv | customers | 8 |                                  | 2024-01-01
        a.csv | orders    | 1 | order_id                         | 2024-01-01
        a.csv | orders    | 2 | 1,2,3                            | 2024-01-01
        b.csv | products  | 1 | 1,Pen,Office                     | 2024-01-01
        b.csv | products  | 2 | ,,                               | 2024-01-01
        c.csv | products  | 1 | product_id,product_name,category | 2024-01-01
        a.csv | returns   | 1 | anything                         | 2024-01-01""")}
_EXPECTED_FEED_FILE_RESULTS = {
    "feed_malformed_lines": """
        customers | a.csv | 7 | 4 | 3 | 2,"Bo, Jr",south
        customers | a.csv | 8 | 1 | 3 |
        orders    | a.csv | 2 | 3 | 6 | 1,2,3""",
    "feed_load_report": """
        customers | a.csv | true  | 3 | 1 | 2 | 7 | PARTIALLY_LOADED
        orders    | a.csv | false | 1 | 0 | 1 | 2 | LOAD_FAILED
        products  | b.csv | false | 1 | 1 | 0 | - | LOADED
        products  | c.csv | true  | 0 | 0 | 0 | - | EMPTY""",
}

# Customer key 8 and product key 7 are orphaned. Order 2 was loaded twice and resubmitted once.
_DATA_QUALITY_TABLES = {
    **_star("""
         1 | 1 | 1 | 2024-05-01 | 1 |  5.00
         2 | 2 | 3 | 2024-05-02 | 2 |  7.00
         2 | 2 | 3 | 2024-05-02 | 2 |  7.00
         3 | 2 | 3 | 2024-05-02 | 2 |  7.00
        13 | 8 | 7 | 2024-05-03 | 1 | 10.00
        24 | 8 | 7 | 2024-05-04 | 1 | 20.00"""),
    schemas.ORDERS_STG: _parse_rows("""
        13 | 80 | 70 | 2024-05-03 | 1 | 10.00
        24 | 80 | 71 | 2024-05-04 | 1 | 20.00
        50 |  1 | 10 | 2024-05-05 | 1 |  1.00"""),
    schemas.CUSTOMERS_STG: _parse_rows("""
        1 | Anna | NORTH | 1
        2 | Anne | SOUTH | 2
        4 | anke | SOUTH | 3
        6 | Cy   | WEST  | 4"""),
    schemas.PRODUCTS_STG: _parse_rows("40 | Lamp | Office | 1"),
}
_EXPECTED_DATA_QUALITY_RESULTS = {
    # Nine ids are missing after 3, one fewer than the minimum gap size.
    "order_id_gaps": """
        14 | 23 | 10
        25 | 49 | 25""",
    # The staged orders have the same customer id but conflicting product ids.
    "orphaned_fact_keys": """
        CUSTOMERS | 8 | 2 | 30 | 2024-05-04 | 80
        PRODUCTS  | 7 | 2 | 30 | 2024-05-04 | -""",
    "resubmitted_orders": "2 | 3 | 2024-05-02 | 2 | 7 | 2 | 2 | 3 | 7",
    # Name changes and new customers do not affect revenue attribution.
    "dimension_merge_impact": """
        CUSTOMERS | region   | NORTH | SOUTH  | 2 | 3 | 21
        PRODUCTS  | category | Home  | Office | 1 | 0 |  0""",
}

_RECORD_VERSION_TABLES = {
    schemas.CUSTOMERS_RAW: _parse_rows("""
        1 | Ann | NORTH | c1.csv | 2024-02-01 09:00:00
        1 | Ann | SOUTH | c2.csv | 2024-03-01 23:00:00"""),
    schemas.PRODUCTS_RAW: _parse_rows("""
        10 | Pen | OFFICE | p1.csv | 2024-02-01 09:00:00
        10 | Pen | OFFICE | p2.csv | 2024-02-10 09:00:00
        10 | Pen | -      | p3.csv | 2024-02-20 09:00:00
        10 | Pen | HOME   | p4.csv | 2024-03-02 09:00:00"""),
    schemas.ORDERS_RAW: _parse_rows("""
        1 | 1 | 10 | 2024-01-15 | 1    | 5.00 | o1.csv | 2024-03-05
        2 | 1 | 10 | 2024-03-01 | two  | 6.00 | o1.csv | 2024-03-05
        2 | 1 | 10 | 2024-03-01 | 2    | 6.00 | o2.csv | 2024-03-06
        3 | 1 | 10 | 2024-03-02 | some | 7.00 | o1.csv | 2024-03-05
        3 | 1 | 10 | 2024-03-02 | many | 7.00 | o2.csv | 2024-03-06
        4 | 1 | 10 | 2024-03-02 | 0    | 8.00 | o2.csv | 2024-03-06"""),
}
_EXPECTED_RECORD_VERSION_RESULTS = {
    "orders_typed": """
        1 | 1 | 10 | 2024-01-15 | 1 | 5 | valid       | o1.csv | 2024-03-05
        2 | 1 | 10 | 2024-03-01 | - | 6 | unaccounted | o1.csv | 2024-03-05
        2 | 1 | 10 | 2024-03-01 | 2 | 6 | valid       | o2.csv | 2024-03-06
        3 | 1 | 10 | 2024-03-02 | - | 7 | unaccounted | o1.csv | 2024-03-05
        3 | 1 | 10 | 2024-03-02 | - | 7 | unaccounted | o2.csv | 2024-03-06
        4 | 1 | 10 | 2024-03-02 | 0 | 8 | rejected    | o2.csv | 2024-03-06""",
    # Order 2 was resent with valid values, and order 4 is quarantined.
    "vanished_orders": "3 | 1 | 10 | 2024-03-02 | many | 7 | o2.csv | 2024-03-06",
    # Unchanged and invalid rows do not create a new version.
    "product_version_history": """
        10 | 1 | Pen | OFFICE | 2024-02-01 09:00:00 | 2024-03-02 09:00:00
        10 | 2 | Pen | HOME   | 2024-03-02 09:00:00 | -""",
    # The first version also applies to earlier orders; later ones apply from the start of their first day.
    "orders_as_placed": """
        1 | 2024-01-15 | 1 | Ann | NORTH | 10 | Pen | OFFICE | 1 | 5
        2 | 2024-03-01 | 1 | Ann | SOUTH | 10 | Pen | OFFICE | 2 | 6""",
}

# Pairs of (input tables, expected results by job name).
_EXAMPLES = [
    (_SALES_TABLES, _EXPECTED_SALES_RESULTS),
    (_SINGLE_MONTH_TABLES, {"sales_cube": _EXPECTED_CUBE}),
    (_YEAR_BOUNDARY_TABLES, {"daily_sales_trend": _EXPECTED_TREND}),
    (_PRICE_TABLES, {"unit_price_outliers": _EXPECTED_OUTLIERS}),
    (_DECLINING_SALES_TABLES, {"demand_forecast": _EXPECTED_FORECAST}),
    (_RUN_LOG_TABLES, _EXPECTED_RUN_LOG_RESULTS),
    (_LAYER_TABLES, _EXPECTED_LAYER_RESULTS),
    (_NAME_VARIANT_TABLES, {"raw_column_profile": _EXPECTED_PROFILE}),
    (_QUARANTINE_TABLES, _EXPECTED_QUARANTINE_RESULTS),
    (_FEED_FILE_TABLES, _EXPECTED_FEED_FILE_RESULTS),
    (_DATA_QUALITY_TABLES, _EXPECTED_DATA_QUALITY_RESULTS),
    (_RECORD_VERSION_TABLES, _EXPECTED_RECORD_VERSION_RESULTS),
]
_CASES = {
    name: (tables, text)
    for tables, results in _EXAMPLES
    for name, text in results.items()
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the jobs for the selected tests in a thread pool and yield their futures by job name."""

    def run_job(name, warehouse_dir):
        return JOBS[name](
            spark.newSession(), write_tables(warehouse_dir, _CASES[name][0])
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


def _parse_value(text, kind):
    if text is None:
        return None
    if pa.types.is_floating(kind):
        return pytest.approx(float(Fraction(text)), abs=1e-5)
    return pa.scalar(text.replace(r"\n", "\n")).cast(kind).as_py()


@pytest.mark.parametrize("name", _CASES)
def test_job_matches_hand_computed_result(results, name):
    actual = results[name].result()
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _parse_rows(_CASES[name][1])
    assert len(actual_rows) == len(expected_rows)
    for expected_row in expected_rows:
        assert len(expected_row) == actual.num_columns
        assert (
            tuple(map(_parse_value, expected_row, actual.schema.types)) in actual_rows
        )
