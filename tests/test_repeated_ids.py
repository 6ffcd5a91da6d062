"""Tests for migrated dimensions, where one natural key may map to several surrogate keys."""

import pytest

from ordermill.catalog import JOBS
from ordermill.plain_sql import load_sql
from ordermill.schemas import DIM_CUSTOMER, DIM_PRODUCT
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, query_duckdb, write_tables


@pytest.fixture(scope="module")
def repeated_ids(tmp_path_factory):
    tables = generate_edge_case_tables(seed=5)
    for rows in (tables[DIM_CUSTOMER], tables[DIM_PRODUCT]):
        for index in range(2, len(rows), 3):
            rows[index][1] = rows[0 if index % 2 else index - 1][1]
    return write_tables(tmp_path_factory.mktemp("repeated_ids"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "load_core",
        "sales_cube",
        "customer_lifetime_value",
        "product_families",
        "product_journey_rank",
        "price_elasticity",
        "duplicate_customer_groups",
    ],
)
def test_job_handles_duplicate_natural_keys(spark, repeated_ids, name):
    assert_same_rows(
        JOBS[name](spark, repeated_ids), query_duckdb(repeated_ids, load_sql(name))
    )


def test_every_customer_gets_expected_recommendation_count(spark, repeated_ids):
    expected_counts_sql = f"""
        WITH history AS (
            FROM ({load_sql("sales_report")}) QUALIFY order_date <= max(order_date) OVER () - 90
        )
        SELECT customer_id, least(
            10, (SELECT count(DISTINCT product_id) FROM history) - count(DISTINCT product_id)
        ) AS count
        FROM history GROUP BY customer_id HAVING count > 0"""
    counts_df = (
        JOBS["product_recommendations"](spark, repeated_ids)
        .groupBy("customer_id")
        .count()
    )
    assert_same_rows(counts_df, query_duckdb(repeated_ids, expected_counts_sql))
