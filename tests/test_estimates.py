"""Test that estimates and samples match exact results within their documented error bounds."""

import bisect
import json
import math
from collections import Counter, defaultdict

import pytest

from ordermill.analytics import estimates, jobs
from ordermill.audit.jobs import table_sample
from ordermill.audit.layers import SAMPLE_SIZES
from ordermill.plain_sql import load_sql
from ordermill.schemas import FACT_ORDER, SALES_REPORT
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    create_arrow_table,
    get_input_files,
    query_duckdb,
    collect_sorted_rows,
)


def _query_exact_rows(location, query_name, *columns):
    return collect_sorted_rows(query_duckdb(location, load_sql(query_name)), *columns)


def _approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_distinct_buyers(spark, location):
    exact = _query_exact_rows(location, "exact_distinct_buyers")
    expected = [(*group, _approx_count(buyers)) for *group, buyers in exact]
    assert collect_sorted_rows(jobs.approx_distinct_buyers(spark, location)) == expected


def test_rolling_active_customers(spark, location):
    exact = _query_exact_rows(location, "exact_rolling_active_customers")
    expected = [
        (day, orders, *map(_approx_count, active)) for day, orders, *active in exact
    ]
    assert (
        collect_sorted_rows(jobs.approx_rolling_active_customers(spark, location))
        == expected
    )


def test_order_value_percentiles(spark, location):
    amounts_by_group = defaultdict(list)
    for *group, amount in _query_exact_rows(
        location, "sales_report", "region", "category", "sales_amount"
    ):
        amounts_by_group[tuple(group)].append(amount)

    result = collect_sorted_rows(jobs.approx_order_value_percentiles(spark, location))
    assert [row[:2] for row in result] == list(amounts_by_group)
    for region, category, order_count, min_amount, *percentiles, max_amount in result:
        amounts = amounts_by_group[region, category]
        assert (order_count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            assert value in amounts
            assert (
                bisect.bisect_left(amounts, value) <= (quantile + 0.005) * order_count
            )
            assert (
                bisect.bisect_right(amounts, value) >= (quantile - 0.005) * order_count
            )


def test_heavy_hitters(spark, location):
    result = collect_sorted_rows(jobs.approx_heavy_keys(spark, location))
    for field in ("customer_id", "product_id"):
        ids = [
            key
            for (key,) in _query_exact_rows(location, "orders_typed", field)
            if key is not None
        ]
        counts, total = Counter(ids), len(ids)
        heavy_hitters = {key: stats for name, key, *stats in result if name == field}
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= heavy_hitters.keys()
        for key, reported in heavy_hitters.items():
            assert counts[key] >= 0.0025 * total
            assert reported == [pytest.approx(counts[key], abs=0.001 * total), total]


def test_loaded_order_filter_has_no_false_negatives_and_few_false_positives(
    spark, location
):
    loaded_ids = {
        key
        for (key,) in collect_sorted_rows(
            query_duckdb(location, "SELECT order_id FROM fact_order")
        )
    }
    delivery_counts = Counter(
        key for (key,) in _query_exact_rows(location, "orders_clean", "order_id")
    )

    result = collect_sorted_rows(jobs.approx_loaded_order_screen(spark, location))
    assert [row[:2] for row in result] == sorted(delivery_counts.items())
    assert all(maybe_loaded for key, _, maybe_loaded in result if key in loaded_ids)
    new_order_flags = [
        maybe_loaded for key, _, maybe_loaded in result if key not in loaded_ids
    ]
    assert sum(new_order_flags) <= 0.02 * len(new_order_flags) + 10


def test_stored_filter_uses_at_most_four_bytes_per_order(spark, data_dir):
    warehouse = Warehouse(spark, str(data_dir / "sf0.1")).clone()
    estimates.store_loaded_order_filter(warehouse)
    files = get_input_files(warehouse.read(estimates.LOADED_ORDER_FILTER))
    assert (
        0
        < sum(file.stat().st_size for file in files)
        <= 4 * warehouse.read(FACT_ORDER).count()
    )


def test_stratified_order_sample(spark, location):
    columns = ["region", "category", "order_id", "order_date", "sales_amount"]
    report = _query_exact_rows(location, "sales_report", *columns)
    sample = jobs.stratified_order_sample(spark, location).toArrow()

    assert Counter(collect_sorted_rows(sample, *columns)) <= Counter(report)
    assert collect_sorted_rows(sample, "region", "category", "draw_no", "weight") == [
        (*stratum, draw + 1, size / math.ceil(size / 50))
        for stratum, size in Counter(row[:2] for row in report).items()
        for draw in range(math.ceil(size / 50))
    ]
    for column in ("order_date", "sales_amount"):
        values = sorted(row[columns.index(column)] for row in report)
        draws = collect_sorted_rows(sample, column, "weight")
        for threshold in values[:: len(values) // 50]:
            estimate = sum(weight for value, weight in draws if value <= threshold)
            error = abs(estimate - bisect.bisect_right(values, threshold)) / len(values)
            assert error <= 3 / math.sqrt(len(draws))


def test_table_sample_is_subset_of_source_rows(spark, location):
    sample = collect_sorted_rows(table_sample(spark, location))
    for spec, size in SAMPLE_SIZES.items():
        source_sql = (
            load_sql(spec.name) if spec is SALES_REPORT else f"FROM {spec.name}"
        )
        json_rows = {
            row_number: text for name, row_number, text in sample if name == spec.name
        }
        rows = [
            list(json.loads(text, parse_float=str).values())
            for text in json_rows.values()
        ]
        assert list(json_rows) == list(range(1, size + 1))
        assert Counter(collect_sorted_rows(create_arrow_table(spec, rows))) <= Counter(
            collect_sorted_rows(query_duckdb(location, source_sql))
        )
