"""Test the jobs' shuffle volume and the size of the results they send to the driver."""

from ordermill.analytics.sales import sales_cube
from ordermill.models.categories import infer_categories
from ordermill.operators import joins
from ordermill.operators.graph import page_rank
from ordermill.plans.core_load import load_core
from ordermill.plans.report_changes import (
    ReportChanges,
    diff_row_counts,
    with_change_types,
)
from ordermill.plans.reporting import read_report
from ordermill.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, ORDERS_STG
from tests.support import create_dataframe, traffic_of, collect_sorted_rows

_FIXED_TIMESTAMP = "2024-01-01 06:00:00"


def _build_dimension_rows(*rows):
    """Build dimension rows from (surrogate key, natural key, name) tuples."""
    return [(*row, "GROUP", _FIXED_TIMESTAMP) for row in rows]


def _facts(order_ids):
    return [
        (n, 1 + n % 5, 1 + n // 5 % 5, "2024-01-01", 1, "2.50", _FIXED_TIMESTAMP)
        for n in order_ids
    ]


def test_change_detection_does_not_shuffle_report_rows(spark, warehouse_with):
    old_rows = _build_dimension_rows(
        (1, 1, "same"), (2, 2, "old"), (3, 3, "gone"), (5, 1, "same")
    )
    new_rows = _build_dimension_rows(
        (1, 1, "same"), (2, 2, None), (4, 4, "found"), (5, 1, "other")
    )
    facts = [*_facts([*range(5_000), *range(25)]), (None, *_facts([1])[0][1:])]
    warehouse = warehouse_with(
        {DIM_CUSTOMER: old_rows, DIM_PRODUCT: old_rows, FACT_ORDER: facts}
    )
    changes = ReportChanges(warehouse)
    before_df = read_report(warehouse)
    changes.begin()
    for spec in (DIM_CUSTOMER, DIM_PRODUCT):
        warehouse.table(spec).replace(create_dataframe(spark, spec, new_rows))
    warehouse.table(FACT_ORDER).append(
        create_dataframe(spark, FACT_ORDER, _facts(range(4_975, 10_000)))
    )
    with traffic_of(spark) as metrics:
        changes.publish()
    expected_df = with_change_types(
        diff_row_counts(before_df, read_report(warehouse)), before_df
    )
    assert collect_sorted_rows(
        changes.table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert 10_000 <= metrics["shuffled_rows"] < 11_000


def test_category_scores_are_not_shuffled_per_category(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    raw_df = spark.range(3_000).selectExpr(
        "string(id) AS product_id",
        "concat('plain kind', id % 40, ' code', md5(string(id))) AS product_name",
        "concat('group', id % 40) AS category",
        "'products.csv' AS file_name",
        f"TIMESTAMP_NTZ '{_FIXED_TIMESTAMP}' AS load_timestamp",
    )
    with traffic_of(spark) as metrics:
        predictions = collect_sorted_rows(infer_categories(raw_df))
    assert [row[3] for row in predictions] == [f"group{n % 40}" for n in range(3_000)]
    assert 0 < metrics["shuffled_rows"] < 3_000 * 20
    assert (
        collect_sorted_rows(infer_categories(raw_df, broadcast_counts=0)) == predictions
    )


def test_page_rank_does_not_collect_scores_to_driver_each_iteration(spark):
    nodes_df = spark.range(60_000).toDF("node")
    edges_df = spark.range(120_000).selectExpr(
        "id div 2 AS source",
        "(id * 7919) % 60000 AS target",
        "1 + id * id % 9973 AS weight",
    )
    result_bytes = []
    for iterations in (1, 4):
        with traffic_of(spark) as metrics:
            page_rank(nodes_df, edges_df, iterations, damping=0.85)
        result_bytes.append(metrics["result_bytes"])
    assert 0 < result_bytes[1] - result_bytes[0] < 3 * 60_000 * 8


def test_cube_does_not_shuffle_per_customer_subtotals(spark):
    report_df = spark.range(10_000).selectExpr(
        "id % 4999 * 50 - 9000 AS customer_id",
        "make_date(2024, 1 + id % 3, 1) AS order_date",
        "string(id % 2) AS region",
        "string(id % 5) AS category",
        "2L AS quantity",
        "1.25 AS sales_amount",
    )
    with traffic_of(spark) as metrics:
        cube_rows = collect_sorted_rows(sales_cube(report_df))
    expected_df = spark.sql(
        """SELECT order_date, region, category,
                  count(*) AS orders, count(DISTINCT customer_id), sum(quantity), sum(sales_amount)
           FROM {report} GROUP BY CUBE (order_date, region, category)""",
        report=report_df,
    )
    assert 0 < metrics["shuffled_rows"] < 25_000
    assert (
        cube_rows
        == collect_sorted_rows(expected_df)
        == collect_sorted_rows(sales_cube(report_df, cells_per_task=1_000))
    )


def test_anti_join_does_not_shuffle_rows_outside_existing_key_range(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    incoming_df = spark.range(4_000, 50_000)
    existing_df = spark.range(-50_000, 4_050, 2)
    with traffic_of(spark) as metrics:
        unmatched = collect_sorted_rows(
            joins.few_without_keys_of(incoming_df, existing_df, "id")
        )
    assert unmatched == [(n,) for n in range(4_000, 50_000) if n % 2 or n >= 4_050]
    assert 0 < metrics["shuffled_rows"] < 5_000
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(joins.few_without_keys_of(incoming_df, existing_df, "id"))
        == unmatched
    )


def test_large_incremental_load_does_not_shuffle_existing_facts(spark, warehouse_with):
    dim_rows = _build_dimension_rows(*[(n, n, "name") for n in range(1, 6)])
    facts = _facts(range(41_000))
    warehouse = warehouse_with(
        {DIM_CUSTOMER: dim_rows, DIM_PRODUCT: dim_rows, FACT_ORDER: facts}
    )
    load_core(warehouse, incremental=True)
    orders = [fact[:-1] for fact in _facts(range(40_990, 46_000))]
    warehouse.table(ORDERS_STG).append(create_dataframe(spark, ORDERS_STG, orders))
    with traffic_of(spark) as metrics:
        load_core(warehouse, incremental=True)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER), "order_id") == [
        (n,) for n in range(46_000)
    ]
    assert 0 < metrics["shuffled_rows"] < 10_000
