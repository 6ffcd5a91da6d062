"""Query plan tests for large tables and skewed keys."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ordermill.analytics.history import build_scd2_history
from ordermill.entities import CUSTOMERS, ORDERS
from ordermill.operators import joins
from ordermill.operators.ordering import with_running_totals
from ordermill.operators.staging import latest_valid_per_id
from ordermill.operators.validation import classify, valid_rows
from ordermill.plans.reporting import read_report
from ordermill.sources.warehouse import Warehouse

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
_LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def sample(spark, locations):
    return Warehouse(spark, locations["sample"])


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "id"
    )


def _get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_query_pushes_down_filters_and_prunes_columns(sample, capsys):
    north_df = read_report(sample).filter(
        "region = 'NORTH' AND order_date >= '2023-06-01'"
    )
    plan = _get_query_plan(north_df.select("sales_amount"), capsys)
    assert (
        "EqualTo(region,NORTH)" in plan
        and "GreaterThanOrEqual(order_date,2023-06-01)" in plan
    )
    assert "_name" not in "".join(re.findall("ReadSchema.*", plan))


def test_verdict_filter_does_not_repeat_parsing(sample, capsys):
    raw_df = sample.read(ORDERS.raw)
    regex_count = _get_query_plan(classify(raw_df, ORDERS), capsys).count("RLIKE")
    assert (
        0
        < _get_query_plan(valid_rows(raw_df, ORDERS), capsys).count("RLIKE")
        <= regex_count
    )


def test_partial_deduplication_runs_before_single_shuffle(sample, capsys):
    plan = _get_query_plan(latest_valid_per_id(sample.read(ORDERS.raw), ORDERS), capsys)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert plan.count("hashpartitioning") == 1


def test_small_batch_id_range_is_pushed_down_to_history_scan(spark, sample, capsys):
    batch_df = spark.range(8_192, 8_200).toDF("order_id")
    pruned_df = joins.prune_history(
        sample.read(ORDERS.core), batch_df, "order_id", 1_000, 8
    )
    plan = _get_query_plan(pruned_df, capsys)
    assert "GreaterThanOrEqual(order_id,8192), LessThanOrEqual(order_id,12287)" in plan


def test_skew_join_applies_between_aggregations_on_join_key(
    hot_rows, configure, capsys
):
    configure(_LARGE_SCALE_SPARK_CONF)
    joined_df = joins.skew_safe_join(hot_rows, hot_rows.groupBy("k").count(), "k")
    totals_df = joined_df.groupBy("k").agg(expr("sum(id * count)"))
    totals_df.collect()
    assert "skew=true" in _get_query_plan(totals_df, capsys)


def test_skew_is_detected_with_thousands_of_shuffle_partitions(
    spark, configure, capsys
):
    configure({**_LARGE_SCALE_SPARK_CONF, "spark.sql.shuffle.partitions": "2500"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    keys_df = spark.range(1_000_000, numPartitions=8)
    total_df = keys_df.selectExpr("if(id % 3 = 0, 0, id) AS id", "id AS amount").join(
        keys_df, "id"
    )
    total_df = total_df.agg(F.sum("amount"))
    total_df.collect()
    assert "skew=true" in _get_query_plan(total_df, capsys)


def test_warns_when_skew_join_is_disabled(spark, configure, locations):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    with pytest.warns(UserWarning, match="hot join keys"):
        Warehouse(spark, locations["sample"])


def test_running_totals_split_skewed_group_across_tasks(
    hot_rows, configure, many_partitions
):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = hot_rows.selectExpr("k", "1 AS same")
    task_files = with_running_totals(duplicates_df, ["k"], ["same"]).inputFiles()
    counts_df = (
        hot_rows.sparkSession.read.parquet(*task_files)
        .groupBy("_metadata.file_name")
        .count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 5_000


def test_running_totals_use_single_shuffle_without_skew(hot_rows, capsys):
    plan = _get_query_plan(
        with_running_totals(hot_rows.filter("k > 0"), ["k"], ["id"], {"total": "id"}),
        capsys,
    )
    assert plan.count("hashpartitioning") == 1 and "Scan parquet" not in plan


def test_scd2_history_splits_skewed_id_across_tasks(hot_rows, many_partitions):
    raw_df = hot_rows.selectExpr(
        "string(k) AS customer_id",
        "string(id div 6) AS customer_name",
        *[f"'text' AS {name}" for name in ("region", "file_name")],
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS load_timestamp",
    )
    versions_df = build_scd2_history(raw_df, CUSTOMERS).filter("customer_id = 0")
    rows = sorted(versions_df.withColumn("task", spark_partition_id()).collect())
    assert [row[1:3] for row in rows] == [(i + 1, str(i)) for i in range(5_000)]
    assert [row.valid_to for row in rows] == [
        *[row.valid_from for row in rows[1:]],
        None,
    ]
    assert max(Counter(row.task for row in rows).values()) < 2_500


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "Inner BuildRight"), (999, "SortMergeJoin")]
)
def test_exploded_rows_are_never_broadcast(spark, monkeypatch, capsys, limit, join):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", limit)
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 100000)) AS id")
    assert join in _get_query_plan(
        exploded_df.join(joins.as_lookup(spark.range(1_000)), "id"), capsys
    )
