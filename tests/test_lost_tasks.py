"""Tests that task failures and retries do not affect row counts, surrogate keys or row numbers."""

import pytest
from pyspark import TaskContext

from ordermill.entities import CUSTOMERS
from ordermill.operators.ordering import with_running_totals
from ordermill.operators.star import with_surrogate_keys
from ordermill.plans.staging_load import StagingLoad
from ordermill.schemas import REJECTED_RECORDS
from tests.support import collect_sorted_rows


@pytest.fixture
def flaky(spark, configure, many_partitions):
    """Return ids 0-899 from tasks that fail on their first attempt, after emitting their rows."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor went away")

    return spark.range(900, numPartitions=3).mapInArrow(fail_once, "id long")


def test_staging_load_writes_and_counts_each_row_once(flaky, warehouse_with):
    raw_df = flaky.selectExpr(
        "if(id % 3 = 0, 'x', string(id)) AS customer_id",
        *[f"'text' AS {name}" for name in ("customer_name", "region", "file_name")],
        "TIMESTAMP_NTZ '2024-01-01' AS load_timestamp",
    )
    warehouse = warehouse_with({})
    result = StagingLoad(
        warehouse, CUSTOMERS, raw_df, warehouse.read(CUSTOMERS.staging), 0
    ).run()

    assert (result.rows_processed, result.rows_rejected) == (600, 300)
    for spec, expected_count in ((CUSTOMERS.staging, 600), (REJECTED_RECORDS, 300)):
        assert (
            warehouse.read(spec).count()
            == warehouse.table(spec).row_count()
            == expected_count
        )


def test_surrogate_keys_are_contiguous_and_unique(flaky):
    keyed_df = with_surrogate_keys(flaky.toDF("customer_id"), CUSTOMERS, above=10)
    assert collect_sorted_rows(keyed_df) == [
        (customer_id + 11, customer_id) for customer_id in range(900)
    ]


def test_tied_rows_in_skewed_group_get_consecutive_row_numbers(flaky):
    numbered_df = with_running_totals(
        flaky.selectExpr("sign(id + 1) AS k", "id % 2 AS v"), ["k"], ["v"]
    )
    assert collect_sorted_rows(numbered_df, "position", "v") == [
        (n + 1, n // 450) for n in range(900)
    ]
