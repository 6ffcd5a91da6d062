"""Compare jobs with their reference SQL on the sample, edge-case and empty warehouses."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.catalog import JOBS

# Jobs whose reference SQL has a different name. It may omit time- or model-dependent columns.
_STATEMENTS = {
    "csv_scan": "delivered_orders",
    "dedup_latest": "latest_orders",
    "dedup_merge_source": "current_customers",
    "ingest_customers": "delivered_customers",
    "ingest_products": "delivered_products",
    "ingest_orders": "delivered_orders",
    "quarantine_rejects": "all_rejects",
    "stamp_uuid": "customers_rejects",
    "append_with_defaults": "rejects_after_orders",
    "load_staging": "staging_log_entries",
    "run_log_append": "core_log_entry",
    "customer_churn_scores": "churn_outcomes",
    "customer_segments": "rfm_values",
    "product_category_inference": "named_products",
}

# Jobs with no single expected result. Other tests check their invariants.
_NONDETERMINISTIC_JOBS = [
    "daily_run_restart",
    "step_health",
    "table_sample",
    "stratified_order_sample",
    "product_recommendations",
    *[name for name in JOBS if name.startswith("approx_")],
]

# Force large-table query plans on small inputs. The session time zone must not affect results.
_STRESS_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="module")
def results(request, spark, locations):
    """Yield a future per selected test. Jobs run concurrently, as one small job leaves cores idle."""

    def run_job(name, dataset):
        session = spark.newSession()
        for key, value in _STRESS_SPARK_CONF.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        return JOBS[name](session, locations[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", _NONDETERMINISTIC_JOBS)
def test_nondeterministic_job_handles_empty_input(results, name, tables):
    expected_row_counts = {"daily_run_restart": 6, "step_health": 4}
    assert results[name, tables].result().num_rows == expected_row_counts.get(name, 0)
