"""Read-only audit job entry points, each taking ``(spark, location)``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.audit import core, feeds, layers, orders, raw_layer, rejects, runs, steps
from ordermill.entities import (
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    Entity,
    union_per_entity,
)
from ordermill.functions.times import truncate_to_day
from ordermill.operators.validation import classify
from ordermill.plans.daily_run import STEP_HISTORY
from ordermill.schemas import (
    CORE_LAYER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    FEED_LINES,
    ORDERS_RAW,
    ORDERS_STG,
    REJECTED_RECORDS,
    RUN_LOG,
    SUCCESS,
)
from ordermill.sources.warehouse import Warehouse


def layer_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count customer, product and order rows in the raw, staging and core layers."""
    return layers.layer_row_counts(Warehouse(spark, location))


def row_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in the three raw tables and the sales report."""
    return layers.count_raw_and_report_rows(Warehouse(spark, location))


def table_sample(spark: SparkSession, location: str) -> DataFrame:
    """Return sample rows from each core table, the quarantine table and the sales report."""
    return layers.table_sample(Warehouse(spark, location))


def feed_malformed_lines(spark: SparkSession, location: str) -> DataFrame:
    """List the malformed feed lines that ingestion skips."""
    return feeds.find_malformed_lines(Warehouse(spark, location).read(FEED_LINES))


def feed_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Report each feed file's loaded and failed line counts and header validity."""
    return feeds.build_load_report(Warehouse(spark, location).read(FEED_LINES))


def ingest_history(spark: SparkSession, location: str) -> DataFrame:
    """List the files ingested into the raw layer, with row counts and latest load times."""
    read = Warehouse(spark, location).read
    return union_per_entity(lambda feed: raw_layer.ingest_history(read(feed.raw)))


def file_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Report each ingested file's invalid row rate, flagging those far above the feed's rate."""
    read = Warehouse(spark, location).read
    return union_per_entity(
        lambda feed: raw_layer.compute_file_quality(read(feed.raw), feed)
    )


def feed_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Report daily row counts per feed, flagging large deviations from the weekday baseline."""
    read = Warehouse(spark, location).read
    return raw_layer.detect_volume_anomalies(
        union_per_entity(lambda feed: read(feed.raw).select("load_timestamp"))
    )


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each raw field: nulls, blanks, padding, length, cardinality and mode."""
    read = Warehouse(spark, location).read
    return union_per_entity(
        lambda feed: raw_layer.profile_columns(read(feed.raw), feed)
    ).drop("entity")


def id_spelling_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Find ids that appear in more than one format within a feed."""
    read = Warehouse(spark, location).read
    return union_per_entity(
        lambda feed: raw_layer.id_spelling_collisions(read(feed.raw), feed)
    )


def orders_typed(spark: SparkSession, location: str) -> DataFrame:
    """Return every raw order row with its parsed values and validation result."""
    return classify(Warehouse(spark, location).read(ORDERS_RAW), ORDERS).drop(
        "original"
    )


def order_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Summarize raw order row counts and amounts by their expected outcome in the next run."""
    read = Warehouse(spark, location).read
    return orders.reconcile_orders(read(ORDERS_RAW), read(ORDERS_STG), read(FACT_ORDER))


def batch_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count resent and changed orders for each pair of overlapping order files."""
    return orders.batch_overlap(Warehouse(spark, location).read(ORDERS_RAW))


def ignored_order_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Find corrections that were ignored because they arrived after the order was staged."""
    read = Warehouse(spark, location).read
    return orders.find_ignored_corrections(read(ORDERS_RAW), read(ORDERS_STG))


def order_arrival_lag(spark: SparkSession, location: str) -> DataFrame:
    """Report weekly statistics on the lag between order date and raw ingestion."""
    return orders.compute_arrival_lag(Warehouse(spark, location).read(ORDERS_RAW))


def vanished_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find orders that are neither loaded nor quarantined because their quantity is unparsable."""
    read = Warehouse(spark, location).read
    return orders.vanished_orders(read(ORDERS_RAW), read(ORDERS_STG))


def order_id_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find long ranges of order ids absent from every layer, which suggest missing files."""
    read = Warehouse(spark, location).read
    return orders.find_id_gaps(read(ORDERS_RAW), read(ORDERS_STG), read(FACT_ORDER))


def reject_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count quarantined records by source table and reject reason."""
    return rejects.reject_summary(Warehouse(spark, location).read(REJECTED_RECORDS))


def reject_field_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Count validation errors in quarantined records by field and error type."""
    return rejects.count_field_errors(Warehouse(spark, location).read(REJECTED_RECORDS))


def rejected_order_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Report which quarantined orders were staged or loaded and which are still missing."""
    read = Warehouse(spark, location).read
    return rejects.check_order_recovery(
        read(REJECTED_RECORDS), read(ORDERS_STG), read(FACT_ORDER)
    )


def orders_waiting(spark: SparkSession, location: str) -> DataFrame:
    """Find missing customers and products that block staged orders, with the affected revenue."""
    read = Warehouse(spark, location).read
    known_ids = [
        read(feed.core).select(feed.key).union(read(feed.staging).select(feed.key))
        for feed in DIMENSIONS
    ]
    return core.orders_waiting(read(ORDERS_STG), read(FACT_ORDER), *known_ids)


def core_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count uniqueness, referential integrity and value rule violations in the fact table."""
    read = Warehouse(spark, location).read
    return core.count_integrity_violations(
        *map(read, (FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT, ORDERS_STG))
    )


def orphaned_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys with no dimension row and the revenue each drops from the report."""
    read = Warehouse(spark, location).read
    facts, staged = read(FACT_ORDER), read(ORDERS_STG)
    return union_per_entity(
        lambda feed: core.find_orphaned_keys(facts, read(feed.core), staged, feed),
        DIMENSIONS,
    )


def resubmitted_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find loaded orders that differ only in id and may be duplicate submissions."""
    return core.resubmitted_orders(Warehouse(spark, location).read(FACT_ORDER))


def dimension_change_preview(spark: SparkSession, location: str) -> DataFrame:
    """Preview the field-level updates and inserts of the next dimension merges."""
    read = Warehouse(spark, location).read
    return union_per_entity(
        lambda feed: core.preview_dimension_changes(
            read(feed.staging), read(feed.core), feed
        ),
        DIMENSIONS,
    )


def dimension_merge_impact(spark: SparkSession, location: str) -> DataFrame:
    """Report the loaded revenue that the next merges will reassign to a new region or category."""
    read = Warehouse(spark, location).read
    report_attributes = {CUSTOMERS: "region", PRODUCTS: "category"}

    def compute_impact(feed: Entity) -> DataFrame:
        tables = map(read, (feed.staging, feed.core, FACT_ORDER))
        return core.compute_merge_impact(*tables, feed, report_attributes[feed])

    return union_per_entity(compute_impact, report_attributes)


def run_log_history(spark: SparkSession, location: str) -> DataFrame:
    """Return all run log entries, newest first."""
    return runs.run_log_history(Warehouse(spark, location).read(RUN_LOG))


def latest_run_per_layer(spark: SparkSession, location: str) -> DataFrame:
    """Return the counters from the latest run of each staging load."""
    return runs.latest_run_per_layer(Warehouse(spark, location).read(RUN_LOG))


def run_summary(
    spark: SparkSession, location: str, title: str = runs.SUMMARY_TITLE
) -> DataFrame:
    """Build the completion message from the latest run of each staging load."""
    return runs.run_summary(Warehouse(spark, location).read(RUN_LOG), title)


def summary_text(
    spark: SparkSession, location: str, title: str = runs.SUMMARY_TITLE
) -> DataFrame:
    """Build a completion message for each day from that day's successful loads."""
    successful_runs = (
        Warehouse(spark, location).read(RUN_LOG).filter(f"status = '{SUCCESS}'")
    )
    daily_summaries = runs.run_summary(
        successful_runs, title, per=[truncate_to_day("end_time").alias("run_date")]
    )
    return daily_summaries.select("run_date", "body")


def recent_step_history(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Return the status of the load steps among the most recent runs of the last hour."""
    return runs.recent_step_history(Warehouse(spark, location).read(RUN_LOG), now)


def step_history_by_name(
    spark: SparkSession, location: str, name: str = CORE_LAYER
) -> DataFrame:
    """Return the ten latest runs of the named step."""
    return runs.step_history_by_name(Warehouse(spark, location).read(RUN_LOG), name)


def step_health(spark: SparkSession, location: str, hours: int = 1) -> DataFrame:
    """Report the state, recent run counts and last error of each of the daily run's four steps."""
    return steps.step_health(Warehouse(spark, location).read(STEP_HISTORY), hours)


def load_outages(spark: SparkSession, location: str) -> DataFrame:
    """List each load's periods of consecutive failures and their time to recovery."""
    return runs.load_outages(Warehouse(spark, location).read(RUN_LOG))
