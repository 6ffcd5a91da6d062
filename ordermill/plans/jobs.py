"""Load jobs that take ``(spark, location)`` and return their result as a DataFrame.

Jobs that write are dry runs: they operate on a clone of the warehouse and leave ``location``
unchanged. To persist a load, call the underlying functions directly.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    Entity,
    union_per_entity,
)
from ordermill.operators.validation import classify, build_reject_records
from ordermill.plans import (
    archive,
    core_load,
    corrections,
    erasure,
    mending,
    recovery,
    reporting,
    staging_load,
)
from ordermill.plans.daily_run import TABLE_SIZES, run_daily
from ordermill.plans.incremental_load import IncrementalLoad
from ordermill.plans.report_changes import REPORT_CHANGES
from ordermill.schemas import FACT_ORDER, REJECTED_RECORDS, RUN_LOG
from ordermill.session import run_concurrently
from ordermill.sources.scratch import scratch_folder
from ordermill.sources.warehouse import Warehouse

# Dry runs default to a fixed run time so that they are reproducible.
TRIAL_TIME = datetime(2025, 1, 1, 6)
# Default cutoffs for the earlier batches of an incremental dry run.
TRIAL_CUTOFFS = (datetime(2024, 5, 1, 6), datetime(2024, 8, 1, 6))


def sales_report(spark: SparkSession, location: str) -> DataFrame:
    """Return all orders with current customer and product attributes, and register the SQL view."""
    return reporting.publish_report(Warehouse(spark, location))


def quarantine_rejects(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Append every invalid raw row to the reject table, and return the appended records."""
    warehouse = Warehouse(spark, location).clone()
    read = warehouse.read
    records = union_per_entity(
        lambda entity: build_reject_records(classify(read(entity.raw), entity), entity)
    )
    rejects_table = warehouse.table(REJECTED_RECORDS)
    return rejects_table.written_by([rejects_table.append(records, now=run_time)])


def load_customers(spark: SparkSession, location: str) -> DataFrame:
    """Stage the latest version of each new or changed customer, and return the staging table."""
    return _staging_after_load(Warehouse(spark, location).clone(), CUSTOMERS)


def load_products(spark: SparkSession, location: str) -> DataFrame:
    """Stage the latest version of each new or changed product, and return the staging table."""
    return _staging_after_load(Warehouse(spark, location).clone(), PRODUCTS)


def load_orders(spark: SparkSession, location: str) -> DataFrame:
    """Stage each new order once, and return the staging table."""
    return _staging_after_load(Warehouse(spark, location).clone(), ORDERS)


def load_staging(spark: SparkSession, location: str) -> DataFrame:
    """Run the three staging loads sequentially, and return the rows they add to the run log."""
    warehouse = Warehouse(spark, location).clone()
    staging_load.load_staging(warehouse)
    log_table = warehouse.table(RUN_LOG)
    return log_table.written_by(log_table.commits())


def incremental_order_staging(
    spark: SparkSession, location: str, cutoffs: Sequence[datetime] = TRIAL_CUTOFFS
) -> DataFrame:
    """Stage orders in one batch per cutoff plus a final batch; return the rows each staged."""
    warehouse = Warehouse(spark, location).clone()
    for cutoff in [*cutoffs, None]:
        IncrementalLoad(warehouse, ORDERS).run(cutoff)
    return IncrementalLoad(warehouse, ORDERS).staged_rows()


def dim_customer_merge(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Upsert the staged customers into their dimension, and return it."""
    return _dimension_after_merge(
        Warehouse(spark, location).clone(), CUSTOMERS, run_time
    )


def dim_product_merge(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Upsert the staged products into their dimension, and return it."""
    return _dimension_after_merge(
        Warehouse(spark, location).clone(), PRODUCTS, run_time
    )


def load_core(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Merge the dimensions and load the new facts; return all facts with their natural keys."""
    warehouse = Warehouse(spark, location).clone()
    core_load.load_core(warehouse, run_time)
    customers, products = core_load.read_dimensions(warehouse)
    key_columns = [
        "order_id",
        "customer_key",
        "product_key",
        "customer_id",
        "product_id",
    ]
    return (
        warehouse.read(FACT_ORDER)
        .join(products, "product_key", "left")
        .join(customers, "customer_key", "left")
        .select(
            *key_columns, "order_date", "quantity", "sales_amount", "load_timestamp"
        )
    )


def daily_run(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Run the full daily pipeline, and return the resulting sales report."""
    warehouse = Warehouse(spark, location).clone()
    run_daily(warehouse, run_time)
    return reporting.read_report(warehouse)


def incremental_daily_run(
    spark: SparkSession,
    location: str,
    cutoffs: Sequence[datetime] = TRIAL_CUTOFFS,
    run_time: datetime = TRIAL_TIME,
) -> DataFrame:
    """Backfill with one pipeline run per cutoff plus a final run; return the sales report."""
    warehouse = Warehouse(spark, location).clone()
    for cutoff in [*cutoffs, None]:
        run_daily(warehouse, cutoff or run_time, incremental=True, landed_before=cutoff)
    return reporting.read_report(warehouse)


def daily_run_restart(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Simulate a core load failure, retry the daily run, and return the steps of both attempts."""
    history = recovery.simulate_restart(Warehouse(spark, location), run_time)
    return history.orderBy("start_time").select(
        "attempt", "name", "state", "error_message", *TABLE_SIZES
    )


def warehouse_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the star schema from the raw layer alone, and return its sales report."""
    return reporting.read_report(core_load.rebuild(Warehouse(spark, location)))


def double_ingest_repair(spark: SparkSession, location: str) -> DataFrame:
    """Remove duplicate file ingestions from the raw tables, and return the affected files."""
    warehouse = Warehouse(spark, location).clone()
    repair_tasks = [
        partial(recovery.remove_later_landings, warehouse, entity)
        for entity in ENTITIES
    ]
    results_by_entity = dict(
        zip(ENTITIES, run_concurrently(spark, repair_tasks), strict=True)
    )
    return union_per_entity(results_by_entity.get)


def repeated_fact_repair(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the fact table by order, and return the orders that had duplicates."""
    return recovery.deduplicate_facts(Warehouse(spark, location).clone())


def quarantine_replay(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Repair and re-ingest missing orders rejected only for formatting; return the new raw rows."""
    return mending.replay_quarantine(Warehouse(spark, location).clone(), now=run_time)


def reject_log_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Write and return a compacted reject table with one record per distinct rejected row."""
    return recovery.compact_rejects(Warehouse(spark, location).clone())


def report_export(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Write the sales report as monthly CSV extracts, and return their control totals."""
    report = reporting.read_report(Warehouse(spark, location))
    return reporting.export_report(report, folder or scratch_folder(spark, "extracts"))


def sales_summary_refresh(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Summarise facts loaded before the cutoff, merge in the rest, and flag the changed rows."""
    summary = reporting.SalesSummary(Warehouse(spark, location).clone())
    summary.refresh(before=cutoff)
    summary.refresh()
    return summary.changes_since(cutoff)


def sales_report_changes(
    spark: SparkSession, location: str, run_time: datetime = TRIAL_TIME
) -> DataFrame:
    """Run the daily pipeline, and return the report rows that it removes and adds."""
    warehouse = Warehouse(spark, location).clone()
    run_daily(warehouse, run_time, publish_changes=True)
    return warehouse.read(REPORT_CHANGES).drop("run_time")


def fact_correction_merge(spark: SparkSession, location: str) -> DataFrame:
    """Apply each loaded order's latest raw version, and return all facts with their outcome."""
    return corrections.apply_corrections(Warehouse(spark, location).clone())


def raw_layer_archive(
    spark: SparkSession, location: str, cutoff: datetime = TRIAL_CUTOFFS[-1]
) -> DataFrame:
    """Archive old raw rows that are invalid or superseded; return raw and archive row counts."""
    warehouse = Warehouse(spark, location).clone()
    archive_tasks = [
        partial(archive.archive_raw_rows, warehouse, entity, cutoff)
        for entity in ENTITIES
    ]
    run_concurrently(spark, archive_tasks)
    return union_per_entity(partial(archive.archive_balance, warehouse))


def customer_erasure(
    spark: SparkSession, location: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Erase the names of customers with no order since the cutoff, and count the erased rows."""
    return erasure.erase_expired_customers(
        Warehouse(spark, location).clone(), cutoff
    ).customers


def _staging_after_load(warehouse: Warehouse, entity: Entity) -> DataFrame:
    staging_load.load_feed(warehouse, entity)
    return warehouse.read(entity.staging)


def _dimension_after_merge(
    warehouse: Warehouse, entity: Entity, run_time: datetime
) -> DataFrame:
    core_load.load_dimension(warehouse, entity, run_time)
    return warehouse.read(entity.core)
