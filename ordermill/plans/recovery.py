"""Recover from duplicate ingestions, facts and rejects, and from partially completed runs."""

from contextlib import suppress
from datetime import datetime
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from ordermill.entities import Entity
from ordermill.functions.money import sum_money
from ordermill.functions.times import truncate_to_day
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.ordering import descending, first_per_key
from ordermill.plans.daily_run import STEP_HISTORY, run_daily
from ordermill.schemas import (
    FACT_ORDER,
    INTEGER,
    LINEAGE,
    MONEY_TOTAL,
    REJECTED_RECORDS,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

_REJECT_KEY_COLUMNS = ("source_table", "raw_data", "reject_reason")

COMPACTED_REJECTS = TableSpec(
    "audit",
    "compacted_rejects",
    {
        **dict.fromkeys(["reject_id", *_REJECT_KEY_COLUMNS], TEXT),
        "first_rejected_at": TIMESTAMP,
        "last_rejected_at": TIMESTAMP,
        "times_logged": INTEGER,
        "days_logged": INTEGER,
    },
)


def remove_later_landings(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Keep only the first ingestion of each file in a raw table, and return the affected files.

    An ingestion is identified by file name and load timestamp, so the source files are not
    needed. The table is rewritten only if it contains duplicate ingestions.
    """
    version = warehouse.table(entity.raw).version()
    raw_rows = warehouse.read(entity.raw)
    duplicate_files = materialize(
        raw_rows.groupBy(*LINEAGE)
        .count()
        .groupBy("file_name")
        .agg(
            count("*").alias("landings"),
            F.min("load_timestamp").alias("first_load_time"),
            F.max("load_timestamp").alias("last_load_time"),
            min_by("count", "load_timestamp").alias("rows_kept"),
            (F.sum("count") - min_by("count", "load_timestamp")).alias("rows_removed"),
        )
        .filter("landings > 1")
    )
    if not duplicate_files.isEmpty():
        retained_rows = raw_rows.join(duplicate_files, "file_name", "left").filter(
            "first_load_time IS NULL OR load_timestamp = first_load_time"
        )
        warehouse.table(entity.raw).replace(retained_rows, based_on=version)
    return duplicate_files


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Keep one fact row per order, and return the row count and revenue removed per order.

    The earliest loaded row is kept, with ties broken by the other columns in descending order.
    Only duplicated orders are sorted, and the table is rewritten only if it contains any.
    """
    version = warehouse.table(FACT_ORDER).version()
    facts = warehouse.read(FACT_ORDER)
    duplicate_orders = materialize(
        facts.groupBy("order_id")
        .agg(count("*").alias("row_count"), sum_money("sales_amount").alias("revenue"))
        .filter("row_count > 1")
    )
    tiebreak_columns = [
        name for name in facts.columns if name not in ("order_id", "load_timestamp")
    ]
    duplicate_facts = skew_safe_join(facts, duplicate_orders, "order_id")
    sort_order = ["load_timestamp", *descending(*tiebreak_columns)]
    retained_facts = materialize(
        first_per_key(duplicate_facts, ["order_id"], sort_order)
    )
    if not retained_facts.isEmpty():
        unique_facts = skew_safe_join(facts, duplicate_orders, "order_id", "left_anti")
        deduplicated_facts = unique_facts.unionByName(
            retained_facts.select(*facts.columns)
        )
        warehouse.table(FACT_ORDER).replace(deduplicated_facts, based_on=version)
    return retained_facts.selectExpr(
        "order_id",
        "row_count - 1 AS rows_removed",
        f"CAST(revenue - sales_amount AS {MONEY_TOTAL}) AS revenue_removed",
    )


def compact_rejects(warehouse: Warehouse) -> DataFrame:
    """Write and return one record per distinct rejected row, keeping its earliest ``reject_id``."""
    daily_rejects = (
        warehouse.read(REJECTED_RECORDS)
        .groupBy(*_REJECT_KEY_COLUMNS, truncate_to_day("rejected_at").alias("day"))
        .agg(
            F.min(struct("rejected_at", "reject_id")).alias("earliest"),
            F.max("rejected_at").alias("latest"),
            count("*").alias("records"),
        )
    )
    warehouse.table(COMPACTED_REJECTS).replace(
        daily_rejects.groupBy(*_REJECT_KEY_COLUMNS).agg(
            F.min("earliest")["reject_id"].alias("reject_id"),
            F.min("earliest.rejected_at").alias("first_rejected_at"),
            F.max("latest").alias("last_rejected_at"),
            F.sum("records").alias("times_logged"),
            count("*").alias("days_logged"),
        )
    )
    return warehouse.read(COMPACTED_REJECTS)


def simulate_restart(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Simulate a failed daily run and its retry on a clone of the warehouse.

    The first attempt fails at the worst-case point: after the dimensions are committed but before
    the facts are. The retry is given only the clone's location. Returns the step history of both.
    """
    clone = warehouse.clone()
    with suppress(_SimulatedOutage):
        run_daily(clone, run_time, before_facts=_raise_simulated_outage)
    restarted_warehouse = Warehouse(warehouse.spark, clone.location)
    run_daily(restarted_warehouse, run_time)
    return restarted_warehouse.read(STEP_HISTORY)


class _SimulatedOutage(RuntimeError):
    pass


def _raise_simulated_outage(warehouse: Warehouse) -> NoReturn:
    raise _SimulatedOutage(
        f"rehearsed outage in {warehouse.location} before the facts were loaded"
    )
