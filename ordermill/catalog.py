"""Registries of all feeds, jobs, streams, summaries and readable tables, keyed by name."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.analytics import estimates
from ordermill.analytics import jobs as analytics
from ordermill.audit import jobs as audit
from ordermill.entities import CUSTOMERS, ENTITIES, PRODUCTS, Entity
from ordermill.models import jobs as models
from ordermill.plans import jobs as plans
from ordermill.plans import recovery, steps
from ordermill.plans.archive import ARCHIVES
from ordermill.plans.core_load import ORDER_BACKLOG
from ordermill.plans.corrections import FACT_CORRECTIONS
from ordermill.plans.daily_run import STEP_HISTORY
from ordermill.plans.report_changes import REPORT_CHANGES
from ordermill.plans.reporting import SalesSummary
from ordermill.schemas import BASE_TABLES
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import core, ingest, orders, sales, stalls
from ordermill.streaming import jobs as streaming

FEEDS = {entity.folder: entity for entity in ENTITIES}

# Jobs are read-only: each takes a SparkSession and a warehouse location and returns a DataFrame.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (plans, steps, streaming, audit, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# Each stream takes a warehouse and a trigger interval and keeps its target tables up to date.
STREAMS: dict[str, Callable[[Warehouse, str | None], StreamingQuery]] = {
    "order_validation": orders.start_validation,
    "order_dedup": orders.start_deduplication,
    "customer_matching": orders.start_customer_matching,
    "customers_upsert": partial(core.start_dimension_upsert, entity=CUSTOMERS),
    "products_upsert": partial(core.start_dimension_upsert, entity=PRODUCTS),
    "fact_load": partial(core.start_fact_load, live=True),
    "weekly_sales": sales.start_weekly_sales,
    "buying_spells": sales.start_buying_spells,
    "feed_stalls": stalls.start_stall_watch,
}

# Summaries are materialized tables that are refreshed on demand.
SUMMARIES: dict[str, Callable[[Warehouse], object]] = {
    "daily_product_sales": lambda warehouse: SalesSummary(warehouse).refresh(),
    "buyer_sketches": estimates.store_buyer_sketches,
    "loaded_order_filter": estimates.store_loaded_order_filter,
    "compacted_rejects": recovery.compact_rejects,
}

_PLAIN_TABLES = (
    *BASE_TABLES,
    STEP_HISTORY,
    ORDER_BACKLOG,
    FACT_CORRECTIONS,
    REPORT_CHANGES,
    *ARCHIVES.values(),
    core.WAITING_ORDERS,
    ingest.SKIPPED_LINES,
    orders.CLEAN_ORDERS,
    orders.UNACCOUNTED_ORDERS,
    stalls.FEED_STALLS,
    estimates.BUYER_SKETCHES,
    estimates.LOADED_ORDER_FILTER,
    recovery.COMPACTED_REJECTS,
)

# Readers for the tables written by the batch loads and streams.
TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    **{spec.name: partial(Warehouse.read, spec=spec) for spec in _PLAIN_TABLES},
    "daily_product_sales": lambda warehouse: SalesSummary(warehouse).table.read(),
    "validation_counts": lambda warehouse: orders.validation_counts(warehouse).read(),
    "first_deliveries": lambda warehouse: orders.first_deliveries(warehouse).read(),
    "orders_ahead_of_customers": orders.orders_ahead_of_customers,
    "weekly_sales": lambda warehouse: sales.weekly_sales(warehouse).read(),
    "buying_spells": lambda warehouse: sales.buying_spells(warehouse).read(),
}

# String parsers for job parameters, keyed by type annotation.
_PARAMETER_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    str | None: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[datetime]: lambda timestamps: list(
        map(datetime.fromisoformat, timestamps.split(","))
    ),
    timedelta: lambda hours: timedelta(hours=float(hours)),
    Entity: FEEDS.__getitem__,
}


def get_job_parameters(name: str) -> dict[str, Callable[[str], object]]:
    """Map each of a job's optional parameters to its string parser."""
    _, _, *optional_params = inspect.signature(JOBS[name]).parameters.values()
    return {
        param.name: _PARAMETER_PARSERS[param.annotation] for param in optional_params
    }


def parse_job_arguments(name: str, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``parameter=value`` strings into keyword arguments for a job."""
    parsers, arguments = get_job_parameters(name), {}
    for param, _, raw_value in (setting.partition("=") for setting in settings):
        if param not in parsers:
            raise ValueError(f"{name} has no parameter {param}, only {list(parsers)}")
        arguments[param] = parsers[param](raw_value)
    return arguments
