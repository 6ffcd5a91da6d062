"""Erase the names of customers past the retention period while preserving their sales."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform_values,
    when,
)

from ordermill.entities import CUSTOMERS, ORDERS
from ordermill.functions.expressions import evaluate_once
from ordermill.functions.parsing import parse_integer
from ordermill.functions.text import clean_text, json_to_fields
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.validation import valid_rows
from ordermill.plans.archive import ARCHIVES
from ordermill.plans.report_changes import REPORT_CHANGES
from ordermill.schemas import (
    CUSTOMERS_RAW,
    CUSTOMERS_STG,
    DIM_CUSTOMER,
    FACT_ORDER,
    ORDERS_RAW,
    ORDERS_STG,
    REJECTED_RECORDS,
    TEXT,
    TableSpec,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

ERASED = "ERASED"

_COUNTED_TABLES = {
    "dimension_rows": DIM_CUSTOMER,
    "staged_rows": CUSTOMERS_STG,
    "raw_rows": CUSTOMERS_RAW,
    "reject_rows": REJECTED_RECORDS,
}
# Optional tables that hold copies of customer names from the tables above.
_DERIVED_TABLES = (ARCHIVES[CUSTOMERS], REPORT_CHANGES)


@dataclass(frozen=True)
class ErasureResult:
    """The expired ``customers`` with their erased row counts per table, read back after writing.

    The original names remain in the files under ``superseded_paths``. The library never deletes
    files written by earlier runs, so erasure is complete only after you expire those files.
    """

    customers: DataFrame
    superseded_paths: list[str]


def find_expired_customers(
    dimension: DataFrame,
    facts: DataFrame,
    staged: DataFrame,
    raw: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return dimension customers whose ``last_order_date`` across all layers precedes the cutoff."""
    last_order_dates = facts.groupBy("customer_key").agg(
        F.max("order_date").alias("order_date")
    )
    layers = [
        dimension.join(last_order_dates, "customer_key"),
        staged,
        valid_rows(raw, ORDERS),
    ]
    return (
        reduce(
            DataFrame.union,
            [orders.select("customer_id", "order_date") for orders in layers],
        )
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .filter(f"last_order_date < DATE '{cutoff}'")
        .join(dimension.select("customer_id").distinct(), "customer_id", "left_semi")
    )


def erase_expired_customers(warehouse: Warehouse, cutoff: date) -> ErasureResult:
    """Replace the names of customers whose last order precedes the cutoff with ``ERASED``.

    Null and blank names are preserved so that invalid rows stay invalid. No rows are deleted. Each
    table is overwritten independently; rerun the job after a partial failure.
    """
    sources = map(warehouse.read, (DIM_CUSTOMER, FACT_ORDER, ORDERS_STG, ORDERS_RAW))
    expired = materialize(find_expired_customers(*sources, cutoff))
    specs = [*_COUNTED_TABLES.values(), *filter(warehouse.has, _DERIVED_TABLES)]
    run_concurrently(
        warehouse.spark,
        [partial(_erase_names, warehouse, spec, expired) for spec in specs],
    )

    erased = [
        _with_customer(warehouse.read(spec), spec)
        .filter(col("_name") == ERASED)
        .selectExpr("_id AS customer_id", f"'{counter}' AS counter")
        for counter, spec in _COUNTED_TABLES.items()
    ]
    pivoted = (
        reduce(DataFrame.union, erased)
        .groupBy("customer_id")
        .pivot("counter", [*_COUNTED_TABLES])
    )
    return ErasureResult(
        expired.join(pivoted.count(), "customer_id", "left").fillna(0),
        [path for spec in specs for path in warehouse.table(spec).superseded_paths()],
    )


def _erase_names(warehouse: Warehouse, spec: TableSpec, expired: DataFrame) -> None:
    table = warehouse.existing(spec)
    version = table.version()
    expired_flags = expired.selectExpr("customer_id AS _id", "true AS _expired")
    flagged = skew_safe_join(
        _with_customer(table.read(), spec), expired_flags, "_id", "left"
    )
    column = "customer_name"
    replacement = lit(ERASED)
    if spec is REJECTED_RECORDS:
        column = "raw_data"
        replacement = _with_erased_name(col("raw_data"))
    has_name = clean_text(col("_name")).isNotNull()
    value = when(col("_expired") & has_name, replacement).otherwise(col(column))
    table.replace(flagged.withColumn(column, value), based_on=version)


def _with_customer(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add customer ``_id`` and ``_name`` columns, which are null for non-customer rows."""
    if spec is REJECTED_RECORDS:
        fields = json_to_fields(col("raw_data"), CUSTOMERS.fields)
        fields = when(col("source_table") == CUSTOMERS.source_table, fields)
    else:
        fields = struct("customer_id", "customer_name")
    customer_id = col("_fields.customer_id")
    is_text = spec.columns.get("customer_id", TEXT) == TEXT
    return df.withColumn("_fields", evaluate_once(fields)).withColumns(
        {
            "_id": parse_integer(customer_id) if is_text else customer_id,
            "_name": col("_fields.customer_name"),
        }
    )


def _with_erased_name(json_column: Column) -> Column:
    """Erase ``customer_name`` in a JSON object, using variants to preserve other fields' types."""

    def erase_name(key: Column, value: Column) -> Column:
        return when(key == "customer_name", lit(ERASED).cast("variant")).otherwise(
            value
        )

    return to_json(
        transform_values(from_json(json_column, "map<string, variant>"), erase_name)
    )
