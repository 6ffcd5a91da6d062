"""Apply late-arriving corrections to existing order facts, which daily loads never update."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from ordermill.entities import DIMENSIONS, ORDERS
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.staging import latest_valid_per_id
from ordermill.operators.star import has_both_keys, with_dimension_keys
from ordermill.plans.core_load import read_dimensions
from ordermill.schemas import (
    FACT_ORDER,
    INTEGER,
    ORDERS_RAW,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

_VALUE_COLUMNS = (
    "customer_key",
    "product_key",
    "order_date",
    "quantity",
    "sales_amount",
)

FACT_CORRECTIONS = TableSpec(
    "audit",
    "fact_corrections",
    {
        "order_id": INTEGER,
        "load_timestamp": TIMESTAMP,
        **{
            f"{prefix}_{name}": FACT_ORDER.columns[name]
            for prefix in ("old", "new")
            for name in _VALUE_COLUMNS
        },
        "file_name": TEXT,
        "corrected_at": TIMESTAMP,
    },
    time_column="corrected_at",
)


def corrected_facts(
    facts: DataFrame, orders_raw: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Apply each order's latest valid raw row to its fact row and add an ``outcome`` column.

    The outcome is ``held`` if the raw row references an unknown customer or product, ``corrected``
    if its values differ, and ``unchanged`` otherwise. The ``old`` struct holds the previous values,
    and ``file_name`` is the raw row's source file. If an ID has multiple surrogate keys, the
    smallest is used.
    """
    lookups = [
        dimension.groupBy(entity.key).agg(
            F.min(entity.surrogate_key).alias(entity.surrogate_key)
        )
        for entity, dimension in zip(DIMENSIONS, dimensions, strict=True)
    ]
    latest = latest_valid_per_id(orders_raw, ORDERS)
    corrections = with_dimension_keys(
        latest, *map(materialize, lookups), how="left"
    ).select(
        "order_id",
        struct(*_VALUE_COLUMNS).alias("new"),
        has_both_keys().alias("is_known"),
        "file_name",
    )
    outcome = (
        when(~col("is_known"), "held")
        .when(col("new") != col("old"), "corrected")
        .otherwise("unchanged")
    )
    existing = facts.select(
        "order_id", "load_timestamp", struct(*_VALUE_COLUMNS).alias("old")
    )
    return (
        skew_safe_join(existing, corrections, "order_id", "left")
        .withColumn("outcome", outcome)
        .withColumn("new", expr("if(outcome = 'corrected', new, old)"))
        .select("order_id", "new.*", "load_timestamp", "outcome", "old", "file_name")
    )


def apply_corrections(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Write the corrections and return all facts with their outcome and quantity and amount deltas.

    The audit table is written before the fact table, with the same commit label. If the job fails
    between the two writes, the facts are unchanged and a retry appends only missing audit records.
    """
    facts = warehouse.existing(FACT_ORDER)
    audit = warehouse.table(FACT_CORRECTIONS)
    version = facts.version()
    raw = warehouse.read(ORDERS_RAW)
    updated_facts = materialize(
        corrected_facts(facts.read(), raw, *read_dimensions(warehouse))
    )
    audit_records = updated_facts.filter("outcome = 'corrected'").selectExpr(
        "order_id",
        "load_timestamp",
        *[f"old.{name} AS old_{name}" for name in _VALUE_COLUMNS],
        *[f"{name} AS new_{name}" for name in _VALUE_COLUMNS],
        "file_name",
    )
    if not audit_records.isEmpty():
        already_logged = audit.written_by(audit.appends_ahead_of(facts)).select(
            *audit_records.columns
        )
        label = f"corrections-{uuid.uuid4().hex}"
        audit.append(audit_records.exceptAll(already_logged), label, now)
        facts.replace(updated_facts, label, based_on=version)
    return updated_facts.selectExpr(
        *FACT_ORDER.columns,
        "outcome",
        "quantity - old.quantity AS quantity_change",
        "sales_amount - old.sales_amount AS amount_change",
    )
