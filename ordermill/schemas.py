"""Warehouse table definitions: layers, columns and column defaults.

Schemas are always declared and never inferred. Every timestamp is a ``timestamp_ntz`` in UTC.
Tables used by a single job are declared alongside that job.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

TEXT = "string"
INTEGER = "bigint"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


@dataclass(frozen=True)
class Partition:
    """Partitions each write into ``<name>=<value>`` directories by a SQL expression.

    If ``replaced`` is set, writes overwrite partitions: only the latest directory for each value
    is read.
    """

    name: str
    expression: str
    replaced: bool = False

    @classmethod
    def by_month(cls, name: str, column: str, replaced: bool = False) -> Self:
        return cls(name, f"trunc(date({column}), 'month')", replaced)

    @classmethod
    def by_id_range(cls, id_expr: str, range_bits: int) -> Self:
        """Partition by ID range, with overwrite. Distant ranges may share one of 16,384 buckets."""
        return cls(
            "id_range",
            f"pmod(shiftright({id_expr}, {range_bits}), 16384)",
            replaced=True,
        )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's location, schema and storage layout.

    A write may omit ``uuid_column`` and ``time_column``, which default to a new UUID and the
    write timestamp. Files are sorted by ``sorted_by``, the lookup column used by loads, to
    enable data skipping with Parquet statistics.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    uuid_column: str | None = None
    time_column: str | None = None
    sorted_by: str | None = None
    partition: Partition | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_CUSTOMER = {"customer_id": INTEGER, "customer_name": TEXT, "region": TEXT}
_PRODUCT = {"product_id": INTEGER, "product_name": TEXT, "category": TEXT}
_ORDER_VALUES = {"order_date": DATE, "quantity": INTEGER, "sales_amount": MONEY}
_ORDER = {
    "order_id": INTEGER,
    "customer_id": INTEGER,
    "product_id": INTEGER,
    **_ORDER_VALUES,
}

LINEAGE = {"file_name": TEXT, "load_timestamp": TIMESTAMP}


def _raw(name: str, fields: Mapping[str, str]) -> TableSpec:
    """Build a raw table spec with string fields, so that nothing is coerced before validation."""
    columns = {**dict.fromkeys(fields, TEXT), **LINEAGE}
    return TableSpec(
        "raw", name, columns, time_column="load_timestamp", sorted_by="load_timestamp"
    )


FEED_LINES = TableSpec(
    "raw",
    "feed_lines",
    {
        "file_name": TEXT,
        "folder": TEXT,
        "line_no": INTEGER,
        "line_text": TEXT,
        "arrived_at": TIMESTAMP,
    },
)
CUSTOMERS_RAW = _raw("customers_raw", _CUSTOMER)
PRODUCTS_RAW = _raw("products_raw", _PRODUCT)
ORDERS_RAW = _raw("orders_raw", _ORDER)

CUSTOMERS_STG = TableSpec(
    "staging", "customers_stg", {**_CUSTOMER, "load_seq": INTEGER}
)
PRODUCTS_STG = TableSpec("staging", "products_stg", {**_PRODUCT, "load_seq": INTEGER})
ORDERS_STG = TableSpec("staging", "orders_stg", _ORDER, sorted_by="order_id")

DIM_CUSTOMER = TableSpec(
    "core",
    "dim_customer",
    {"customer_key": INTEGER, **_CUSTOMER, "updated_at": TIMESTAMP},
    time_column="updated_at",
)
DIM_PRODUCT = TableSpec(
    "core",
    "dim_product",
    {"product_key": INTEGER, **_PRODUCT, "updated_at": TIMESTAMP},
    time_column="updated_at",
)
FACT_ORDER = TableSpec(
    "core",
    "fact_order",
    {
        "order_id": INTEGER,
        "customer_key": INTEGER,
        "product_key": INTEGER,
        **_ORDER_VALUES,
        "load_timestamp": TIMESTAMP,
    },
    time_column="load_timestamp",
    sorted_by="order_id",
    partition=Partition.by_month("order_month", "order_date"),
)

SALES_REPORT = TableSpec(
    "reporting",
    "sales_report",
    {
        "order_id": INTEGER,
        "order_date": DATE,
        **_CUSTOMER,
        **_PRODUCT,
        "quantity": INTEGER,
        "sales_amount": MONEY,
    },
)

REJECTED_RECORDS = TableSpec(
    "audit",
    "rejected_records",
    {
        "reject_id": TEXT,
        "source_table": TEXT,
        "raw_data": TEXT,
        "reject_reason": TEXT,
        "rejected_at": TIMESTAMP,
    },
    uuid_column="reject_id",
    time_column="rejected_at",
)
RUN_LOG = TableSpec(
    "audit",
    "run_log",
    {
        "run_id": TEXT,
        "layer_name": TEXT,
        "status": TEXT,
        "rows_processed": INTEGER,
        "rows_rejected": INTEGER,
        "error_message": TEXT,
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
    },
    uuid_column="run_id",
    time_column="end_time",
)

# Run log statuses, and the layer name logged by the core load.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
CORE_LAYER = "CORE"

# Daily run steps in execution order, and the state of a step that has not failed.
STEPS = ("load_staging", "load_dim_fact", "refresh_reporting", "run_summary")
SUCCEEDED = "SUCCEEDED"

RAW_TABLES = (CUSTOMERS_RAW, PRODUCTS_RAW, ORDERS_RAW)

# Tables present in every warehouse.
BASE_TABLES = (
    FEED_LINES,
    *RAW_TABLES,
    CUSTOMERS_STG,
    PRODUCTS_STG,
    ORDERS_STG,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    REJECTED_RECORDS,
    RUN_LOG,
)
