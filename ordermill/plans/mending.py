"""Repair and replay quarantined orders that were rejected only for formatting errors."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from ordermill.audit.rejects import get_distinct_rejects
from ordermill.entities import ORDERS
from ordermill.operators.ordering import descending, first_per_key
from ordermill.operators.validation import VALID, classify, has_verdict, valid_rows
from ordermill.schemas import FACT_ORDER, ORDERS_RAW, ORDERS_STG, REJECTED_RECORDS
from ordermill.sources.warehouse import Warehouse

# Maps each field to (regex, replacement) pairs, applied in order.
Rules = Mapping[str, Sequence[tuple[str, str]]]

_OUTER_QUOTES_AND_BLANKS = (r'\A[\s"]+|[\s"]+\z', "")
_YMD_SLASH_DATE = (r"\A([0-9]{4})/([0-9]+)/([0-9]+)\z", "$1-$2-$3")
_DOLLAR_SIGN = (r"\A\$", "")
# Matches only a single number with all its thousands separators. Four groups cover any amount.
_SPACE_THOUSANDS_SEPARATOR = (
    r"\A([0-9]{1,3}) ([0-9]{3})(?: ([0-9]{3}))?(?: ([0-9]{3}))?(\.[0-9]+)?\z",
    "$1$2$3$4$5",
)

# Unambiguous fixes only: no values are guessed and no other currencies are converted.
SAFE_RULES: Rules = {
    **dict.fromkeys(ORDERS.fields, (_OUTER_QUOTES_AND_BLANKS,)),
    "order_date": (_OUTER_QUOTES_AND_BLANKS, _YMD_SLASH_DATE),
    "sales_amount": (
        _OUTER_QUOTES_AND_BLANKS,
        _DOLLAR_SIGN,
        _SPACE_THOUSANDS_SEPARATOR,
    ),
}

# Placeholder file name recorded as the lineage of repaired rows.
REPAIRED_FILE_NAME = "(quarantine)"


def repair_orders(rejects: DataFrame, rules: Rules = SAFE_RULES) -> DataFrame:
    """Return each ``order_id`` the rules make valid, with its repaired raw fields in ``mended``.

    If an order has several repairable versions, the most recently quarantined one is kept.
    """
    repaired_fields = [
        _repair_field(name, rules.get(name, ())).alias(name) for name in ORDERS.fields
    ]
    candidates = get_distinct_rejects(rejects, ORDERS).select(
        *repaired_fields,
        lit(REPAIRED_FILE_NAME).alias("file_name"),
        col("earliest").alias("load_timestamp"),
    )
    valid_orders = classify(candidates, ORDERS).filter(has_verdict(VALID))
    latest_orders = first_per_key(
        valid_orders, ["order_id"], descending("load_timestamp", "original")
    )
    return latest_orders.selectExpr("order_id", "original AS mended")


def replay_quarantine(
    warehouse: Warehouse, rules: Rules = SAFE_RULES, now: datetime | None = None
) -> DataFrame:
    """Append repaired orders to the raw table for the next run to load, and return the new rows.

    Orders that already have a valid record are skipped, so the replay is idempotent. Records are
    not removed from the reject table.
    """
    repaired_orders = repair_orders(warehouse.read(REJECTED_RECORDS), rules)
    existing_order_ids = (
        valid_rows(warehouse.read(ORDERS_RAW), ORDERS)
        .select("order_id")
        .union(warehouse.read(ORDERS_STG).select("order_id"))
        .union(warehouse.read(FACT_ORDER).select("order_id"))
        .distinct()
    )
    missing_orders = repaired_orders.join(existing_order_ids, "order_id", "left_anti")
    raw_table = warehouse.table(ORDERS_RAW)
    commit = raw_table.append(
        missing_orders.select("mended.*", lit(REPAIRED_FILE_NAME).alias("file_name")),
        now=now,
    )
    return raw_table.written_by([commit])


def _repair_field(field_name: str, replacements: Sequence[tuple[str, str]]) -> Column:
    column = col(f"original.{field_name}")
    for pattern, replacement in replacements:
        column = regexp_replace(column, pattern, replacement)
    return column
