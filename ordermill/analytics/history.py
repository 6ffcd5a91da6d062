"""Reconstruct overwritten dimension history from the raw layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    first,
    last,
    max_by,
    min_by,
    struct,
)

from ordermill.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from ordermill.functions.money import sum_money
from ordermill.functions.times import truncate_to_day
from ordermill.operators.joins import skew_safe_join
from ordermill.operators.ordering import with_running_totals, descending, first_per_key
from ordermill.operators.staging import latest_valid_per_id
from ordermill.operators.validation import valid_rows
from ordermill.schemas import SALES_REPORT
from ordermill.sources.scratch import materialize


def build_scd2_history(raw: DataFrame, entity: Entity) -> DataFrame:
    """Build the SCD Type 2 history of each customer or product, ignoring unchanged records.

    ``valid_to`` is exclusive, and null for the current version.
    """
    keys = [entity.key]
    attributes = struct(*entity.attributes).alias("values")
    versions = _deduplicate_per_load(raw, entity).withColumnRenamed(
        "load_timestamp", "valid_from"
    )
    versions = materialize(versions.select(*keys, attributes, "valid_from"))
    with_previous = with_running_totals(
        versions, keys, ["valid_from"], previous={"before": "values"}
    )
    changes = materialize(
        with_previous.filter("NOT `values` <=> before").drop("before", "position")
    )
    intervals = with_running_totals(
        changes, keys, descending("valid_from"), previous={"valid_to": "valid_from"}
    )
    return with_running_totals(
        intervals.drop("position"), keys, ["valid_from"]
    ).selectExpr(
        *keys, "int(position) AS version_no", "`values`.*", "valid_from", "valid_to"
    )


def orders_as_placed(
    orders_raw: DataFrame, customers_raw: DataFrame, products_raw: DataFrame
) -> DataFrame:
    """Build the sales report with names, regions and categories as of each order date.

    Unlike the standard report, it is unaffected by later region or category changes.
    """
    orders = materialize(latest_valid_per_id(orders_raw, ORDERS).select(*ORDERS.fields))
    enriched = orders
    for entity, raw in ((CUSTOMERS, customers_raw), (PRODUCTS, products_raw)):
        join_keys = [entity.key, "order_date"]
        attributes = _join_attributes_as_of(
            orders.select(*join_keys).distinct(), raw, entity
        )
        enriched = skew_safe_join(
            enriched, attributes.select(*join_keys, "then.*"), join_keys
        )
    return enriched.select(*SALES_REPORT.columns)


def compute_region_restatement(
    orders_raw: DataFrame, customers_raw: DataFrame
) -> DataFrame:
    """Aggregate sales by the customer's region as of the order date and their current region."""
    sales = (
        latest_valid_per_id(orders_raw, ORDERS)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), sum_money("sales_amount").alias("revenue"))
    )
    return (
        _join_attributes_as_of(sales, customers_raw, CUSTOMERS)
        .groupBy(
            col("then.region").alias("region_then"),
            col("now.region").alias("region_now"),
        )
        .agg(
            F.sum("orders").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def _join_attributes_as_of(
    key_dates: DataFrame, raw: DataFrame, entity: Entity
) -> DataFrame:
    """Add each ID's attributes as of ``order_date`` (``then``) and its latest attributes (``now``).

    ``key_dates`` has one row per ID and date. Dates before an ID's first version use that version,
    and IDs with no version are dropped. Versions are reduced to one per day and unioned with the
    dates. This bounds each window by the number of calendar days and avoids joining every date to
    every version.
    """
    attributes = struct(*entity.attributes)
    versions = (
        _deduplicate_per_load(raw, entity)
        .groupBy(entity.key, truncate_to_day("load_timestamp").alias("order_date"))
        .agg(
            min_by(attributes, "load_timestamp").alias("first_of_day"),
            max_by(attributes, "load_timestamp").alias("last_of_day"),
        )
    )
    as_of_window = Window.partitionBy(entity.key).orderBy("order_date")
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_version = first("first_of_day", ignorenulls=True)
    last_version = last("last_of_day", ignorenulls=True)
    as_of_version = coalesce(
        last_version.over(as_of_window), first_version.over(full_window)
    )
    return (
        key_dates.unionByName(versions, allowMissingColumns=True)
        .withColumns({"then": as_of_version, "now": last_version.over(full_window)})
        .filter("last_of_day IS NULL AND now IS NOT NULL")
        .select(*key_dates.columns, "then", "now")
    )


def _deduplicate_per_load(raw: DataFrame, entity: Entity) -> DataFrame:
    """Keep one valid row per ID and load timestamp, using the same tiebreakers as staging."""
    tiebreakers = descending("file_name", *entity.attributes)
    return first_per_key(
        valid_rows(raw, entity), [entity.key, "load_timestamp"], tiebreakers
    )
