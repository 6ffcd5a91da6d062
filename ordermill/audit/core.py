"""Data quality checks for the star schema and impact analysis of pending staging merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from ordermill.entities import CUSTOMERS, PRODUCTS, Entity
from ordermill.functions.money import sum_money
from ordermill.operators.joins import skew_safe_join, without_keys_of
from ordermill.operators.staging import current_versions
from ordermill.schemas import MONEY_TOTAL
from ordermill.sources.scratch import materialize

# Row-level fact checks: check name -> SQL predicate that matches violations.
_ROW_CHECKS = {
    "missing_customer": "customer_id IS NULL",
    "missing_product": "product_id IS NULL",
    "missing_from_report": "customer_id IS NULL OR product_id IS NULL",
    "nonpositive_quantity": "quantity <= 0",
    "negative_amount": "sales_amount < 0",
    "loaded_before_ordered": "date(load_timestamp) < order_date",
}


def count_integrity_violations(
    facts: DataFrame, customers: DataFrame, products: DataFrame, staged: DataFrame
) -> DataFrame:
    """Count the fact rows that violate each integrity rule not enforced by a constraint."""
    row_checks = (
        facts.join(products, "product_key", "left")
        .join(customers, "customer_key", "left")
        .selectExpr(
            "count(*) AS rows_checked",
            *[
                f"count_if({predicate}) AS {name}"
                for name, predicate in _ROW_CHECKS.items()
            ],
        )
    )
    results = [
        checks.unpivot("rows_checked", None, "check_name", "violations")
        for checks in (row_checks, _run_order_checks(facts, staged))
    ]
    return DataFrame.unionByName(*results).selectExpr(
        "check_name", "rows_checked", "violations", "violations = 0 AS passed"
    )


def _run_order_checks(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Count duplicate order ids and staging mismatches, using a union to avoid join fan-out."""
    compare_cols = ["order_id", "order_date", "quantity", "sales_amount"]
    return (
        facts.selectExpr(*compare_cols, "false AS is_staged")
        .unionByName(staged.selectExpr(*compare_cols, "true AS is_staged"))
        .groupBy(*compare_cols)
        .agg(
            expr("count_if(NOT is_staged) AS loaded"),
            F.max("is_staged").alias("is_staged"),
        )
        .groupBy("order_id")
        .agg(
            expr("sum(loaded) AS loaded"),
            expr("if(max(is_staged), sum(if(is_staged, 0, loaded)), 0) AS differing"),
        )
        .selectExpr(
            "coalesce(sum(loaded), 0) AS rows_checked",
            "coalesce(sum(greatest(loaded - 1, 0)), 0) AS duplicate_order_id",
            "coalesce(sum(differing), 0) AS differs_from_staging",
        )
    )


def find_orphaned_keys(
    facts: DataFrame, dimension: DataFrame, staged: DataFrame, entity: Entity
) -> DataFrame:
    """Find foreign keys missing from the dimension and the revenue each drops from the report.

    ``staged_id`` is the natural key to restore, if matching staged orders exist and agree on it.
    """
    orphans = materialize(
        skew_safe_join(facts, dimension, entity.surrogate_key, "left_anti")
        .withColumnRenamed(entity.surrogate_key, "missing_key")
        .select("missing_key", "order_id", "order_date", "sales_amount")
    )
    staged_id_bounds = (
        skew_safe_join(
            staged, orphans.select("order_id").distinct(), "order_id", "left_semi"
        )
        .groupBy("order_id")
        .agg(F.min(entity.key).alias("least"), F.max(entity.key).alias("greatest"))
    )
    return (
        skew_safe_join(orphans, staged_id_bounds, "order_id", "left")
        .groupBy("missing_key")
        .agg(
            count("*").alias("orders"),
            sum_money("sales_amount").alias("revenue"),
            F.max("order_date").alias("last_order_date"),
            expr("if(min(least) = max(greatest), min(least), NULL) AS staged_id"),
        )
    )


def resubmitted_orders(facts: DataFrame) -> DataFrame:
    """Find fact rows that differ only in order id, such as a checkout submitted twice.

    Deduplication by id misses these. They may be legitimate, so they are only reported.
    """
    match_cols = [
        "customer_key",
        "product_key",
        "order_date",
        "quantity",
        "sales_amount",
    ]
    return (
        facts.groupBy(*match_cols)
        .agg(
            count_distinct("order_id").alias("order_ids"),
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
        )
        .filter("order_ids > 1")
        .withColumn(
            "doubtful_revenue", expr("(order_ids - 1) * sales_amount").cast(MONEY_TOTAL)
        )
    )


def orders_waiting(
    staged: DataFrame, facts: DataFrame, customer_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Find missing customer and product ids that block staged orders from the fact table.

    ``releasable_orders`` counts the orders blocked by this id alone.
    """
    orders = staged
    for entity, ids in ((CUSTOMERS, customer_ids), (PRODUCTS, product_ids)):
        known_ids = ids.distinct().withColumn(f"{entity.key}_known", lit(True))
        orders = skew_safe_join(orders, known_ids, entity.key, "left")
    blocked_orders = orders.filter(
        "customer_id_known IS NULL OR product_id_known IS NULL"
    )

    cause_structs = [
        struct(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("missing_id"),
            isnull(f"{entity.key}_known").alias("is_missing"),
            col(f"{other_entity.key}_known").alias("is_only_cause"),
        )
        for entity, other_entity in ((CUSTOMERS, PRODUCTS), (PRODUCTS, CUSTOMERS))
    ]
    return (
        without_keys_of(blocked_orders, facts, "order_id")
        .select(inline(array(*cause_structs)), "order_date", "sales_amount")
        .filter("is_missing")
        .groupBy("entity", "missing_id")
        .agg(
            count("*").alias("waiting_orders"),
            count_if("is_only_cause").alias("releasable_orders"),
            sum_money("sales_amount").alias("sales_amount"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def preview_dimension_changes(
    staged: DataFrame, dimension: DataFrame, entity: Entity
) -> DataFrame:
    """List the next merge's field-level updates and inserts. The merge itself keeps no history."""
    existing = dimension.select(entity.key, struct(*entity.attributes).alias("stored"))
    stack_args = ", ".join(
        f"'{name}', stored.{name}, {name}" for name in entity.attributes
    )
    return (
        current_versions(staged, entity)
        .join(existing, entity.key, "left")
        .selectExpr(
            f"{entity.key} AS natural_id",
            "if(stored IS NULL, 'insert', 'update') AS change_type",
            f"stack({len(entity.attributes)}, {stack_args}) AS (field_name, old_value, new_value)",
            "load_seq",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "natural_id",
            "field_name",
            "change_type",
            "old_value",
            "new_value",
            "load_seq",
        )
    )


def compute_merge_impact(
    staged: DataFrame,
    dimension: DataFrame,
    facts: DataFrame,
    entity: Entity,
    attribute: str,
) -> DataFrame:
    """Compute the loaded sales that the next merge will reassign between ``attribute`` values.

    The report uses current attribute values, so closed periods are restated by these amounts.
    """
    incoming = current_versions(staged, entity).selectExpr(
        entity.key, f"{attribute} AS new_value"
    )
    changes = (
        dimension.withColumnRenamed(attribute, "old_value")
        .join(incoming, entity.key)
        .filter("old_value <> new_value")
    )
    sales_by_key = facts.groupBy(entity.surrogate_key).agg(
        count("*").alias("orders"), sum_money("sales_amount").alias("revenue")
    )
    return (
        changes.join(sales_by_key, entity.surrogate_key, "left")
        .groupBy(lit(attribute).alias("field_name"), "old_value", "new_value")
        .agg(
            count("*").alias("moved_ids"),
            expr("coalesce(sum(orders), 0) AS orders"),
            sum_money("revenue").alias("revenue"),
        )
    )
