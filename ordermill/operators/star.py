"""Star schema transformations: dimension upserts, surrogate key lookups and the sales report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, row_number, struct

from ordermill.entities import CUSTOMERS, DIMENSIONS, PRODUCTS, Entity
from ordermill.operators.joins import few_without_keys_of, global_aggregate
from ordermill.operators.ordering import with_running_totals
from ordermill.schemas import SALES_REPORT

# A single task can sort and number this many rows in a few seconds.
_MAX_SINGLE_TASK_ROWS = 1_000_000


def with_surrogate_keys(
    df: DataFrame, entity: Entity, above: Column | int = 0, max_rows: int | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys in natural key order, starting at ``above + 1``.

    ``max_rows`` is an upper bound on the row count. If it is small enough for one task, a
    single-partition window is used.
    """
    if max_rows is not None and max_rows <= _MAX_SINGLE_TASK_ROWS:
        window = Window.orderBy(entity.key)
        numbered = df.withColumn("position", row_number().over(window).cast("long"))
    else:
        numbered = with_running_totals(df, by=[], order=[entity.key])
    return numbered.select(
        (col("position") + above).alias(entity.surrogate_key), *df.columns
    )


def max_surrogate_key(
    dimension: DataFrame, entity: Entity, lower_bound: int = 0
) -> Column:
    """Return the maximum surrogate key as an expression, never less than 0 or ``lower_bound``."""
    return global_aggregate(
        dimension, greatest(F.max(entity.surrogate_key), lit(max(lower_bound, 0)))
    )


def get_max_referenced_keys(facts: DataFrame) -> dict[Entity, int]:
    """Return the maximum surrogate key referenced by the facts for each dimension.

    New keys must be greater, or orphaned facts could join to an unrelated dimension row.
    """
    max_keys = facts.agg(
        *[F.max(entity.surrogate_key) for entity in DIMENSIONS]
    ).first()
    return {entity: key or 0 for entity, key in zip(DIMENSIONS, max_keys, strict=True)}


def merge_dimension(
    dimension: DataFrame, source: DataFrame, entity: Entity, keys_above: int = 0
) -> DataFrame:
    """Upsert ``source`` into the dimension (SCD type 1).

    Matched rows keep their surrogate key and take the new attributes. New rows get a key greater
    than all existing keys and ``keys_above``. No rows are deleted.

    ``source`` must have one row per natural key and an ``updated_at`` column. It is read more than
    once, so it should be materialized.
    """
    value_columns = [*entity.attributes, "updated_at"]
    incoming = source.select(entity.key, struct(*value_columns).alias("incoming"))
    existing = dimension.join(incoming, entity.key, "left").selectExpr(
        entity.surrogate_key,
        entity.key,
        *[
            f"if(incoming IS NULL, {name}, incoming.{name}) AS {name}"
            for name in value_columns
        ],
    )
    new_rows = source.join(dimension, entity.key, "left_anti").select(
        entity.key, *value_columns
    )
    max_key = max_surrogate_key(dimension, entity, keys_above)
    return existing.unionByName(
        with_surrogate_keys(new_rows, entity, max_key, source.count())
    )


def with_dimension_keys(
    orders: DataFrame, customers: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up the customer and product surrogate keys. A ``left`` join keeps unmatched orders."""
    return orders.join(
        products.select("product_id", "product_key"), "product_id", how
    ).join(customers.select("customer_id", "customer_key"), "customer_id", how)


def has_both_keys() -> Column:
    """Return a predicate for orders that matched both dimensions in a ``left`` lookup."""
    return expr("customer_key IS NOT NULL AND product_key IS NOT NULL")


def build_new_facts(
    staged_orders: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build fact rows, with surrogate keys, for staged orders that are not yet loaded.

    Orders with no matching customer or product are skipped. They remain in staging until a later
    load finds the late-arriving dimension row.
    """
    pending = few_without_keys_of(staged_orders, facts, "order_id")
    return with_dimension_keys(pending, customers, products).select(
        "order_id",
        "customer_key",
        "product_key",
        "order_date",
        "quantity",
        "sales_amount",
    )


def sales_report(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    clustered_by: Entity = PRODUCTS,
) -> DataFrame:
    """Inner-join the facts to their current customer and product attributes.

    The ``clustered_by`` dimension is joined last. If it is too large to broadcast, the result is
    partitioned by its key, so aggregating by that dimension needs no further shuffle of the orders.
    """
    if clustered_by is CUSTOMERS:
        joined = facts.join(products, "product_key").join(customers, "customer_key")
    else:
        joined = facts.join(customers, "customer_key").join(products, "product_key")
    return joined.select(*SALES_REPORT.columns)
