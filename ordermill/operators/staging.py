"""Deduplicate incoming rows by id and select the new or changed ones to append to staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ordermill.entities import Entity
from ordermill.operators.joins import global_aggregate
from ordermill.operators.ordering import descending, first_per_key
from ordermill.operators.validation import valid_rows


def latest_per_id(typed: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently ingested row for each id.

    Ids are compared numerically, so ``7`` and ``007`` are equal. Ties on load timestamp are broken
    by file name and then by attribute values, so the result never depends on row order.
    """
    newest_first = descending("load_timestamp", "file_name", *entity.attributes)
    return first_per_key(typed, [entity.key], newest_first)


def latest_valid_per_id(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the most recently ingested valid row for each id, ignoring any later invalid rows."""
    return latest_per_id(valid_rows(raw, entity), entity)


def current_versions(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest staged version of each customer or product."""
    return first_per_key(
        staged, [entity.key], descending("load_seq", *entity.attributes)
    )


def changed_versions(latest: DataFrame, staged: DataFrame, entity: Entity) -> DataFrame:
    """Return rows that are new or differ from their current version, with the next ``load_seq``.

    Older versions are not compared, so a record that reverts to earlier values is staged again.
    """
    # Joining on the id alone reuses the deduplication shuffles on both sides.
    current = current_versions(staged, entity).select(
        entity.key, struct(*entity.attributes).alias("current")
    )
    next_seq = global_aggregate(staged, coalesce(F.max("load_seq"), lit(0)) + 1)
    return (
        latest.join(current, entity.key, "left")
        .filter(~struct(*entity.attributes).eqNullSafe(col("current")))
        .select(*entity.fields, next_seq.alias("load_seq"))
    )


def unstaged_orders(latest: DataFrame, staged: DataFrame, entity: Entity) -> DataFrame:
    """Return rows whose id is not yet staged. Orders are insert-only and never updated."""
    staged_ids = staged.select(entity.key).distinct()
    return latest.join(staged_ids, entity.key, "left_anti").select(*entity.fields)


def rows_to_stage(valid: DataFrame, staged: DataFrame, entity: Entity) -> DataFrame:
    """Select which of the valid, typed rows to append to the entity's staging table."""
    select_new = changed_versions if entity.is_dimension else unstaged_orders
    return select_new(latest_per_id(valid, entity), staged, entity)
