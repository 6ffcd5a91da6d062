"""Quarantine audits: reject counts, field-level errors and recovery status."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trim, when

from ordermill.entities import ENTITIES, ORDERS, Entity, Field
from ordermill.functions.expressions import evaluate_once
from ordermill.functions.parsing import parse_integer
from ordermill.functions.text import json_to_fields


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Count quarantined records by source table and reject reason."""
    return (
        rejects.groupBy("source_table", "reject_reason")
        .agg(count("*").alias("rejected_count"))
        .orderBy("source_table", "reject_reason")
    )


def count_field_errors(rejects: DataFrame) -> DataFrame:
    """Count the records in which each field is missing, blank, unparsable or out of range."""
    errors = reduce(
        DataFrame.unionByName,
        [_extract_field_errors(rejects, feed) for feed in ENTITIES],
    )
    return (
        errors.filter("problem IS NOT NULL")
        .groupBy("source_table", "field_name", "problem")
        .agg(
            F.sum("records").alias("record_count"),
            F.max("latest").alias("last_rejected_at"),
        )
    )


def check_order_recovery(
    rejects: DataFrame, staged: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report whether each quarantined order with a parsable id was also staged or loaded."""
    rejected_orders = (
        get_distinct_rejects(rejects, ORDERS)
        .groupBy(parse_integer(col("original.order_id")).alias("order_id"))
        .agg(
            F.sum("records").alias("times_rejected"),
            F.min("earliest").alias("first_rejected_at"),
        )
        .filter("order_id IS NOT NULL")
    )
    existing_orders = (
        facts.select("order_id", "load_timestamp")
        .unionByName(staged.select("order_id"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.min("load_timestamp").alias("loaded_at"), lit(True).alias("has_arrived"))
    )
    outcome = (
        when(expr("loaded_at >= first_rejected_at"), "recovered")
        .when(expr("loaded_at < first_rejected_at"), "loaded_earlier")
        .when(col("has_arrived"), "staged")
        .otherwise("lost")
    )
    return rejected_orders.join(existing_orders, "order_id", "left").select(
        *rejected_orders.columns, "loaded_at", outcome.alias("outcome")
    )


def get_distinct_rejects(rejects: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate a feed's rejected records and parse their JSON payloads.

    Every full run logs the same rejects again, so deduplicating first avoids repeated parsing.
    """
    distinct_rejects = (
        rejects.filter(col("source_table") == entity.source_table)
        .groupBy("source_table", "raw_data")
        .agg(
            count("*").alias("records"),
            F.min("rejected_at").alias("earliest"),
            F.max("rejected_at").alias("latest"),
        )
    )
    original = evaluate_once(json_to_fields(col("raw_data"), entity.fields))
    return distinct_rejects.withColumn("original", original)


def _extract_field_errors(rejects: DataFrame, entity: Entity) -> DataFrame:
    error_cols = [
        _classify_field_error(col(f"original.{name}"), field).alias(name)
        for name, field in entity.fields.items()
    ]
    id_cols = ["source_table", "records", "latest"]
    field_errors = get_distinct_rejects(rejects, entity).select(*id_cols, *error_cols)
    return field_errors.unpivot(id_cols, list(entity.fields), "field_name", "problem")


def _classify_field_error(raw_value: Column, field: Field) -> Column:
    value = field.parse(raw_value)
    error = (
        when(raw_value.isNull(), "missing")
        .when(trim(raw_value) == "", "blank")
        .when(value.isNull(), "unparsable")
    )
    return (
        error
        if field.minimum is None
        else error.when(value < field.minimum, "out_of_range")
    )
