"""Parse raw rows and classify them as valid, rejected or unaccounted.

A row is *rejected* if it fails a validation rule for its feed. It is *unaccounted* if it passes
every rule but has a null field, such as an order with an unparseable quantity. Unaccounted rows are
neither loaded nor quarantined; ``strict`` validation rejects them. All other rows are *valid*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from ordermill.entities import Entity
from ordermill.functions.expressions import evaluate_once
from ordermill.functions.text import fields_to_json
from ordermill.schemas import LINEAGE

VALID = "valid"
REJECTED = "rejected"
UNACCOUNTED = "unaccounted"
VERDICTS = (VALID, REJECTED, UNACCOUNTED)


def classify(raw: DataFrame, entity: Entity, strict: bool = False) -> DataFrame:
    """Return the parsed rows with their ``verdict``, lineage columns and ``original`` fields."""
    parsed = raw.select(
        evaluate_once(entity.parsed_fields).alias("parsed"),
        struct(*entity.fields).alias("original"),
        *LINEAGE,
    )
    verdict_expr = f"{_verdict_sql(entity, strict)} AS verdict"
    return parsed.selectExpr("parsed.*", verdict_expr, *LINEAGE, "original")


def has_verdict(verdict: str) -> Column:
    return col("verdict") == verdict


def verdict_counts() -> list[Column]:
    """Return the ``valid_rows``, ``rejected_rows`` and ``unaccounted_rows`` aggregates."""
    return [
        count_if(has_verdict(verdict)).alias(f"{verdict}_rows") for verdict in VERDICTS
    ]


def valid_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the valid rows, parsed and cleaned, with their lineage columns."""
    return classify(raw, entity).filter(has_verdict(VALID)).drop("verdict", "original")


def build_reject_records(classified: DataFrame, entity: Entity) -> DataFrame:
    """Convert rejected rows to reject table records, preserving their raw values."""
    return classified.filter(has_verdict(REJECTED)).select(
        lit(entity.source_table).alias("source_table"),
        fields_to_json(col("original")).alias("raw_data"),
        lit(entity.reject_reason).alias("reject_reason"),
    )


def _verdict_sql(entity: Entity, strict: bool) -> str:
    reject_checks, unaccounted_checks = [], ["false"]
    for name, field in entity.fields.items():
        (reject_checks if field.required or strict else unaccounted_checks).append(
            f"parsed.{name} IS NULL"
        )
        if field.minimum is not None:
            reject_checks.append(f"parsed.{name} < {field.minimum}")
    return (
        f"CASE WHEN {' OR '.join(reject_checks)} THEN '{REJECTED}' "
        f"WHEN {' OR '.join(unaccounted_checks)} THEN '{UNACCOUNTED}' ELSE '{VALID}' END"
    )
