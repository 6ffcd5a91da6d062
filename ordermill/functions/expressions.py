"""Workarounds for common pitfalls in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import DataType


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``select`` expression so it is evaluated once per row, even if reused downstream.

    Predicate pushdown inlines an expression into each pushed filter, so a parser would rerun for
    every condition. Exploding a single-element array acts as a pushdown barrier.
    """
    return explode(array(expr))


def typed_literal(value: object, data_type: DataType | str) -> Column:
    """Build a literal via a string cast, since ``lit`` reads datetimes in the system time zone."""
    return lit(None if value is None else str(value)).cast(data_type)
