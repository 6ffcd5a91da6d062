"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from ordermill.schemas import MONEY, MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Sum amounts, returning 0 if there are none. The result type is stable when re-aggregated."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def amount_per_unit(amount_col: str, units_col: str) -> Column:
    """Return the amount per unit rounded to cents (HALF_UP), or null for zero or null units."""
    return try_divide(amount_col, units_col).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid early decimal rounding. Return null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def aggregate_sales_totals() -> list[Column]:
    """Return the ``orders``, ``quantity`` and ``revenue`` aggregate expressions for order rows."""
    return [
        count("*").alias("orders"),
        F.sum("quantity").alias("quantity"),
        sum_money("sales_amount").alias("revenue"),
    ]


def roll_up_sales_totals() -> list[Column]:
    """Return expressions that roll up pre-aggregated ``orders``, ``quantity`` and ``revenue``."""
    return [
        F.sum("orders").alias("orders"),
        F.sum("quantity").alias("quantity"),
        sum_money("revenue").alias("revenue"),
    ]
