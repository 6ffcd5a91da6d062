"""Fill gaps in daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from ordermill.operators.joins import global_aggregate
from ordermill.sources.scratch import materialize


def fill_gaps(
    totals: DataFrame, by: Sequence[str], period_col: str, step: str = "DAY"
) -> DataFrame:
    """Return a row for every group and period in the date range of the whole table.

    ``totals`` must have at most one row per group and date in ``period_col``; ``step`` is ``DAY``
    or ``MONTH``. Missing values are filled with 0.
    """
    totals = materialize(totals)
    calendar = expr(
        f"sequence(min({period_col}), max({period_col}), INTERVAL 1 {step})"
    )
    if by:
        groups = (
            totals.select(*by)
            .distinct()
            .withColumn("_periods", global_aggregate(totals, calendar))
        )
    else:
        groups = totals.agg(calendar.alias("_periods"))
    date_spine = groups.select(*by, explode("_periods").alias(period_col))
    value_cols = [name for name in totals.columns if name not in date_spine.columns]
    return date_spine.join(totals, date_spine.columns, "left").selectExpr(
        *date_spine.columns, *[f"coalesce({name}, 0) AS {name}" for name in value_cols]
    )
