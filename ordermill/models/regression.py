"""Fixed-effects least-squares regressions with one slope per category and an intercept per group.

The slope is the sum of within-group cross-products divided by the within-group sum of squares.
Both are plain aggregates, so a category's rows never need to be moved to a single partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
    weekday,
)

from ordermill.functions.money import amount_per_unit
from ordermill.operators.series import fill_gaps

# Separating the trend from weekly seasonality requires two observations of every weekday.
_MIN_HISTORY_DAYS = 14


def demand_forecast(report: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast daily units per category using an intercept per weekday plus a linear trend."""
    daily_units = report.groupBy("category", "order_date").agg(
        F.sum("quantity").alias("units")
    )
    weekday_stats = (
        fill_gaps(daily_units, ["category"], "order_date")
        .withColumn("day", unix_date("order_date"))
        .groupBy("category", weekday("order_date"))
        .agg(
            count("*").alias("days"),
            F.max("day").alias("last_day"),
            avg("day").alias("mean_day"),
            avg("units").alias("mean_units"),
            regr_sxy("units", "day").alias("covariation"),
            regr_sxx("units", "day").alias("variation"),
        )
    )
    window = Window.partitionBy("category")
    slope = try_divide(
        F.sum("covariation").over(window), F.sum("variation").over(window)
    )
    return (
        weekday_stats.withColumns(
            {"daily_trend": slope, "history": F.sum("days").over(window)}
        )
        .filter(f"history >= {_MIN_HISTORY_DAYS}")
        .withColumn(
            "day", expr(f"explode(sequence(last_day + 7, last_day + {7 * weeks}, 7))")
        )
        .selectExpr(
            "category",
            "date_from_unix_date(day) AS forecast_date",
            "greatest(mean_units + daily_trend * (day - mean_day), 0D) AS forecast_units",
            "daily_trend",
        )
    )


def price_elasticity(report: DataFrame) -> DataFrame:
    """Regress log quantity on log unit price for each category, with an intercept per product.

    Only within-product price variation is used, so elasticity is null if no product's price varies.
    """
    # Require at least half a cent per unit, since anything lower rounds to a unit price of zero.
    priced_orders = report.filter("quantity > 0 AND 200 * sales_amount >= quantity")
    log_quantity = log("quantity")
    log_price = log("unit_price")
    product_stats = (
        priced_orders.withColumn(
            "unit_price", amount_per_unit("sales_amount", "quantity")
        )
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("orders"),
            regr_sxy(log_quantity, log_price).alias("covariation"),
            regr_sxx(log_quantity, log_price).alias("variation"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
    )
    return product_stats.groupBy("category").agg(
        F.sum("orders").alias("orders"),
        count("*").alias("products"),
        try_divide(
            expr("sum(covariation) FILTER (WHERE price_varies)"),
            expr("sum(variation) FILTER (WHERE price_varies)"),
        ).alias("elasticity"),
    )
