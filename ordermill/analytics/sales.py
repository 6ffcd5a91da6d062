"""Sales over time, by region and by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    shiftright,
    sort_array,
    year,
)

from ordermill.functions.money import (
    roll_up_sales_totals,
    safe_divide,
    aggregate_sales_totals,
    sum_money,
)
from ordermill.functions.times import to_month_index, truncate_to_month
from ordermill.operators.joins import skew_safe_join, global_aggregate
from ordermill.operators.partitioning import hash_repartition
from ordermill.operators.series import fill_gaps
from ordermill.schemas import MONEY_TOTAL
from ordermill.sources.scratch import materialize


def sales_cube(report: DataFrame, cells_per_task: int = 250_000) -> DataFrame:
    """Build a cube of sales and exact distinct customer counts by month, region and category.

    Rolled-up dimensions are null in subtotal rows. Customers are counted using a bitmap with one
    word per 64 IDs. Only the finest-grained cells of each word are shuffled, and its subtotals are
    then computed within one partition. Each partition holds about ``cells_per_task`` cells.
    """
    dimensions = ["order_month", "region", "category"]
    cells = materialize(
        report.withColumns(
            {
                "order_month": truncate_to_month("order_date"),
                "word": shiftright("customer_id", 6),
            }
        )
        .groupBy(*dimensions, "word")
        .agg(
            *aggregate_sales_totals(),
            expr("bit_or(shiftleft(1L, int(customer_id & 63))) AS bits"),
        )
    )
    num_partitions = cells.count() // cells_per_task + 1
    customer_counts = (
        _expand_grouping_sets(
            cells.select(*dimensions, "word", "bits").repartition(
                num_partitions, "word"
            ),
            dimensions,
        )
        .groupBy(*dimensions, "subset", "word")
        .agg(bit_count(bit_or("bits")).alias("customers"))
    )
    orders, quantity, revenue = roll_up_sales_totals()
    return (
        _expand_grouping_sets(
            cells.groupBy(*dimensions).agg(orders, quantity, revenue), dimensions
        )
        .unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(orders, F.sum("customers").alias("customers"), quantity, revenue)
    )


def daily_sales_trend(report: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales per region, with rolling 7-day and year-to-date revenue."""
    daily = report.groupBy("region", col("order_date").alias("sales_date")).agg(
        count("*").alias("orders"), sum_money("sales_amount").alias("revenue")
    )
    rolling_7d_window = (
        Window.partitionBy("region").orderBy("sales_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("region", year("sales_date")).orderBy("sales_date")
    return fill_gaps(daily, ["region"], "sales_date").withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_7d_window).cast(MONEY_TOTAL),
            "revenue_ytd": F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL),
        }
    )


def category_growth(report: DataFrame) -> DataFrame:
    """Compute monthly revenue, revenue share, and MoM and YoY growth per category."""
    monthly = report.groupBy(
        "category", truncate_to_month("order_date").alias("order_month")
    ).agg(sum_money("sales_amount").alias("revenue"))
    month_totals = monthly.groupBy("order_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    category_window = Window.partitionBy("category").orderBy("month_no")

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(col("revenue") - prior_revenue, prior_revenue)

    return (
        skew_safe_join(monthly, month_totals, "order_month")
        .withColumn("month_no", to_month_index("order_month"))
        .select(
            *monthly.columns,
            safe_divide(col("revenue"), col("month_revenue")).alias("revenue_share"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )


def category_affinity(report: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for categories a customer buys on the same day.

    Identical baskets are aggregated before category pairs are generated. A basket is a set of
    categories, so its size is bounded by the number of categories regardless of order volume.
    Pair generation is distributed across all tasks, even for a single basket.
    """
    baskets = materialize(
        report.groupBy("customer_id", "order_date")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .groupBy("categories")
        .count()
    )
    basket_items = baskets.withColumn("category", explode("categories"))
    category_counts = basket_items.groupBy("category").agg(
        F.sum("count").alias("with_category")
    )
    pair_counts = (
        hash_repartition(basket_items, "categories", "category")
        .withColumn("other_category", explode("categories"))
        .filter("category <> other_category")
        .groupBy("category", "other_category")
        .agg(F.sum("count").alias("baskets"))
    )
    return (
        pair_counts.join(category_counts, "category")
        .join(category_counts.toDF("other_category", "with_other"), "other_category")
        .withColumn("all_baskets", global_aggregate(baskets, F.sum("count")))
        .selectExpr(
            *pair_counts.columns,
            "baskets / all_baskets AS support",
            "baskets / with_category AS confidence",
            "(baskets / with_category) / (with_other / all_baskets) AS lift",
        )
    )


def _expand_grouping_sets(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replicate each row once per grouping set (``subset``), setting excluded dimensions to null.

    Unlike ``cube``, this preserves the input partitioning.
    """
    grouping_mask = explode(lit(list(range(1 << len(dimensions)))))
    masked_columns = {
        dimension: expr(f"if(getbit(subset, {bit}) = 1, {dimension}, NULL)")
        for bit, dimension in enumerate(dimensions)
    }
    return df.withColumn("subset", grouping_mask).withColumns(masked_columns)
