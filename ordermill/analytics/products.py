"""Product analytics: top sellers, ABC classification, dormant products and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, desc, expr

from ordermill.functions.money import amount_per_unit, aggregate_sales_totals, sum_money
from ordermill.operators.joins import skew_safe_join, global_aggregate
from ordermill.operators.ordering import with_running_totals, top_per_key
from ordermill.schemas import MONEY_TOTAL
from ordermill.sources.scratch import materialize


def top_products(report: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per region and category."""
    group_keys = ["region", "category"]
    product_sales = report.groupBy(*group_keys, "product_id", "product_name").agg(
        *aggregate_sales_totals()
    )
    top_products = top_per_key(
        product_sales, group_keys, [desc("revenue"), "product_id"], top_n
    )
    return top_products.select(
        *group_keys, "position", *product_sales.columns[len(group_keys) :]
    )


def assign_abc_classes(
    report: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes.

    The class depends on the cumulative revenue share of the preceding products, so a product that
    crosses a threshold still gets the higher class.
    """
    product_sales = report.groupBy("product_id").agg(
        sum_money("sales_amount").alias("revenue")
    )
    ranked = with_running_totals(
        product_sales, [], [desc("revenue"), "product_id"], {"cumulative": "revenue"}
    )
    return ranked.withColumn(
        "total", global_aggregate(ranked, sum_money("revenue"))
    ).selectExpr(
        "product_id",
        "position",
        "revenue",
        f"CAST(cumulative AS {MONEY_TOTAL}) AS cumulative_revenue",
        f"""CASE WHEN 100 * (cumulative_revenue - revenue) < {a_percent} * total THEN 'A'
                 WHEN 100 * (cumulative_revenue - revenue) < {b_percent} * total THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def dormant_products(
    report: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Find products that never sold or had no sales in the report's last ``idle_days`` days."""
    product_sales = materialize(
        report.groupBy("product_id").agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("orders"),
            sum_money("sales_amount").alias("revenue"),
        )
    )
    as_of_date = global_aggregate(product_sales, F.max("last_order_date"))
    return (
        products.join(product_sales, "product_id", "left")
        .withColumn("idle_days", datediff(as_of_date, "last_order_date"))
        .filter(f"last_order_date IS NULL OR idle_days >= {idle_days}")
        .selectExpr(
            "product_id",
            "product_name",
            "category",
            "last_order_date",
            "idle_days",
            "coalesce(orders, 0) AS orders",
            "coalesce(revenue, 0) AS revenue",
        )
    )


def unit_price_outliers(
    report: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Find orders priced more than ``factor`` times above or below the product's median price.

    The median is exact. It is computed from order counts per price, which avoids sorting the
    individual orders of high-volume products.
    """
    priced_orders = report.filter("quantity > 0").select(
        "order_id",
        "product_id",
        "quantity",
        "sales_amount",
        amount_per_unit("sales_amount", "quantity").alias("unit_price"),
    )
    price_counts = priced_orders.groupBy("product_id", "unit_price").count()
    price_counts = materialize(
        with_running_totals(
            price_counts, ["product_id"], ["unit_price"], {"up_to": "count"}
        )
    )
    order_counts = price_counts.groupBy("product_id").agg(
        F.sum("count").alias("orders")
    )
    medians = (
        skew_safe_join(
            price_counts, order_counts.filter(f"orders >= {min_orders}"), "product_id"
        )
        .filter("2 * up_to >= orders AND 2 * (up_to - count) < orders")
        .selectExpr("product_id", "unit_price AS usual_price")
    )
    direction = expr(f"""CASE WHEN unit_price > {factor} * usual_price THEN 'high'
                 WHEN {factor} * unit_price < usual_price THEN 'low' END""")
    return (
        priced_orders.join(materialize(medians), "product_id")
        .select(*priced_orders.columns, "usual_price", direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
