"""Customer value, retention and churn analytics.

Guest checkout is a single customer with a large share of all orders. To handle this skew,
per-customer windows only run over monthly aggregates, and order-level calculations use
``with_running_totals``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, count, datediff, lag, struct

from ordermill.functions.money import amount_per_unit, sum_money
from ordermill.functions.times import to_month_index, truncate_to_month
from ordermill.operators.joins import global_aggregate
from ordermill.operators.ordering import with_running_totals
from ordermill.operators.series import fill_gaps
from ordermill.schemas import MONEY_TOTAL
from ordermill.sources.scratch import materialize

# SQL expression for each RFM metric. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "recency": "-recency_days",
    "frequency": "orders",
    "monetary": "revenue",
}


def compute_lifetime_value(report: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute lifetime purchase totals per customer, with zeros for customers without orders."""
    # One shuffle produces both the per-product rows for the distinct count and the category totals.
    grouping_sets = [["customer_id", "product_id"], ["customer_id", "category"]]
    subtotals = report.groupingSets(
        grouping_sets, "customer_id", "product_id", "category"
    ).agg(
        count("*").alias("orders"),
        sum_money("sales_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    category_filter = "FILTER (WHERE product_id IS NULL)"
    customer_totals = subtotals.groupBy("customer_id").agg(
        F.expr(f"sum(orders) {category_filter} AS orders"),
        count("product_id").alias("products"),
        F.expr(f"sum(revenue) {category_filter}").cast(MONEY_TOTAL).alias("revenue"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.expr(
            f"min_by(category, (-revenue, category)) {category_filter} AS top_category"
        ),
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "region",
        *[
            F.expr(f"coalesce({name}, 0) AS {name}")
            for name in ("orders", "products", "revenue")
        ],
        "first_order_date",
        "last_order_date",
        amount_per_unit("revenue", "orders").alias("average_order"),
        "top_category",
    )


def compute_order_sequence(report: DataFrame) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running revenue."""
    sort_columns = ["order_date", "order_id", "sales_amount"]
    return with_running_totals(
        report.select("customer_id", *sort_columns),
        by=["customer_id"],
        order=sort_columns,
        totals={"spent": "sales_amount"},
        previous={"previous_date": "order_date"},
    ).selectExpr(
        "customer_id",
        "position AS order_no",
        "order_id",
        "order_date",
        "sales_amount",
        "datediff(order_date, previous_date) AS gap_days",
        f"CAST(spent AS {MONEY_TOTAL}) AS running_revenue",
    )


def rfm_values(report: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``revenue`` per buyer as of the report's last day."""
    buyers = materialize(
        report.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("orders"),
            sum_money("sales_amount").alias("revenue"),
        )
    )
    recency = datediff(
        global_aggregate(buyers, F.max("last_order_date")), "last_order_date"
    )
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def compute_rfm_scores(report: DataFrame, levels: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``levels`` based on the share of buyers ranked strictly lower.

    Ties always get the same score. The minimum value for each score is computed first, and
    customers are then compared against this small set of thresholds.
    """
    buyers = rfm_values(report)
    score_exprs = [
        f"1 + size(filter(thresholds.{name}, least -> {expr} >= least)) AS {name}_score"
        for name, expr in _RFM_METRICS.items()
    ]
    with_thresholds = buyers.withColumn(
        "thresholds", _compute_score_thresholds(buyers, levels)
    )
    return with_thresholds.selectExpr(*buyers.columns, *score_exprs)


def cohort_retention(report: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort, starting from its first-order month."""
    cohort_activity = materialize(
        report.groupBy(
            "customer_id", truncate_to_month("order_date").alias("order_month")
        )
        .agg(sum_money("sales_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("customers"), sum_money("revenue").alias("revenue"))
    )
    age = to_month_index(
        global_aggregate(cohort_activity, F.max("order_month"))
    ) - to_month_index("cohort_month")
    return (
        cohort_activity.filter("order_month = cohort_month")
        .select("cohort_month", col("customers").alias("cohort_size"), age.alias("age"))
        .withColumn("months_since", F.expr("explode(sequence(0, age))"))
        .withColumn("order_month", add_months("cohort_month", "months_since"))
        .join(cohort_activity, ["cohort_month", "order_month"], "left")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "coalesce(customers, 0) AS active_customers",
            "coalesce(revenue, 0) AS revenue",
            "coalesce(customers, 0) / cohort_size AS retention",
        )
    )


def compute_growth_accounting(report: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed customers per month."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    monthly = (
        report.select(
            "customer_id", truncate_to_month("order_date").alias("order_month")
        )
        .distinct()
        .withColumn("last_active", lag("order_month").over(customer_window))
        .groupBy("order_month")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("count_if(last_active IS NULL) AS new_customers"),
            F.expr(
                "count_if(last_active = add_months(order_month, -1)) AS retained_customers"
            ),
            F.expr(
                "count_if(last_active < add_months(order_month, -1)) AS returning_customers"
            ),
        )
    )
    all_months = fill_gaps(monthly, [], "order_month", "MONTH")
    previous_month = all_months.selectExpr(
        "add_months(order_month, 1) AS order_month", "active_customers AS active_before"
    )
    return all_months.join(previous_month, "order_month", "left").selectExpr(
        *all_months.columns,
        "coalesce(active_before, 0) - retained_customers AS lapsed_customers",
    )


def _compute_score_thresholds(buyers: DataFrame, levels: int) -> Column:
    """Return a struct with each RFM metric's minimum values for scores 2 through ``levels``."""
    metric_exprs = [
        f"CAST({expr} AS {MONEY_TOTAL}) AS {name}"
        for name, expr in _RFM_METRICS.items()
    ]
    metric_values = buyers.selectExpr(*metric_exprs).unpivot(
        [], None, "measure", "value"
    )
    value_counts = metric_values.groupBy("measure", "value").count()
    scored = (
        with_running_totals(value_counts, ["measure"], ["value"], {"up_to": "count"})
        .withColumn("buyers", global_aggregate(buyers, count("*")))
        .withColumn("score", F.expr(f"1 + {levels} * (up_to - count) div buyers"))
    )

    def build_thresholds(metric: str) -> Column:
        min_values = [
            F.expr(
                f"min(value) FILTER (WHERE measure = '{metric}' AND score >= {score})"
            )
            for score in range(2, levels + 1)
        ]
        return array(*min_values).alias(metric)

    return global_aggregate(scored, struct(*map(build_thresholds, _RFM_METRICS)))
