"""Churn prediction: identify customers who will not order again within the prediction horizon."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from ordermill.sources.scratch import materialize

HORIZON = timedelta(days=90)

# Log-transform counts and durations so that one very large account cannot dominate the fit.
_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "recency_years": "recency_days / 365",
    "log_orders": "log1p(orders)",
    "log_quarter_orders": "log1p(quarter_orders)",
    "log_half_year_orders": "log1p(half_year_orders)",
    "idle_share": "recency_days / (tenure_days + 1)",
}


def build_customer_features(report: DataFrame, as_of_date: date) -> DataFrame:
    """Build each customer's features as of the end of ``as_of_date``, plus the ``churned`` label.

    Only the label uses later data, and only within the prediction horizon.
    """
    orders = report.select(
        "customer_id", datediff(lit(as_of_date), "order_date").alias("age")
    )
    return (
        orders.filter(f"age >= -{HORIZON.days}")
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(age >= 0) AS orders"),
            F.expr("count_if(age BETWEEN 0 AND 90) AS quarter_orders"),
            F.expr("count_if(age BETWEEN 0 AND 182) AS half_year_orders"),
            F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("min(age) >= 0 AS churned"),
        )
        .filter("orders > 0")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in _FEATURES.items()])
    )


def train(report: DataFrame, cutoff: date) -> PipelineModel:
    """Fit a logistic regression on the latest complete horizon as of ``cutoff``."""
    examples = build_customer_features(report, cutoff - HORIZON)
    examples = examples.selectExpr(*_FEATURES, "double(churned) AS label")
    # Add one all-zero example per class so the fit is well defined even when the history is too
    # short to contain both classes.
    pseudo_examples = report.sparkSession.range(2, numPartitions=1).selectExpr(
        *[f"0D AS {name}" for name in _FEATURES], "double(id) AS label"
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3,
            tol=1e-3,
            predictionCol="churn_probability",
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(examples.unionByName(pseudo_examples))
    )


def score(model: PipelineModel, report: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's churn probability and label for the horizon after ``as_of_date``."""
    return model.transform(build_customer_features(report, as_of_date)).select(
        "customer_id", "orders", "recency_days", "churned", "churn_probability"
    )


def backtest(report: DataFrame, model_path: str) -> DataFrame:
    """Train with the report's last horizon held out, save the model, and score the holdout."""
    orders = materialize(report.select("customer_id", "order_date"))
    cutoff = (orders.agg(F.max("order_date")).first()[0] or date.max) - HORIZON
    model = train(orders, cutoff)
    model.save(model_path)
    return score(model, orders, cutoff)
