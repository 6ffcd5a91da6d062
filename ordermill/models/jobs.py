"""Model job entry points. Each takes ``(spark, location)`` and only reads from the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.entities import CUSTOMERS
from ordermill.models import (
    categories,
    churn,
    duplicates,
    recommendations,
    regression,
    segments,
)
from ordermill.operators.star import sales_report
from ordermill.plans.reporting import read_report
from ordermill.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, PRODUCTS_RAW
from ordermill.sources.scratch import scratch_folder
from ordermill.sources.warehouse import Warehouse


def demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast daily units per category for the next four weeks."""
    return regression.demand_forecast(read_report(Warehouse(spark, location)))


def price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the own-price elasticity of order quantity for each category."""
    return regression.price_elasticity(read_report(Warehouse(spark, location)))


def customer_churn_scores(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Return each customer's churn probability (no order within 90 days) and actual outcome."""
    report = read_report(Warehouse(spark, location), CUSTOMERS)
    return churn.backtest(report, model_path or scratch_folder(spark, "churn-model"))


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        read_report(Warehouse(spark, location), CUSTOMERS)
    )


def product_category_inference(spark: SparkSession, location: str) -> DataFrame:
    """Predict each product's category from its name alone."""
    return categories.infer_categories(Warehouse(spark, location).read(PRODUCTS_RAW))


def product_recommendations(
    spark: SparkSession, location: str, held_out_days: int = 90
) -> DataFrame:
    """Recommend ten new products per customer, holding out the latest days for evaluation."""
    read = Warehouse(spark, location).read
    products = recommendations.with_one_category(read(DIM_PRODUCT))
    report = sales_report(read(FACT_ORDER), read(DIM_CUSTOMER), products, CUSTOMERS)
    return recommendations.recommend(
        recommendations.exclude_last_days(report, held_out_days)
    )


def duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find groups of accounts that likely belong to the same person."""
    return duplicates.duplicate_customer_groups(
        Warehouse(spark, location).read(DIM_CUSTOMER)
    )
