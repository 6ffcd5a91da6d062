"""Analytics job entry points that take ``(spark, location)``. None modifies the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, estimates, history, journeys, products, sales
from ordermill.entities import CUSTOMERS, PRODUCTS
from ordermill.operators.sampling import stratified_sample
from ordermill.plans.reporting import read_report
from ordermill.schemas import (
    CUSTOMERS_RAW,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    ORDERS_RAW,
)
from ordermill.sources.warehouse import Warehouse


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by month, region and category, including all subtotals."""
    return sales.sales_cube(read_report(Warehouse(spark, location), CUSTOMERS))


def daily_sales_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute gap-filled daily sales per region, with rolling 7-day and year-to-date revenue."""
    return sales.daily_sales_trend(read_report(Warehouse(spark, location)))


def category_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return sales.category_growth(read_report(Warehouse(spark, location)))


def category_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Compute support, confidence and lift for categories bought together on the same day."""
    return sales.category_affinity(read_report(Warehouse(spark, location), CUSTOMERS))


def top_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five products by revenue per region and category."""
    return products.top_products(read_report(Warehouse(spark, location)))


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(read_report(Warehouse(spark, location)))


def dormant_products(spark: SparkSession, location: str) -> DataFrame:
    """Find products that have never sold or have not sold for at least 90 days."""
    warehouse = Warehouse(spark, location)
    return products.dormant_products(
        read_report(warehouse), warehouse.read(DIM_PRODUCT)
    )


def unit_price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find orders whose unit price is far from the product's median price."""
    return products.unit_price_outliers(read_report(Warehouse(spark, location)))


def next_product_purchases(spark: SparkSession, location: str) -> DataFrame:
    """Return the three most frequent next purchases for each product."""
    return journeys.get_top_next_purchases(read_report(Warehouse(spark, location)))


def product_families(spark: SparkSession, location: str) -> DataFrame:
    """Cluster products into families by linking each to its most frequent next purchase."""
    warehouse = Warehouse(spark, location)
    return journeys.product_families(
        read_report(warehouse), warehouse.read(DIM_PRODUCT)
    )


def product_journey_rank(spark: SparkSession, location: str) -> DataFrame:
    """Score products by PageRank over the purchase transition graph."""
    warehouse = Warehouse(spark, location)
    return journeys.compute_product_pagerank(
        read_report(warehouse), warehouse.read(DIM_PRODUCT)
    )


def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """Compute lifetime purchase totals per customer, including customers without orders."""
    warehouse = Warehouse(spark, location)
    report = read_report(warehouse, CUSTOMERS)
    return customers.compute_lifetime_value(report, warehouse.read(DIM_CUSTOMER))


def customer_order_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's orders and add days since the previous order and running revenue."""
    return customers.compute_order_sequence(read_report(Warehouse(spark, location)))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        read_report(Warehouse(spark, location), CUSTOMERS)
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return customers.cohort_retention(
        read_report(Warehouse(spark, location), CUSTOMERS)
    )


def customer_activity_flows(spark: SparkSession, location: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.compute_growth_accounting(
        read_report(Warehouse(spark, location), CUSTOMERS)
    )


def customer_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 history of customer names and regions."""
    return history.build_scd2_history(
        Warehouse(spark, location).read(CUSTOMERS_RAW), CUSTOMERS
    )


def product_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 history of product names and categories."""
    return history.build_scd2_history(
        Warehouse(spark, location).read(PRODUCTS.raw), PRODUCTS
    )


def orders_as_placed(spark: SparkSession, location: str) -> DataFrame:
    """Enrich raw orders with customer and product attributes as of the order date."""
    read = Warehouse(spark, location).read
    return history.orders_as_placed(
        read(ORDERS_RAW), read(CUSTOMERS_RAW), read(PRODUCTS.raw)
    )


def region_sales_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Compute the revenue reattributed because reports use each customer's current region."""
    read = Warehouse(spark, location).read
    return history.compute_region_restatement(read(ORDERS_RAW), read(CUSTOMERS_RAW))


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per month and category by merging stored sketches."""
    warehouse = Warehouse(spark, location).clone()
    estimates.store_buyer_sketches(warehouse)
    return estimates.estimate_distinct_buyers(warehouse.read(estimates.BUYER_SKETCHES))


def approx_rolling_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers for every date."""
    return estimates.estimate_rolling_active_customers(
        Warehouse(spark, location).read(FACT_ORDER)
    )


def approx_order_value_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per region and category."""
    return estimates.estimate_order_value_percentiles(
        read_report(Warehouse(spark, location))
    )


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter customer and product IDs in the raw order feed."""
    return estimates.find_heavy_hitters(Warehouse(spark, location).read(ORDERS_RAW))


def approx_loaded_order_screen(spark: SparkSession, location: str) -> DataFrame:
    """Check incoming order IDs against a stored Bloom filter of loaded order IDs."""
    warehouse = Warehouse(spark, location).clone()
    estimates.store_loaded_order_filter(warehouse)
    bloom_filter = warehouse.read(estimates.LOADED_ORDER_FILTER)
    return estimates.flag_possibly_loaded_orders(
        warehouse.read(ORDERS_RAW), bloom_filter
    )


def stratified_order_sample(
    spark: SparkSession, location: str, seed: int = 0
) -> DataFrame:
    """Return a weighted 2% sample of orders, stratified by region and category."""
    strata = ["region", "category"]
    report = read_report(Warehouse(spark, location))
    orders = report.select(*strata, "order_id", "order_date", "sales_amount")
    return stratified_sample(orders, strata, one_in=50, seed=seed)
