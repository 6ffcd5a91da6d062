"""Streaming sales aggregates over the fact table. Late orders update their order date's period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.money import (
    roll_up_sales_totals,
    aggregate_sales_totals,
    sum_money,
)
from ordermill.functions.times import truncate_to_day, truncate_to_week
from ordermill.schemas import (
    DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    INTEGER,
    MONEY_TOTAL,
    TEXT,
    Partition,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import TableStream
from ordermill.streaming.running_table import IncrementalAggregateTable

WEEKLY_SALES = TableSpec(
    "reporting",
    "weekly_sales",
    {
        "week_start": DATE,
        "category": TEXT,
        "orders": INTEGER,
        "quantity": INTEGER,
        "revenue": MONEY_TOTAL,
        "late_orders": INTEGER,
        "late_revenue": MONEY_TOTAL,
    },
    partition=Partition("week_year", "year(week_start)", replaced=True),
)
BUYING_SPELLS = TableSpec(
    "reporting",
    "buying_spells",
    {
        "customer_key": INTEGER,
        "spell_start": DATE,
        "spell_end": DATE,
        "orders": INTEGER,
        "revenue": MONEY_TOTAL,
    },
    partition=Partition.by_id_range("customer_key", range_bits=16),
)

# Maximum gap between consecutive orders in the same buying spell (session).
MAX_INACTIVE_DAYS = 30


def start_weekly_sales(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate order facts by week and by the product's category at processing time.

    An order is late if it was loaded after the Monday that follows its week.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        week_start = truncate_to_week("order_date")
        is_late = datediff(truncate_to_day("load_timestamp"), week_start) > 7
        # Pre-aggregate to avoid join skew: a hot product key is reduced to one row per week.
        product_totals_df = batch_df.groupBy(
            week_start.alias("week_start"), "product_key"
        ).agg(
            *aggregate_sales_totals(),
            count_if(is_late).alias("late_orders"),
            sum_money(when(is_late, col("sales_amount"))).alias("late_revenue"),
        )
        enriched_df = product_totals_df.join(warehouse.read(DIM_PRODUCT), "product_key")
        weekly_sales(warehouse).add(enriched_df.select(*WEEKLY_SALES.columns), label)

    stream = TableStream(warehouse, "weekly_sales", [FACT_ORDER], [WEEKLY_SALES])
    return stream.start(stream.follow(FACT_ORDER), write_batch, every)


def weekly_sales(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the table of total and late-arriving sales per week and category."""

    def combine(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("week_start", "category").agg(
            *roll_up_sales_totals(),
            F.sum("late_orders").alias("late_orders"),
            sum_money("late_revenue").alias("late_revenue"),
        )

    return IncrementalAggregateTable(warehouse.table(WEEKLY_SALES), combine)


def start_buying_spells(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's orders into spells, merging any that a late order bridges."""
    stream = TableStream(warehouse, "buying_spells", [FACT_ORDER], [BUYING_SPELLS])
    single_order_spells_df = stream.follow(FACT_ORDER).selectExpr(
        "customer_key",
        "order_date AS spell_start",
        "order_date AS spell_end",
        "1L AS orders",
        "sales_amount AS revenue",
    )
    return stream.start(single_order_spells_df, buying_spells(warehouse).add, every)


def buying_spells(warehouse: Warehouse) -> IncrementalAggregateTable:
    """Return the table of customer order sessions, split at gaps over ``MAX_INACTIVE_DAYS``."""
    return IncrementalAggregateTable(
        warehouse.table(BUYING_SPELLS), _merge_adjacent_spells
    )


def _merge_adjacent_spells(spells: DataFrame) -> DataFrame:
    def aggregate_by_start(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_key", "spell_start").agg(
            F.max("spell_end").alias("spell_end"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )

    # Pre-aggregation limits window skew: each customer has at most one row per calendar day.
    window = Window.partitionBy("customer_key").orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = datediff("spell_start", max_prior_end) <= MAX_INACTIVE_DAYS
    return aggregate_by_start(
        aggregate_by_start(spells)
        .withColumn(
            "fresh_start", when(is_continuation, None).otherwise(col("spell_start"))
        )
        .withColumn("spell_start", F.max("fresh_start").over(window))
    )
