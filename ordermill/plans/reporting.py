"""The reporting layer: the sales view, its CSV extracts and a materialized daily summary."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, when

from ordermill.entities import PRODUCTS, Entity
from ordermill.functions.money import roll_up_sales_totals, sum_money
from ordermill.functions.times import truncate_to_month, timestamp_literal
from ordermill.operators.star import sales_report
from ordermill.plans.core_load import read_dimensions
from ordermill.schemas import (
    DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    INTEGER,
    MONEY_TOTAL,
    SALES_REPORT,
    TEXT,
    TIMESTAMP,
    Partition,
    TableSpec,
)
from ordermill.sources.bookmark import Bookmark
from ordermill.sources.csv_extracts import read_extracts, write_extracts
from ordermill.sources.stored_table import last_rewrite_version
from ordermill.sources.warehouse import Warehouse

DAILY_PRODUCT_SALES = TableSpec(
    "reporting",
    "daily_product_sales",
    {
        "order_date": DATE,
        "product_key": INTEGER,
        "orders": INTEGER,
        "quantity": INTEGER,
        "revenue": MONEY_TOTAL,
        "first_loaded_at": TIMESTAMP,
        "last_loaded_at": TIMESTAMP,
    },
    partition=Partition.by_month("order_month", "order_date", replaced=True),
)


def read_report(warehouse: Warehouse, clustered_by: Entity = PRODUCTS) -> DataFrame:
    """Return the current sales report, clustered for aggregation by the given entity."""
    return sales_report(
        warehouse.read(FACT_ORDER), *read_dimensions(warehouse), clustered_by
    )


def read_report_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return the report for an inclusive order date range, pruning fact partitions by month."""
    facts = warehouse.existing(FACT_ORDER).read_partitions(
        lambda month: start_date.replace(day=1).isoformat()
        <= month
        <= end_date.isoformat()
    )
    facts = facts.filter(
        f"order_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    return sales_report(facts, *read_dimensions(warehouse))


def publish_report(warehouse: Warehouse) -> DataFrame:
    """Register the current report as the temporary view ``sales_report``, and return it."""
    report = read_report(warehouse)
    report.createOrReplaceTempView(SALES_REPORT.name)
    return report


def publish_to_catalog(warehouse: Warehouse, view_name: str) -> None:
    """Publish the current report as a permanent view, such as ``reporting.sales_report``.

    Reporting tools that share the catalog can query it and be granted access to it. The view is
    pinned to the current snapshot, so later loads are not visible until it is republished.
    """
    facts_sql, customers_sql, products_sql = (
        warehouse.existing(spec).as_sql()
        for spec in (FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT)
    )
    warehouse.spark.sql(f"""CREATE OR REPLACE VIEW {view_name} AS
            SELECT {", ".join(SALES_REPORT.columns)}
            FROM ({facts_sql})
            JOIN ({customers_sql}) USING (customer_key)
            JOIN ({products_sql}) USING (product_key)""")


def export_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a CSV extract for each month of the report, overwriting that month's previous extract.

    Returns the manifest. Its control totals are computed by reading the files back, so they
    reflect what consumers will actually receive.
    """
    write_extracts(report, output_dir)
    text_columns = [
        name for name, data_type in SALES_REPORT.columns.items() if data_type == TEXT
    ]
    return (
        read_extracts(report.sparkSession, output_dir, SALES_REPORT)
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("quantity"),
            sum_money("sales_amount").alias("revenue"),
            F.sum(length(concat(*text_columns))).alias("text_length"),
        )
    )


class SalesSummary:
    """Materialized sales totals per day and product, refreshed incrementally from new facts.

    Each commit is labelled with its fact table bookmark, so the totals and the bookmark are
    saved atomically and stay consistent.
    """

    _GRAIN = ("order_date", "product_key")

    def __init__(self, warehouse: Warehouse):
        self._facts = warehouse.existing(FACT_ORDER)
        self.table = warehouse.table(DAILY_PRODUCT_SALES)

    def refresh(self, before: datetime | None = None) -> None:
        """Merge in the facts loaded since the last refresh, up to the optional ``before`` cutoff.

        Only the affected order month partitions are read and overwritten. If the fact table has
        been rewritten, for example by a repair, the summary is fully rebuilt.
        """
        commits = self.table.commits()
        start_bookmark = Bookmark.parse(commits[-1].label) if commits else Bookmark()
        if last_rewrite_version(self._facts.commits()) > start_bookmark.write:
            start_bookmark = Bookmark()
        end_bookmark, row_count = start_bookmark.advance(self._facts, before)
        new_rows = start_bookmark.rows_up_to(end_bookmark, self._facts).selectExpr(
            *self._GRAIN,
            "1L AS orders",
            "quantity",
            "sales_amount AS revenue",
            "load_timestamp AS first_loaded_at",
            "load_timestamp AS last_loaded_at",
        )
        if start_bookmark == Bookmark():
            self.table.replace(self._combine(new_rows), str(end_bookmark))
        elif row_count:
            existing_rows = self.table.read_touched(new_rows)
            self.table.replace_partitions(
                self._combine(existing_rows.unionByName(new_rows)), str(end_bookmark)
            )

    def changes_since(self, since: datetime) -> DataFrame:
        """Return the summary with a ``change_type`` based on facts loaded at or after ``since``."""
        change_type = (
            when(col("first_loaded_at") >= timestamp_literal(since), "inserted")
            .when(col("last_loaded_at") >= timestamp_literal(since), "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            *self._GRAIN,
            "orders",
            "quantity",
            "revenue",
            change_type.alias("change_type"),
        )

    def _combine(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self._GRAIN).agg(
            *roll_up_sales_totals(),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
