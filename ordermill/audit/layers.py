"""Row counts and sample rows for the warehouse layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode, struct, to_json

from ordermill.entities import Entity, union_per_entity
from ordermill.operators.star import sales_report
from ordermill.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    RAW_TABLES,
    REJECTED_RECORDS,
    SALES_REPORT,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

_STAR_SCHEMA_TABLES = (FACT_ORDER, DIM_CUSTOMER, DIM_PRODUCT)
_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SAMPLE_SIZES = {
    DIM_CUSTOMER: 10,
    DIM_PRODUCT: 10,
    FACT_ORDER: 10,
    REJECTED_RECORDS: 15,
    SALES_REPORT: 20,
}


def layer_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count each feed's rows in the raw, staging and core layers by reading the data files."""

    def count_entity_rows(entity: Entity) -> DataFrame:
        layer_counts = [
            warehouse.read(spec).selectExpr(
                f"'{spec.layer.upper()}' AS layer", "count(*) AS n"
            )
            for spec in (entity.raw, entity.staging, entity.core)
        ]
        return reduce(DataFrame.unionByName, layer_counts).withColumnRenamed(
            "n", "row_count"
        )

    return union_per_entity(count_entity_rows).orderBy("entity", "layer")


def count_raw_and_report_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the three raw tables and the sales report."""
    tables = {spec: warehouse.read(spec) for spec in RAW_TABLES}
    tables[SALES_REPORT] = sales_report(*map(warehouse.read, _STAR_SCHEMA_TABLES))
    counts = [
        df.selectExpr(f"'{spec.name}' AS table_name", "count(*) AS row_count")
        for spec, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def table_sample(warehouse: Warehouse) -> DataFrame:
    """Return sample rows as JSON from each core table, the quarantine table and the report."""
    samples = []
    for spec, size in SAMPLE_SIZES.items():
        df = (
            _sample_report_rows(warehouse, size)
            if spec is SALES_REPORT
            else warehouse.read(spec)
        )
        row_json = to_json(struct(*spec.columns), _ROW_JSON_OPTIONS)
        samples.append(
            df.limit(size)
            .agg(collect_list(row_json).alias("sample"))
            .select(posexplode("sample"))
            .selectExpr(
                f"'{spec.name}' AS table_name",
                "pos + 1 AS sample_no",
                "col AS row_json",
            )
        )
    return reduce(DataFrame.unionByName, samples)


def _sample_report_rows(warehouse: Warehouse, min_rows: int) -> DataFrame:
    """Build the report from a subset of facts to avoid the full join.

    Falls back to the full join in the rare case that the subset yields fewer than ``min_rows``.
    """
    facts, *dimensions = map(warehouse.read, _STAR_SCHEMA_TABLES)
    sample = materialize(sales_report(facts.limit(10 * min_rows), *dimensions))
    return sample if sample.count() >= min_rows else sales_report(facts, *dimensions)
