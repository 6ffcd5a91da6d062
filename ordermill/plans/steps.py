"""Individual load steps exposed as ``(spark, location)`` jobs, in pipeline order.

Use them to trace where a row is changed or dropped before the report. None modifies the warehouse.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, size, struct

from ordermill.entities import (
    CUSTOMERS,
    DIMENSIONS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    Entity,
    union_per_entity,
)
from ordermill.functions.parsing import parse_date, parse_integer, parse_money
from ordermill.functions.text import clean_code, clean_text, fields_to_json
from ordermill.functions.times import within_hours
from ordermill.operators.joins import global_aggregate
from ordermill.operators.staging import (
    current_versions,
    latest_valid_per_id,
    rows_to_stage,
)
from ordermill.operators.star import (
    max_surrogate_key,
    get_max_referenced_keys,
    build_new_facts,
    with_dimension_keys,
    with_surrogate_keys,
)
from ordermill.operators.validation import (
    classify,
    build_reject_records,
    valid_rows,
    verdict_counts,
)
from ordermill.plans.core_load import load_core, read_dimensions
from ordermill.plans.jobs import TRIAL_TIME
from ordermill.schemas import (
    FACT_ORDER,
    FEED_LINES,
    ORDERS_RAW,
    ORDERS_STG,
    REJECTED_RECORDS,
    RUN_LOG,
)
from ordermill.session import run_concurrently
from ordermill.sources.csv_feed import read_feed, read_records
from ordermill.sources.feed_replay import FeedReplay
from ordermill.sources.warehouse import Warehouse


def csv_scan(spark: SparkSession, location: str, entity: Entity = ORDERS) -> DataFrame:
    """Read a feed's delivered CSV files as a single batch of string columns."""
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES), [entity])
    replay.deliver()
    return read_feed(
        spark, f"{replay.inbox}/{entity.folder}", entity, replay.csv_format
    )


def csv_skip_malformed(
    spark: SparkSession, location: str, entity: Entity = ORDERS
) -> DataFrame:
    """Count lines by delivered file and field count, flagging those that ingestion skips."""
    replay = FeedReplay(Warehouse(spark, location).read(FEED_LINES), [entity])
    replay.deliver()
    return (
        read_records(spark, f"{replay.inbox}/{entity.folder}", replay.csv_format)
        .groupBy("file_name", size("fields").alias("field_count"))
        .agg(count("*").alias("line_count"))
        .withColumn("skipped", col("field_count") != len(entity.fields))
    )


def raw_land(
    spark: SparkSession,
    location: str,
    entity: Entity = ORDERS,
    now: datetime = TRIAL_TIME,
) -> DataFrame:
    """Return the rows a feed's files append to its raw table, with file name and load timestamp."""
    raw_table = Warehouse(spark, location).clone().table(entity.raw)
    return raw_table.written_by(
        [raw_table.append(csv_scan(spark, location, entity), now=now)]
    )


def lookback_filter(spark: SparkSession, location: str, hours: int = 24) -> DataFrame:
    """Return the raw orders loaded within ``hours`` of the latest load timestamp."""
    raw_df = Warehouse(spark, location).read(ORDERS_RAW)
    latest_load_time = global_aggregate(raw_df, F.max("load_timestamp"))
    return raw_df.filter(within_hours(col("load_timestamp"), latest_load_time, hours))


def cast_integer(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw ID and quantity with its parsed integer value."""
    return _parse_raw_fields(Warehouse(spark, location), parse_integer)


def cast_money(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw amount with its parsed decimal value."""
    return _parse_raw_fields(Warehouse(spark, location), parse_money)


def cast_date(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw order date with its parsed date value."""
    return _parse_raw_fields(Warehouse(spark, location), parse_date)


def normalize_text(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw region with its trimmed, uppercase value."""
    return _parse_raw_fields(Warehouse(spark, location), clean_code)


def blank_to_null(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw name and category with its trimmed value, or null if blank."""
    return _parse_raw_fields(Warehouse(spark, location), clean_text)


def row_to_json(spark: SparkSession, location: str) -> DataFrame:
    """Serialize raw rows to the reject table's JSON format, to trace a reject to its file."""
    read_table = Warehouse(spark, location).read
    return union_per_entity(
        lambda entity: read_table(entity.raw).select(
            "file_name", fields_to_json(struct(*entity.fields)).alias("raw_data")
        )
    )


def valid_row_count(spark: SparkSession, location: str) -> DataFrame:
    """Count each raw table's rows by validation result, as the next staging loads will."""
    read_table = Warehouse(spark, location).read
    return union_per_entity(
        lambda entity: classify(read_table(entity.raw), entity).agg(*verdict_counts())
    )


def customers_clean(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid raw customers, typed and cleaned."""
    return valid_rows(Warehouse(spark, location).read(CUSTOMERS.raw), CUSTOMERS)


def products_clean(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid raw products, typed and cleaned."""
    return valid_rows(Warehouse(spark, location).read(PRODUCTS.raw), PRODUCTS)


def orders_clean(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid raw orders with typed columns."""
    return valid_rows(Warehouse(spark, location).read(ORDERS.raw), ORDERS)


def customers_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw customers that the next load will quarantine."""
    return _get_rejects(Warehouse(spark, location), CUSTOMERS)


def products_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw products that the next load will quarantine."""
    return _get_rejects(Warehouse(spark, location), PRODUCTS)


def orders_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw orders that the next load will quarantine."""
    return _get_rejects(Warehouse(spark, location), ORDERS)


def stamp_uuid(
    spark: SparkSession, location: str, entity: Entity = CUSTOMERS
) -> DataFrame:
    """Return a feed's rejects as stored in the reject table, each with a new, persisted UUID."""
    warehouse = Warehouse(spark, location).clone()
    table = warehouse.table(REJECTED_RECORDS)
    return table.written_by([table.append(_get_rejects(warehouse, entity))]).drop(
        "rejected_at"
    )


def append_with_defaults(
    spark: SparkSession, location: str, now: datetime = TRIAL_TIME
) -> DataFrame:
    """Return the reject table after appending rejected orders with default IDs and timestamps."""
    warehouse = Warehouse(spark, location).clone()
    warehouse.table(REJECTED_RECORDS).append(_get_rejects(warehouse, ORDERS), now=now)
    return warehouse.read(REJECTED_RECORDS)


def dedup_latest(
    spark: SparkSession, location: str, entity: Entity = ORDERS
) -> DataFrame:
    """Return the latest valid raw row for each ID, with its source file name."""
    return latest_valid_per_id(Warehouse(spark, location).read(entity.raw), entity)


def customers_changed(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer versions that the next load will stage."""
    return _get_rows_to_stage(Warehouse(spark, location), CUSTOMERS)


def products_changed(spark: SparkSession, location: str) -> DataFrame:
    """Return the product versions that the next load will stage."""
    return _get_rows_to_stage(Warehouse(spark, location), PRODUCTS)


def orders_new(spark: SparkSession, location: str) -> DataFrame:
    """Return the orders that the next load will stage."""
    return _get_rows_to_stage(Warehouse(spark, location), ORDERS)


def dedup_merge_source(
    spark: SparkSession, location: str, entity: Entity = CUSTOMERS
) -> DataFrame:
    """Return the staged version of each ID that the next merge will apply."""
    return current_versions(Warehouse(spark, location).read(entity.staging), entity)


def surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the surrogate keys the next core load will assign to new customers and products."""
    read_table = Warehouse(spark, location).read
    max_fact_keys = get_max_referenced_keys(read_table(FACT_ORDER))

    def assign_keys(entity: Entity) -> DataFrame:
        dim_df = read_table(entity.core)
        staged_ids = read_table(entity.staging).select(entity.key).distinct()
        new_ids = staged_ids.join(dim_df, entity.key, "left_anti")
        keyed_df = with_surrogate_keys(
            new_ids, entity, max_surrogate_key(dim_df, entity, max_fact_keys[entity])
        )
        return keyed_df.toDF("surrogate_key", "natural_id")

    return union_per_entity(assign_keys, DIMENSIONS)


def fact_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged orders that match both dimensions, with customer and product keys."""
    warehouse = Warehouse(spark, location)
    keyed_df = with_dimension_keys(
        warehouse.read(ORDERS_STG), *read_dimensions(warehouse)
    )
    return keyed_df.select(*ORDERS_STG.columns, "customer_key", "product_key")


def fact_new(spark: SparkSession, location: str) -> DataFrame:
    """Return the new facts that can be loaded without merging the dimensions first."""
    warehouse = Warehouse(spark, location)
    staged_df = warehouse.read(ORDERS_STG)
    facts_df = warehouse.read(FACT_ORDER)
    return build_new_facts(staged_df, facts_df, *read_dimensions(warehouse))


def stamp_time(
    spark: SparkSession, location: str, now: datetime = TRIAL_TIME
) -> DataFrame:
    """Return the currently loadable facts as they would be stored, with the load timestamp."""
    fact_table = Warehouse(spark, location).clone().table(FACT_ORDER)
    return fact_table.written_by(
        [fact_table.append(fact_new(spark, location), now=now)]
    )


def written_row_count(spark: SparkSession, location: str) -> DataFrame:
    """Return the row counts observed while appending the order rejects and the new facts."""
    warehouse = Warehouse(spark, location).clone()
    dfs = {
        REJECTED_RECORDS: _get_rejects(warehouse, ORDERS),
        FACT_ORDER: fact_new(spark, location),
    }
    writes = [partial(warehouse.table(spec).append, dfs[spec]) for spec in dfs]
    counts = [
        struct(
            lit(spec.name).alias("table_name"), lit(commit.row_count).alias("row_count")
        )
        for spec, commit in zip(dfs, run_concurrently(spark, writes), strict=True)
    ]
    return spark.tvf.inline(array(*counts)).withColumn(
        "row_count", expr("bigint(row_count)")
    )


def run_log_append(spark: SparkSession, location: str) -> DataFrame:
    """Return the row that the next core load will append to the run log."""
    warehouse = Warehouse(spark, location).clone()
    load_core(warehouse)
    log_table = warehouse.table(RUN_LOG)
    return log_table.written_by(log_table.commits())


def _parse_raw_fields(
    warehouse: Warehouse, parser: Callable[[Column], Column]
) -> DataFrame:
    """Return the raw and parsed values of every field that uses ``parser``."""
    field_dfs = [
        warehouse.read(entity.raw).selectExpr(
            f"'{entity.name}' AS entity",
            f"'{name}' AS field_name",
            f"{name} AS raw_text",
        )
        for entity in ENTITIES
        for name, field in entity.fields.items()
        if field.parse is parser
    ]
    return reduce(DataFrame.unionByName, field_dfs).withColumn(
        "read_as", parser(col("raw_text"))
    )


def _get_rejects(warehouse: Warehouse, entity: Entity) -> DataFrame:
    return build_reject_records(classify(warehouse.read(entity.raw), entity), entity)


def _get_rows_to_stage(warehouse: Warehouse, entity: Entity) -> DataFrame:
    valid_df = valid_rows(warehouse.read(entity.raw), entity)
    return rows_to_stage(valid_df, warehouse.read(entity.staging), entity)
