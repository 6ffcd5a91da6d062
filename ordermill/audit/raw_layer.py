"""Raw table profiling: file quality, load volumes, column statistics and id formats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    weekday,
)

from ordermill.entities import Entity
from ordermill.functions.times import truncate_to_day
from ordermill.operators.joins import global_aggregate
from ordermill.operators.series import fill_gaps
from ordermill.operators.validation import classify, verdict_counts


def ingest_history(raw: DataFrame) -> DataFrame:
    """Return each ingested file's row count across all its loads and its latest load time."""
    return raw.groupBy("file_name").agg(
        count("*").alias("row_count"), F.max("load_timestamp").alias("last_load_time")
    )


def compute_file_quality(
    raw: DataFrame, entity: Entity, tolerance: int = 2
) -> DataFrame:
    """Count each file's rows by validation result.

    A file is flagged if its invalid row rate exceeds ``tolerance`` times the feed's overall rate.
    """
    file_stats = (
        classify(raw, entity)
        .groupBy("file_name")
        .agg(count("*").alias("row_count"), *verdict_counts())
    )
    count_cols = file_stats.columns[1:]
    # Sum all count columns, even unused ones, so Spark reuses the shuffle and parses only once.
    feed_totals = global_aggregate(
        file_stats, struct(*[F.sum(name).alias(name) for name in count_cols])
    )
    # Cross-multiply to compare the rates exactly. Use decimals, as products can overflow 64 bits.
    exceeds_tolerance = f"""
        CAST(row_count - valid_rows AS decimal(19,0)) * feed.row_count
        > CAST(feed.row_count - feed.valid_rows AS decimal(19,0)) * row_count * {tolerance}
    """
    return file_stats.withColumn("feed", feed_totals).selectExpr(
        *file_stats.columns,
        "(row_count - valid_rows) / row_count AS bad_share",
        f"{exceeds_tolerance} AS flagged",
    )


def detect_volume_anomalies(
    raw: DataFrame, weeks: int = 4, tolerance: int = 2
) -> DataFrame:
    """Compare the daily row count of each ``entity`` with its baseline for that weekday.

    The baseline is the median over the preceding ``weeks``. A day is ``high`` or ``low`` if it
    deviates by more than a factor of ``tolerance``, e.g. after a duplicate or truncated load.
    """
    daily = raw.groupBy("entity", truncate_to_day("load_timestamp").alias("load_date"))
    daily = fill_gaps(daily.agg(count("*").alias("row_count")), ["entity"], "load_date")
    weekday_window = Window.partitionBy("entity", weekday("load_date")).orderBy(
        "load_date"
    )
    prior_counts = sort_array(
        collect_list("row_count").over(weekday_window.rowsBetween(-weeks, -1))
    )
    return daily.withColumn("earlier", prior_counts).selectExpr(
        *daily.columns,
        f"if(size(earlier) = {weeks}, (earlier[{(weeks - 1) // 2}] + earlier[{weeks // 2}]) / 2,"
        " NULL) AS usual_rows",
        f"""CASE WHEN row_count > {tolerance} * usual_rows THEN 'high'
                 WHEN {tolerance} * row_count < usual_rows THEN 'low'
                 WHEN usual_rows IS NOT NULL THEN 'usual' END AS volume""",
    )


def profile_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Profile each field: nulls, blanks, padding, cardinality, maximum length and mode."""
    field_values = raw.select(posexplode(array(*entity.fields)).alias("field", "value"))
    value_counts = field_values.groupBy("field", "value").agg(count("*").alias("n"))
    # Add a zero-count row per field so every field is reported even when the table is empty.
    placeholders = raw.sparkSession.range(
        len(entity.fields), numPartitions=1
    ).selectExpr("int(id) AS field", "string(NULL) AS value", "0L AS n")
    profile = (
        value_counts.unionByName(placeholders)
        .groupBy("field")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            expr("sum(if(trim(value) = '', n, 0)) AS blank_count"),
            expr("sum(if(trim(value) NOT IN ('', value), n, 0)) AS padded_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min_by(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            expr("max(if(value IS NULL, 0, n)) AS top_count"),
        )
    )
    return profile.select(
        lit(entity.raw.name).alias("table_name"),
        get(lit(list(entity.fields)), "field").alias("column_name"),
        *profile.columns[1:],
    )


def id_spelling_collisions(raw: DataFrame, entity: Entity) -> DataFrame:
    """Find ids that appear in multiple formats, which deduplicating on raw strings would miss."""
    variant_counts = raw.groupBy(col(entity.key).alias("spelling")).count()
    parsed_id = entity.fields[entity.key].parse(col("spelling"))
    return (
        variant_counts.groupBy(parsed_id.alias("parsed_id"))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.min("spelling").alias("first_spelling"),
            F.max("spelling").alias("last_spelling"),
        )
        .filter("parsed_id IS NOT NULL AND spellings > 1")
    )
