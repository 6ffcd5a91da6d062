"""Ingestion diagnostics that help upstream producers fix their feed files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from ordermill.entities import ENTITIES, Entity
from ordermill.operators.joins import skew_safe_join
from ordermill.sources.csv_feed import PLAIN_CSV, CsvFormat
from ordermill.sources.scratch import materialize

_FILE_KEY_COLUMNS = ("folder", "file_name")


def find_malformed_lines(
    feed_lines: DataFrame, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Find lines that ingestion skips because they have too few or too many fields."""
    return (
        _add_line_metadata(feed_lines, csv_format)
        .filter("NOT is_header AND field_count <> expected_fields")
        .select(
            *_FILE_KEY_COLUMNS, "line_no", "field_count", "expected_fields", "line_text"
        )
    )


def build_load_report(
    feed_lines: DataFrame, csv_format: CsvFormat = PLAIN_CSV
) -> DataFrame:
    """Report each file's loaded and failed line counts, load status and header validity.

    A file without a header silently loses its first record; ``header_ok`` is false in that case.
    """
    matches_header = _get_value_by_feed(
        lambda feed: csv_format.is_header("line_text", feed)
    )
    is_malformed = "NOT is_header AND field_count <> expected_fields"
    file_stats = (
        _add_line_metadata(feed_lines, csv_format)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(
            bool_or(col("is_header") & matches_header).alias("header_ok"),
            expr("count_if(NOT is_header) AS rows_parsed"),
            expr(
                "count_if(NOT is_header AND field_count = expected_fields) AS rows_loaded"
            ),
            expr(f"count_if({is_malformed}) AS error_count"),
            expr(f"min(line_no) FILTER (WHERE {is_malformed}) AS first_error_line"),
        )
    )
    status = (
        when(col("rows_parsed") == 0, "EMPTY")
        .when(col("error_count") == 0, "LOADED")
        .when(col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return file_stats.withColumn("status", status)


def _add_line_metadata(feed_lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    lines = feed_lines.filter(col("folder").isin([feed.folder for feed in ENTITIES]))
    headers = materialize(
        lines.groupBy(*_FILE_KEY_COLUMNS).agg(F.min("line_no").alias("header_no"))
    )
    return skew_safe_join(lines, headers, _FILE_KEY_COLUMNS).withColumns(
        {
            "is_header": expr("line_no = header_no"),
            "field_count": csv_format.field_count("line_text"),
            "expected_fields": _get_value_by_feed(lambda feed: lit(len(feed.fields))),
        }
    )


def _get_value_by_feed(expr_fn: Callable[[Entity], Column]) -> Column:
    return coalesce(
        *[when(col("folder") == feed.folder, expr_fn(feed)) for feed in ENTITIES]
    )
