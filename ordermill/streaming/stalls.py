"""Monitor feeds for gaps between loads that indicate stalled ingestion."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from ordermill.entities import union_per_entity
from ordermill.functions.times import seconds_between
from ordermill.schemas import INTEGER, RAW_TABLES, TEXT, TIMESTAMP, Partition, TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import TableStream
from ordermill.streaming.running_table import IncrementalAggregateTable

FEED_STALLS = TableSpec(
    "audit",
    "feed_stalls",
    {
        "entity": TEXT,
        "stalled_after": TIMESTAMP,
        "resumed_at": TIMESTAMP,
        "stall_seconds": INTEGER,
        "catch_up_rows": INTEGER,
    },
)
# Per feed and time window: the first load's timestamp and row count, and the last load's timestamp.
LANDING_PERIODS = TableSpec(
    "audit",
    "landing_periods",
    {
        "entity": TEXT,
        "resumed_at": TIMESTAMP,
        "catch_up_rows": INTEGER,
        "last_landing": TIMESTAMP,
    },
    partition=Partition("feed", "entity", replaced=True),
)

# Feeds are daily, so 36 hours without a load means that a delivery was missed.
STALL_THRESHOLD = timedelta(hours=36)


def start_stall_watch(
    warehouse: Warehouse, every: str | None = None, limit: timedelta = STALL_THRESHOLD
) -> StreamingQuery:
    """Maintain ``feed_stalls``, which lists every gap between a feed's loads longer than ``limit``.

    A stall cannot fit inside a tumbling window of length ``limit``, so only the first and last load
    of each window are stored. Stalls are recomputed from these after each batch, so a late-arriving
    load splits or removes the stall that it falls into.
    """
    limit_micros = limit // timedelta(microseconds=1) or 1
    outputs = [LANDING_PERIODS, FEED_STALLS]
    stream = TableStream(warehouse, "feed_stalls", RAW_TABLES, outputs)
    if limit_micros < (window_micros := stream.at_first_start("period", limit_micros)):
        raise ValueError("the stall watch cannot go below the limit that it began with")
    bounds_table = IncrementalAggregateTable(
        warehouse.table(LANDING_PERIODS),
        partial(_landing_bounds_per_window, window_micros),
    )
    landings_df = union_per_entity(
        lambda feed: stream.follow(feed.raw).selectExpr(
            "load_timestamp AS resumed_at",
            "1L AS catch_up_rows",
            "load_timestamp AS last_landing",
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        bounds_table.add(batch_df, label)
        warehouse.table(FEED_STALLS).replace(
            _detect_stalls(bounds_table.read(), limit), label
        )

    return stream.start(landings_df, write_batch, every)


def _landing_bounds_per_window(microseconds: int, landings: DataFrame) -> DataFrame:
    last_landing = F.max("last_landing").alias("last_landing")
    return (
        landings.groupBy("entity", "resumed_at")
        .agg(F.sum("catch_up_rows").alias("rows"), last_landing)
        .groupBy("entity", F.window("resumed_at", f"{microseconds} microseconds"))
        .agg(
            F.min("resumed_at").alias("resumed_at"),
            min_by("rows", "resumed_at").alias("catch_up_rows"),
            last_landing,
        )
    )


def _detect_stalls(bounds_df: DataFrame, limit: timedelta) -> DataFrame:
    window = Window.partitionBy("entity").orderBy("resumed_at")
    return (
        bounds_df.withColumn("stalled_after", lag("last_landing").over(window))
        .filter(col("resumed_at") - col("stalled_after") > lit(limit))
        .withColumn("stall_seconds", seconds_between("stalled_after", "resumed_at"))
    )
