"""Run log queries: load history, run summaries and outages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from ordermill.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS, Entity
from ordermill.functions.times import seconds_between, timestamp_literal, within_hours
from ordermill.operators.joins import global_aggregate
from ordermill.operators.ordering import with_running_totals, descending
from ordermill.schemas import CORE_LAYER, SUCCESS

LOAD_LAYERS = (*[entity.staging_layer for entity in ENTITIES], CORE_LAYER)

SUMMARY_TITLE = "EXECUTION SUMMARY"
# Summary lines that follow the title; each %d is a placeholder for a counter.
_SUMMARY_LINE_TEMPLATES = (
    "Customers Processed: %d",
    "Products Processed: %d",
    "Orders Processed: %d",
    "Rejected Records: %d",
    "Pipeline Status: SUCCESS",
)


def run_log_history(run_log: DataFrame) -> DataFrame:
    """Return all run log entries, newest first, numbered by ``position``."""
    output_cols = [
        "layer_name",
        "status",
        "rows_processed",
        "rows_rejected",
        "start_time",
        "end_time",
    ]
    ranked_runs = with_running_totals(
        run_log.select("run_id", *output_cols), [], descending("end_time", "run_id")
    )
    return ranked_runs.select("position", *output_cols).orderBy("position")


def latest_run_per_layer(run_log: DataFrame) -> DataFrame:
    """Return the counters of each staging load's latest run, or 0 for a missing run or counter."""
    layer_structs = [
        struct(
            lit(entity.staging_layer).alias("layer_name"),
            _get_latest_counter(entity, "rows_processed").alias("rows_processed"),
            _get_latest_counter(entity, "rows_rejected").alias("rows_rejected"),
        )
        for entity in ENTITIES
    ]
    return run_log.agg(array(*layer_structs).alias("layers")).select(inline("layers"))


def run_summary(
    run_log: DataFrame, title: str = SUMMARY_TITLE, per: Sequence[Column] = ()
) -> DataFrame:
    """Build a single row with the latest staging counters and a formatted message ``body``.

    If ``per`` is given, returns one row per group of runs. ``rejected`` counts orders only.
    """
    counters = {
        "customers": _get_latest_counter(CUSTOMERS, "rows_processed"),
        "products": _get_latest_counter(PRODUCTS, "rows_processed"),
        "orders": _get_latest_counter(ORDERS, "rows_processed"),
        "rejected": _get_latest_counter(ORDERS, "rows_rejected"),
    }
    template = "\n".join(["%s", "", *_SUMMARY_LINE_TEMPLATES])
    return (
        run_log.groupBy(*per)
        .agg(*[counter.alias(name) for name, counter in counters.items()])
        .withColumn("body", format_string(template, lit(title), *counters))
    )


def recent_step_history(
    run_log: DataFrame,
    now: datetime | None = None,
    hours: int = 1,
    limit: int = 20,
    step_names: Sequence[str] = LOAD_LAYERS,
) -> DataFrame:
    """Take the latest ``limit`` runs of any step in the last ``hours``, then filter by step name.

    The lookback window ends at ``now``, which defaults to the latest end time in the run log.
    """
    window_end = (
        timestamp_literal(now) if now else global_aggregate(run_log, F.max("end_time"))
    )
    recent_runs = run_log.filter(within_hours(col("start_time"), window_end, hours))
    step_runs = _get_latest_runs(recent_runs, limit).filter(
        col("name").isin(*step_names)
    )
    return _rank_runs(step_runs).select(
        "position", "name", "state", "error_message", "start_time"
    )


def step_history_by_name(run_log: DataFrame, name: str, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` runs of the named step."""
    step_runs = _rank_runs(
        _get_latest_runs(run_log.filter(col("layer_name") == name), limit)
    )
    return step_runs.select(
        "position", "run_id", "name", "state", "error_message", "start_time", "end_time"
    )


def load_outages(run_log: DataFrame) -> DataFrame:
    """Find each load's periods of consecutive failures and their time to recovery."""
    runs = run_log.select(
        "layer_name",
        "run_id",
        "error_message",
        "start_time",
        "end_time",
        (col("status") == SUCCESS).cast("int").alias("succeeded"),
    )
    runs = with_running_totals(
        runs, ["layer_name"], ["start_time", "run_id"], {"successes": "succeeded"}
    )
    # Gaps and islands: an outage's failures and its recovery run have the same prior success count.
    outages = (
        runs.groupBy("layer_name", expr("successes - succeeded AS earlier_successes"))
        .agg(
            expr("count_if(succeeded = 0) AS failed_runs"),
            F.min("start_time").alias("started_at"),
            min_by("error_message", "position").alias("first_error"),
            expr("max(end_time) FILTER (WHERE succeeded = 1) AS recovered_at"),
        )
        .filter("failed_runs > 0")
    )
    layer_window = Window.partitionBy("layer_name").orderBy("earlier_successes")
    return outages.select(
        "layer_name",
        row_number().over(layer_window).alias("outage_no"),
        "failed_runs",
        "started_at",
        "first_error",
        "recovered_at",
        seconds_between("started_at", "recovered_at").alias("down_seconds"),
    )


def _get_latest_counter(entity: Entity, counter: str) -> Column:
    """Build an aggregate for ``counter`` from a feed's latest staging run, regardless of status."""
    layer_filter = f"FILTER (WHERE layer_name = '{entity.staging_layer}')"
    return expr(f"coalesce(max_by({counter}, (end_time, run_id)) {layer_filter}, 0)")


def _get_latest_runs(run_log: DataFrame, limit: int) -> DataFrame:
    latest_runs = run_log.orderBy(*descending("start_time", "run_id")).limit(limit)
    return latest_runs.withColumnsRenamed({"layer_name": "name", "status": "state"})


def _rank_runs(limited_runs: DataFrame) -> DataFrame:
    """Rank runs, newest first. The input is already limited, so it fits in a single array."""
    other_cols = [
        name for name in limited_runs.columns if name not in ("start_time", "run_id")
    ]
    sorted_runs = sort_array(
        collect_list(struct("start_time", "run_id", *other_cols)), asc=False
    )
    ranked_runs = limited_runs.agg(sorted_runs.alias("runs")).select(posexplode("runs"))
    return ranked_runs.selectExpr("pos + 1 AS position", "col.*")
