"""Health summary for the four steps of the daily run, based on the stored step history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from ordermill.functions.times import within_hours
from ordermill.operators.joins import global_aggregate
from ordermill.schemas import FAILED, STEPS, SUCCEEDED


def step_health(history: DataFrame, hours: int = 1) -> DataFrame:
    """Report each step's ``state`` in the latest attempt, recent runs, last success and last error.

    A run is recent if its run time is at most ``hours`` before the latest. Unlike the run log,
    this also includes failures of steps that load no data.
    """
    attempt_key = struct("run_time", "attempt")
    sort_key = struct("run_time", "attempt", "start_time")
    has_failed = col("state") == FAILED
    flagged_history = history.withColumn(
        "newest", global_aggregate(history, F.max(attempt_key))
    ).withColumns(
        {
            "is_newest": attempt_key == col("newest"),
            "is_recent": within_hours(col("run_time"), col("newest.run_time"), hours),
        }
    )
    step_stats = flagged_history.groupBy("name").agg(
        max_by("state", when(col("is_newest"), sort_key)).alias("state"),
        count_if("is_recent").alias("recent_runs"),
        count_if(col("is_recent") & has_failed).alias("recent_failures"),
        F.max(when(col("state") == SUCCEEDED, col("run_time"))).alias(
            "last_success_at"
        ),
        max_by("error_message", when(has_failed, sort_key)).alias("last_error"),
        F.sum("rows_appended").alias("rows_appended"),
    )
    steps = history.sparkSession.tvf.posexplode(lit(list(STEPS)))
    return (
        steps.selectExpr("pos + 1 AS step_no", "col AS name")
        .join(step_stats, "name", "left")
        .fillna({"state": "NOT_STARTED"})
        .fillna(0)
        .select("step_no", *step_stats.columns)
        .orderBy("step_no")
    )
