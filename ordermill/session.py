"""Spark session setup and concurrent execution of actions on a shared session."""

import warnings
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SKEWED_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark tracks only average block sizes, which would hide skew.
    _SKEWED_BLOCK_FACTOR: "5",
    # Streaming state holds one row per customer, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A run or micro-batch reuses more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs a dozen JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the warehouse. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("ordermill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def warn_if_skew_detection_disabled(spark: SparkSession) -> None:
    """Warn if an externally created session would not split skewed join partitions."""
    get_conf = spark.conf.get
    has_accurate_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) <= 2000
        or float(get_conf(_SKEWED_BLOCK_FACTOR, "0")) > 0
    )
    aqe_flags = [
        get_conf(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "skewJoin.enabled")
    ]
    if not has_accurate_sizes or "false" in map(str.lower, aqe_flags):
        warnings.warn(
            "this session will not split hot join keys; see build_session", stacklevel=2
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps one action's straggler tasks from leaving the cluster idle. Errors are raised only
    after all actions have finished, so no writes are still in flight when the caller sees one.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
