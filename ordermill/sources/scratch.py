"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so losing one never restarts a job from the beginning.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import NO_SUCCESS_MARKER, Files

# A Spark local property, inherited by the threads and streaming queries that a job starts.
_SCOPE = "ordermill.scratch.scope"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For megabyte-sized rows. By default, Parquet buffers 100 rows before checking the page size.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def scratch_folder(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique scratch path. With ``lasting``, it is outside any ``scratch_scope``."""
    parent_dir = _application_folder(spark) if lasting else _scope_folder(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Write or collect results inside the block."""
    sc = spark.sparkContext
    parent_dir = _scope_folder(spark)
    outer_scope = sc.getLocalProperty(_SCOPE)
    with Files(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        sc.setLocalProperty(_SCOPE, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to scratch storage, and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so a downstream join
    broadcasts the result if it is small and shuffles it otherwise.
    """
    return _materialize(
        rows, scratch_folder(rows.sparkSession, "rows"), rows.sparkSession
    )


class IterationCheckpointer:
    """Checkpoints the result of each iteration, retaining only the latest checkpoint."""

    def __init__(self, parent_dir: str | None = None):
        self._parent = parent_dir
        self._held = ExitStack()

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which ``rows`` may read from."""
        spark = rows.sparkSession
        parent_dir = self._parent or _scope_folder(spark)
        temp_dir = Files(spark, parent_dir).temporary_folder(parent_dir)
        checkpointed_df = _materialize(rows, f"{temp_dir.path}/rows", spark)
        self.close()
        self._held.push(temp_dir)
        return checkpointed_df

    def close(self) -> None:
        """Delete the latest checkpoint."""
        self._held.close()


@contextmanager
def materialized(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit.

    If given, ``spark`` is used to read the data back, since a micro-batch session may have
    adaptive query execution disabled. ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    parent_dir = _scope_folder(spark)
    with Files(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        yield _materialize(rows, f"{temp_dir}/rows", spark, **(options or {}))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _materialize(
    rows: DataFrame, path: str, spark: SparkSession, **options: str
) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER, **options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _scope_folder(spark: SparkSession) -> str:
    return spark.sparkContext.getLocalProperty(_SCOPE) or _application_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/ordermill-{spark.sparkContext.applicationId}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _local_temp_folder())
    return configured_dir or sc.getCheckpointDir()


def _local_temp_folder() -> str:
    """Create a temporary checkpoint directory for local mode when none is configured."""
    temp_dir = tempfile.mkdtemp(prefix="ordermill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
