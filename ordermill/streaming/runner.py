"""Run streaming queries with exactly-once writes to warehouse tables."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.schemas import TableSpec
from ordermill.sources.files import Files
from ordermill.sources.stored_table import Commit, last_rewrite_version
from ordermill.sources.warehouse import Warehouse

_SEPARATOR = "@"


class SourceRewrittenError(RuntimeError):
    """A table was rewritten under a running stream. Starting it again rebuilds its output."""


class TableStream:
    """A named stream that reads the ``sources`` tables and is the only writer to ``outputs``.

    Its checkpoint is tied to the last rewrite version of each source. After a source is reloaded or
    repaired, the next start finds no checkpoint, truncates the outputs and reprocesses the current
    source data. Compaction changes no rows, so it does not affect the stream.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        sources: Sequence[TableSpec],
        outputs: Sequence[TableSpec] = (),
    ):
        self._warehouse, self._name = warehouse, name
        self._sources, self._outputs = sources, outputs
        self._progress = self._present_progress()
        self._files = Files(warehouse.spark, self._progress)

    def at_first_start(self, name: str, value: int) -> int:
        """Return the value saved in the checkpoint as ``name``, saving ``value`` on first start."""
        return int(self._files.agree_on(f"{self._progress}/start/{name}", str(value)))

    def follow(self, spec: TableSpec) -> DataFrame:
        """Stream a source's snapshot as of the first start, plus all rows appended since."""
        table = self._warehouse.existing(spec)
        return table.stream(
            self.at_first_start(f"{spec.name}-base", table.last_whole_write())
        )

    def pinned(self, spec: TableSpec) -> DataFrame:
        """Read a table's snapshot as of the stream's first start, even after a restart."""
        table = self._warehouse.existing(spec)
        return table.read_version(
            self.at_first_start(f"{spec.name}-version", table.version())
        )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        every: str | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream. See ``start_stream``."""
        if not self._files.names(f"{self._progress}/offsets"):
            for table in map(
                self._warehouse.table, filter(self._warehouse.has, self._outputs)
            ):
                table.truncate()

        def write_if_current(batch_df: DataFrame, label: str) -> None:
            if self._present_progress() != self._progress:
                raise SourceRewrittenError(
                    f"a source of {self._name} was rewritten; restart it"
                )
            write_batch(batch_df, label)

        return start_stream(
            self._progress, self._name, df, write_if_current, every, output_mode
        )

    def _present_progress(self) -> str:
        versions = [
            last_rewrite_version(self._warehouse.table(spec).commits())
            for spec in self._sources
        ]
        return self._warehouse.progress_folder(
            "-".join([self._name, *map(str, versions)])
        )


def start_stream(
    progress_folder: str,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, calling ``write_batch(batch, label)`` per micro-batch.

    A batch replayed after a failure keeps its label, which makes labelled writes idempotent.
    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the stream
    processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 if the checkpoint is lost; the new query id keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, stream_label(name, f"{query_id}-{batch_id}"))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", progress_folder)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def get_processed_files(
    spark: SparkSession, progress_folder: str, writes: Sequence[Commit]
) -> DataFrame:
    """Return the ``uri`` of each file in the completed batches of a stream with one file source.

    A batch in ``writes`` counts as completed even if it was not committed to the checkpoint.
    """
    files = Files(spark, progress_folder)
    source_log_dir = f"{progress_folder}/sources/0"
    if not files.names(source_log_dir):
        return spark.range(0).selectExpr("'' AS uri")
    query_id = json.loads(files.read(f"{progress_folder}/metadata"))["id"]
    batch_ids = [commit.label.partition(f"{query_id}-")[2] for commit in writes]
    batch_ids += files.names(f"{progress_folder}/commits")
    last_batch_id = max(map(int, filter(str.isdigit, batch_ids)), default=-1)
    # The file source log has a version header followed by one JSON line per file.
    entries_df = spark.read.schema("path string, batchId long").json(source_log_dir)
    return entries_df.filter(f"batchId <= {last_batch_id}").selectExpr("path AS uri")


def stream_label(name: str, batch_key: str) -> str:
    return f"{name}{_SEPARATOR}{batch_key}"


def stream_of(commit: Commit) -> str | None:
    """Return the name of the stream that made a commit, or None for a non-streaming write."""
    name, separator, _ = commit.label.partition(_SEPARATOR)
    return name if separator else None


def is_same_stream(commit: Commit, label: str) -> bool:
    """Return whether a commit has the same stream name and query id as ``label``."""
    return commit.label.rpartition("-")[0] == label.rpartition("-")[0]
