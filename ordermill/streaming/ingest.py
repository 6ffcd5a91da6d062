"""Exactly-once ingestion of CSV files into the raw layer as they arrive."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.entities import Entity
from ordermill.schemas import LINEAGE, TEXT, TableSpec
from ordermill.sources.csv_feed import (
    FILES_PER_BATCH,
    PLAIN_CSV,
    CsvFormat,
    resolve_file_paths,
    list_files,
    malformed_records,
    read_records,
    well_formed_rows,
)
from ordermill.sources.stored_table import Commit, StoredTable
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import (
    get_processed_files,
    await_streams,
    start_stream,
    stream_label,
    stream_of,
)

SKIPPED_LINES = TableSpec(
    "audit",
    "skipped_lines",
    {"entity": TEXT, "line_text": TEXT, "field_count": "int", **LINEAGE},
    time_column="load_timestamp",
)


@dataclass(frozen=True)
class FileIngest:
    """Ingests a feed's files from its directory under ``inbox`` into its raw table.

    Rows are stamped with the ingestion time. To backfill files with their original arrival times,
    pass ``arrivals`` with a ``load_timestamp`` for every ``file_name``. With ``keep_skipped``,
    malformed lines are saved to ``skipped_lines`` for the producer, at the cost of a second scan.
    """

    warehouse: Warehouse
    entity: Entity
    inbox: str
    csv_format: CsvFormat = PLAIN_CSV
    arrivals: DataFrame | None = None
    max_files_per_batch: int = FILES_PER_BATCH
    keep_skipped: bool = False

    @property
    def folder(self) -> str:
        return f"{self.inbox}/{self.entity.folder}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Ingest unprocessed files. If ``every`` is set, keep polling at that trigger interval."""
        return self._start(
            self._stream_name, self._raw.append, self.max_files_per_batch, every
        )

    def reload(self) -> None:
        """Overwrite the raw table from all source files in one batch. Stop ingestion first.

        This runs as the first batch of a new stream, and ``start`` resumes whichever stream last
        wrote to the table. A single commit thus replaces both the data and the processed-file log.
        """
        stream_name = f"ingest_{self.entity.folder}_{uuid.uuid4().hex}"
        await_streams(
            self._start(stream_name, self._raw.replace, max_files=None, every=None)
        )
        if stream_name not in map(stream_of, self._raw.commits()):
            self._raw.truncate(stream_label(stream_name, "no-files"))

    def taken_files(self) -> DataFrame:
        """Return the ``uri`` of each file or part in a committed batch, even if it added no rows."""
        checkpoint_dir = self.warehouse.progress_folder(self._stream_name)
        return get_processed_files(
            self.warehouse.spark, checkpoint_dir, self._raw.commits()
        )

    @property
    def _stream_name(self) -> str:
        """The stream that last wrote to the raw table. Its checkpoint tracks the ingested files."""
        stream_names = [stream_of(commit) for commit in self._raw.commits()]
        return next(
            filter(None, reversed(stream_names)), f"ingest_{self.entity.folder}"
        )

    @property
    def _raw(self) -> StoredTable:
        return self.warehouse.table(self.entity.raw)

    def _start(
        self,
        stream_name: str,
        write_batch: Callable[[DataFrame, str], Commit],
        max_files: int | None,
        every: str | None,
    ) -> StreamingQuery:
        spark = self.warehouse.spark

        def ingest_batch(files_df: DataFrame, label: str) -> None:
            paths = resolve_file_paths(spark, [row.uri for row in files_df.collect()])
            if not paths:
                return
            records_df = read_records(spark, self.folder, self.csv_format, only=paths)
            parsed_df = well_formed_rows(records_df, self.entity, self.csv_format)
            if self.arrivals is not None:
                parsed_df = parsed_df.join(self.arrivals, "file_name", "left")
            write_batch(parsed_df, label)
            if self.keep_skipped:
                malformed_df = malformed_records(records_df, self.entity)
                malformed_df = malformed_df.withColumn("entity", lit(self.entity.name))
                self.warehouse.table(SKIPPED_LINES).append(malformed_df, label)

        # By default, the file source ignores late files over a week older than the newest file.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        checkpoint_dir = self.warehouse.progress_folder(stream_name)
        return start_stream(
            checkpoint_dir,
            stream_name,
            list_files(reader, self.folder),
            ingest_batch,
            every,
        )


def build_reload_report(
    files_df: DataFrame, before: DataFrame, after: DataFrame, entity: Entity
) -> DataFrame:
    """Compare each file's row count in the raw table before and after a reload.

    ``rows_after`` minus ``distinct_after`` is the number of duplicate rows within the file.
    """
    before_counts_df = before.groupBy("file_name").agg(count("*").alias("rows_before"))
    after_counts_df = (
        after.groupBy("file_name", *entity.fields)
        .count()
        .groupBy("file_name")
        .agg(F.sum("count").alias("rows_after"), count("*").alias("distinct_after"))
    )
    return (
        files_df.select("file_name")
        .join(before_counts_df, "file_name", "left")
        .join(after_counts_df, "file_name", "left")
        .fillna(0)
    )
