"""Replay captured feed lines as their original CSV files, in delivery batches called waves."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    row_number,
    when,
)

from ordermill.entities import ENTITIES, Entity
from ordermill.functions.times import truncate_to_day
from ordermill.operators.joins import global_aggregate
from ordermill.operators.partitioning import get_shuffle_partition_count
from ordermill.sources.csv_feed import REPLAY_WAVE_COLUMN, CsvFormat
from ordermill.sources.files import Files
from ordermill.sources.scratch import materialize, scratch_folder

# These bounds keep part files between roughly 1 MB and 100 MB.
_MIN_PART_LINES = 20_000
_MAX_PART_LINES = 2_000_000


class FeedReplay:
    """Rebuilds the files of a ``feed_lines`` table and delivers them to ``inbox`` on request.

    A file's arrival time is that of its latest line. A file with more than one task's share of all
    lines is written as part files to avoid task skew. Files are grouped into delivery waves by
    ``wave``, an expression over their ``arrival`` column that defaults to the arrival day.
    """

    # A carriage return in a captured line is data, not a line terminator.
    csv_format = CsvFormat(line_break="\n")

    def __init__(
        self,
        feed_lines: DataFrame,
        entities: Sequence[Entity] = ENTITIES,
        wave: Column | None = None,
    ):
        spark = feed_lines.sparkSession
        root = scratch_folder(spark, "feeds")
        self.inbox = f"{root}/inbox"
        self._held = f"{root}/held"
        self._files = Files(spark, root)
        self._folders = [entity.folder for entity in entities]

        lines_df = feed_lines.filter(col("folder").isin(self._folders))
        self._listing = materialize(
            lines_df.groupBy("folder", "file_name").agg(
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
                count("*").alias("line_count"),
                F.max("arrived_at").alias("arrival"),
            )
        )
        self._write_files(
            lines_df, truncate_to_day("arrival") if wave is None else wave
        )
        for folder in self._folders:
            self._files.make_folder(f"{self.inbox}/{folder}")

    def waves(self) -> list[str]:
        """Return the waves that have files, in sorted order. By default these are ISO dates."""
        names = self._files.names(self._held)
        return [
            name.removeprefix(f"{REPLAY_WAVE_COLUMN}=")
            for name in names
            if name.startswith(f"{REPLAY_WAVE_COLUMN}=")
        ]

    def deliver(self, waves: Iterable[str] | None = None) -> None:
        """Move the files of the given waves (default: all) to their feeds' inbox directories."""
        for wave in self.waves() if waves is None else waves:
            for folder in self._folders:
                pending_dir = (
                    f"{self._held}/{REPLAY_WAVE_COLUMN}={wave}/folder={folder}"
                )
                if self._files.exists(pending_dir):
                    self._files.move(
                        pending_dir,
                        f"{self.inbox}/{folder}/{REPLAY_WAVE_COLUMN}={wave}",
                    )

    def arrivals(self, entity: Entity) -> DataFrame:
        """Return each ``file_name`` in a feed with its arrival time as ``load_timestamp``."""
        files_df = self._listing.filter(col("folder") == entity.folder)
        return files_df.select("file_name", col("arrival").alias("load_timestamp"))

    def _write_files(self, lines_df: DataFrame, wave: Column) -> None:
        lines_per_task = f"sum(line_count) / {get_shuffle_partition_count(lines_df)}"
        part_size = expr(
            f"least(greatest({lines_per_task}, {_MIN_PART_LINES}), {_MAX_PART_LINES})"
        )
        # Line numbers may have gaps, so assign lines to parts by relative position in the file.
        relative_pos = expr(
            "(double(line_no) - first_line) / (double(last_line) - first_line + 1)"
        )
        part_index = floor(
            relative_pos
            * col("line_count")
            / global_aggregate(self._listing, part_size)
        )
        partition_cols = [REPLAY_WAVE_COLUMN, "folder", "file_name", "part"]
        part_window = Window.partitionBy(*partition_cols).orderBy("line_no")
        needs_header = (col("part") > 0) & (row_number().over(part_window) == 1)
        text_with_header = when(needs_header, concat(lit("(continued)\n"), "line_text"))
        (
            lines_df.join(self._listing, ["folder", "file_name"])
            .withColumn(REPLAY_WAVE_COLUMN, wave)
            .withColumn("part", part_index)
            .select(
                *partition_cols,
                "line_no",
                coalesce(text_with_header, "line_text").alias("text"),
            )
            .sortWithinPartitions(*partition_cols, "line_no")
            .drop("line_no")
            .write.partitionBy(*partition_cols)
            .text(self._held, lineSep=self.csv_format.line_break)
        )
