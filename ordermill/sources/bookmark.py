"""Incremental table reads that return each row once without rescanning processed data."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.functions.times import as_utc, timestamp_literal
from ordermill.sources.stored_table import (
    StoredTable,
    changes_after,
    latest_version,
    last_rewrite_version,
)


@dataclass(frozen=True)
class Bookmark:
    """A read position covering the rows up to version ``write`` that were loaded before ``time``.

    New rows are detected by commit version, so late-arriving data with an old ``load_timestamp`` is
    not missed. ``time`` matters only after a partial read (``stopped_short``). If the table has
    since been reloaded or repaired, the new rows are its current rows minus those already read.
    A reader persists its bookmark as the label of its output commit.
    """

    write: int = 0
    time: datetime = datetime.min
    stopped_short: bool = True

    @classmethod
    def parse(cls, text: str) -> Self:
        version, timestamp, extent = text.split("_")
        return cls(int(version), datetime.fromisoformat(timestamp), extent == "part")

    def __str__(self) -> str:
        extent = "part" if self.stopped_short else "all"
        return f"{self.write}_{self.time.isoformat().replace(':', '')}_{extent}"

    def advance(
        self, table: StoredTable, before: datetime | None = None
    ) -> tuple[Self, int]:
        """Return a bookmark advanced past the unread rows, and the count of those rows.

        If ``before`` is given, only rows loaded before that time are included.
        """
        cutoff = max(as_utc(before), self.time) if before else datetime.max
        end = type(self)(latest_version(table.commits()), cutoff, before is not None)
        unread_df = self.rows_up_to(end, table)
        max_time, row_count = unread_df.agg(F.max("load_timestamp"), count("*")).first()
        watermark = (
            max(self.time, max_time + timedelta(microseconds=1))
            if max_time
            else self.time
        )
        return replace(end, time=watermark), row_count

    def rows_up_to(self, end: Self, table: StoredTable) -> DataFrame:
        """Return the rows between this bookmark and ``end``, unaffected by later commits."""
        commits = [commit for commit in table.commits() if commit.number <= end.write]
        is_past_watermark = col("load_timestamp") >= timestamp_literal(self.time)
        if self == Bookmark():
            df = table.read(commits)
        elif last_rewrite_version(commits) > self.write:
            current_df = table.read(commits)
            processed_df = self._limit(table.read_version(self.write))
            backdated_df = current_df.filter(~is_past_watermark).exceptAll(processed_df)
            df = current_df.filter(is_past_watermark).unionByName(backdated_df)
        else:
            df = table.written_by(changes_after(self.write, commits))
            if self.stopped_short:
                df = df.unionByName(
                    table.read_version(self.write).filter(is_past_watermark)
                )
        return end._limit(df)

    def _limit(self, df: DataFrame) -> DataFrame:
        is_before_watermark = col("load_timestamp") < timestamp_literal(self.time)
        return df.filter(is_before_watermark) if self.stopped_short else df
