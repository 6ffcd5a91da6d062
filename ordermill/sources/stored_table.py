"""Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and a failed append can leave partial output
behind. Each write is therefore staged in a hidden directory and renamed on completion::

    dim_customer/
        00000001.replace.<row count>.<label>/part-*.parquet
        00000002.append.<row count>.<label>/part-*.parquet
        _claims/<number>

Files are never overwritten or deleted, so readers are isolated from writers. Blind appends can
run concurrently: each claims the next version before renaming, and only one claim succeeds. A write
that depends on the table's contents fails if another write commits first.
"""

import io
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.functions.times import timestamp_literal, utc_now
from ordermill.schemas import TableSpec
from ordermill.sources.files import NO_SUCCESS_MARKER, Files

APPEND = "append"
REPLACE = "replace"
# A full rewrite that optimizes the file layout without changing the data.
COMPACT = "compact"


class ConcurrentWriteError(RuntimeError):
    """The table changed after it was read. Nothing was committed; retry the operation."""


@dataclass(frozen=True)
class Commit:
    """A completed write to a table."""

    number: int
    kind: str
    row_count: int
    label: str

    @classmethod
    def from_folder(cls, dir_name: str) -> Self:
        version, kind, row_count, label = dir_name.split(".", 3)
        return cls(int(version), kind, int(row_count), label)

    @property
    def is_whole_table(self) -> bool:
        return self.kind in (REPLACE, COMPACT)

    @property
    def folder(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.row_count}.{self.label}"


def latest_version(commits: Iterable[Commit]) -> int:
    """Return the highest commit version, or 0 for the table's initial state."""
    return max((commit.number for commit in commits), default=0)


def last_rewrite_version(commits: Iterable[Commit]) -> int:
    """Return the latest version that may have updated or deleted rows, or 0 if there is none."""
    return latest_version(commit for commit in commits if commit.kind == REPLACE)


def changes_after(version: int, commits: Iterable[Commit]) -> list[Commit]:
    """Return the commits after ``version``, excluding compactions, which add no new rows."""
    return [
        commit
        for commit in commits
        if commit.number > version and commit.kind != COMPACT
    ]


class StoredTable:
    """A versioned table at ``location``. Includes the ``initial`` Parquet paths until replaced.

    A write's optional ``label`` is an idempotency key: repeating a write with the same label is a
    no-op, so retried loads and replayed micro-batches are safe. Passing the version that was read
    as ``based_on`` enables optimistic concurrency control, which prevents concurrent loads from
    inserting the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        location: str,
        initial: Sequence[str] = (),
    ):
        self.spark = spark
        self.spec = spec
        self.location = location
        self._initial = list(initial)
        self._files = Files(spark, location)
        self._catching_up = threading.Lock()
        self._listings: dict[str, list[str]] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. The listing is cached and refreshed incrementally."""
        with self._catching_up:
            commits = self._known_commits
            while self._files.exists(
                claim_path := self._claim(latest_version(commits[-1:]) + 1)
            ):
                commit = Commit.from_folder(
                    self._files.read(claim_path).partition("/")[2]
                )
                if not self._files.exists(self._path(commit)):
                    break
                commits.append(commit)
            return list(commits)

    def version(self) -> int:
        """Return the current version. Call this before reading the data that a write depends on."""
        return latest_version(self.commits())

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given label, if any."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def appends_ahead_of(self, other: Self) -> list[Commit]:
        """Return the trailing appends that have no matching commit in ``other``.

        Intended for jobs that write to this table and then to ``other`` with the same label.
        """
        labels = {commit.label for commit in other.commits()}
        appends = [commit for commit in self.commits() if commit.kind == APPEND]
        return changes_after(
            latest_version(c for c in appends if c.label in labels), appends
        )

    def paths(self, commits: Iterable[Commit] | None = None) -> list[str]:
        """Return the active data paths after applying ``commits`` (default: all)."""
        paths = list(self._initial)
        for commit in self.commits() if commits is None else commits:
            if commit.is_whole_table:
                paths.clear()
            paths.append(self._path(commit))
        return paths

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read the snapshot after ``commits`` (default: all). Later commits are not visible."""
        return self._load(self.paths(commits))

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of the given version."""
        return self.read(
            commit for commit in self.commits() if commit.number <= version
        )

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose value matches ``predicate``, plus unpartitioned initial files."""
        paths = []
        for path in self.paths():
            partitions = self._partitions(path)
            paths += (
                map(partitions.get, filter(predicate, partitions))
                if partitions
                else [path]
            )
        return self._load(paths)

    def written_by(self, commits: Iterable[Commit]) -> DataFrame:
        """Like ``read``, but exclude the table's initial data."""
        return self._load(
            [path for path in self.paths(commits) if path not in self._initial]
        )

    def superseded_paths(self) -> list[str]:
        """Return the data paths superseded by the latest replace or compaction."""
        base_version = self.last_whole_write()
        older_commits = [
            commit for commit in self.commits() if commit.number < base_version
        ]
        return [*self._initial, *map(self._path, older_commits)] if base_version else []

    def last_whole_write(self) -> int:
        """Return the version of the latest replace or compaction, or 0 if there is none."""
        return latest_version(
            commit for commit in self.commits() if commit.is_whole_table
        )

    def stream(
        self, version: int | None = None, max_files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the full-table write at ``version`` (default: the latest) and later appends."""
        version = self.last_whole_write() if version is None else version
        reader = self.spark.readStream.schema(self.spec.ddl)
        reader = reader.options(
            maxFilesPerTrigger=max_files_per_batch, recursiveFileLookup=True
        )
        base_paths = self.paths(
            commit for commit in self.commits() if commit.number <= version
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        patterns = [f"{path[:-1]}[{path[-1]}]" for path in base_paths]
        patterns.append(f"{self.location}/{_glob_versions_after(version)}.{APPEND}.*")
        return reduce(
            DataFrame.unionByName, [reader.parquet(pattern) for pattern in patterns]
        )

    def as_sql(self) -> str:
        """Return SQL that reads the current snapshot in any Spark session, without this library."""
        path_groups = defaultdict(list)
        for path in filter(self._listing, self.paths()):
            parent_dir, _, name = path.rpartition("/")
            path_groups[parent_dir, "/*" if self._partitions(path) else ""].append(name)
        columns = ", ".join(self.spec.columns)
        scans = [
            f"SELECT {columns} FROM parquet.`{parent_dir}/{{{','.join(names)}}}{partition_glob}`"
            for (parent_dir, partition_glob), names in path_groups.items()
        ]
        return " UNION ALL ".join(scans) or f"SELECT {', '.join(self._nulls())} LIMIT 0"

    def row_count(self) -> int:
        """Return the row count, using the counts recorded in commit metadata."""
        count = 0
        for commit in reversed(self.commits()):
            count += commit.row_count
            if commit.is_whole_table:
                return count
        return count + self._initial_row_count

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        now: datetime | None = None,
        based_on: int | None = None,
    ) -> Commit:
        """Append ``df``. Columns with defaults are optional; ``now`` overrides the current time."""
        return self._commit(APPEND, df, label, now, based_on)

    def append_row(self, **values: object) -> Commit:
        """Append a single row, given by column name. Omitted columns get their default or null.

        The file is written directly, so logging triggers no Spark job and needs no executors.
        """
        row = {
            self.spec.uuid_column: uuid.uuid4(),
            self.spec.time_column: utc_now(),
            **values,
        }
        strings = [
            None if row.get(name) is None else str(row[name])
            for name in self.spec.columns
        ]
        table = pa.table(
            [pa.array([s], "string") for s in strings], list(self.spec.columns)
        )
        write_id, buffer = uuid.uuid4().hex, io.BytesIO()
        pq.write_table(
            table.cast(to_arrow_schema(StructType.fromDDL(self.spec.ddl))), buffer
        )
        self._files.create(
            f"{self.location}/_writing-{write_id}/row.parquet", buffer.getvalue()
        )
        return self._publish(write_id, APPEND, 1, write_id, based_on=None)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        now: datetime | None = None,
        based_on: int | None = None,
    ) -> Commit:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._commit(REPLACE, df, label, now, based_on)

    def truncate(self, label: str | None = None) -> Commit:
        """Remove all rows, preserving the schema."""
        return self.replace(self._load([]), label)

    def compact(self) -> Commit:
        """Rewrite the table into right-sized files. Use when many small files slow down scans."""
        version, df = self.version(), self.read()
        partition_expr = self.spec.partition and self.spec.partition.expression
        if range_cols := [
            expr(key) for key in (partition_expr, self.spec.sorted_by) if key
        ]:
            # One range per file. Salting by source partition lets a skewed key span several files.
            df = df.withColumn("_source", spark_partition_id())
            df = df.repartitionByRange(*range_cols, "_source")
        else:
            df = df.hint("rebalance")
        return self._commit(COMPACT, df, label=None, now=None, based_on=version)

    @cached_property
    def _known_commits(self) -> list[Commit]:
        names = self._files.names(self.location)
        return [Commit.from_folder(name) for name in names if name[0].isdigit()]

    @cached_property
    def _initial_row_count(self) -> int:
        return self._load(self._initial).count() if self._initial else 0

    def _commit(
        self,
        kind: str,
        df: DataFrame,
        label: str | None,
        now: datetime | None,
        based_on: int | None,
    ) -> Commit:
        if label and (existing_commit := self.find(label)):
            return existing_commit
        write_id = uuid.uuid4().hex
        observation = Observation()
        df = self._arrange(self._conform(df, now or utc_now()), kind)
        df = df.observe(observation, expr("count(*) AS rows"))
        self._save(df, f"{self.location}/_writing-{write_id}")
        return self._publish(
            write_id, kind, observation.get["rows"], label or write_id, based_on
        )

    def _publish(
        self, write_id: str, kind: str, row_count: int, label: str, based_on: int | None
    ) -> Commit:
        """Commit a staged write as the next version, retrying if another writer claims it first."""
        while True:
            commits = self.commits()
            if matching_commits := [
                commit for commit in commits if commit.label == label
            ]:
                return matching_commits[0]
            if based_on not in (None, latest_version(commits)):
                raise ConcurrentWriteError(
                    f"something else has written to {self.location} meanwhile"
                )
            commit = Commit(latest_version(commits) + 1, kind, row_count, label)
            proposed_claim = f"_writing-{write_id}/{commit.folder}"
            claim = self._files.agree_on(self._claim(commit.number), proposed_claim)
            # The winning writer's files are complete, so finish its rename in case it has crashed.
            self._files.ensure_moved(
                *[f"{self.location}/{name}" for name in claim.split("/")]
            )

    def _conform(self, df: DataFrame, now: datetime) -> DataFrame:
        missing_cols = self.spec.columns.keys() - df.columns
        if self.spec.uuid_column in missing_cols:
            df = df.withColumn(self.spec.uuid_column, expr("uuid()"))
        if self.spec.time_column in missing_cols:
            df = df.withColumn(self.spec.time_column, timestamp_literal(now))
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            ]
        )

    def _arrange(self, df: DataFrame, kind: str) -> DataFrame:
        sort_cols = [self.spec.sorted_by] if self.spec.sorted_by else []
        if partition := self.spec.partition:
            sort_cols.insert(0, partition.name)
            df = df.withColumn(partition.name, expr(partition.expression))
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df if kind == COMPACT else df.hint("rebalance", partition.name)
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _path(self, commit: Commit) -> str:
        return f"{self.location}/{commit.folder}"

    def _claim(self, version: int) -> str:
        return f"{self.location}/_claims/{version}"

    def _listing(self, path: str) -> list[str]:
        """List a commit directory. Commits are immutable, so the result is cached."""
        if path not in self._listings:
            self._listings[path] = Files(self.spark, path).names(path)
        return self._listings[path]

    def _partitions(self, path: str) -> dict[str, str]:
        """Return a commit's partition directories, keyed by partition value."""
        names = [name for name in self._listing(path) if "=" in name]
        return {name.partition("=")[2]: f"{path}/{name}" for name in names}

    def _save(self, df: DataFrame, path: str) -> None:
        partition_col = self.spec.partition and self.spec.partition.name
        df.write.options(**NO_SUCCESS_MARKER).parquet(path, partitionBy=partition_col)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).selectExpr(*self._nulls())
        return self.spark.read.schema(self.spec.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _nulls(self) -> list[str]:
        return [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]


def _glob_versions_after(version: int) -> str:
    """Build a glob for versions above ``version``: a common prefix followed by a higher digit."""
    digits = f"{version:08d}"
    prefixes = [
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d < "9"
    ]
    return f"{{{','.join(prefixes)}}}*"
