"""Incrementally stage the raw rows ingested since the last run."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermill.entities import ENTITIES, Entity
from ordermill.operators.joins import prune_history
from ordermill.plans.run_log import LoadResult
from ordermill.plans.staging_load import StagingLoad
from ordermill.schemas import REJECTED_RECORDS
from ordermill.session import run_concurrently
from ordermill.sources.bookmark import Bookmark
from ordermill.sources.stored_table import Commit, StoredTable
from ordermill.sources.warehouse import Warehouse


class IncrementalLoad:
    """An incremental staging load for one feed, with runs numbered from 1.

    A run's staging and reject commits are labelled with its number and raw table bookmark, so
    progress is committed with the data. If a run fails between the two commits, the next call
    completes it first. Each raw row therefore belongs to exactly one run, and each rejected row is
    quarantined once.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity, strict: bool = False):
        self._warehouse = warehouse
        self._entity = entity
        self._strict = strict
        self._raw = warehouse.existing(entity.raw)
        self._staging = warehouse.existing(entity.staging)
        self._label_prefix = f"{entity.folder}-run-"

    def run(
        self, before: datetime | None = None, run_time: datetime | None = None
    ) -> LoadResult:
        """Load rows ingested since the last run, up to ``before`` (exclusive) if given."""
        last_run, start = self._finish_last_run(run_time)
        end, row_count = start.advance(self._raw, before)
        return self._load(last_run + 1, start, end, run_time, row_count)

    def staged_rows(self) -> DataFrame:
        """Return all incrementally staged rows, with their run number in ``staged_in_run``."""
        commits_by_run = {
            run_number: [commit]
            for run_number, _, commit in self._runs_in(self._staging)
        }
        batches = [
            self._staging.written_by(commits).withColumn(
                "staged_in_run", lit(run_number)
            )
            for run_number, commits in (commits_by_run or {0: []}).items()
        ]
        return reduce(DataFrame.unionByName, batches)

    def _finish_last_run(self, run_time: datetime | None) -> tuple[int, Bookmark]:
        staging_bookmarks, reject_bookmarks = (
            {run_number: end for run_number, end, _ in self._runs_in(table)}
            for table in (self._staging, self._warehouse.table(REJECTED_RECORDS))
        )
        bookmarks = {0: Bookmark(), **staging_bookmarks, **reject_bookmarks}
        last_run = max(bookmarks)
        if (last_run in staging_bookmarks) != (last_run in reject_bookmarks):
            self._load(last_run, bookmarks[last_run - 1], bookmarks[last_run], run_time)
        return last_run, bookmarks[last_run]

    def _runs_in(self, table: StoredTable) -> Iterator[tuple[int, Bookmark, Commit]]:
        for commit in table.commits():
            if commit.label.startswith(self._label_prefix):
                run_number, end = commit.label.removeprefix(self._label_prefix).split(
                    "_", 1
                )
                yield int(run_number), Bookmark.parse(end), commit

    def _load(
        self,
        run_number: int,
        start: Bookmark,
        end: Bookmark,
        run_time: datetime | None,
        row_count: int = 0,
    ) -> LoadResult:
        raw = start.rows_up_to(end, self._raw)
        key = self._entity.key
        version = self._staging.version()
        staged = self._staging.read()
        if not self._entity.is_dimension:
            incoming_ids = raw.select(self._entity.parsed_fields[key].alias(key))
            staged = prune_history(
                staged, incoming_ids, key, self._staging.row_count(), row_count
            )
        label = f"{self._label_prefix}{run_number}_{end}"
        load = StagingLoad(
            self._warehouse,
            self._entity,
            raw,
            staged,
            version,
            run_time,
            self._strict,
            label,
        )
        return load.run()


def load_increments(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    strict: bool = False,
    before: datetime | None = None,
) -> list[LoadResult]:
    """Stage new rows for all feeds concurrently, since one daily batch underuses the cluster."""
    loads = [IncrementalLoad(warehouse, entity, strict) for entity in ENTITIES]
    return run_concurrently(
        warehouse.spark, [partial(load.run, before, run_time) for load in loads]
    )
