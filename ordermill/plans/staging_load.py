"""Load the raw layer into staging: quarantine invalid rows and stage new valid ones."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ordermill.entities import ENTITIES, Entity
from ordermill.operators.staging import rows_to_stage
from ordermill.operators.validation import (
    VALID,
    classify,
    has_verdict,
    build_reject_records,
)
from ordermill.plans.run_log import LoadResult, run_logged
from ordermill.schemas import REJECTED_RECORDS
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialized
from ordermill.sources.stored_table import Commit
from ordermill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagingLoad:
    """A load of an entity's ``raw`` rows, compared with ``staged`` as of ``staging_version``.

    With a ``label`` the load is idempotent: a retry after a failure skips the completed writes.
    A ``strict`` load also quarantines rows that would otherwise be neither valid nor rejected.
    """

    warehouse: Warehouse
    entity: Entity
    raw: DataFrame
    staged: DataFrame
    staging_version: int
    run_time: datetime | None = None
    strict: bool = False
    label: str | None = None

    def run(self) -> LoadResult:
        """Run and log the load. All valid rows count as processed, even if already staged."""
        return run_logged(self.warehouse, self.entity.staging_layer, self._write)

    def _write(self) -> tuple[int, int]:
        """Write the rejects and new staging rows, and return the valid and rejected row counts.

        Rows are materialized so that each is parsed once. Only invalid rows keep their raw text.
        """
        classified_rows = classify(self.raw, self.entity, self.strict)
        original_if_invalid = when(~has_verdict(VALID), col("original"))
        with materialized(
            classified_rows.withColumn("original", original_if_invalid)
        ) as rows:
            actions = [partial(self._quarantine, rows), partial(self._stage, rows)]
            actions.append(rows.filter(has_verdict(VALID)).count)
            reject_commit, _, valid_count = run_concurrently(
                self.warehouse.spark, actions
            )
        return valid_count, reject_commit.row_count

    def _quarantine(self, classified_rows: DataFrame) -> Commit:
        records = build_reject_records(classified_rows, self.entity)
        return self.warehouse.table(REJECTED_RECORDS).append(
            records, self.label, self.run_time
        )

    def _stage(self, classified_rows: DataFrame) -> Commit:
        new_rows = rows_to_stage(
            classified_rows.filter(has_verdict(VALID)), self.staged, self.entity
        )
        staging_table = self.warehouse.table(self.entity.staging)
        return staging_table.append(new_rows, self.label, based_on=self.staging_version)


def load_feed(
    warehouse: Warehouse,
    entity: Entity,
    run_time: datetime | None = None,
    strict: bool = False,
) -> LoadResult:
    """Stage an entity from its full raw table.

    Rerunning does not stage duplicates, but it does quarantine the same invalid rows again.
    """
    version = warehouse.table(entity.staging).version()
    raw_rows = warehouse.read(entity.raw)
    staged_rows = warehouse.read(entity.staging)
    return StagingLoad(
        warehouse, entity, raw_rows, staged_rows, version, run_time, strict
    ).run()


def load_staging(
    warehouse: Warehouse, run_time: datetime | None = None, strict: bool = False
) -> list[LoadResult]:
    """Stage customers, products and orders sequentially, stopping at the first failure."""
    return [load_feed(warehouse, entity, run_time, strict) for entity in ENTITIES]
