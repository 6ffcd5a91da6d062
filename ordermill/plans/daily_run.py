"""Orchestrate the daily pipeline: staging loads, core load, report refresh and run summary."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ordermill.audit.runs import run_summary
from ordermill.entities import ENTITIES
from ordermill.functions.times import as_utc, timestamp_literal, utc_now
from ordermill.plans.core_load import Check, load_core
from ordermill.plans.incremental_load import load_increments
from ordermill.plans.report_changes import ReportChanges
from ordermill.plans.reporting import publish_report, publish_to_catalog
from ordermill.plans.run_log import LoadResult
from ordermill.plans.staging_load import load_staging
from ordermill.schemas import (
    DIM_CUSTOMER,
    FACT_ORDER,
    FAILED,
    INTEGER,
    ORDERS_STG,
    REJECTED_RECORDS,
    RUN_LOG,
    SUCCEEDED,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from ordermill.session import run_concurrently
from ordermill.sources.stored_table import APPEND
from ordermill.sources.warehouse import Warehouse

# Row counts recorded after each step to show how far a failed run progressed.
TABLE_SIZES = {
    "staged_orders": ORDERS_STG,
    "customer_rows": DIM_CUSTOMER,
    "fact_rows": FACT_ORDER,
    "reject_rows": REJECTED_RECORDS,
}

STEP_HISTORY = TableSpec(
    "audit",
    "step_history",
    {
        "run_time": TIMESTAMP,
        "attempt": "int",
        "name": TEXT,
        "state": TEXT,
        "message": TEXT,
        "error_message": TEXT,
        "rows_appended": INTEGER,
        **dict.fromkeys(TABLE_SIZES, INTEGER),
        "start_time": TIMESTAMP,
        "end_time": TIMESTAMP,
    },
    time_column="end_time",
)


@dataclass(frozen=True)
class RunOutcome:
    """The results of a run's four loads and the summary text for notifications."""

    loads: list[LoadResult]
    summary: str


def run_daily(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    incremental: bool = False,
    strict: bool = False,
    before_facts: Check | None = None,
    landed_before: datetime | None = None,
    view: str | None = None,
    publish_changes: bool = False,
    notify: Callable[[str], None] | None = None,
) -> RunOutcome:
    """Run the pipeline from the raw layer to the sales report, stopping at the first failed step.

    To resume after a failure, rerun with the same run time. Each step determines its remaining work
    from the stored tables.

    An ``incremental`` run processes only raw rows ingested since the last incremental run, and
    ``landed_before`` adds an upper bound for backfilling missed runs one at a time. A ``strict``
    run also quarantines orders with a missing or unparseable quantity. The ``before_facts`` hook
    can inspect the merged dimensions and abort the run by raising an exception.

    The report is registered as the session view ``sales_report`` and, if ``view`` is given, as a
    catalog view with that name. With ``publish_changes``, changes to the report are written to
    ``report_changes``. ``notify`` is called with the summary; if it raises, the last step fails.
    """
    if landed_before and not incremental:
        raise ValueError("only an incremental run can leave later landings to the next")
    run_time = as_utc(run_time) if run_time else utc_now()
    attempt = _RunAttempt(warehouse, run_time)
    if publish_changes:
        ReportChanges(warehouse).begin()

    with attempt.step("load_staging") as messages:
        run_staging = (
            partial(load_increments, before=landed_before)
            if incremental
            else load_staging
        )
        staging_results = run_staging(warehouse, run_time, strict)
        messages.extend(result.message for result in staging_results)
    with attempt.step("load_dim_fact") as messages:
        core_result = load_core(warehouse, run_time, incremental, before_facts)
        messages.append(core_result.message)
    with attempt.step("refresh_reporting"):
        publish_report(warehouse)
        if view:
            publish_to_catalog(warehouse, view)
        if publish_changes:
            ReportChanges(warehouse).publish(run_time)
    with attempt.step("run_summary") as messages:
        summary = run_summary(attempt.logged_loads()).first()["body"]
        messages.append(summary)
        if notify:
            notify(summary)
    return RunOutcome([*staging_results, core_result], summary)


class _RunAttempt:
    """A single pipeline attempt for a run time, with each step logged to the step history."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._warehouse = warehouse
        self._run_time = run_time
        self._earlier_log_entries = warehouse.table(RUN_LOG).version()
        history = warehouse.read(STEP_HISTORY).filter(
            col("run_time") == timestamp_literal(run_time)
        )
        last_attempt = history.select("attempt").orderBy(desc("attempt")).first()
        self._number = last_attempt["attempt"] + 1 if last_attempt else 1

    @contextmanager
    def step(self, name: str) -> Iterator[list[str]]:
        """Record the step's success or failure, yielding a list for messages to log on success."""
        messages = []
        record_step = partial(self._record, name, utc_now(), self._rows_appended())
        try:
            yield messages
        except Exception as error:
            record_step(state=FAILED, error_message=error)
            raise
        record_step(state=SUCCEEDED, message="\n".join(messages) or None)

    def logged_loads(self) -> DataFrame:
        """Return the run log entries added since this attempt started."""
        run_log = self._warehouse.table(RUN_LOG)
        return run_log.written_by(run_log.commits()[self._earlier_log_entries :])

    def _rows_appended(self) -> int:
        """Return the cumulative number of rows appended to the staging and fact tables."""
        tables = map(
            self._warehouse.table,
            [FACT_ORDER, *(entity.staging for entity in ENTITIES)],
        )
        commits = [commit for table in tables for commit in table.commits()]
        return sum(commit.row_count for commit in commits if commit.kind == APPEND)

    def _record(
        self, name: str, start_time: datetime, rows_before: int, **outcome: object
    ) -> None:
        count_tasks = [
            self._warehouse.table(spec).row_count for spec in TABLE_SIZES.values()
        ]
        row_counts = dict(
            zip(
                TABLE_SIZES,
                run_concurrently(self._warehouse.spark, count_tasks),
                strict=True,
            )
        )
        self._warehouse.table(STEP_HISTORY).append_row(
            run_time=self._run_time,
            attempt=self._number,
            name=name,
            start_time=start_time,
            rows_appended=self._rows_appended() - rows_before,
            **outcome,
            **row_counts,
        )
