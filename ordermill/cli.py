"""Run a warehouse from the command line or from a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ordermill.audit import jobs as audit
from ordermill.audit.backlog import ingest_backlog
from ordermill.catalog import (
    FEEDS,
    JOBS,
    STREAMS,
    SUMMARIES,
    TABLES,
    parse_job_arguments,
)
from ordermill.entities import ENTITIES
from ordermill.functions.times import utc_now
from ordermill.plans import (
    core_load,
    corrections,
    erasure,
    mending,
    recovery,
    reporting,
)
from ordermill.plans.archive import archive_raw_rows
from ordermill.plans.daily_run import run_daily
from ordermill.schemas import BASE_TABLES, FAILED
from ordermill.session import build_session
from ordermill.sources.csv_feed import CsvFormat
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.core import release_waiting_orders
from ordermill.streaming.ingest import FileIngest
from ordermill.streaming.runner import await_streams

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], int | None]

_TABLE_SPECS = {spec.name: spec for spec in BASE_TABLES}


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, function in JOBS.items():
            print(f"{name:32} {_get_docstring_summary(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        return options.command(Warehouse(spark, options.warehouse), options) or 0


def init(warehouse: Warehouse, options: Options) -> None:
    """Create the tables that the warehouse lacks, empty."""
    Warehouse.create(warehouse.spark, warehouse.location)


def ingest(warehouse: Warehouse, options: Options) -> None:
    """Land the CSV files that have not been landed yet."""
    await_streams(
        *[feed.start(options.every) for feed in _build_file_ingests(warehouse, options)]
    )


def reload(warehouse: Warehouse, options: Options) -> None:
    """Replace raw tables by all the files in their folders. Stop ingest first."""
    for feed in _build_file_ingests(warehouse, options):
        feed.reload()


def run(warehouse: Warehouse, options: Options) -> None:
    """Take the raw layer through staging and the star schema, and print the summary."""
    outcome = run_daily(
        warehouse,
        options.run_time,
        options.incremental,
        options.strict,
        landed_before=options.landed_before,
        view=options.view,
        publish_changes=options.publish_changes,
    )
    print(outcome.summary)


def stream(warehouse: Warehouse, options: Options) -> None:
    """Start or resume streams that keep tables current between runs."""
    await_streams(
        *[STREAMS[name](warehouse, options.every) for name in options.streams]
    )


def release(warehouse: Warehouse, options: Options) -> None:
    """Load the orders that the fact stream parked, if their customer and product have come."""
    _write_or_show(release_waiting_orders(warehouse), options)


def verify(warehouse: Warehouse, options: Options) -> int:
    """Print counts, rejects, steps, pending files and integrity checks; exit with 1 on a fault."""
    place = warehouse.spark, warehouse.location
    for overview in (
        audit.layer_row_counts,
        audit.reject_summary,
        audit.recent_step_history,
    ):
        print(_get_docstring_summary(overview))
        overview(*place).show(truncate=60)
    steps = audit.step_health(*place)
    print(_get_docstring_summary(audit.step_health))
    steps.show(truncate=60)
    for feed in _build_file_ingests(warehouse, options) if options.inbox else ():
        pending = ingest_backlog(feed, utc_now()).filter("status = 'pending'")
        print(
            f"{feed.entity.folder}: {pending.count()} files are delivered but not landed"
        )
        pending.select("file_name", "arrived_at", "pending_rows").orderBy(
            "arrived_at"
        ).show()
    checks = audit.core_integrity_audit(*place).collect()
    for check in checks:
        print(f"{check.check_name}: {check.violations} of {check.rows_checked} facts")
    is_sound = all(check.passed for check in checks)
    return 0 if is_sound and steps.filter(steps["state"] == FAILED).isEmpty() else 1


def summarize(warehouse: Warehouse, options: Options) -> None:
    """Bring stored summaries up to date, by default the table daily_product_sales."""
    for name in options.tables:
        SUMMARIES[name](warehouse)


def publish(warehouse: Warehouse, options: Options) -> None:
    """Point a view in the catalog at the present sales report, for reporting tools."""
    reporting.publish_to_catalog(warehouse, options.view)


def export(warehouse: Warehouse, options: Options) -> None:
    """Publish the sales report as monthly CSV extracts, and give their control totals."""
    if options.since:
        report = reporting.read_report_between(
            warehouse, options.since.replace(day=1), date.max
        )
    else:
        report = reporting.read_report(warehouse)
    _write_or_show(
        reporting.export_report(report, options.folder).orderBy("order_month"), options
    )


def sql(warehouse: Warehouse, options: Options) -> None:
    """Query the view sales_report, and any tables named, in Spark SQL."""
    reporting.publish_report(warehouse)
    for name in options.tables:
        TABLES[name](warehouse).createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def job(warehouse: Warehouse, options: Options) -> None:
    """Give the result of a job. The warehouse stays as it is."""
    arguments = parse_job_arguments(options.name, options.set)
    _write_or_show(
        JOBS[options.name](warehouse.spark, warehouse.location, **arguments), options
    )


def repair(warehouse: Warehouse, options: Options) -> None:
    """Remove files that landed twice from the raw tables, and repeated orders from the facts."""
    for entity in ENTITIES:
        files = recovery.remove_later_landings(warehouse, entity).count()
        print(f"{entity.raw.name}: {files} files had landed more than once")
    print(
        f"fact_order: {recovery.deduplicate_facts(warehouse).count()} orders were repeated"
    )


def replay(warehouse: Warehouse, options: Options) -> None:
    """Mend the quarantined orders that are only misspelled, and land them for the next run."""
    _write_or_show(mending.replay_quarantine(warehouse), options)


def correct(warehouse: Warehouse, options: Options) -> None:
    """Apply late corrections to loaded orders, and keep the old values in fact_corrections."""
    outcomes = corrections.apply_corrections(warehouse).groupBy("outcome")
    _write_or_show(outcomes.agg({"*": "count", "amount_change": "sum"}), options)


def archive(warehouse: Warehouse, options: Options) -> None:
    """Move the invalid and superseded raw rows that landed before a time to the archive."""
    for entity in ENTITIES:
        archive_raw_rows(warehouse, entity, options.before)
        print(f"{entity.raw.name}: {warehouse.table(entity.raw).row_count()} rows stay")


def erase(warehouse: Warehouse, options: Options) -> None:
    """Erase the names of the customers whose last order was before a day."""
    outcome = erasure.erase_expired_customers(warehouse, options.before)
    print(f"{outcome.customers.count()} customers are erased.")
    print("Once every load and stream has run again, expire the Parquet files under:")
    print(*outcome.superseded_paths, sep="\n")


def rebuild(warehouse: Warehouse, options: Options) -> None:
    """Build a new warehouse from this one's raw layer."""
    core_load.rebuild(warehouse, options.target)


def compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite tables that many small writes have scattered. Stop their writers first."""
    for name in options.tables:
        print(f"{name}: {warehouse.table(_TABLE_SPECS[name]).compact().row_count} rows")


def _build_file_ingests(warehouse: Warehouse, options: Options) -> list[FileIngest]:
    csv_format = CsvFormat(delimiter=options.delimiter, quote=options.quote)
    return [
        FileIngest(
            warehouse,
            feed,
            options.inbox,
            csv_format,
            keep_skipped=options.keep_skipped,
        )
        for feed in map(FEEDS.get, options.feeds)
    ]


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add(command: Command, *option_groups: Callable) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(init)
    add(ingest, _inbox_options, _interval_option)
    add(reload, _inbox_options)
    add(run, _run_options)
    add(stream, _interval_option).add_argument("streams", nargs="+", choices=STREAMS)
    add(release, _result_options)
    add(verify, _feed_options).add_argument(
        "--inbox", help="also list its files not yet landed"
    )
    add(summarize).add_argument(
        "--tables", nargs="+", choices=SUMMARIES, default=["daily_product_sales"]
    )
    add(publish).add_argument("view", help="for example reporting.sales_report")
    add(export, _export_options, _result_options)
    query = add(sql, _result_options)
    query.add_argument("statement")
    query.add_argument(
        "--tables", nargs="+", choices=TABLES, default=[], metavar="TABLE"
    )
    add(job, _job_options, _result_options)
    add(repair)
    add(replay, _result_options)
    add(correct, _result_options)
    add(archive).add_argument(
        "before", type=datetime.fromisoformat, help="a time in UTC"
    )
    add(erase).add_argument("before", type=date.fromisoformat, help="a day")
    add(rebuild).add_argument("target", help="the new warehouse's folder")
    add(compact).add_argument(
        "tables", nargs="+", choices=_TABLE_SPECS, metavar="TABLE"
    )
    return parser


def _inbox_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("inbox", help="the folder that has a subfolder for each feed")
    parser.add_argument(
        "--keep-skipped", action="store_true", help="store the malformed lines"
    )
    _feed_options(parser)


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(keep_skipped=False)
    parser.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    parser.add_argument("--delimiter", default=",")
    parser.add_argument(
        "--quote", help="the character that encloses fields; by default none"
    )


def _interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running, and look for more this often: '1 minute'"
    )


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    parser.add_argument(
        "--incremental", action="store_true", help="take only newly landed rows"
    )
    parser.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="leave later rows to the next run",
    )
    parser.add_argument(
        "--strict", action="store_true", help="quarantine unreadable quantities"
    )
    parser.add_argument(
        "--publish-changes", action="store_true", help="keep report_changes"
    )
    parser.add_argument(
        "--view", help="publish the report in the catalog under this name"
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", help="where the extracts are published")
    parser.add_argument(
        "--since", type=date.fromisoformat, help="only from this day's month on"
    )


def _job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=JOBS, metavar="NAME")
    parser.add_argument("--set", nargs="+", default=[], metavar="PARAMETER=VALUE")


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows as Parquet to this new folder")
    parser.add_argument(
        "--show", type=int, default=50, help="without --output, the rows to print"
    )
