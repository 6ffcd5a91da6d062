"""Tests for CSV ingestion into the raw layer. All names and malformed lines are synthetic."""

import gzip
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.audit.backlog import ingest_backlog
from ordermill.entities import CUSTOMERS
from ordermill.plans.recovery import remove_later_landings
from ordermill.schemas import FEED_LINES
from ordermill.sources import feed_replay
from ordermill.sources.csv_feed import CsvFormat, read_feed, read_records
from ordermill.streaming.ingest import SKIPPED_LINES, FileIngest, build_reload_report
from ordermill.streaming.runner import await_streams
from tests.support import (
    fail_next_write,
    deliver,
    create_dataframe,
    collect_sorted_rows,
)


@pytest.fixture
def ingest(warehouse_with, tmp_path):
    (tmp_path / CUSTOMERS.folder).mkdir()
    return FileIngest(warehouse_with({}), CUSTOMERS, str(tmp_path))


def _read_raw_customers(ingest):
    return collect_sorted_rows(
        ingest.warehouse.read(CUSTOMERS.raw), "file_name", "customer_id"
    )


def _read(spark, folder, text, **csv_options):
    (folder / "a.csv").write_bytes(text.encode())
    df = read_feed(spark, str(folder), CUSTOMERS, CsvFormat(**csv_options))
    return collect_sorted_rows(df, *CUSTOMERS.fields)


def test_read_feed_preserves_fields_and_skips_malformed_lines(spark, tmp_path):
    text = '\n1, Ada ,north\r\n2,,NULL\n\n3,x\n4,"Bo, Jr",east\n5,"Cy",null\n6,a,b,'
    assert _read(spark, tmp_path, text) == [
        ("1", " Ada ", "north"),
        ("2", None, None),
        ("5", '"Cy"', "null"),
    ]


def test_quote_option_allows_delimiters_inside_fields(spark, tmp_path):
    long_field = 'ab""' * 20_000
    text = f'header\n1|"Bo| ""Jr"""|e\n|""|"a"b\n3|"open|x\n4|"a|b"\n5|"{long_field}"|'
    assert _read(spark, tmp_path, text, delimiter="|", quote='"') == [
        (None, None, '"a"b'),
        ("1", 'Bo| "Jr"', "e"),
        ("3", '"open', "x"),
        ("5", 'ab"' * 20_000, None),
    ]


def test_skips_only_header_of_split_or_compressed_files(ingest, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    deliver(
        ingest.inbox, CUSTOMERS, "large.csv", [f"{n:03},Ada,north" for n in range(100)]
    )
    deliver(ingest.inbox, CUSTOMERS, "small.csv", ["1,Bo,south"])
    Path(ingest.inbox, "customers/packed.csv.gz").write_bytes(
        gzip.compress(b"a,b,c\n2,Cy,east")
    )
    await_streams(ingest.start())

    large_file_rows = [("large.csv", f"{n:03}") for n in range(100)]
    assert _read_raw_customers(ingest) == [
        *large_file_rows,
        ("packed.csv.gz", "2"),
        ("small.csv", "1"),
    ]


def test_keep_skipped_stores_malformed_lines(ingest):
    deliver(
        ingest.inbox, CUSTOMERS, "a.csv", ["1;Ada;north", "2,Bo,south", "3,Cy,Jr,east"]
    )
    await_streams(replace(ingest, keep_skipped=True).start())

    assert _read_raw_customers(ingest) == [("a.csv", "2")]
    assert collect_sorted_rows(
        ingest.warehouse.read(SKIPPED_LINES).drop("load_timestamp")
    ) == [
        ("CUSTOMERS", "1;Ada;north", 1, "a.csv"),
        ("CUSTOMERS", "3,Cy,Jr,east", 4, "a.csv"),
    ]


def test_ingests_files_exactly_once_across_failures_and_restarts(ingest, monkeypatch):
    ingest = replace(ingest, max_files_per_batch=1)
    raw_table = ingest.warehouse.table(CUSTOMERS.raw)
    deliver(ingest.inbox, CUSTOMERS, "a.csv", ["1,Ada,north", "1,Ada,north"])
    deliver(ingest.inbox, CUSTOMERS, "b.csv", ["2,Bo,south"])

    fail_next_write(monkeypatch, raw_table)
    with pytest.raises(StreamingQueryException, match="disk went away"):
        await_streams(ingest.start())
    assert _read_raw_customers(ingest) == []

    original_append = raw_table.append

    def append_and_fail(rows, label):
        original_append(rows, label)
        raise OSError("stopped before the progress was saved")

    monkeypatch.setattr(raw_table, "append", append_and_fail)
    with pytest.raises(StreamingQueryException, match="before the progress"):
        await_streams(ingest.start())
    monkeypatch.undo()

    deliver(ingest.inbox, CUSTOMERS, "c.csv", ["3,Cy,east"])
    await_streams(ingest.start())
    assert _read_raw_customers(ingest) == [
        ("a.csv", "1"),
        ("a.csv", "1"),
        ("b.csv", "2"),
        ("c.csv", "3"),
    ]


def test_running_stream_ingests_files_on_arrival(ingest):
    query = ingest.start(every="100 milliseconds")
    try:
        deliver(ingest.inbox, CUSTOMERS, ".a.csv", ["1,Ada,north"])
        Path(ingest.inbox, "customers/.a.csv").rename(
            Path(ingest.inbox, "customers/a.csv")
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert _read_raw_customers(ingest) == [("a.csv", "1")]


def test_reload_removes_duplicate_load_and_ingestion_resumes(ingest):
    raw_table = ingest.warehouse.table(CUSTOMERS.raw)
    deliver(ingest.inbox, CUSTOMERS, "a.csv", ["1,Ada,north", "1,Ada,north"])
    await_streams(ingest.start())
    raw_table.append(raw_table.read())
    duplicated_df = raw_table.read()
    deliver(ingest.inbox, CUSTOMERS, "b.csv", ["2,Bo,south"])

    ingest.reload()
    files_df = raw_table.read().select("file_name").distinct()
    report_df = build_reload_report(
        files_df, duplicated_df, raw_table.read(), CUSTOMERS
    )
    assert collect_sorted_rows(report_df) == [("a.csv", 4, 2, 1), ("b.csv", 0, 1, 1)]

    raw_table.compact()
    deliver(ingest.inbox, CUSTOMERS, "c.csv", ["3,Cy,east"])
    await_streams(ingest.start())
    assert _read_raw_customers(ingest) == [
        ("a.csv", "1"),
        ("a.csv", "1"),
        ("b.csv", "2"),
        ("c.csv", "3"),
    ]


def test_reload_from_empty_folder_truncates_table(ingest):
    raw_table = ingest.warehouse.table(CUSTOMERS.raw)
    raw_table.append_row(
        customer_id=1, customer_name="Ada", region="north", file_name="gone.csv"
    )
    ingest.reload()
    assert _read_raw_customers(ingest) == []


def test_replay_splits_large_file_without_losing_lines(spark, monkeypatch):
    monkeypatch.setattr(feed_replay, "_MIN_PART_LINES", 1)
    lines = [
        ["big.csv", "customers", n * n, f"{n:03},Ada,north", "2024-01-05"]
        for n in range(200)
    ]
    replay = feed_replay.FeedReplay(
        create_dataframe(spark, FEED_LINES, lines), [CUSTOMERS]
    )
    replay.deliver()

    folder = f"{replay.inbox}/{CUSTOMERS.folder}"
    records = collect_sorted_rows(
        read_records(spark, folder, replay.csv_format), "file_name", "line"
    )
    assert records == [("big.csv", line[3]) for line in lines[1:]]
    assert len(list(Path(folder).rglob("part-*.txt"))) == 8


def test_multipart_file_is_ingested_in_one_commit_despite_batch_limit(ingest):
    ingest = replace(ingest, max_files_per_batch=1)
    for part in (2, 0, 1):
        deliver(
            ingest.inbox,
            CUSTOMERS,
            f"file_name=big.csv/{part}.csv",
            [f"{part},Ada,north"],
        )
    await_streams(ingest.start())

    raw_table = ingest.warehouse.table(CUSTOMERS.raw)
    assert [commit.row_count for commit in raw_table.commits()] == [3]
    assert remove_later_landings(ingest.warehouse, CUSTOMERS).isEmpty()
    assert _read_raw_customers(ingest) == [
        ("big.csv", "0"),
        ("big.csv", "1"),
        ("big.csv", "2"),
    ]


def test_same_named_files_in_different_folders_are_distinct(ingest):
    for day, name in enumerate(["a.csv", "a.csv", "file_name=a.csv/0"]):
        deliver(ingest.inbox, CUSTOMERS, f"day [{day}]/{name}", [f"{day},Ada,north"])
        await_streams(ingest.start())
    assert remove_later_landings(ingest.warehouse, CUSTOMERS).isEmpty()
    assert _read_raw_customers(ingest) == [
        (f"day [{day}]/a.csv", str(day)) for day in range(3)
    ]


def test_files_are_scanned_once_and_filters_do_not_affect_header_detection(
    spark, tmp_path, capsys
):
    deliver(tmp_path, CUSTOMERS, "a.csv", ["1,Ada,north", "2,Bo,south"])
    records_df = read_records(spark, str(tmp_path)).filter("line LIKE '%th'")
    assert collect_sorted_rows(records_df, "line") == [
        ("1,Ada,north",),
        ("2,Bo,south",),
    ]
    records_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan") == plan.count("FileScan text") == 1
        and "Exchange" not in plan
    )


def test_backlog_matches_rows_ingested_by_next_run(ingest, monkeypatch):
    def get_backlog():
        backlog_df = ingest_backlog(ingest, now=datetime(1970, 1, 1, 1))
        return collect_sorted_rows(backlog_df.drop("folder", "arrived_at"))

    def write_input_file(name, lines):
        deliver(ingest.inbox, CUSTOMERS, name, lines)
        os.utime(Path(ingest.folder, name), (600, 600))

    write_input_file("a b.csv", ["1,Ada,north", "1,Ada,north", "no fields"])
    write_input_file("header.csv", [])
    assert get_backlog() == [
        ("a b.csv", "pending", 0, 2, 3000),
        ("header.csv", "pending", 0, 0, 3000),
    ]

    original_append = ingest.warehouse.table(CUSTOMERS.raw).append

    def append_and_fail(rows, label):
        original_append(rows, label)
        raise OSError("stopped before the progress was saved")

    monkeypatch.setattr(
        ingest.warehouse.table(CUSTOMERS.raw), "append", append_and_fail
    )
    with pytest.raises(StreamingQueryException, match="before the progress"):
        await_streams(ingest.start())
    monkeypatch.undo()
    for part in "01":
        write_input_file(f"file_name=c.csv/{part}", ["2,Bo,south"])
    ingested_files = [
        ("a b.csv", "landed", 2, 0, None),
        ("header.csv", "landed", 0, 0, None),
    ]
    assert get_backlog() == sorted([*ingested_files, ("c.csv", "pending", 0, 2, 3000)])
    await_streams(ingest.start())
    assert get_backlog() == sorted([*ingested_files, ("c.csv", "landed", 2, 0, None)])
