"""Test helpers for building small tables and comparing results with reference SQL."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermill.schemas import BASE_TABLES, DATE, INTEGER, MONEY, TEXT, TIMESTAMP

_ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int64(),
    DATE: pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}


def create_arrow_table(spec, rows):
    """Build an Arrow table with the spec's schema. Dates, timestamps and amounts may be strings."""
    columns = {}
    for index, (name, data_type) in enumerate(spec.columns.items()):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            _ARROW_TYPES[data_type]
        )
    return pa.table(columns)


def create_dataframe(spark, spec, rows):
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def write_tables(directory, tables) -> str:
    """Write one Parquet file per base table to a directory. Omitted tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for spec in BASE_TABLES:
        pq.write_table(
            create_arrow_table(spec, tables.get(spec, [])),
            f"{directory}/{spec.name}.parquet",
        )
    return str(directory)


def deliver(inbox, entity, file_name, lines):
    """Write a CSV file with a header and the given lines to the feed's inbox directory."""
    path = Path(inbox, entity.folder, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(entity.fields), *lines, ""]), encoding="utf-8")


def get_input_files(df):
    """Return the local paths of the DataFrame's input files."""
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def before_next_commit(monkeypatch, table, callback):
    """Run the callback after the table's next write saves its files, but before it commits."""
    original_save = table._save

    def save_with_callback(df, path):
        monkeypatch.setattr(table, "_save", original_save)
        original_save(df, path)
        callback()

    monkeypatch.setattr(table, "_save", save_with_callback)


def fail_next_write(monkeypatch, table):
    """Make the table's next write fail after it saves its files, but before it commits."""

    def fail():
        raise OSError("disk went away")

    before_next_commit(monkeypatch, table, fail)


@contextmanager
def traffic_of(spark):
    """Yield a counter populated with the block's ``shuffled_rows`` and ``result_bytes`` on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["result_bytes"] += stage.resultSize()


def query_duckdb(location, sql):
    """Run SQL in DuckDB over a directory of Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for spec in BASE_TABLES:
            connection.read_parquet(f"{location}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, selecting ``columns`` if given."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets on the expected columns, with a tolerance for floats."""
    columns = (
        expected.column_names if isinstance(expected, pa.Table) else expected.columns
    )
    actual_rows = collect_sorted_rows(actual, *columns)
    expected_rows = collect_sorted_rows(expected, *columns)
    actual_counts = Counter(map(_mask_floats, actual_rows))
    expected_counts = Counter(map(_mask_floats, expected_rows))
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for value, expected_value in zip(row, expected_row, strict=True):
            assert value == expected_value or value == pytest.approx(
                expected_value, 1e-9, 1e-10
            ), row


def _mask_floats(row):
    return tuple(None if isinstance(value, float) else value for value in row)


def _sort_key(row):
    return [(value is not None, value) for value in (*_mask_floats(row), *row)]
