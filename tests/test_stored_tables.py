"""Tests that warehouse table writes are atomic, idempotent and isolated from readers."""

import uuid
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.operators.graph import page_rank
from ordermill.schemas import INTEGER, ORDERS_STG, REJECTED_RECORDS, RUN_LOG, TableSpec
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize, materialized, scratch_scope
from ordermill.sources.stored_table import ConcurrentWriteError, StoredTable
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    fail_next_write,
    before_next_commit,
    create_dataframe,
    get_input_files,
    collect_sorted_rows,
)

NUMBERS = TableSpec("raw", "numbers", {"id": INTEGER})
ORDER_ROW = [1, 2, 3, "2024-01-05", 1, "9.99"]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, NUMBERS, str(tmp_path / "numbers"))


def _ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))

    assert _ids(snapshot_df) == [0, 1, 2]
    assert _ids(table.read()) == [0, 10, 11, 12]
    assert table.row_count() == 4


def test_append_with_same_label_is_idempotent(spark, table):
    first_commit = table.append(spark.range(2), "monday.v1")
    assert table.append(spark.range(5), "monday.v1") == first_commit
    assert _ids(table.read()) == [0, 1]


def test_failed_write_is_invisible_to_batch_and_streaming_readers(
    spark, table, monkeypatch, tmp_path
):
    fail_next_write(monkeypatch, table)
    with pytest.raises(OSError):
        table.append(spark.range(2))
    table.append(spark.range(2))

    writer = table.stream().writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert _ids(table.read()) == _ids(spark.read.parquet(f"{tmp_path}/copy")) == [0, 1]


def test_concurrent_appends_commit_and_can_be_compacted(spark, table):
    run_concurrently(
        spark, [partial(table.append, spark.range(n, n + 1), f"n{n}") for n in range(5)]
    )
    table.compact()

    assert _ids(table.read()) == [0, 1, 2, 3, 4]
    assert len(table.read().inputFiles()) == 1
    assert table.find("n3").row_count == 1


def test_compaction_fails_on_concurrent_append_without_data_loss(
    spark, table, monkeypatch
):
    table.append(spark.range(2))
    other_writer = StoredTable(spark, NUMBERS, table.location)
    before_next_commit(
        monkeypatch, table, lambda: other_writer.append(spark.range(2, 3))
    )
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert _ids(table.read()) == [0, 1, 2]


def test_compacted_files_have_non_overlapping_key_ranges(
    spark, tmp_path, many_partitions
):
    table = StoredTable(spark, replace(NUMBERS, sorted_by="id"), str(tmp_path))
    table.append(spark.range(4_000).repartition(5))
    table.compact()

    stats_df = table.read().groupBy("_metadata.file_name").agg(F.min("id"), F.max("id"))
    bounds = [
        bound
        for id_range in collect_sorted_rows(stats_df, "min(id)", "max(id)")
        for bound in id_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)


def test_racing_appends_get_distinct_commit_numbers(spark, table, monkeypatch):
    other_writer = StoredTable(spark, NUMBERS, table.location)
    original_agree_on = table._files.agree_on

    def claim_after_concurrent_append(path, content):
        monkeypatch.undo()
        other_writer.append(spark.range(1), "rival")
        return original_agree_on(path, content)

    monkeypatch.setattr(table._files, "agree_on", claim_after_concurrent_append)
    table.append(spark.range(1, 2), "own")
    for writer in (table, other_writer):
        assert [(commit.number, commit.label) for commit in writer.commits()] == [
            (1, "rival"),
            (2, "own"),
        ]


def test_next_write_recovers_commit_interrupted_after_claim(spark, table, monkeypatch):
    def fail_move(source, target):
        raise OSError("process went away")

    monkeypatch.setattr(table._files, "ensure_moved", fail_move)
    with pytest.raises(OSError):
        table.append(spark.range(1), "monday")
    reopened_table = StoredTable(spark, NUMBERS, table.location)
    assert reopened_table.commits() == []

    reopened_table.append(spark.range(1), "monday")
    reopened_table.append(spark.range(1, 2), "tuesday")
    assert _ids(reopened_table.read()) == [0, 1]


def test_table_finds_new_commits_without_relisting_directory(spark, table, monkeypatch):
    table.append(spark.range(1))
    monkeypatch.setattr(table._files, "names", None)
    StoredTable(spark, NUMBERS, table.location).append(spark.range(1, 2))
    assert (table.version(), table.row_count(), _ids(table.read())) == (2, 2, [0, 1])


def test_omitted_columns_get_defaults_that_are_stable_across_reads(spark, tmp_path):
    rejects = StoredTable(spark, REJECTED_RECORDS, str(tmp_path))
    now = datetime(2025, 1, 1, 6)
    column_exprs = [
        f"'x' AS {name}" for name in ("reject_reason", "raw_data", "source_table")
    ]
    assert (
        rejects.append(spark.range(20).selectExpr(*column_exprs), now=now).row_count
        == 20
    )

    rows = collect_sorted_rows(rejects.read(), "reject_id", "rejected_at")
    assert len({uuid.UUID(reject_id) for reject_id, _ in rows}) == 20
    assert {rejected_at for _, rejected_at in rows} == {now}
    assert collect_sorted_rows(rejects.read(), "reject_id", "rejected_at") == rows


def test_clone_is_isolated_from_source(spark, warehouse_with):
    source = warehouse_with({ORDERS_STG: [ORDER_ROW]})
    clone = source.clone()
    source.table(ORDERS_STG).truncate()
    clone.table(ORDERS_STG).append(create_dataframe(spark, ORDERS_STG, [ORDER_ROW]))

    assert source.read(ORDERS_STG).count() == 0
    assert Warehouse(spark, clone.location).read(ORDERS_STG).count() == 2
    assert clone.clone(keep=[RUN_LOG]).clone().read(ORDERS_STG).count() == 0


def test_creating_existing_warehouse_preserves_rows(spark, warehouse_with):
    location = warehouse_with({ORDERS_STG: [ORDER_ROW]}).location
    assert Warehouse.create(spark, location).read(ORDERS_STG).count() == 1


def test_reading_nonexistent_warehouse_raises(spark, tmp_path):
    missing_warehouse = Warehouse(spark, str(tmp_path / "typo"))
    for warehouse in (missing_warehouse, missing_warehouse.clone()):
        with pytest.raises(FileNotFoundError, match="orders_stg"):
            warehouse.read(ORDERS_STG)


def test_materialization_uses_checkpoint_dir_and_deletes_temporary_files(spark):
    persistent_file = get_input_files(materialize(spark.range(3)))[0]
    with materialized(spark.range(3), spark) as df:
        temporary_file = get_input_files(df)[0]

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert persistent_file.is_relative_to(checkpoint_dir) and persistent_file.exists()
    assert temporary_file.is_relative_to(checkpoint_dir) and not temporary_file.exists()


def test_scratch_scope_deletes_only_files_from_scope_and_its_threads(spark):
    def write_scratch_file():
        return get_input_files(materialize(spark.range(3)))[0]

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [
        file.exists() for file in (existing_file, *scoped_files, write_scratch_file())
    ] == [True, False, False, True]


def test_page_rank_cleans_up_intermediate_iterations(spark):
    def list_scratch_paths():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("ordermill-*/*"))

    existing_paths = list_scratch_paths()
    edges_df = spark.range(4).selectExpr(
        "id AS source", "(id + 1) % 4 AS target", "1 AS weight"
    )
    ranks_df = page_rank(
        spark.range(4).toDF("node"), edges_df, iterations=5, damping=0.85
    )
    assert [score for _, score in ranks_df.collect()] == [pytest.approx(0.25)] * 4
    assert len(list_scratch_paths() - existing_paths) == 2
