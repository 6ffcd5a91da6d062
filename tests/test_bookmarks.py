"""Test that incremental reads of a growing table return every row exactly once."""

from datetime import datetime

import pytest

from ordermill.schemas import INTEGER, TIMESTAMP, TableSpec
from ordermill.sources.bookmark import Bookmark
from ordermill.sources.stored_table import StoredTable
from tests.support import create_dataframe, get_input_files, collect_sorted_rows

LANDED = TableSpec("raw", "landed", {"id": INTEGER, "load_timestamp": TIMESTAMP})


class _Reader:
    def __init__(self, table):
        self.table = table
        self._saved = str(Bookmark())

    def land(self, *days):
        rows = [[day, datetime(2024, 1, day)] for day in days]
        return self.table.append(create_dataframe(self.table.spark, LANDED, rows))

    def next_rows(self, before_day=None):
        start = Bookmark.parse(self._saved)
        end, row_count = start.advance(
            self.table, before_day and datetime(2024, 1, before_day)
        )
        self._saved = str(end)
        batch_df = start.rows_up_to(end, self.table)
        assert batch_df.count() == row_count
        return batch_df

    def next_days(self, before_day=None):
        return [day for (day,) in collect_sorted_rows(self.next_rows(before_day), "id")]


@pytest.fixture
def reader(spark, tmp_path):
    return _Reader(StoredTable(spark, LANDED, str(tmp_path)))


def test_reads_late_arriving_rows_with_old_timestamps(reader):
    reader.land(5, 10, 20)
    assert reader.next_days(before_day=10) == [5]
    reader.land(1, 12, 25)
    assert reader.next_days(before_day=15) == [1, 10, 12]
    assert reader.next_days() == [20, 25]
    reader.land(2, 25)
    assert reader.next_days() == [2, 25]
    assert reader.next_days() == []


def test_compaction_does_not_duplicate_or_skip_rows(reader):
    reader.land(5, 6)
    assert reader.next_days() == [5, 6]
    reader.land(2, 7)
    reader.table.compact()
    reader.land(1)
    assert reader.next_days() == [1, 2, 7]
    assert reader.next_days() == []


def test_reads_only_remaining_new_rows_after_rewrite(reader):
    reader.land(5, 6)
    assert reader.next_days() == [5, 6]
    reader.land(7, 8)
    reader.table.replace(reader.table.read().filter("id <> 8"))
    assert reader.next_days() == [7]


def test_reads_late_arriving_rows_after_rewrite(reader):
    reader.land(5, 6, 9)
    assert reader.next_days(before_day=9) == [5, 6]
    reader.land(2, 3, 5)
    reader.table.replace(reader.table.read().filter("id NOT IN (3, 6)"))
    reader.land(1)
    assert reader.next_days() == [1, 2, 5, 9]
    assert reader.next_days() == []


def test_processed_files_are_not_rescanned(reader):
    reader.land(5)
    reader.next_rows()
    latest_commit = reader.land(6)
    assert {path.parent.name for path in get_input_files(reader.next_rows())} == {
        latest_commit.folder
    }
