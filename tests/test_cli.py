"""Test the warehouse lifecycle through the CLI using synthetic input files."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ordermill.catalog import JOBS, SUMMARIES, parse_job_arguments, get_job_parameters
from ordermill.cli import main
from ordermill.entities import CUSTOMERS, ORDERS, PRODUCTS
from tests.support import deliver, collect_sorted_rows


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    inbox = f"{tmp_path}/inbox"
    warehouse = f"{tmp_path}/warehouse"
    deliver(inbox, CUSTOMERS, "c.csv", ['1,"Byron, Ada",north'])
    deliver(inbox, PRODUCTS, "p.csv", ["10,Pen,Office"])
    deliver(
        inbox, ORDERS, "o.csv", ["100,1,10,2024-01-05,2,20.00", "101,1,10,never,1,5.00"]
    )

    def run_cli(command, *args, location=warehouse):
        assert main([command, location, *args]) == 0
        return capsys.readouterr().out

    run_cli("init")
    run_cli("ingest", inbox, "--quote", '"')
    run_cli("reload", inbox, "--feeds", "orders")
    assert "Orders Processed: 0" in run_cli(
        "run", "--incremental", "--landed-before", "2020-01-01"
    )
    run_cli("publish", "shop_report")
    assert spark.table("shop_report").count() == 0
    summary = run_cli("run", "--incremental", "--view", "shop_report")
    assert "Orders Processed: 1\nRejected Records: 1" in summary
    assert spark.table("shop_report").count() == 1
    deliver(inbox, ORDERS, "late.csv", ["102,1,10,2024-01-06,1,5.00"])
    verify_output = run_cli("verify", "--inbox", inbox)
    assert (
        "missing_customer: 0 of 1 facts" in verify_output
        and "refresh_reporting" in verify_output
    )
    assert (
        "orders: 1 files are delivered but not landed" in verify_output
        and "late.csv" in verify_output
    )
    assert "Byron, Ada" in run_cli("sql", "SELECT customer_name FROM sales_report")
    assert "never" in run_cli(
        "sql", "TABLE rejected_records", "--tables", "rejected_records"
    )
    assert "2024-01-01" in run_cli(
        "export", f"{tmp_path}/extracts", "--since", "2024-01-20"
    )
    assert "0 orders were repeated" in run_cli("repair")
    assert run_cli("compact", "run_log") == "run_log: 8 rows\n"
    run_cli("stream", "fact_load", "weekly_sales")
    assert "Office" in run_cli("sql", "TABLE weekly_sales", "--tables", "weekly_sales")
    run_cli("release")
    assert "never" not in run_cli("replay")
    run_cli("summarize")
    assert "20.00" in run_cli(
        "sql", "TABLE daily_product_sales", "--tables", "daily_product_sales"
    )
    run_cli("summarize", "--tables", *SUMMARIES)
    assert "never" in run_cli("sql", "TABLE compacted_rejects", "--tables", *SUMMARIES)
    assert "Shop totals" in run_cli("job", "run_summary", "--set", "title=Shop totals")
    run_cli("rebuild", f"{tmp_path}/rebuilt")
    assert "Byron, Ada" in run_cli(
        "job", "sales_report", location=f"{tmp_path}/rebuilt"
    )

    run_cli("job", "sales_report", "--output", f"{tmp_path}/report")
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "report"), "order_id", "region"
    ) == [(100, "NORTH")]

    assert "unchanged" in run_cli("correct")
    assert "orders_raw: 1 rows stay" in run_cli("archive", "9999-01-01")
    assert "1 customers are erased" in run_cli("erase", "2024-01-06")
    assert "ERASED" in run_cli("sql", "SELECT customer_name FROM sales_report")


def test_verify_fails_on_inconsistent_warehouse(spark, locations):
    assert main(["verify", locations["awkward"]]) == 1


def test_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_parameter_can_be_parsed_from_string():
    assert all(
        callable(parser)
        for name in JOBS
        for parser in get_job_parameters(name).values()
    )
    assert parse_job_arguments("stream_feed_stalls", ["limit=1.5"]) == {
        "limit": timedelta(minutes=90)
    }
    assert parse_job_arguments("raw_land", ["entity=products", "now=2024-01-05"]) == {
        "entity": PRODUCTS,
        "now": datetime(2024, 1, 5),
    }
    with pytest.raises(ValueError, match="title"):
        parse_job_arguments("run_summary", ["heading=Totals"])
