"""End-to-end CLI tests, from loading synthetic records to reporting and export."""

from __future__ import annotations

import pytest

from tests.shop import FILE_NAMES, create_feed_df, make_record, write_json_feeds
from tests.support import rows, values
from trastienda.cli import main, discover_queries
from trastienda.streaming.totals import STOCK_LEVELS


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    input_dir = write_json_feeds(base_dir / "input")
    warehouse_dir = str(base_dir / "warehouse")
    assert (
        main(
            [
                "load",
                input_dir,
                warehouse_dir,
                "--calendar",
                "2024-01-01",
                "2024-12-31",
            ],
            spark,
        )
        == 0
    )
    return warehouse_dir


def test_query_command_writes_full_result(spark, loaded, tmp_path):
    output_path = str(tmp_path / "ranking")
    assert (
        main(
            ["query", "total_sales_by_customer", loaded, "--output", output_path], spark
        )
        == 0
    )
    assert rows(spark.read.parquet(output_path)) == [("C1", "Ana Prueba", 10)]


def test_sql_command_resolves_tables_and_views(spark, loaded, capsys):
    sql = """
        SELECT c.country, d.month_name, SUM(o.total_amount), (SELECT COUNT(*) FROM dim_date)
        FROM orders o JOIN customers c ON c.customer_pk = o.customer_pk
        JOIN vw_sales_by_date d ON d.date_pk = date(o.order_date)
        GROUP BY c.country, d.month_name"""
    assert main(["sql", loaded, sql], spark) == 0
    assert "|Mexico|March|10.00|366|" in capsys.readouterr().out.replace(" ", "")


def test_stream_command_processes_available_data_and_exits(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    create_feed_df(spark, "inventory", [{}]).write.parquet(input_dir)
    assert (
        main(["stream", "inventory_adjustments", input_dir, warehouse.path], spark) == 0
    )
    assert values(STOCK_LEVELS.read(warehouse), "stock_level") == [4]


def test_failures_return_nonzero_exit_code(spark, warehouse, tmp_path):
    assert main(["load", str(tmp_path / "nowhere"), warehouse.path], spark) == 1
    assert main(["query", "avg_ticket", warehouse.path], spark) == 1
    invalid_files = {FILE_NAMES["review"]: make_record("review", rating=80)}
    input_dir = write_json_feeds(tmp_path / "input", invalid_files)
    assert main(["load", input_dir, warehouse.path, "--enforce-limits"], spark) == 1
    assert (warehouse["orders"].count(), warehouse["reviews"].count()) == (1, 0)


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name} " in help_text for name in discover_queries())
