"""Tests for warehouse maintenance jobs and view refreshes, using synthetic records."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.shop import create_feed_dfs
from tests.support import rows, values
from trastienda.cli import main
from trastienda.operators.frames import create_small_df
from trastienda.plans.etl import load_feeds, require_loaded
from trastienda.plans.maintenance import compact, erase_customers, retry_quarantine
from trastienda.plans.queries import views_follow_loads
from trastienda.quality import queries as quality
from trastienda.reports.views import VIEWS, register_views
from trastienda.warehouse import store
from trastienda.warehouse.schema import (
    DIM_PRODUCTS,
    INVENTORY_ADJUSTMENTS,
    ORDERS,
    REVIEWS,
)
from trastienda.warehouse.store import Warehouse

BEA = {"customer_id": "C2", "email": "bea@shop.example"}


def load(warehouse: Warehouse, **feeds) -> None:
    require_loaded(load_feeds(warehouse, create_feed_dfs(warehouse.spark, **feeds)))


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_quarantine_retry_recovers_facts_of_late_arriving_customers(warehouse):
    payments = [
        {"transaction_id": txn_id, "email": BEA["email"]}
        for txn_id in ("T1", "T2", "T2")
    ]
    load(
        warehouse,
        customer=[{}],
        payment=[*payments, {}],
        review=[{"customer_id": "C9"}],
    )
    load(warehouse, customer=[BEA])

    columns = ("feed", "source_seq", "customer_id", "outcome")
    assert rows(retry_quarantine(warehouse), *columns) == [
        ("payment", 1, "C2", "duplicate"),
        ("payment", 2, "C2", "recovered"),
        ("payment", 3, "C2", "duplicate"),
        ("review", 1, None, "waiting"),
    ]
    assert rows(retry_quarantine(warehouse), *columns) == [
        ("review", 1, None, "waiting")
    ]
    stored = rows(warehouse["orders"], "order_pk", "order_id", "customer_pk")
    assert stored == [(4, "T1", 1), (5, "T2", 2)]


def test_compaction_rewrites_only_fragmented_partitions_and_deletes_old_files(
    warehouse,
):
    for days in (["2024-01-05", "2024-02-05", None], ["2024-02-06", None]):
        load(
            warehouse, inventory=[{"adjustment_id": None, "date": day} for day in days]
        )
    table = warehouse.table(INVENTORY_ADJUSTMENTS)
    rows_before = rows(table.read())
    files_before = list_data_files(table.path)

    assert compact(warehouse) == []
    files_after = list_data_files(table.path)
    assert (rows(table.read()), table.row_count(), len(files_after)) == (
        rows_before,
        5,
        3,
    )
    (unchanged_file,) = files_before & files_after
    assert "adjustment_month=2024-01-01" in unchanged_file.parts
    compact(warehouse)
    assert list_data_files(table.path) == files_after


def test_compaction_lists_but_does_not_delete_files_from_earlier_runs(
    spark, warehouse, capsys
):
    for adjustment_id in ("A1", "A2"):
        load(warehouse, inventory=[{"adjustment_id": adjustment_id}])
    files = list_data_files(warehouse.path)
    assert main(["compact", warehouse.path], spark) == 0
    listed_dirs = {
        Path(line.removeprefix("file:")) for line in capsys.readouterr().out.split()
    }
    assert listed_dirs == {file.parent for file in files} and files < list_data_files(
        warehouse.path
    )
    assert values(warehouse["inventory_adjustments"], "adjustment_id") == ["A1", "A2"]


def test_erasure_removes_customer_from_all_data_files(spark, warehouse):
    same_email = {"customer_id": "C3"}
    payments = [{}, {}, {"transaction_id": "T2", "email": BEA["email"]}]
    load(warehouse, customer=[{}, {}, BEA, same_email], payment=payments, review=[{}])
    load(warehouse, customer=[{"name": "Ana María"}])
    requests_df = create_small_df(
        spark, [["C1"], ["C1"], ["c2"], [None]], "customer_id string"
    )

    assert erase_customers(warehouse, requests_df) == []
    assert rows(warehouse["customers"], "customer_pk", "customer_id") == [
        (2, "C2"),
        (3, "C3"),
    ]
    assert rows(warehouse["orders"], "order_pk", "order_id") == [(3, "T2")]
    files = list_data_files(warehouse.path)
    assert not any(
        "C1" in pq.ParquetFile(file).read()["customer_id"].to_pylist() for file in files
    )
    erase_customers(warehouse, requests_df)
    assert list_data_files(warehouse.path) == files


def test_quality_checks_detect_orphans_and_nulls_in_stored_tables(spark, warehouse):
    load(warehouse, customer=[{}], payment=[{}])
    invalid_orders = [
        (2, "T2", 9, 5),
        (3, None, 1, 5),
        (4, "", 1, None),
        (5, "T5", None, 0),
    ]
    schema = "order_pk long, order_id string, customer_pk long, total_amount int"
    warehouse.table(ORDERS).append(create_small_df(spark, invalid_orders, schema))
    product_keys_df = create_small_df(
        spark, [(1, "lamp"), (2, "desk")], "product_pk long, product_id string"
    )
    warehouse.table(REVIEWS).append(product_keys_df)
    warehouse.table(DIM_PRODUCTS).append(product_keys_df.filter("product_pk = 1"))

    assert values(
        quality.dq_stored_orphan_orders(spark, warehouse.path), "order_pk"
    ) == [2]
    assert values(
        quality.dq_stored_critical_nulls(spark, warehouse.path), "order_pk"
    ) == [3, 4]
    orphans_df = quality.dq_orphan_product_keys(spark, warehouse.path)
    assert rows(orphans_df) == [("reviews", 2, "desk", 1, None)]


def get_avg_order_value(spark) -> float | None:
    return spark.sql("SELECT * FROM vw_avg_ticket").first()[0]


def test_views_reflect_loads_only_after_commit(spark, warehouse):
    register_views(warehouse)
    assert get_avg_order_value(spark) is None
    writer = Warehouse(spark, warehouse.path)
    load(writer, customer=[{}], payment=[{}])
    pending = writer.table(ORDERS).write(
        create_small_df(spark, [[30]], "total_amount int")
    )
    assert get_avg_order_value(spark) == 10
    pending.commit()
    assert get_avg_order_value(spark) == 20


def test_polling_views_reflect_loads_from_other_processes(
    spark, warehouse, monkeypatch
):
    register_views(warehouse, poll_seconds=0.1)
    monkeypatch.setattr(store, "commit_listeners", {})
    order_df = create_small_df(spark, [[30]], "total_amount int")
    Warehouse(spark, warehouse.path).table(ORDERS).append(order_df)
    deadline = time.monotonic() + 60
    while (
        avg_value := get_avg_order_value(spark)
    ) is None and time.monotonic() < deadline:
        time.sleep(0.1)
    register_views(warehouse)
    assert avg_value == 30


def test_published_view_metrics_increase_with_each_run(spark, odd_shop):
    metrics = {
        (run, view): rest
        for run, view, *rest in rows(views_follow_loads(spark, odd_shop))
    }
    assert len(metrics) == 30
    assert {view for view in VIEWS if metrics[0, view][0]} == {"vw_avg_ticket"}
    assert (
        0
        < metrics[1, "vw_marketing_performance"][1]
        < metrics[2, "vw_marketing_performance"][1]
    )
    for run in (1, 2):
        country_total = metrics[run, "vw_sales_by_country"][1]
        assert metrics[run, "vw_sales_by_customer"][1] == pytest.approx(country_total)
