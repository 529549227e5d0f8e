"""Tests for the batch jobs, using small synthetic deliveries."""

from __future__ import annotations

import json
import logging
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.shop import (
    FILE_NAMES,
    create_feed_dfs,
    create_feed_df,
    make_record,
    write_json_feeds,
)
from tests.support import assert_keys_increasing, get_physical_plan, rows, values
from trastienda.operators.frames import create_small_df
from trastienda.plans.backfill import REFUSED_DROPS, backfill
from trastienda.plans.etl import LoadError, load_feeds, require_loaded, run_etl
from trastienda.plans.loads import LoadReport, Run
from trastienda.plans.star import build_star_schema
from trastienda.sources.delivery import DeliveryError, read_delivery
from trastienda.sources.feeds import FEEDS, FILE_ARCHIVE_SCHEMA
from trastienda.warehouse.dimensions import calendar
from trastienda.warehouse.schema import CUSTOMERS, LOADED_TABLES, ORDERS, REVIEWS
from trastienda.warehouse.store import Table, Warehouse

MONDAY = datetime(2024, 3, 11)
TUESDAY = datetime(2024, 3, 12)


def load(
    warehouse: Warehouse, run: Run | None = None, **feeds
) -> dict[str, LoadReport]:
    reports = load_feeds(warehouse, create_feed_dfs(warehouse.spark, **feeds), run)
    return {report.table_name: report for report in reports}


def test_etl_loads_json_files_into_eight_tables(spark, warehouse, tmp_path):
    payments = [make_record("payment", amount=61.7), make_record("payment", email=None)]
    input_dir = write_json_feeds(tmp_path / "input", {FILE_NAMES["payment"]: payments})
    reports = run_etl(spark, input_dir, warehouse.path, Run(loaded_at=MONDAY))

    assert [(report.status, report.total_rows) for report in reports] == [
        ("loaded", 1)
    ] * 8
    assert rows(warehouse["customers"], "customer_pk", "country") == [(1, "Mexico")]
    assert rows(
        warehouse["orders"], "customer_pk", "total_amount", "date_pk", "updated_at"
    ) == [(1, Decimal("61.70"), date(2024, 3, 5), MONDAY)]
    assert rows(warehouse["campaigns"], "age_min", "age_max") == [(25, 40)]
    assert rows(warehouse["marketing_sends"], "send_id", "bounce_reason") == [
        ("E1", None)
    ]
    (rejected,) = warehouse.table(ORDERS).read_quarantine().collect()
    assert rejected.source_file.endswith(FILE_NAMES["payment"])
    assert (rejected.record_no, rejected.rejection) == (2, "no_email")


def test_etl_extracts_only_required_fields(spark, warehouse, tmp_path, monkeypatch):
    def make_full_record(feed: str) -> dict:
        record = make_record(feed)
        fields = FEEDS[feed].fields
        defaults = {"string": "2024-03-07", "double": 1.5, "int": 2, "boolean": True}
        return {
            name: record.get(name) or defaults[dtype] for name, dtype in fields.items()
        }

    def spy_load_feeds(target, feeds, run):
        extracted.update(feeds)
        return load_feeds(target, feeds, run)

    files = {name: [make_full_record(feed)] * 2 for feed, name in FILE_NAMES.items()}
    paypal_emails = (None, make_record("customer")["email"])
    files[FILE_NAMES["payment"]] = [
        make_full_record("payment") | {"paypal_email": email} for email in paypal_emails
    ]
    input_dir = write_json_feeds(tmp_path / "input", files)
    extracted = {}
    baseline = Warehouse(spark, str(tmp_path / "whole"))
    run = Run(enforce_limits=True)
    monkeypatch.setattr("trastienda.plans.etl.load_feeds", spy_load_feeds)
    reports = run_etl(spark, input_dir, warehouse.path, run)

    assert "gateway" not in extracted["payment"].columns
    assert reports == load_feeds(baseline, read_delivery(spark, input_dir), run)
    for spec in LOADED_TABLES:
        for read in (Table.read, Table.read_quarantine):
            (row,) = read(warehouse.table(spec)).collect()
            assert [row] == read(baseline.table(spec)).collect()


def test_json_numbers_are_parsed_from_original_text(spark, warehouse, tmp_path):
    def make_payment_json(order_id: str, amount: str) -> str:
        template = json.dumps(
            make_record("payment", transaction_id="ID", amount="AMOUNT")
        )
        return template.replace('"ID"', order_id).replace('"AMOUNT"', amount)

    payments = [
        make_payment_json("1.10", "2.6749999999999998"),
        make_payment_json("1.1", "1e1"),
    ]
    files = {
        FILE_NAMES["payment"]: f"[{', '.join(payments)}]",
        FILE_NAMES["customer"]: [
            make_record("customer", name=7, address={"country": 52})
        ],
    }
    run_etl(spark, write_json_feeds(tmp_path / "in", files), warehouse.path)
    stored = rows(warehouse["orders"], "order_id", "total_amount")
    assert stored == [("1.1", 10), ("1.10", Decimal("2.67"))]
    assert rows(warehouse["customers"], "full_name", "country") == [("7", None)]


def test_upsert_writes_only_incoming_customers(warehouse, as_if_large):
    load(warehouse, customer=[{"customer_id": f"C{n}"} for n in range(50)])
    report = load(warehouse, customer=[{"customer_id": "C7", "name": "Moved"}])[
        "customers"
    ]
    assert list(warehouse.table(CUSTOMERS).head().loads.values()) == [50, 1]
    assert (report.updated, report.total_rows, warehouse["customers"].count()) == (
        1,
        50,
        50,
    )


@pytest.mark.parametrize("gap", [1, 1000, 2**50])
def test_surrogate_keys_are_independent_of_sequence_gaps(warehouse, gap):
    records = [{"seq": n * gap, "adjustment_id": name} for n, name in enumerate("AABC")]
    load(warehouse, inventory=records)
    assert values(warehouse["inventory_adjustments"], "inv_pk") == [1, 3, 4]


def test_malformed_file_fails_run_before_any_write(spark, warehouse, tmp_path):
    input_dir = write_json_feeds(tmp_path / "input", {FILE_NAMES["campaign"]: "[{"})
    with pytest.raises(DeliveryError):
        run_etl(spark, input_dir, warehouse.path)
    assert not Path(warehouse.path).exists()


def test_upsert_updates_attributes_and_preserves_keys_and_timestamps(warehouse):
    first_batch = [
        {"email": None},
        {"name": "First"},
        {"name": "Repeat"},
        *[{"customer_id": None}] * 2,
    ]
    load(warehouse, Run(loaded_at=MONDAY), customer=first_batch)
    assert values(warehouse["customers"].filter("customer_pk = 1"), "full_name") == [
        "First"
    ]

    second_batch = [{"customer_id": "C2"}, {"customer_id": None}, {"address": None}]
    report = load(warehouse, Run(loaded_at=TUESDAY), customer=second_batch)["customers"]
    assert (report.inserted, report.updated) == (2, 1)
    assert rows(
        warehouse["customers"], "customer_pk", "customer_id", "country", "updated_at"
    ) == [
        (1, "C1", None, MONDAY),
        (2, None, "Mexico", MONDAY),
        (3, "C2", "Mexico", TUESDAY),
        (4, None, "Mexico", TUESDAY),
    ]
    assert rows(
        warehouse.table(CUSTOMERS).read_quarantine(), "source_seq", "rejection"
    ) == [
        (1, "no_email"),
        (3, "duplicate"),
        (5, "duplicate"),
    ]


def test_every_payment_is_stored_or_quarantined_with_a_reason(warehouse):
    same_email_customers = [
        {"customer_id": None},
        {"customer_id": "C9"},
        {"customer_id": "C1"},
    ]
    payments = [
        {"transaction_id": None, "amount": None},
        {"amount": "1e10"},
        {"email": None},
        {"paypal_email": " "},
        {"email": "\tANA@shop.example", "amount": "-5"},
        {},
    ]
    report = load(warehouse, customer=same_email_customers, payment=payments)["orders"]

    assert rows(warehouse["orders"], "source_seq", "customer_id", "total_amount") == [
        (5, "C9", -5)
    ]
    reasons = {
        1: "missing_order_id",
        2: "bad_amount",
        3: "no_email",
        4: "unknown_customer",
    }
    reasons[6] = "duplicate"
    quarantine_df = warehouse.table(ORDERS).read_quarantine()
    assert rows(quarantine_df, "source_seq", "rejection") == list(reasons.items())
    assert report.quarantined == dict.fromkeys(reasons.values(), 1)
    assert (report.extracted, report.staged, report.total_rows) == (6, 4, 1)
    assert (report.inserted, report.duplicate, report.rejected) == (1, 3, 0)


def test_incremental_load_inserts_only_new_and_null_ids(warehouse):
    load(warehouse, customer=[{}], review=[{"rating": 1}])
    existing = rows(warehouse["reviews"])
    incoming = [
        {"review_id": review_id} for review_id in ("R1", "R2", "R2", None, None)
    ]
    report = load(
        warehouse, review=[{"review_id": "R2", "customer_id": "c1"}, *incoming]
    )["reviews"]

    assert (report.staged, report.inserted, report.duplicate, report.rejected) == (
        6,
        3,
        2,
        1,
    )
    assert rows(warehouse["reviews"])[:1] == existing
    assert values(warehouse["reviews"], "review_id") == [None, None, "R1", "R2"]
    assert_keys_increasing(
        warehouse["reviews"], "review_pk", "created_at", "source_seq"
    )


def test_empty_delivery_leaves_tables_unchanged(warehouse):
    assert load(warehouse, customer=[], payment=[])["orders"] == LoadReport("orders")
    load(warehouse, customer=[{}], payment=[{}])
    before = rows(warehouse["customers"]), rows(warehouse["orders"])
    require_loaded(load(warehouse, customer=[], payment=[]).values())
    assert (rows(warehouse["customers"]), rows(warehouse["orders"])) == before


def test_sparse_sequence_numbers_do_not_overflow_surrogate_keys(warehouse):
    records = [{"seq": seq, "adjustment_id": None} for seq in (2**63 - 1, 0, -(2**63))]
    load(warehouse, inventory=records)
    keys = rows(warehouse["inventory_adjustments"], "inv_pk", "source_seq")
    assert keys == [(1, -(2**63)), (2, 0), (3, 2**63 - 1)]


def test_resuming_with_same_run_id_is_idempotent(warehouse):
    run = Run(run_id="night-1")
    null_id_records = [{"snapshot_id": None}]
    first_reports = load(warehouse, run, competitor=null_id_records)
    reopened = Warehouse(warehouse.spark, warehouse.path)
    resumed_reports = load(reopened, run, competitor=null_id_records, campaign=[{}])
    assert resumed_reports["competitor_pricing"] == first_reports["competitor_pricing"]
    assert (
        warehouse["competitor_pricing"].count(),
        warehouse["campaigns"].count(),
    ) == (1, 1)


def test_limit_violation_fails_only_affected_table(warehouse, caplog):
    with caplog.at_level(logging.ERROR):
        reports = load(
            warehouse,
            Run(enforce_limits=True),
            customer=[{}],
            review=[{}, {"rating": 80}],
            ticket=[{}, {"customer_id": "unknown", "status": "x" * 21}],
        )
    assert [report.status for report in reports.values()] == [
        "loaded",
        "failed",
        "loaded",
    ]
    assert warehouse["reviews"].isEmpty()
    assert (
        "loading reviews failed" in caplog.text and "rating is too_large" in caplog.text
    )
    with pytest.raises(LoadError, match="reviews failed"):
        require_loaded(reports.values())


def test_customer_load_failure_skips_dependent_facts(spark, warehouse):
    feeds = create_feed_dfs(spark, customer=[{}], payment=[{}], inventory=[{}])
    feeds["customer"] = feeds["customer"].withColumn(
        "name", F.raise_error(F.lit("disk gone"))
    )
    reports = load_feeds(warehouse, feeds)
    assert [report.status for report in reports] == ["failed", "skipped", "loaded"]


def test_incremental_star_schema_build_preserves_keys_and_other_columns(warehouse):
    load(warehouse, customer=[{}], review=[{}, {"review_id": "R2", "product_id": None}])
    other_columns = rows(warehouse["reviews"].drop("product_pk"))
    build_star_schema(warehouse, Run(loaded_at=MONDAY))
    (lamp_pk,) = values(warehouse["dim_products"], "product_pk")
    review_loads = warehouse.table(REVIEWS).head().loads

    load(warehouse, inventory=[{"product_id": "desk"}])
    build_star_schema(warehouse, Run(loaded_at=TUESDAY))
    (desk_pk,) = values(warehouse["inventory_adjustments"], "product_pk")

    keys = rows(warehouse["dim_products"], "product_pk", "product_id")
    assert keys == [(lamp_pk, "lamp"), (desk_pk, "desk")]
    timestamps = rows(warehouse["products"], "product_id", "created_at")
    assert timestamps == [("desk", TUESDAY), ("lamp", MONDAY)]
    assert values(warehouse["reviews"], "product_pk") == [None, lamp_pk]
    assert rows(warehouse["reviews"].drop("product_pk")) == other_columns
    assert warehouse.table(REVIEWS).head().loads == review_loads


def test_facts_are_written_once_when_product_keys_are_assigned_on_load(warehouse):
    rejected = [
        {"product_id": "repeat"},
        {"review_id": "R2", "product_id": "x", "customer_id": "C9"},
    ]
    feeds = {
        "customer": [{}],
        "review": [{}, *rejected],
        "inventory": [{"product_id": "desk"}],
    }
    load(warehouse, Run(key_products=True), **feeds)
    build_star_schema(warehouse)
    keys = rows(warehouse["dim_products"], "product_id", "product_pk")
    assert [product for product, _ in keys] == ["desk", "lamp"]
    assert rows(warehouse["reviews"], "product_id", "product_pk") == keys[1:]
    assert warehouse.table(REVIEWS).head().version == 1


def test_date_dimension_uses_iso_week_with_calendar_year(spark):
    days = {day: fields for day, *fields in rows(calendar(spark))}
    assert len(days) == 1096
    assert days[date(2023, 1, 1)] == [2023, 1, 1, "January", 52, 1, "Sunday", True]
    assert days[date(2024, 12, 30)] == [2024, 4, 12, "December", 1, 30, "Monday", False]


def test_backfill_matches_sequential_loads(spark, warehouse):
    new_email = {"email": "moved@shop.example"}
    drops = {
        3: {
            "customer": [{"customer_id": "C2", "email": "b@shop.example"}],
            "payment": [new_email],
        },
        2: {
            "customer": [new_email],
            "payment": [new_email, {**new_email, "transaction_id": "T2"}],
        },
        1: {},
        4: {"customer": [{"email": "refused@shop.example"}], "ticket": []},
    }
    files = [
        (
            drop_id,
            feed,
            json.dumps(
                [make_record(feed, **overrides) for overrides in feeds.get(feed, [{}])]
            ),
        )
        for drop_id, feeds in drops.items()
        for feed in FEEDS
    ]
    archive = [
        (file_id, drop_id, feed, f"{feed}.json", MONDAY, body)
        for file_id, (drop_id, feed, body) in enumerate(files)
    ]
    require_loaded(
        backfill(warehouse, create_small_df(spark, archive, FILE_ARCHIVE_SCHEMA))
    )

    assert rows(warehouse["customers"], "customer_pk", "email") == [
        (1, "moved@shop.example"),
        (2, "b@shop.example"),
    ]
    assert rows(warehouse["orders"], "order_id", "drop_id") == [("T1", 1), ("T2", 2)]
    quarantined = rows(
        warehouse.table(ORDERS).read_quarantine(), "drop_id", "rejection"
    )
    assert quarantined == [(2, "duplicate"), (3, "unknown_customer")]
    assert rows(warehouse.table(REFUSED_DROPS).read()) == [(4, "ticket.json: empty")]


def test_load_result_is_independent_of_partitioning(spark, tmp_path, as_if_large):
    records = [{"adjustment_id": f"A{n % 40}" if n % 3 else None} for n in range(300)]
    inventory_df = create_feed_df(spark, "inventory", records)
    results = []
    for num_partitions in (1, 7):
        warehouse = Warehouse(spark, str(tmp_path / str(num_partitions)))
        load_feeds(warehouse, {"inventory": inventory_df.repartition(num_partitions)})
        results.append(rows(warehouse["inventory_adjustments"]))
    assert len(results[0]) == 140
    assert results[0] == results[1]


def test_task_retries_do_not_affect_rows_or_counts(spark, warehouse, as_if_large):
    @F.udf("string")
    def fail_on_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return text

    payments = [{"transaction_id": f"T{n % 50}"} for n in range(200)]
    feeds = create_feed_dfs(spark, customer=[{}], payment=payments)
    feeds["payment"] = feeds["payment"].withColumn(
        "status", fail_on_first_attempt("status")
    )
    _, report = require_loaded(load_feeds(warehouse, feeds))
    assert (report.staged, report.inserted, report.quarantined) == (
        200,
        50,
        {"duplicate": 150},
    )
    assert rows(warehouse["orders"], "order_pk", "source_seq") == [
        (n, n) for n in range(1, 51)
    ]


def test_load_sorts_each_file_by_customer_key(warehouse, as_if_large):
    customers = [
        {"customer_id": f"C{n}", "email": f"{n}@shop.example"} for n in range(20)
    ]
    payments = [
        {"transaction_id": f"T{n}", "email": f"{n * 7 % 23}@shop.example"}
        for n in range(99)
    ]
    load(warehouse, customer=customers, payment=payments)
    (file,) = Path(warehouse.path).glob("orders/area=rows/*/*/*.parquet")
    keys = pq.ParquetFile(file).read()["customer_pk"].to_pylist()
    assert len(set(keys)) == 20 and keys == sorted(keys)


def test_full_records_are_shuffled_once_before_write(
    spark, warehouse, as_if_large, monkeypatch
):
    load(warehouse, customer=[{}])
    overrides = [
        {"review_id": "R1"},
        {"review_id": "R1"},
        {"customer_id": "C9"},
        {"review_id": None},
    ]
    reviews_df = create_feed_df(spark, "review", overrides).withColumn(
        "seq", F.col("seq") * 10
    )
    original_write, plans = Table.write, []

    def spy_write(self, df, **options):
        plans.append(get_physical_plan(df))
        return original_write(self, df, **options)

    monkeypatch.setattr(Table, "write", spy_write)
    for _ in range(2):
        require_loaded(load_feeds(warehouse, {"review": reviews_df}))

    assert [
        len(re.findall(r"\) Exchange\nInput .*comment#", plan)) for plan in plans
    ] == [1, 1]
    assert rows(warehouse["reviews"], "review_pk", "source_seq") == [
        (1, 10),
        (4, 40),
        (8, 40),
    ]
    assert rows(
        warehouse.table(REVIEWS).read_quarantine(), "source_seq", "rejection"
    ) == [
        (10, "duplicate"),
        *[(20, "duplicate")] * 2,
        *[(30, "unknown_customer")] * 2,
    ]
