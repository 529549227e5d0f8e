"""Tests for streaming/batch parity across micro-batch splits and restarts, using synthetic data."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import create_feed_dfs, create_feed_df, make_record
from tests.support import rows, settings, values
from trastienda.functions.times import Calendar
from trastienda.plans.etl import load_feeds
from trastienda.sources.feeds import FEEDS, REVIEW, read_feed_stream
from trastienda.streaming import landing, loads
from trastienda.streaming.complaints import COMPLAINTS, start_complaint_matching
from trastienda.streaming.totals import (
    CAMPAIGN_FUNNEL,
    DAILY_SALES,
    STOCK_LEVELS,
    RUNNING_TOTALS_BY_FACT,
)
from trastienda.warehouse.schema import INVENTORY_ADJUSTMENTS
from trastienda.warehouse.store import Table, Warehouse


class LandingDirectory:
    """A streaming source directory for one feed's records."""

    def __init__(self, warehouse: Warehouse, feed: str) -> None:
        self.spark = warehouse.spark
        self.feed = feed
        self.next_seq = 1
        self.folder = Path(warehouse.path).with_name(feed)
        self.folder.mkdir()

    def deliver(self, *overrides: dict) -> None:
        records_df = create_feed_df(self.spark, self.feed, overrides, self.next_seq)
        records_df.coalesce(1).write.parquet(str(self.folder / str(self.next_seq)))
        self.next_seq += len(overrides)

    def stream(self):
        return read_feed_stream(
            self.spark, str(self.folder), FEEDS[self.feed], files_per_batch=1
        )


def run_available_now(
    table_name: str, source: LandingDirectory, warehouse: Warehouse
) -> None:
    reopened = Warehouse(warehouse.spark, warehouse.path)
    totals = RUNNING_TOTALS_BY_FACT[table_name]
    loads.start_fact_load(
        table_name, source.stream(), reopened, totals=totals
    ).awaitTermination()


def run_with_commit_failure(table_name: str, job) -> None:
    """Run a job, injecting a failure just before it commits to the given table."""
    original_publish = Table.publish

    def publish_or_fail(table, commit):
        if table.spec.name == table_name:
            raise OSError("power cut")
        original_publish(table, commit)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_or_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job()


@pytest.fixture
def shop(spark, warehouse) -> Warehouse:
    load_feeds(warehouse, create_feed_dfs(spark, customer=[{}]))
    return warehouse


@pytest.mark.parametrize("dying_at", ["orders", "daily_sales"])
def test_sales_are_loaded_exactly_once_after_commit_failure(shop, dying_at):
    payments = LandingDirectory(shop, "payment")
    payments.deliver({}, {"transaction_id": "T2", "payment_date": "2099-01-01"})
    run_available_now("orders", payments, shop)

    late_payment = {
        "transaction_id": "T3",
        "amount": "5",
        "received_at": datetime(2024, 7, 1),
    }
    payments.deliver({"amount": "999"}, late_payment, {**late_payment, "amount": "999"})
    run_with_commit_failure(
        dying_at, lambda: run_available_now("orders", payments, shop)
    )
    run_available_now("orders", payments, shop)

    assert rows(shop["orders"], "order_id", "total_amount") == [
        ("T1", 10),
        ("T2", 10),
        ("T3", 5),
    ]
    assert rows(DAILY_SALES.read(shop)) == [(date(2024, 3, 5), "MXN", 2, 15, 1)]


def test_campaign_funnel_counts_each_stored_send_once(shop):
    sends = LandingDirectory(shop, "send")
    null_id_send = {"send_id": None, "campaign_id": None, "clicked": True}
    sends.deliver({"customer_id": "unknown"}, null_id_send)
    sends.deliver({"opened": True}, {"bounced": True}, null_id_send)
    run_available_now("marketing_sends", sends, shop)
    funnel = rows(
        CAMPAIGN_FUNNEL.read(shop), "campaign_id", "emails_sent", "opens", "clicks"
    )
    assert funnel == [(None, 2, 0, 2), ("M1", 1, 1, 0)]


def test_late_adjustment_is_counted_without_updating_stock_level(
    warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_LOADS", 1)
    adjustments = LandingDirectory(warehouse, "inventory")
    adjustments.deliver({"new_stock": 9})
    adjustments.deliver(
        {"adjustment_id": "same time", "new_stock": 0}, {"date": "2025-01-01"}
    )
    adjustments.deliver({"adjustment_id": None, "date": "2023-01-01", "new_stock": 50})
    run_available_now("inventory_adjustments", adjustments, warehouse)
    levels = rows(
        STOCK_LEVELS.read(warehouse), "stock_level", "adjustments", "out_of_stock"
    )
    assert levels == [(0, 3, True)]
    assert len(warehouse.table(INVENTORY_ADJUSTMENTS).head().loads) == 2


def test_extended_reporting_period_includes_later_dates(shop):
    period = Calendar(date(2023, 1, 1), date(2026, 12, 31))
    payments = LandingDirectory(shop, "payment")
    adjustments = LandingDirectory(shop, "inventory")
    payments.deliver({"payment_date": "2026-01-02"})
    adjustments.deliver(
        {}, {"adjustment_id": "A2", "date": "2026-01-02", "new_stock": 0}
    )
    for name, source in (("orders", payments), ("inventory_adjustments", adjustments)):
        query = loads.start_fact_load(
            name,
            source.stream(),
            shop,
            totals=RUNNING_TOTALS_BY_FACT[name],
            period=period,
        )
        query.awaitTermination()
    assert rows(DAILY_SALES.read(shop), "date_pk", "total_sales") == [
        (date(2026, 1, 2), 10)
    ]
    assert rows(STOCK_LEVELS.read(shop), "stock_level", "out_of_stock") == [(0, True)]


def test_customer_upsert_preserves_surrogate_key(warehouse):
    customers = LandingDirectory(warehouse, "customer")
    customers.deliver({"customer_id": "C2"}, {}, {"customer_id": None})
    loads.start_customer_upsert(customers.stream(), warehouse).awaitTermination()
    customers.deliver(
        {"customer_id": "C3"}, {"name": "Next"}, {"name": None}, {"email": None}
    )
    loads.start_customer_upsert(customers.stream(), warehouse).awaitTermination()

    columns = ("customer_pk", "customer_id", "full_name", "first_seq", "source_seq")
    assert rows(warehouse["customers"], *columns) == [
        (1, "C2", "Ana Prueba", 1, 1),
        (2, "C1", None, 2, 6),
        (3, "C3", "Ana Prueba", 4, 4),
    ]


def test_complaint_is_matched_once_regardless_of_arrival_order(warehouse):
    tickets = LandingDirectory(warehouse, "ticket")
    payments = LandingDirectory(warehouse, "payment")

    def match_complaints() -> None:
        start_complaint_matching(
            tickets.stream(), payments.stream(), warehouse
        ).awaitTermination()

    payments.deliver({})
    tickets.deliver({}, {"ticket_id": "early", "transaction_id": "T2"})
    match_complaints()
    payments.deliver(
        {"payment_id": "P2", "transaction_id": "T2"}, {"transaction_id": "T2"}
    )
    tickets.deliver(
        {},
        {"ticket_id": "just in time", "created_at": "2024-03-19T12:00:00Z"},
        {"ticket_id": "too late", "created_at": "2024-03-19T12:00:00.000001Z"},
    )
    run_with_commit_failure(COMPLAINTS.name, match_complaints)
    match_complaints()

    pairs = rows(warehouse.table(COMPLAINTS).read(), "ticket_id", "payment_id")
    assert pairs == [("K1", "P1"), ("early", "P2"), ("just in time", "P1")]


def test_each_file_is_ingested_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest() -> None:
        landing.start_file_ingest(str(landing_dir), warehouse).awaitTermination()

    (landing_dir / "reviews_1.json").write_text(json.dumps([make_record("review")] * 2))
    (landing_dir / "reviews_2.json").write_text("")
    (landing_dir / "weather.json").write_text('{"rain": true}')
    run_with_commit_failure(landing.QUARANTINED_FILES.name, ingest)
    (landing_dir / "reviews_3.json").write_text('[{"review_id": "R2"}]')
    os.utime(landing_dir / "reviews_3.json", (1e9, 1e9))
    ingest()
    (landing_dir / "reviews_4.json").write_text("")
    ingest()

    assert rows(landing.summarise_ingest(warehouse)) == [
        (None, "ok", 1, 1),
        ("review", "malformed", 2, 0),
        ("review", "missing_keys", 1, 0),
        ("review", "ok", 1, 2),
    ]
    assert values(warehouse.table(landing.raw_table(REVIEW)).read(), "record_no") == [
        1,
        2,
    ]


def test_file_arriving_mid_batch_is_counted_once(warehouse, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing zone"
    original_validate = landing.validate_files
    landing_dir.mkdir()
    (landing_dir / "reviews_1.json").write_text(json.dumps(make_record("review")))

    def create_file_and_validate(files_df):
        (landing_dir / "reviews_2.json").touch()
        return original_validate(files_df)

    monkeypatch.setattr(landing, "validate_files", create_file_and_validate)
    landing.start_file_ingest(str(landing_dir), warehouse).awaitTermination()
    (landing_dir / "reviews_2.json").write_text(json.dumps(make_record("review")))
    landing.start_file_ingest(str(landing_dir), warehouse).awaitTermination()
    assert rows(landing.summarise_ingest(warehouse)) == [("review", "ok", 2, 2)]


def test_empty_files_are_counted_once_after_source_log_compaction(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for n in range(3):
        (landing_dir / f"reviews_{n}.json").touch()
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        landing.start_file_ingest(
            str(landing_dir), warehouse, files_per_batch=1
        ).awaitTermination()
    assert rows(landing.summarise_ingest(warehouse)) == [("review", "malformed", 3, 0)]


def test_ingest_does_not_launch_a_listing_task_per_file(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    file_count = 40 + 2 * spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for n in range(file_count):
        (landing_dir / f"reviews_{n}.json").write_text(
            json.dumps(make_record("review"))
        )
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with settings(
        spark,
        {
            f"{conf_prefix}.parallelism": str(file_count),
            f"{conf_prefix}.threshold": "32",
        },
    ):
        query = landing.start_file_ingest(str(landing_dir), warehouse)
        query.awaitTermination()
        assert spark.conf.get(f"{conf_prefix}.threshold") == "32"

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < file_count
    assert rows(landing.summarise_ingest(warehouse)) == [
        ("review", "ok", file_count, file_count)
    ]
