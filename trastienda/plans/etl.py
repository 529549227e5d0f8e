"""Batch ETL job that cleans one delivery and loads it into eight warehouse tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.frames import create_small_df
from trastienda.operators.joins import lookup_join
from trastienda.plans.loads import (
    LoadReport,
    PreparedLoad,
    Run,
    prepare_customers,
    prepare_fact,
    get_incoming_product_ids,
)
from trastienda.plans.star import build_star_schema, insert_new_products
from trastienda.scratch import durable
from trastienda.session import run_concurrently
from trastienda.sources.delivery import read_delivery
from trastienda.sources.feeds import CUSTOMER, Feeds, read_feeds
from trastienda.warehouse.cleaning import UNUSED_FIELDS
from trastienda.warehouse.limits import ColumnLimitError
from trastienda.warehouse.schema import CUSTOMERS, LOADED_TABLES, PRODUCT_FACTS
from trastienda.warehouse.staging import FACTS, CustomerLookup, Fact, stage_customers
from trastienda.warehouse.store import Table, Warehouse

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """table_name string, status string, extracted bigint, staged bigint,
    inserted bigint, updated bigint, duplicate bigint, rejected bigint,
    quarantined map<string,bigint>, total_rows bigint, error string"""


class LoadError(RuntimeError):
    """Raised when at least one table in a run was not loaded."""


def run_etl(
    spark: SparkSession, input_dir: str, warehouse_dir: str, run: Run | None = None
) -> list[LoadReport]:
    """Load the delivery in `input_dir` into the warehouse and return a report per table.

    An invalid delivery raises DeliveryError before anything is written. After validation, a
    table that fails to load is left unchanged while the other loads continue.
    """
    with _timed("the whole run"):
        with _timed("extracting the delivery"):
            feeds = read_delivery(spark, input_dir, skip=UNUSED_FIELDS)
        return load_feeds(Warehouse(spark, warehouse_dir), feeds, run)


def load_feeds(
    warehouse: Warehouse,
    feeds: Feeds,
    run: Run | None = None,
    scope: tuple[str, ...] = (),
) -> list[LoadReport]:
    """Load each given feed into its target table. Empty feeds are allowed.

    Customers load first. Facts then join to all stored customers using their current emails,
    and are skipped if the customer load failed. Independent tables load concurrently.

    With `scope`, the feeds contain multiple deliveries, identified by those columns and ordered
    by `seq`, and a fact joins only to customers from the same delivery.
    """
    run = run or Run()
    log.info("run %s is loading %s", run.run_id, warehouse.path)
    facts = [fact for fact in FACTS.values() if fact.feed.name in feeds]
    product_facts = [
        fact for fact in facts if run.key_products and fact.table in PRODUCT_FACTS
    ]
    dependent_facts = [fact for fact in facts if fact.link or fact in product_facts]

    def load_fact(fact: Fact, customers: CustomerLookup | None = None) -> LoadReport:
        prepare = partial(
            prepare_fact, warehouse, fact, feeds[fact.feed.name], customers, run
        )
        return _load_table(warehouse.table(fact.table), run, prepare)

    def load_dimensions_then_facts() -> list[LoadReport]:
        reports, pending_facts = [], dependent_facts
        if CUSTOMER.name in feeds:
            prepare = partial(
                prepare_customers, warehouse, feeds[CUSTOMER.name], run, scope
            )
            reports.append(_load_table(warehouse.table(CUSTOMERS), run, prepare))
            if reports[0].status != "loaded":
                reports += [
                    _skipped_report(warehouse.table(fact.table))
                    for fact in pending_facts
                    if fact.link
                ]
                pending_facts = [fact for fact in pending_facts if not fact.link]
        customers = _build_customer_lookup(warehouse, feeds, scope)
        if pending_product_facts := [
            fact for fact in pending_facts if fact in product_facts
        ]:
            ids = [
                get_incoming_product_ids(warehouse, f, feeds[f.feed.name], customers)
                for f in pending_product_facts
            ]
            insert_new_products(warehouse, ids, run)
        jobs = [partial(load_fact, fact, customers) for fact in pending_facts]
        return reports + run_concurrently(warehouse.spark, jobs)

    independent_jobs = [
        partial(load_fact, fact) for fact in facts if fact not in dependent_facts
    ]
    reports, *independent_reports = run_concurrently(
        warehouse.spark, [load_dimensions_then_facts, *independent_jobs]
    )
    reports_by_table = {
        report.table_name: report for report in (*reports, *independent_reports)
    }
    return [
        reports_by_table[spec.name]
        for spec in LOADED_TABLES
        if spec.name in reports_by_table
    ]


def load_temp_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Warehouse:
    """Load `tables` into a temporary warehouse, along with customers if any table depends on them."""
    feeds = [FACTS[name].feed for name in tables if name in FACTS]
    if any(name == CUSTOMERS.name or FACTS[name].link for name in tables):
        feeds.append(CUSTOMER)
    warehouse = Warehouse.temporary(spark)
    require_loaded(load_feeds(warehouse, read_feeds(spark, data_dir, feeds)))
    return warehouse


def open_or_load_warehouse(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Warehouse:
    """Open the warehouse in `data_dir`, or load `tables` from the feeds there into a temporary one.

    Requesting any dimension builds all dimensions from the requested facts.
    """
    if (warehouse := Warehouse(spark, data_dir)).exists():
        return warehouse
    tables_to_load = [spec.name for spec in LOADED_TABLES if spec.name in tables]
    warehouse = load_temp_warehouse(spark, data_dir, tables_to_load)
    if len(tables_to_load) < len(tables):
        build_star_schema(warehouse)
    return warehouse


def require_loaded(reports: Iterable[LoadReport]) -> list[LoadReport]:
    """Return the reports, or raise LoadError if any table was not loaded."""
    reports = list(reports)
    if errors := [
        f"{r.table_name} {r.status}: {r.error}" for r in reports if r.status != "loaded"
    ]:
        raise LoadError("; ".join(errors))
    return reports


def summarize_reports(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    """Convert a run's reports to a DataFrame with one row per table."""
    return create_small_df(spark, map(astuple, reports), _SUMMARY_SCHEMA)


def _build_customer_lookup(
    warehouse: Warehouse, feeds: Feeds, scope: tuple[str, ...]
) -> CustomerLookup:
    stored = warehouse[CUSTOMERS.name]
    if not scope:
        return CustomerLookup(stored)
    staged = stage_customers(feeds[CUSTOMER.name], scope)
    customer_keys = stored.select("customer_id", "customer_pk")
    joined = lookup_join(
        staged, customer_keys, ["customer_id"], "inner", spread_by="source_seq"
    )
    columns = [*scope, "customer_id", "customer_pk", "email", "source_seq"]
    return CustomerLookup(
        durable(joined.select(*columns)), precedence="source_seq", scope=scope
    )


def _load_table(
    table: Table, run: Run, prepare: Callable[[], PreparedLoad]
) -> LoadReport:
    name = table.spec.name
    if table.has_run(run.run_id):
        log.info("run %s has already loaded %s", run.run_id, name)
        return LoadReport(**table.report_of(run.run_id))
    try:
        with _timed(f"loading {name}"):
            return prepare().commit()
    except Exception as error:
        log.error(
            "loading %s failed: %s",
            name,
            error,
            exc_info=not isinstance(error, ColumnLimitError),
        )
        return _unchanged_report(table, "failed", str(error))


def _skipped_report(table: Table) -> LoadReport:
    log.warning("skipping %s because customers failed", table.spec.name)
    return _unchanged_report(table, "skipped", "customers failed")


def _unchanged_report(table: Table, status: str, error: str) -> LoadReport:
    return LoadReport(
        table.spec.name, status, total_rows=table.row_count(), error=error
    )


@contextmanager
def _timed(step: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    log.info("%s took %.1f s", step, time.monotonic() - start_time)
