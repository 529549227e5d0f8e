"""Streaming customer and fact loads that apply the same rules as the batch job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.plans.loads import Run, prepare_fact, write_customer_upsert
from trastienda.scratch import durable
from trastienda.streaming.runtime import AVAILABLE_NOW, MAX_LOADS, Trigger, start_job
from trastienda.streaming.totals import RunningTotal
from trastienda.warehouse.cleaning import clean_customers
from trastienda.warehouse.schema import CUSTOMERS
from trastienda.warehouse.staging import FACTS, CustomerLookup, merge_customers
from trastienda.warehouse.store import Warehouse


def start_customer_upsert(
    records: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert a stream of records into the customers table, rejecting any missing an id or email."""
    table = warehouse.table(CUSTOMERS)
    rejection_expr = """CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                        WHEN email IS NULL THEN 'no_email' END AS rejection"""

    def upsert_batch(batch: DataFrame, run: Run) -> None:
        if table.has_run(run.run_id):
            return
        table.compact(MAX_LOADS)
        cleaned = clean_customers(batch.selectExpr("*", rejection_expr))
        latest = durable(merge_customers(cleaned.filter("rejection IS NULL")))
        rejected = cleaned.filter("rejection IS NOT NULL")
        write_customer_upsert(table, latest, rejected, latest.count(), run).commit(
            run.run_id
        )

    return start_job(CUSTOMERS.name, records, warehouse, upsert_batch, trigger)


def start_fact_load(
    table_name: str,
    records: DataFrame,
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    totals: Sequence[RunningTotal] = (),
    trigger: Trigger = AVAILABLE_NOW,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> StreamingQuery:
    """Append a stream of records to a fact table, deduplicating by natural key across all batches.

    Facts are joined to `customers`, which defaults to the warehouse's customers as of each batch.
    Each batch's inserted rows are then merged into the running `totals`, for dates in `period`.
    """
    fact = FACTS[table_name]
    table = warehouse.table(fact.table)

    def load_batch(batch: DataFrame, run: Run) -> None:
        if not table.has_run(run.run_id):
            table.compact(MAX_LOADS)
            lookup = CustomerLookup(
                warehouse[CUSTOMERS.name] if customers is None else customers
            )
            prepare_fact(warehouse, fact, batch, lookup, run).commit()
        for total in totals:
            inserted_count = table.report_of(run.run_id)["inserted"]
            total.fold_in(
                warehouse, table.rows_of(run.run_id), inserted_count, run, period
            )

    return start_job(table_name, records, warehouse, load_batch, trigger)
