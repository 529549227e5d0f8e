"""Join the ticket and payment streams to flag complaints raised soon after a payment."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.functions.times import parse_timestamp
from trastienda.operators.dedup import deduplicate_by_id
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import many_to_many_join, prefilter_by_keys
from trastienda.plans.loads import Run, get_existing_ids
from trastienda.session import run_concurrently
from trastienda.streaming.runtime import AVAILABLE_NOW, Trigger, append_batch, start_job
from trastienda.warehouse.schema import TEXT, TIMESTAMP_NTZ, TableSpec
from trastienda.warehouse.store import Table, Warehouse

_TIMES = ("created_at", "payment_date")

SEEN_TICKETS = TableSpec(
    "seen_tickets",
    {
        "ticket_id": TEXT,
        "transaction_id": TEXT,
        "created_at": TIMESTAMP_NTZ,
        "priority": TEXT,
    },
    natural_id="ticket_id",
    sort_by=("transaction_id",),
)
SEEN_PAYMENTS = TableSpec(
    "seen_payments",
    {
        "payment_id": TEXT,
        "transaction_id": TEXT,
        "payment_date": TIMESTAMP_NTZ,
        "payment_status": TEXT,
    },
    natural_id="payment_id",
    sort_by=("transaction_id",),
)
COMPLAINTS = TableSpec(
    "tickets_after_payment",
    {
        "ticket_id": TEXT,
        "payment_id": TEXT,
        "transaction_id": TEXT,
        "payment_date": TIMESTAMP_NTZ,
        "created_at": TIMESTAMP_NTZ,
        "priority": TEXT,
        "payment_status": TEXT,
    },
)


def start_complaint_matching(
    tickets: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    within: timedelta = timedelta(hours=336),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append tickets opened at most `within` after a matching payment to tickets_after_payment.

    Both streams are deduplicated by id, keeping the first record, and joined on `transaction_id`.
    Join state is stored in tables, so matches are found regardless of arrival order or lateness.
    """
    seen_tickets = warehouse.table(SEEN_TICKETS)
    seen_payments = warehouse.table(SEEN_PAYMENTS)

    def match_batch(batch: DataFrame, run: Run) -> None:
        batch_size = batch.count()
        state_tables = (seen_tickets, seen_payments)
        parsed = batch.withColumns({name: parse_timestamp(name) for name in _TIMES})
        jobs = [
            partial(_store_unseen_records, table, parsed, batch_size, run)
            for table in state_tables
        ]
        new_tickets, new_payments = run_concurrently(warehouse.spark, jobs)

        def prefilter(history: DataFrame, new_rows: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                history, new_rows.select("transaction_id").dropna(), batch_size
            )

        prior_tickets = seen_tickets.rows_except(run.run_id)
        matches = [
            _join_tickets_to_payments(
                new_tickets, prefilter(seen_payments.read(), new_tickets), within
            ),
            _join_tickets_to_payments(
                prefilter(prior_tickets, new_payments), new_payments, within
            ),
        ]
        append_batch(warehouse.table(COMPLAINTS), union_by_name(matches), run)

    renamed_payments = payments.withColumnRenamed("status", "payment_status")
    events = union_by_name([tickets, renamed_payments]).select(
        "seq", *COMPLAINTS.columns
    )
    return start_job(COMPLAINTS.name, events, warehouse, match_batch, trigger)


def _store_unseen_records(
    table: Table, batch: DataFrame, batch_size: int, run: Run
) -> DataFrame:
    """Append and return the first record of each id that isn't already in the state table."""
    natural_id = table.spec.natural_id
    records = batch.dropna(subset=[natural_id])
    existing_ids = get_existing_ids(table, records.select(natural_id), batch_size)
    append_batch(
        table, deduplicate_by_id(records, natural_id, "seq", existing_ids), run
    )
    return table.rows_of(run.run_id)


def _join_tickets_to_payments(
    tickets: DataFrame, payments: DataFrame, within: timedelta
) -> DataFrame:
    """Join on transaction and time bucket, so that a hot key only pairs rows close in time."""

    def time_bucket(time_col: str) -> Column:
        return F.floor(F.unix_date(F.col(time_col).cast("date")) / (within.days + 1))

    payments_df = payments.withColumn("period", time_bucket("payment_date"))
    candidate_buckets = F.array(
        time_bucket("created_at"), time_bucket("created_at") - 1
    )
    tickets_df = tickets.withColumn("period", F.explode(candidate_buckets))
    join_keys = ["transaction_id", "period"]
    candidates = many_to_many_join(
        payments_df, tickets_df, join_keys, spread_by=("payment_id", "ticket_id")
    )
    paid_at = F.col("payment_date")
    return candidates.filter(
        F.col("created_at").between(paid_at, paid_at + F.lit(within))
    )
