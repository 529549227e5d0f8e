"""Load a single table: upsert customers, or append new rows to a fact table.

A load writes all of its data first and is committed in a separate step. Every record ends up
either in the table or in its quarantine. Ids and sequence numbers are read in an extra pass before
the load, so the input should come from Parquet rather than from an expensive computation.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trastienda.operators.dedup import deduplicate_by_id
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import prefilter_by_keys
from trastienda.operators.numbering import add_row_numbers
from trastienda.scratch import durable
from trastienda.sources.feeds import CUSTOMER
from trastienda.warehouse.dimensions import with_product_keys
from trastienda.warehouse.limits import enforce_column_limits, with_limit_violations
from trastienda.warehouse.schema import CUSTOMERS, DIM_PRODUCTS, PRODUCT_FACTS
from trastienda.warehouse.staging import (
    REJECTION_REASONS,
    CustomerLookup,
    DeliveryStats,
    Fact,
    merge_customers,
    stage_customers,
    flag_rejected_customers,
)
from trastienda.warehouse.store import PendingLoad, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The id and settings of a single job run.

    Attributes:
        run_id: A job restarted with the same id skips the tables it has already committed.
        loaded_at: Timestamp written to the audit columns.
        enforce_limits: Whether a column limit violation fails the table's load.
        key_products: Whether to update the product dimension first, so that facts are written with
            their product keys and don't need to be rewritten later.
        batch_id: Micro-batch id, for streaming runs.
    """

    run_id: str = field(default_factory=lambda: uuid4().hex)
    loaded_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    enforce_limits: bool = False
    key_products: bool = False
    batch_id: int | None = None


@dataclass(frozen=True)
class LoadReport:
    """Status and row counts of a table load. staged = inserted + updated + duplicate + rejected.

    Attributes:
        status: 'loaded', 'failed', or 'skipped' if the customer load failed.
        extracted: Number of input records.
        staged: Row count after cleaning. A payment produces one row per matching customer.
        duplicate: Staged rows with the same natural id as an earlier or existing row.
        rejected: Staged rows whose customer is unknown.
        quarantined: Counts of records quarantined before or after staging, by reason.
        total_rows: Row count of the table after the load.
    """

    table_name: str
    status: str = "loaded"
    extracted: int = 0
    staged: int = 0
    inserted: int = 0
    updated: int = 0
    duplicate: int = 0
    rejected: int = 0
    quarantined: Mapping[str, int] = field(default_factory=dict)
    total_rows: int = 0
    error: str | None = None


@dataclass(frozen=True)
class PreparedLoad:
    """A load that is written but not committed."""

    run: Run
    report: LoadReport
    rows: PendingLoad

    def commit(self) -> LoadReport:
        """Commit the load along with its report."""
        self.rows.commit(self.run.run_id, asdict(self.report))
        log.info("%s", self.report)
        return self.report


def prepare_customers(
    warehouse: Warehouse, records: DataFrame, run: Run, scope: tuple[str, ...] = ()
) -> PreparedLoad:
    """Clean a batch of customer records and write the upsert without committing it.

    If `scope` is given, its columns identify separate batches within `records`, and the result is
    equivalent to loading those batches sequentially.
    """
    table = warehouse.table(CUSTOMERS)
    if run.enforce_limits:
        enforce_column_limits(
            stage_customers(with_limit_violations(records, CUSTOMER), scope)
        )

    observation = Observation()
    flagged = table.storable(flag_rejected_customers(records, scope))
    flagged = durable(flagged.observe(observation, F.expr("count(*) AS records")))
    staged = flagged.filter("rejection IS NULL")
    extracted = observation.get["records"]
    deduplicated = durable(merge_customers(staged)) if scope else staged
    rejected = flagged.filter("rejection IS NOT NULL")
    pending = write_customer_upsert(table, deduplicated, rejected, extracted, run)

    staged_count = extracted - pending.quarantined
    inserted = pending.counts["inserted"]
    report = LoadReport(
        CUSTOMERS.name,
        extracted=extracted,
        staged=staged_count,
        inserted=inserted,
        updated=staged_count - inserted,
        quarantined=_get_quarantine_counts(pending),
        total_rows=table.row_count() + inserted,
    )
    return PreparedLoad(run, report, pending)


def write_customer_upsert(
    table: Table,
    customers: DataFrame,
    rejected: DataFrame,
    max_customers: int,
    run: Run,
) -> PendingLoad:
    """Upsert cleaned `customers` (one row per id) into the table and quarantine `rejected`.

    For an existing id, all attributes are overwritten, even with nulls, while the surrogate key and
    audit timestamps are preserved. New and null ids are inserted. Keys are assigned in `first_seq`
    order, starting after the table's last key. Only the incoming customers are written.
    """
    last_key = table.head().last_key
    keyed = add_row_numbers(customers, "first_seq", "customer_pk", start=last_key + 1)
    merged = incoming = CUSTOMERS.stamped(keyed, run.loaded_at)
    if table.head().loads:
        merged = merge_customers(table.versions_of(durable(incoming), max_customers))
    counts = [
        F.expr(f"count_if(customer_pk > {last_key}) AS inserted"),
        *_rejection_count_exprs(),
    ]
    return table.write(union_by_name([merged, rejected]), counts=counts)


def prepare_fact(
    warehouse: Warehouse,
    fact: Fact,
    records: DataFrame,
    customers: CustomerLookup | None,
    run: Run,
) -> PreparedLoad:
    """Clean a batch and write the rows whose natural id is null or new, without committing.

    Existing rows are never modified. All other records are quarantined with a rejection reason.
    """
    spec = fact.table
    table = warehouse.table(fact.table)
    if run.enforce_limits:
        violations = with_limit_violations(records, fact.feed).filter(
            "size(breaches) > 0"
        )
        enforce_column_limits(
            fact.stage(violations, customers).filter("rejection IS NULL")
        )

    stats = fact.measure(records, customers)
    existing_ids = get_existing_ids(
        table, records.select(fact.feed.natural_id), stats.records
    )
    keyed = _assign_surrogate_keys(
        fact,
        fact.triage(records, customers, existing_ids, stats),
        table,
        records,
        stats,
    )
    if run.key_products and spec in PRODUCT_FACTS:
        keyed = with_product_keys(keyed, warehouse[DIM_PRODUCTS.name])
    key_if_valid = F.when(F.isnull("rejection"), F.col(spec.surrogate_key))
    pending = table.write(
        spec.stamped(keyed, run.loaded_at).withColumn(spec.surrogate_key, key_if_valid),
        counts=[
            F.expr("sum(staged_rows) AS staged"),
            F.expr("sum(IF(rejection <> 'duplicate', staged_rows, 0)) AS rejected"),
            *_rejection_count_exprs(),
        ],
        weights=["staged_rows"],
        many_rejected=existing_ids is not None,
    )

    staged = pending.counts["staged"]
    rejected = pending.counts["rejected"]
    report = LoadReport(
        spec.name,
        extracted=stats.records,
        staged=staged,
        inserted=pending.row_count,
        duplicate=staged - rejected - pending.row_count,
        rejected=rejected,
        quarantined=_get_quarantine_counts(pending),
        total_rows=table.row_count() + pending.row_count,
    )
    return PreparedLoad(run, report, pending)


def get_incoming_product_ids(
    warehouse: Warehouse, fact: Fact, records: DataFrame, customers: CustomerLookup
) -> DataFrame:
    """Return the `product_id` of each row `prepare_fact` would insert, reading only id columns."""
    incoming_ids = records.select(fact.feed.natural_id)
    spec = fact.table
    existing_ids = get_existing_ids(
        warehouse.table(spec), incoming_ids, records.count()
    )
    valid = fact.stage(records, customers).filter("rejection IS NULL")
    return deduplicate_by_id(valid, spec.natural_id, "source_seq", existing_ids).select(
        "product_id"
    )


def get_existing_ids(
    table: Table, incoming_ids: DataFrame, max_incoming: int
) -> DataFrame | None:
    """Return the table's natural ids prefiltered by `incoming_ids`, or None if the table is empty.

    The result may include other stored ids. For a small batch, the id column is scanned without a
    shuffle.
    """
    if not table.head().loads:
        return None
    natural_id = table.spec.natural_id
    existing_ids = table.read().select(natural_id)
    return prefilter_by_keys(existing_ids, incoming_ids.toDF(natural_id), max_incoming)


def _rejection_count_exprs() -> list[Column]:
    return [
        F.expr(f"count_if(rejection = '{reason}') AS {reason}")
        for reason in REJECTION_REASONS
    ]


def _get_quarantine_counts(pending: PendingLoad) -> dict[str, int]:
    return {
        reason: pending.counts[reason]
        for reason in REJECTION_REASONS
        if pending.counts[reason]
    }


def _assign_surrogate_keys(
    fact: Fact,
    flagged: DataFrame,
    table: Table,
    records: DataFrame,
    stats: DeliveryStats,
) -> DataFrame:
    """Assign one surrogate key per record in arrival order, starting after the table's last key.

    Rejected records also consume keys, as with a database sequence. If the sequence numbers are
    contiguous, as in a batch of JSON files, adding an offset gives the same keys without a shuffle.
    Otherwise validation runs on the id columns only, and the full records are shuffled once to
    assign keys and join the validation results.
    """
    key = table.spec.surrogate_key
    start = table.head().last_key + 1
    if stats.last_seq - stats.first_seq < max(stats.records, 1):
        return flagged.withColumn(key, F.col("source_seq") - stats.first_seq + start)
    source_seqs = records.selectExpr("seq AS source_seq")
    validation_results = fact.verdicts(flagged)
    keyed = add_row_numbers(
        fact.clean(records), "source_seq", key, start, source_seqs, validation_results
    )
    return table.spec.with_date_keys(keyed).fillna({"staged_rows": 1})
