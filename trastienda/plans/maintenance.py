"""Warehouse maintenance jobs: retry quarantined records, compact files and erase customers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.dedup import flag_duplicates
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.operators.numbering import add_row_numbers
from trastienda.plans.loads import Run, get_existing_ids
from trastienda.scratch import durable
from trastienda.session import run_concurrently
from trastienda.warehouse.schema import CUSTOMERS, ORDERS, STAR_TABLES, TableSpec
from trastienda.warehouse.staging import FACTS, CustomerLookup, Fact
from trastienda.warehouse.store import LOAD_ID, Table, Warehouse

CUSTOMER_FACTS = [fact for fact in FACTS.values() if fact.link]


def retry_quarantine(warehouse: Warehouse, run: Run | None = None) -> DataFrame:
    """Load records quarantined as 'unknown_customer' whose customer has since arrived.

    Returns each retried record with its `feed`, `source_seq`, `received_at`, `natural_id`, matched
    `customer_id` and `outcome`: 'recovered', 'duplicate' if its id has since been loaded, or
    'waiting'. Only 'waiting' records are retried on the next run. Each table's new rows and updated
    quarantine are committed atomically, and existing rows are never modified.
    """
    customers = CustomerLookup(warehouse[CUSTOMERS.name])
    jobs = [
        partial(_retry_fact, warehouse, fact, customers, run or Run())
        for fact in CUSTOMER_FACTS
    ]
    return union_by_name(run_concurrently(warehouse.spark, jobs))


def _retry_fact(
    warehouse: Warehouse, fact: Fact, customers: CustomerLookup, run: Run
) -> DataFrame:
    spec = fact.table
    table = warehouse.table(fact.table)
    quarantine = table.read_quarantine()
    loads = table.head().quarantine
    is_retryable = F.col("rejection") == "unknown_customer"
    lookup_columns = (
        ["customer_pk", "customer_id"] if spec is ORDERS else ["customer_pk"]
    )
    retryable = quarantine.filter(is_retryable).drop(*lookup_columns)

    flagged = flag_duplicates(
        customers.link(retryable, fact.link),
        claim=F.when(F.isnull("rejection"), F.col(spec.natural_id)),
        arrival="source_seq",
        taken=get_existing_ids(
            table, retryable.select(spec.natural_id), sum(loads.values())
        ),
    )
    retried = flagged.withColumn(
        "rejection", F.expr("IF(is_repeat, 'duplicate', rejection)")
    )
    # source_seq is not unique across batches, so add a unique sort column for key assignment.
    ordered = retried.orderBy("source_seq").withColumn(
        "place", F.monotonically_increasing_id()
    )
    retried = durable(ordered)

    if not retried.filter("customer_pk IS NOT NULL").isEmpty():
        key = spec.surrogate_key
        start = table.head().last_key + 1
        recovered = add_row_numbers(
            retried.filter("rejection IS NULL"), "place", key, start
        )
        still_quarantined = [
            retried.filter("rejection IS NOT NULL"),
            quarantine.filter(~is_retryable),
        ]
        rows = union_by_name(
            [spec.stamped(recovered, run.loaded_at), *still_quarantined]
        )
        table.write(rows, replacing_quarantine=loads).commit()

    outcome = F.when(is_retryable, "waiting").otherwise(
        F.nvl("rejection", F.lit("recovered"))
    )
    return retried.select(
        F.lit(fact.feed.name).alias("feed"),
        "source_seq",
        "received_at",
        F.col(spec.natural_id).alias("natural_id"),
        F.expr("IF(customer_pk IS NULL, NULL, customer_id) AS customer_id"),
        outcome.alias("outcome"),
    )


def compact(warehouse: Warehouse) -> list[str]:
    """Compact the small files from incremental loads without changing data or disrupting readers.

    In tables partitioned by month, partitions written by a single load are skipped. Returns the
    obsolete directories left in place because an earlier run wrote them; see Table.free_replaced.
    """
    tables = [warehouse.table(spec) for spec in STAR_TABLES.values()]
    jobs = [
        table.compact_months if table.spec.month else table.compact for table in tables
    ]
    run_concurrently(warehouse.spark, jobs)
    return _vacuum_tables(warehouse, STAR_TABLES.values())


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete the customers whose `customer_id` is in `requests`, along with all related rows.

    This includes quarantined rows. Facts are committed before customers, so readers never see
    orphaned facts and an interrupted job can be rerun. Returns the directories left in place
    because earlier runs wrote them. The erasure is only complete once these have been deleted.
    """
    ids = durable(requests.select("customer_id").dropna().distinct())
    facts = [fact.table for fact in CUSTOMER_FACTS]
    run_concurrently(
        warehouse.spark,
        [partial(_delete_customer_rows, warehouse.table(spec), ids) for spec in facts],
    )
    _delete_customer_rows(warehouse.table(CUSTOMERS), ids)
    return _vacuum_tables(warehouse, [*facts, CUSTOMERS])


def _delete_customer_rows(table: Table, ids: DataFrame) -> None:
    """Delete rows by `customer_id`, which facts also store, by rewriting the affected loads."""

    def join_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, ids, ["customer_id"], how, spread_by="source_seq")

    head = table.head()
    quarantine = table.read_quarantine()
    affected_loads = (
        join_ids(table.read_loads(head.loads), "left_semi").select(LOAD_ID).distinct()
    )
    loads = [load for (load,) in affected_loads.collect()]
    if not loads and join_ids(quarantine, "left_semi").isEmpty():
        return
    rows = table.read_loads(loads)
    if table.spec.upsert_key:
        # Rewrite upsert tables in full, or a rewritten old row would become its key's latest version.
        loads, rows = head.loads, table.read()
    remaining = join_ids(union_by_name([rows, quarantine]), "left_anti")
    table.write(
        remaining, replacing=loads, replacing_quarantine=head.quarantine
    ).commit()


def _vacuum_tables(warehouse: Warehouse, specs: Iterable[TableSpec]) -> list[str]:
    return [path for spec in specs for path in warehouse.table(spec).free_replaced()]
