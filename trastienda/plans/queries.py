"""Load jobs exposed as queries: each loads a directory of feed tables into a temporary warehouse.

They act as dry runs, showing what a load would do to the real warehouse. Queries that take a
`cutoff` treat the records received before it as the first batch and the rest as the second.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.numbers import money_sum
from trastienda.functions.times import (
    DEFAULT_REPORTING_PERIOD,
    Calendar,
    timestamp_literal,
)
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.plans.backfill import backfill
from trastienda.plans.etl import (
    load_feeds,
    load_temp_warehouse,
    require_loaded,
    summarize_reports,
)
from trastienda.plans.lineage import RECORD_LINEAGE, count_outcomes_by_file
from trastienda.plans.loads import LoadReport, Run, prepare_fact
from trastienda.plans.maintenance import CUSTOMER_FACTS, retry_quarantine
from trastienda.plans.star import (
    build_star_schema,
    insert_new_products,
    fill_product_keys,
    write_calendar,
)
from trastienda.reports.views import compute_control_totals, register_views
from trastienda.scratch import durable
from trastienda.sources.feeds import (
    CUSTOMER,
    PAYMENT,
    SEND,
    Feeds,
    read_feed,
    read_feeds,
    read_file_archive,
    filter_by_arrival,
)
from trastienda.warehouse.schema import (
    CUSTOMER_ATTRIBUTES,
    LOADED_TABLES,
    ORDERS,
    PRODUCT_FACTS,
    STAR_TABLES,
)
from trastienda.warehouse.staging import FACTS, match_payments
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.tables import FeedTables, open_tables

CUTOFF = datetime(2025, 7, 1)
SECOND_RUN_AT = datetime(2026, 1, 1)

_ORDER_VALUE_COLUMNS = ("total_amount", "currency", "order_date", "status")


def _load_or_raise(
    warehouse: Warehouse, feeds: Feeds, run: Run | None = None
) -> list[LoadReport]:
    return require_loaded(load_feeds(warehouse, feeds, run))


def _filter_feeds_by_arrival(
    feeds: Feeds, since: datetime | None = None, before: datetime | None = None
) -> Feeds:
    return {
        name: filter_by_arrival(records, since, before)
        for name, records in feeds.items()
    }


def _run_no(first_run_at: datetime) -> Column:
    """Return the run (1 or 2) that inserted a row, based on its `created_at` timestamp."""
    return (
        F.when(F.col("created_at") == timestamp_literal(first_run_at), 1)
        .otherwise(2)
        .alias("run_no")
    )


def _load_and_read_table(
    spark: SparkSession, data_dir: str, name: str, *hidden: str
) -> DataFrame:
    """Load one table and return it without the load metadata and `hidden` columns."""
    spec = STAR_TABLES[name]
    excluded = {
        *spec.stamps,
        "first_seq",
        "received_at",
        "drop_id",
        "product_pk",
        *hidden,
    }
    df = load_temp_warehouse(spark, data_dir, [name])[name]
    return df.select(*(column for column in spec.columns if column not in excluded))


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's first record that has an email, assigning keys in arrival order."""
    return _load_and_read_table(spark, data_dir, "customers")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each transaction's first valid payment as an order, matched to a customer by email."""
    return _load_and_read_table(spark, data_dir, "orders")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated reviews from known customers, ignoring later edits."""
    return _load_and_read_table(spark, data_dir, "reviews", "customer_id")


def load_competitor_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated competitor price snapshots, ignoring later corrections."""
    return _load_and_read_table(spark, data_dir, "competitor_pricing")


def load_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated tickets from known customers, keeping the first version of each."""
    return _load_and_read_table(spark, data_dir, "support_tickets", "customer_id")


def load_marketing_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated marketing emails sent to known customers."""
    return _load_and_read_table(spark, data_dir, "marketing_sends", "customer_id")


def load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated campaigns, splitting the target age range into its numeric bounds."""
    return _load_and_read_table(spark, data_dir, "campaigns", "target_countries")


def load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated inventory adjustments."""
    return _load_and_read_table(spark, data_dir, "inventory_adjustments")


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid payment to every customer with the same email, without deduplicating."""
    customers = FeedTables(spark, data_dir)["customers"]
    matched = match_payments(read_feed(spark, data_dir, PAYMENT), customers)
    return matched.select(
        "source_seq", "customer_id", "order_id", *_ORDER_VALUE_COLUMNS
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert a second customer batch, updating attributes but not keys or audit timestamps."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir, [CUSTOMER])
    _load_or_raise(
        warehouse, _filter_feeds_by_arrival(feeds, before=cutoff), Run(loaded_at=cutoff)
    )
    _load_or_raise(
        warehouse,
        _filter_feeds_by_arrival(feeds, since=cutoff),
        Run(loaded_at=SECOND_RUN_AT),
    )
    return warehouse["customers"].select(
        "customer_pk",
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "created_at",
        "updated_at",
        "first_seq",
        "source_seq",
    )


def append_new_orders(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    resent_since: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Append a payment batch that overlaps the previous one, inserting only new order ids."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir, [CUSTOMER, PAYMENT])
    payments = {PAYMENT.name: feeds[PAYMENT.name]}
    _load_or_raise(
        warehouse,
        {**feeds, **_filter_feeds_by_arrival(payments, before=cutoff)},
        Run(loaded_at=cutoff),
    )
    _load_or_raise(warehouse, _filter_feeds_by_arrival(payments, since=resent_since))
    return warehouse["orders"].select(
        "order_pk",
        "order_id",
        _run_no(cutoff),
        "customer_id",
        "total_amount",
        "order_date",
        "status",
        "source_seq",
    )


def etl_incremental_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load all feeds in two consecutive batches and report row counts per run and table."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    batches = [
        _filter_feeds_by_arrival(feeds, before=cutoff),
        _filter_feeds_by_arrival(feeds, since=cutoff),
    ]
    count_columns = (
        "staged",
        "inserted",
        "updated",
        "duplicate",
        "rejected",
        "total_rows",
    )
    return union_by_name(
        summarize_reports(spark, _load_or_raise(warehouse, batch)).select(
            F.lit(run_no).alias("run_no"), "table_name", *count_columns
        )
        for run_no, batch in enumerate(batches, start=1)
    )


def _get_row_keys(warehouse: Warehouse) -> DataFrame:
    """Return the natural id, `source_seq` and surrogate key of every row in the loaded tables."""
    return union_by_name(
        warehouse[spec.name].selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.natural_id} AS natural_id",
            "source_seq",
            f"{spec.surrogate_key} AS surrogate_key",
        )
        for spec in LOADED_TABLES
    )


def etl_replay_same_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a batch twice to show that keys are stable and only null-id rows are duplicated."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    _load_or_raise(warehouse, feeds)
    before = _get_row_keys(warehouse).withColumn("run_no", F.lit(1))
    replay = summarize_reports(spark, _load_or_raise(warehouse, feeds)).select(
        "table_name", "updated"
    )
    after = _get_row_keys(warehouse).withColumn("run_no", F.lit(2))

    key_counts = (
        union_by_name([before, after])
        .groupBy("table_name", "source_seq", "surrogate_key")
        .agg(
            F.expr("count_if(run_no = 1) AS first"),
            F.expr("count_if(run_no = 2) AS second"),
        )
    )
    return (
        union_by_name([key_counts, replay])
        .groupBy("table_name")
        .agg(
            F.expr("zeroifnull(sum(first)) AS rows_first"),
            F.expr("zeroifnull(sum(second)) AS rows_second"),
            F.expr("zeroifnull(sum(second - first)) AS inserted"),
            F.expr("sum(updated) AS updated"),
            F.expr("count_if(second = 0) AS keys_changed"),
        )
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run with one table written but not committed, restart it, and list every row's key."""
    interrupted = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    run = Run("nightly")
    _load_or_raise(
        interrupted,
        {name: feeds[name] for name in ("customer", "payment", "review")},
        run,
    )
    prepare_fact(
        interrupted, FACTS["competitor_pricing"], feeds["competitor"], None, run
    )

    restarted = Warehouse(spark, interrupted.path)
    _load_or_raise(restarted, read_feeds(spark, data_dir), Run("nightly"))
    return _get_row_keys(restarted).filter("natural_id IS NOT NULL")


def etl_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load year by year with column limits enforced; a violation fails only its table and year."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(spark, data_dir)
    arrival_times = union_by_name(
        records.select("received_at") for records in feeds.values()
    )
    years = arrival_times.select(F.year("received_at")).distinct().collect()
    summaries = [summarize_reports(spark, []).withColumn("run_year", F.lit(0))]
    for since, before in pairwise(
        [*sorted(datetime(year, 1, 1) for (year,) in years), None]
    ):
        reports = load_feeds(
            warehouse,
            _filter_feeds_by_arrival(feeds, since, before),
            Run(enforce_limits=True),
        )
        summaries.append(
            summarize_reports(spark, reports).withColumn("run_year", F.lit(since.year))
        )
    return union_by_name(summaries).select(
        "run_year", "table_name", "status", "inserted", "total_rows"
    )


def etl_landed_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the JSON file archive and return orders with the latest customer attributes."""
    warehouse = Warehouse.temporary(spark)
    require_loaded(backfill(warehouse, read_file_archive(spark, data_dir)))
    customers = warehouse["customers"].select("customer_pk", "email", "country")
    orders = lookup_join(
        warehouse["orders"], customers, ["customer_pk"], "inner", "order_pk"
    )
    return orders.select(
        "order_id", "drop_id", "customer_id", "email", "country", *_ORDER_VALUE_COLUMNS
    )


def audit_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the archive and count inserts, updates, duplicates and rejections per file."""
    warehouse = Warehouse.temporary(spark)
    archive = read_file_archive(spark, data_dir)
    backfill(warehouse, archive, trace=True)
    return count_outcomes_by_file(archive, warehouse.table(RECORD_LINEAGE).read())


def retry_quarantined_records(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load two batches, then retry every record quarantined for an unknown customer."""
    warehouse = Warehouse.temporary(spark)
    feeds = read_feeds(
        spark, data_dir, [CUSTOMER, *(fact.feed for fact in CUSTOMER_FACTS)]
    )
    _load_or_raise(warehouse, _filter_feeds_by_arrival(feeds, before=cutoff))
    _load_or_raise(warehouse, _filter_feeds_by_arrival(feeds, since=cutoff))
    run_no = (
        F.when(F.col("received_at") < timestamp_literal(cutoff), 1)
        .otherwise(2)
        .alias("run_no")
    )
    retried = retry_quarantine(warehouse)
    return retried.select(
        "feed", "source_seq", "natural_id", run_no, "customer_id", "outcome"
    )


def views_follow_loads(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Register the views once and query their control totals before and after each of two loads."""
    warehouse = Warehouse.temporary(spark)
    product_facts = [spec.name for spec in PRODUCT_FACTS]
    required_feeds = [
        CUSTOMER,
        PAYMENT,
        SEND,
        *(FACTS[name].feed for name in product_facts),
    ]
    feeds = read_feeds(spark, data_dir, required_feeds)
    write_calendar(warehouse)
    register_views(warehouse)

    totals = [durable(compute_control_totals(spark))]
    for batch in (
        _filter_feeds_by_arrival(feeds, before=cutoff),
        _filter_feeds_by_arrival(feeds, since=cutoff),
    ):
        _load_or_raise(warehouse, batch)
        insert_new_products(warehouse, [warehouse[name] for name in product_facts])
        totals.append(durable(compute_control_totals(spark)))
    return union_by_name(
        df.selectExpr(f"{run_no} AS run_no", "*") for run_no, df in enumerate(totals)
    )


def write_orders_by_month(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write orders to monthly partitions in two batches, then read back and aggregate by month."""
    orders = durable(open_tables(spark, data_dir)["orders"])
    table = Warehouse.temporary(spark).table(ORDERS)
    table.append(ORDERS.stamped(filter_by_arrival(orders, before=cutoff), cutoff))
    table.append(
        ORDERS.stamped(filter_by_arrival(orders, since=cutoff), Run().loaded_at)
    )
    return (
        table.read()
        .groupBy("order_month")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(_run_no(cutoff) == 2).alias("added_orders"),
            money_sum("total_amount").alias("total_sales"),
            F.count_distinct("customer_pk").alias("customers"),
        )
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Build all eleven tables and count total rows, rows in `period` and rows with product keys."""
    warehouse, run = Warehouse.temporary(spark), Run()
    warehouse.create_tables()
    _load_or_raise(warehouse, read_feeds(spark, data_dir), run)
    build_star_schema(warehouse, run, period)

    not_applicable = F.lit(None).cast("bigint")
    counts = []
    for name, spec in STAR_TABLES.items():
        date_key = spec.main_date_key
        in_period_count = (
            F.count_if(period.contains(date_key)) if date_key else not_applicable
        )
        product_key_count = (
            F.count("product_pk") if spec in PRODUCT_FACTS else not_applicable
        )
        counts.append(
            warehouse[name].agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                in_period_count.alias("calendar_rows"),
                product_key_count.alias("product_rows"),
            )
        )
    return union_by_name(counts)


def build_dim_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the product tables from facts before `cutoff`, then add new products from all facts."""
    warehouse = Warehouse.temporary(spark)
    tables = open_tables(spark, data_dir)
    product_refs = union_by_name(
        tables[spec.name].select("product_id", "received_at") for spec in PRODUCT_FACTS
    )
    earliest = F.min("received_at").alias("received_at")
    first_seen = durable(product_refs.groupBy("product_id").agg(earliest))
    insert_new_products(
        warehouse, [filter_by_arrival(first_seen, before=cutoff)], Run(loaded_at=cutoff)
    )
    insert_new_products(warehouse, [first_seen])
    products = warehouse["dim_products"].select("*", _run_no(cutoff))
    return products.drop("created_at", "updated_at").orderBy("product_pk")


def build_dim_date(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Write the date dimension and count the fact tables' references to each date."""
    warehouse = Warehouse.temporary(spark)
    tables = open_tables(spark, data_dir)
    write_calendar(warehouse, period)
    date_keys = union_by_name(
        tables[spec.name].select(F.explode(F.array(*spec.date_keys)).alias("date_pk"))
        for spec in LOADED_TABLES
        if spec.date_keys
    )
    ref_counts = date_keys.groupBy("date_pk").agg(F.count("*").alias("key_references"))
    return (
        warehouse["dim_date"]
        .join(ref_counts, "date_pk", "left")
        .fillna({"key_references": 0})
    )


def attach_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product keys, backfill them in the three product facts, and list each row's key."""
    names = [spec.name for spec in PRODUCT_FACTS]
    warehouse = load_temp_warehouse(spark, data_dir, names)
    insert_new_products(warehouse, [warehouse[name] for name in names])
    fill_product_keys(warehouse)
    columns = ("source_seq", "product_id", "product_pk")
    return union_by_name(
        warehouse[name].select(F.lit(name).alias("table_name"), *columns)
        for name in names
    )
