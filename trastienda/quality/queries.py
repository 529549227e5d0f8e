"""Data quality checks exposed as queries over a data directory.

`data_dir` is a directory of feed tables. Checks that don't need a raw feed also accept a
loaded warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.frames import union_by_name
from trastienda.plans.etl import open_or_load_warehouse
from trastienda.plans.queries import CUTOFF
from trastienda.quality import audits, checks, constraints, identity, losses, monitoring
from trastienda.quality.rules import RULE_VIOLATIONS, SHOP_RULES, Rule, RuleValidator
from trastienda.scratch import durable
from trastienda.sources.feeds import (
    CUSTOMER,
    PAYMENT,
    REVIEW,
    SEND,
    TICKET,
    read_feed,
    read_feeds,
    filter_by_arrival,
)
from trastienda.warehouse.cleaning import clean_payments
from trastienda.warehouse.dimensions import get_distinct_product_ids
from trastienda.warehouse.schema import (
    BIGINT,
    CUSTOMER_ATTRIBUTES,
    ORDERS,
    PRODUCT_FACTS,
    STAR_TABLES,
    TEXT,
    TableSpec,
)
from trastienda.warehouse.staging import FACTS, CustomerLookup
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.tables import FeedTables, open_tables, read_tables

log = logging.getLogger(__name__)

_STORED_ORDER_COLUMNS = (
    "order_pk order_id customer_pk total_amount currency order_date status source_seq"
)

UNKNOWN_CUSTOMER_QUARANTINE = TableSpec(
    "unknown_customer_quarantine",
    {
        "feed": TEXT,
        "source_seq": BIGINT,
        "natural_id": TEXT,
        "customer_id": TEXT,
        "reason": TEXT,
    },
)


def _triage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    customer_lookup = CustomerLookup(FeedTables(spark, data_dir)["customers"])
    return FACTS["orders"].triage(read_feed(spark, data_dir, PAYMENT), customer_lookup)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for record counts and amounts across all payments, stored or not."""
    return losses.compute_control_totals(_triage_payments(spark, data_dir))


def rejected_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return payments that aren't loaded as orders, with the rejection reason."""
    orders_table = Warehouse.temporary(spark).table(ORDERS)
    orders_table.append(
        _triage_payments(spark, data_dir).filter("rejection IS NOT NULL")
    )
    return orders_table.read_quarantine().selectExpr(
        "source_seq",
        "order_id AS transaction_id",
        "raw_amount",
        "payer_email",
        "rejection AS reason",
    )


def rejected_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return reviews, tickets and sends for unknown customers, with the reason."""
    feeds = read_feeds(spark, data_dir, [CUSTOMER, REVIEW, TICKET, SEND])
    quarantine = Warehouse.temporary(spark).table(UNKNOWN_CUSTOMER_QUARANTINE)
    quarantine.append(audits.find_unknown_customer_records(feeds))
    return quarantine.read()


def audit_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each feed and classify them as resends or changes."""
    return audits.find_duplicate_ids(read_feeds(spark, data_dir))


def audit_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each time column's formats, unparseable values and range of parsed values."""
    return audits.profile_time_formats(read_feeds(spark, data_dir))


def audit_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column's null, empty and padded values and maximum length."""
    return monitoring.profile_text_columns(read_feeds(spark, data_dir))


def audit_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record arrival delays by feed and month."""
    return monitoring.measure_arrival_delays(read_feeds(spark, data_dir))


def audit_delivery_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records per feed, flagging missing and unusually small or large deliveries."""
    return monitoring.check_delivery_volumes(read_feeds(spark, data_dir))


def check_unique_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed's natural key for nulls and duplicates."""
    return audits.profile_natural_ids(read_feeds(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that exceed the length or numeric range of their warehouse column."""
    return audits.find_limit_violations(read_feeds(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records that reference a customer, product or date missing from the warehouse."""
    return audits.count_orphan_keys(
        read_feeds(spark, data_dir), FeedTables(spark, data_dir)
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each unique, not-null and foreign key constraint."""
    return constraints.check_constraints(
        open_or_load_warehouse(spark, data_dir, STAR_TABLES)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five post-load checks on the stored customers and orders."""
    warehouse = open_or_load_warehouse(spark, data_dir, ["customers", "orders"])
    return checks.run_post_load_checks(warehouse["orders"], warehouse["customers"])


def dq_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that aren't loaded because their payer email matches no customer."""
    return checks.find_unmatched_transactions(
        FeedTables(spark, data_dir).staged("orders")
    )


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan orders whose payer email is an alternate email of a known customer."""
    customer_records = read_feed(spark, data_dir, CUSTOMER)
    return losses.find_recoverable_orders(
        dq_orphan_orders(spark, data_dir), customer_records
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer attribute change with its old and new values."""
    return losses.find_attribute_changes(read_feed(spark, data_dir, CUSTOMER))


def dq_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that can't be loaded as orders because they lack an ID or a parseable amount."""
    payments = checks.critical_nulls(
        clean_payments(read_feed(spark, data_dir, PAYMENT))
    )
    return payments.select(
        "source_seq", "order_id", "raw_amount", "total_amount", "payer_email"
    )


def dq_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders."""
    non_buyers = checks.customers_without_orders(
        *read_tables(spark, data_dir, "customers", "orders")
    )
    return non_buyers.select("source_seq", "customer_id", *CUSTOMER_ATTRIBUTES)


def dq_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders with a negative amount."""
    return checks.negative_amounts(*read_tables(spark, data_dir, "orders")).select(
        "order_id", "customer_id", "total_amount", "currency", "order_date", "status"
    )


def dq_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emails shared by more than one customer."""
    return checks.duplicate_emails(*read_tables(spark, data_dir, "customers"))


def dq_orphan_products(
    spark: SparkSession, data_dir: str, built_at: datetime = CUTOFF
) -> DataFrame:
    """Return reviewed products that would be missing from a product dimension built at `built_at`."""
    tables = open_tables(spark, data_dir)
    known_ids = get_distinct_product_ids(
        filter_by_arrival(tables[spec.name], before=built_at) for spec in PRODUCT_FACTS
    )
    return checks.find_unlisted_products(tables["reviews"], durable(known_ids))


def dq_stored_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders whose customer key matches no customer, e.g. after a partial restore."""
    orphans = checks.orphan_orders(*read_tables(spark, data_dir, "orders", "customers"))
    return orphans.select(_STORED_ORDER_COLUMNS.split())


def dq_stored_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders with a missing ID or amount."""
    incomplete_orders = checks.critical_nulls(*read_tables(spark, data_dir, "orders"))
    return incomplete_orders.select(_STORED_ORDER_COLUMNS.split())


def dq_orphan_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product keys in the stored fact tables that are missing from the product dimension."""
    tables = open_tables(spark, data_dir)
    return union_by_name(
        checks.find_orphan_product_keys(
            tables[spec.name], tables["dim_products"]
        ).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in PRODUCT_FACTS
    )


def apply_quality_rules(
    spark: SparkSession, data_dir: str, rules: Iterable[Rule] = SHOP_RULES
) -> DataFrame:
    """Return stored rows that violate a rule, quarantining those with error-level violations.

    Logs each rule's violation count and exposes rows without errors as accepted_<table> temp views.
    """
    rules = list(rules)
    validator = RuleValidator(open_tables(spark, data_dir), rules)
    table = Warehouse.temporary(spark).table(RULE_VIOLATIONS)
    table.append(validator.offenders())
    violations = RULE_VIOLATIONS.conform(
        union_by_name([table.read(), table.read_quarantine()])
    )
    for result in validator.report(violations).collect():
        log.info(
            "%s %s has %d offender(s)", result.severity, result.rule, result.offenders
        )
    for table_name in {rule.table for rule in rules}:
        validator.accepted(table_name).createOrReplaceTempView(f"accepted_{table_name}")
    return violations


def stock_ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock adjustments that don't reconcile internally or with the previous adjustment."""
    return checks.find_ledger_discrepancies(
        *read_tables(spark, data_dir, "inventory_adjustments")
    )


def review_purchase_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each review's verified-purchase flag against the orders."""
    return checks.verify_review_purchases(
        *read_tables(spark, data_dir, "reviews", "orders")
    )


def customer_fuzzy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs with the same birth date and a fuzzy name match."""
    return identity.find_likely_duplicates(*read_tables(spark, data_dir, "customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared emails or phone numbers."""
    return identity.cluster_identities(read_feed(spark, data_dir, CUSTOMER))
