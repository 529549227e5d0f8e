"""Data quality checks that find violating rows in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join, not_in
from trastienda.operators.ordered import last_preceding
from trastienda.reports.inventory import LEDGER_KEYS, LEDGER_ORDER


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders whose customer key matches no customer. Null keys are ignored."""
    customer_keys = customers.select("customer_pk")
    keyed_orders = orders.filter("customer_pk IS NOT NULL")
    return lookup_join(
        keyed_orders, customer_keys, ["customer_pk"], "left_anti", spread_by="order_pk"
    )


def negative_amounts(orders: DataFrame) -> DataFrame:
    """Return orders with a negative amount."""
    return orders.filter("total_amount < 0")


def critical_nulls(orders: DataFrame) -> DataFrame:
    """Return orders with a null ID or amount."""
    return orders.filter("order_id IS NULL OR total_amount IS NULL")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no orders."""
    return customers.join(
        orders.select("customer_pk").distinct(), "customer_pk", "left_anti"
    )


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return emails shared by multiple customers.

    All orders for a shared email are assigned to only one of those customers.
    """
    email_counts = customers.groupBy("email").agg(F.count("*").alias("customer_count"))
    return email_counts.filter("customer_count > 1")


def run_post_load_checks(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Run the five post-load checks and return one row per check with its violation count.

    Each check's violations are registered as the temporary view `findings_<check_name>`.
    """
    checks = {
        "orphan_orders": (orders, orphan_orders(orders, customers)),
        "negative_amounts": (orders, negative_amounts(orders)),
        "critical_nulls": (orders, critical_nulls(orders)),
        "customers_without_orders": (
            customers,
            customers_without_orders(customers, orders),
        ),
        "duplicate_emails": (customers, duplicate_emails(customers)),
    }
    counts = []
    for name, (input_df, violations) in checks.items():
        violations.createOrReplaceTempView(f"findings_{name}")
        counts.append(
            input_df.selectExpr(f"'{name}' AS check_name", "count(*) AS checked_rows")
        )
        counts.append(
            violations.selectExpr(f"'{name}' AS check_name", "count(*) AS findings")
        )
    return (
        union_by_name(counts)
        .groupBy("check_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            F.sum("findings").alias("findings"),
        )
        .withColumn("passed", F.col("findings") == 0)
    )


def find_unmatched_transactions(staged_payments: DataFrame) -> DataFrame:
    """Return transactions not loaded as orders because none of their payments matches a customer.

    Payments with a null ID or amount are ignored. Each transaction takes its attributes from its
    first remaining payment.
    """
    payment = F.struct(
        "source_seq", "payer_email", "total_amount", "currency", "order_date"
    )
    return (
        staged_payments.dropna(subset=["order_id", "total_amount"])
        .groupBy("order_id")
        .agg(
            F.min_by(payment, "source_seq").alias("first"),
            F.count("*").alias("payment_records"),
            F.count("customer_pk").alias("owned"),
        )
        .filter("owned = 0")
        .select("order_id", "first.*", "payment_records")
    )


def find_unlisted_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return reviewed products missing from `products`, using SQL NOT IN null semantics."""
    reviewed_products = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"), F.min("source_seq").alias("first_seq")
    )
    return not_in(reviewed_products, products, "product_id", spread_by="first_seq")


def find_orphan_product_keys(facts: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return each `product_pk` in `facts` that is missing from the product dimension.

    Each row includes the product ID, fact row count and first `source_seq`.
    """
    by_product = facts.filter("product_pk IS NOT NULL").groupBy(
        "product_pk", "product_id"
    )
    key_counts = by_product.agg(
        F.count("*").alias("row_count"), F.min("source_seq").alias("first_seq")
    )
    return key_counts.join(dim_products, "product_pk", "left_anti")


def find_ledger_discrepancies(adjustments: DataFrame) -> DataFrame:
    """Return stock adjustments that fail reconciliation.

    An adjustment fails if `new_stock` differs from `previous_stock + quantity_change`, or if
    `previous_stock` differs from the preceding adjustment's `new_stock`.
    """
    entries = adjustments.dropna(subset=[*LEDGER_KEYS, "adjustment_date"]).selectExpr(
        "source_seq",
        "adjustment_id",
        *LEDGER_KEYS,
        "adjustment_date",
        "bigint(new_stock) - previous_stock - quantity_change AS sum_gap",
        "previous_stock",
        # Wrap in a struct so a null stock level is carried forward instead of skipped.
        "struct(new_stock) AS level",
    )
    return (
        last_preceding(entries, LEDGER_KEYS, LEDGER_ORDER, "level", "level_before")
        .withColumn(
            "chain_gap", F.expr("bigint(previous_stock) - level_before.new_stock")
        )
        .filter("sum_gap <> 0 OR chain_gap <> 0")
        .drop("previous_stock", "level", "level_before")
    )


def verify_review_purchases(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each review's purchase verification status, based on the order it references."""
    purchases = orders.selectExpr(
        "order_id AS transaction_id", "customer_pk AS buyer_pk", "date_pk AS order_day"
    )
    verdict_sql = """CASE WHEN transaction_id IS NULL THEN 'no_transaction'
                      WHEN buyer_pk IS NULL THEN 'unknown_order'
                      WHEN buyer_pk <> customer_pk THEN 'other_customer'
                      WHEN date_pk IS NULL OR order_day IS NULL THEN 'undated'
                      WHEN date_pk < order_day THEN 'before_order'
                      ELSE 'confirmed' END AS verdict"""
    is_unsupported_claim = F.expr(
        "verified_purchase IS TRUE AND verdict <> 'confirmed'"
    )
    return (
        lookup_join(
            reviews, purchases, ["transaction_id"], "left", spread_by="source_seq"
        )
        .selectExpr("source_seq", "review_id", "verified_purchase", verdict_sql)
        .withColumn("unsupported_claim", is_unsupported_claim)
    )
