"""Reports on the raw payment feed, including payments that never become orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TYPE, money_sum, safe_divide
from trastienda.functions.people import payer_email
from trastienda.functions.text import normalise
from trastienda.functions.times import truncate_to_month
from trastienda.operators.dedup import last_per_key
from trastienda.warehouse.cleaning import clean_payments

# An order's final status is the first one in this list that any of its payments reports.
STATUS_PRECEDENCE = ["refunded", "completed", "cancelled", "pending", "failed"]


def summarize_payment_methods(raw_payments: DataFrame) -> DataFrame:
    """Aggregate volume, fees, success rate and refunds by month, payment method and currency.

    Payments are deduplicated to their latest record, so a refund supersedes the original payment.
    """
    latest_payments = last_per_key(
        raw_payments.filter("payment_id IS NOT NULL"), ["payment_id"], ["seq"]
    )
    status = normalise("status")
    return (
        clean_payments(latest_payments)
        .filter("order_date IS NOT NULL")
        .groupBy(
            truncate_to_month("order_date").alias("payment_month"),
            "payment_method",
            "currency",
        )
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("total_amount").alias("total_amount"),
            money_sum(F.col("fees").try_cast(MONEY_TYPE)).alias("total_fees"),
            safe_divide(F.count_if(status == "completed"), F.count("*")).alias(
                "success_rate"
            ),
            F.count_if(status == "refunded").alias("refund_count"),
        )
    )


def find_frequent_payers(
    raw_payments: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Find payer emails that account for at least `min_share` of the records with an email.

    Each task builds a fixed-size sketch, which avoids shuffling by email. Counts may be off by
    `max_error` of the total, so emails up to `2 * max_error` below `min_share` may be included.
    """
    threshold = min_share - max_error
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of the input size.
    top_k_sql = (
        f"approx_top_k(email, {math.ceil(2 / threshold)}, {math.ceil(3.5 / max_error)})"
    )
    return (
        raw_payments.select(payer_email().alias("email"))
        .filter("email <> ''")
        .selectExpr("count(*) AS total", f"{top_k_sql} AS top")
        .selectExpr("total", "inline(top) AS (payer_email, payments)")
        .filter(F.col("payments") >= threshold * F.col("total"))
        .drop("total")
    )


def resolve_final_statuses(orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Resolve each order's final status and net amount from all of its payment records.

    The warehouse stores an order's first record, which often predates a retry or refund.
    """
    precedence = F.lit(STATUS_PRECEDENCE)
    status_rank = F.nullif(
        F.array_position(precedence, normalise("status")), F.lit(0)
    ).cast("int")
    final_statuses = raw_payments.groupBy(
        F.col("transaction_id").alias("order_id")
    ).agg(
        F.count_distinct("payment_id").alias("attempts"),
        F.try_element_at(precedence, F.min(status_rank)).alias("final_status"),
    )
    is_outdated = F.isnotnull("final_status") & ~normalise("status").eqNullSafe(
        F.col("final_status")
    )
    net_amount = F.expr("IF(final_status = 'completed', total_amount, 0)")
    return orders.join(final_statuses, "order_id").select(
        "order_id",
        "customer_id",
        "total_amount",
        "currency",
        F.col("status").alias("stored_status"),
        "attempts",
        "final_status",
        is_outdated.alias("status_outdated"),
        net_amount.cast(MONEY_TYPE).alias("net_amount"),
    )
