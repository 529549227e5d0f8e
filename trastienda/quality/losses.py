"""Audit data loss caused by the load rules: rejected payments and overwritten values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import money_sum
from trastienda.functions.text import normalise
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import last_preceding
from trastienda.warehouse.cleaning import clean_customers
from trastienda.warehouse.schema import CUSTOMER_ATTRIBUTES


def compute_control_totals(classified_payments: DataFrame) -> DataFrame:
    """Count and sum payments by currency and `outcome` ('stored' or the rejection reason).

    The totals reconcile to the payment feed, and the 'stored' totals to the orders table.
    """
    outcome = F.coalesce("rejection", F.lit("stored")).alias("outcome")
    return classified_payments.groupBy("currency", outcome).agg(
        F.count("*").alias("records"), money_sum("total_amount").alias("total_amount")
    )


def find_recoverable_orders(
    unmatched_df: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Return unmatched transactions whose payer email was ever used by exactly one `customer_id`.

    Only one email is stored per customer, so payments under their other emails are otherwise lost.
    """
    unambiguous_emails = (
        customer_records.groupBy(normalise("email").alias("payer_email"))
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.max("customer_id").alias("highest"),
        )
        .filter("payer_email <> '' AND customer_id = highest")
        .drop("highest")
    )
    return lookup_join(
        unmatched_df, unambiguous_emails, ["payer_email"], "inner", "source_seq"
    ).select(
        "order_id",
        "customer_id",
        "payer_email",
        "total_amount",
        "currency",
        "order_date",
    )


def find_attribute_changes(customer_records: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between a customer's consecutive valid records.

    This reconstructs the change history, which the customers table does not retain. Values are
    cleaned and cast to strings.
    """
    string_cols = {name: F.col(name).cast("string") for name in CUSTOMER_ATTRIBUTES}
    versions = clean_customers(
        customer_records.dropna(subset=["customer_id", "email"])
    ).select(
        "customer_id",
        "source_seq",
        "received_at",
        F.struct(*(value.alias(name) for name, value in string_cols.items())).alias(
            "new"
        ),
    )
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in string_cols)
    return (
        last_preceding(versions, ["customer_id"], ["source_seq"], "new", "old")
        .filter("old <> new")
        .selectExpr(
            "*",
            f"stack({len(string_cols)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .drop("old", "new")
    )
