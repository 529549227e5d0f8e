"""Flattened extracts of raw JSON files, for inspecting a delivery before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.numbers import parse_amount
from trastienda.functions.times import parse_timestamp
from trastienda.sources.feeds import CUSTOMER, PAYMENT
from trastienda.sources.json_files import read_record_text, quote_json_numbers


def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw customer records under `folder`, with file path, position and flattened address."""
    address_schema = "street string, city string, state string, country string"
    address = F.from_json(quote_json_numbers("address"), address_schema)
    return (
        read_record_text(spark, folder, CUSTOMER)
        .withColumn("address", address)
        .select(
            "path",
            "record_no",
            "customer_id",
            "name",
            "email",
            "registration_date",
            "birth_date",
            "preferred_language",
            "address.*",
        )
    )


def extract_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments under `folder`, with file path, position and parsed amounts and timestamps.

    Unparseable values become null; neither the row nor its file is dropped.
    """
    return read_record_text(spark, folder, PAYMENT).select(
        "path",
        "record_no",
        "payment_id",
        "transaction_id",
        "payment_method",
        parse_amount("amount").alias("amount"),
        "currency",
        parse_timestamp("payment_date").alias("payment_date"),
        "status",
        parse_amount("fees").alias("fees"),
        "paypal_email",
        "email",
        parse_timestamp("refund_date").alias("refund_date"),
    )
