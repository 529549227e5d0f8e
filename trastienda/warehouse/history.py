"""SCD Type 2 customer dimension, so later changes such as a new country don't restate past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import max_preceding, last_preceding, sum_preceding
from trastienda.warehouse.cleaning import clean_customers
from trastienda.warehouse.schema import (
    BIGINT,
    CUSTOMER_ATTRIBUTES,
    BOOLEAN,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
)

CUSTOMER_VERSIONS = TableSpec(
    "customer_versions",
    {
        "customer_id": TEXT,
        "version_no": INT,
        "version_seq": BIGINT,
        **CUSTOMER_ATTRIBUTES,
        "valid_from": TIMESTAMP_NTZ,
        "valid_to": TIMESTAMP_NTZ,
        "is_current": BOOLEAN,
    },
    sort_by=("customer_id", "version_no"),
)
_VERSION_KEY = ["customer_id", "version_no"]


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Build a version for each record whose attributes differ from the customer's previous record.

    Records with a null id or email are ignored. Versions are numbered from 1, and each is valid
    from its record's `received_at` until that of the next version.
    """
    valid_records = clean_customers(records).dropna(subset=["customer_id", "email"])
    states = valid_records.select(
        "customer_id",
        F.col("source_seq").alias("version_seq"),
        F.col("received_at").alias("valid_from"),
        F.struct(*CUSTOMER_ATTRIBUTES).alias("state"),
    )
    with_previous_state = last_preceding(
        states, ["customer_id"], ["version_seq"], "state", "state_before"
    )
    changes = with_previous_state.filter("state IS DISTINCT FROM state_before").drop(
        "state_before"
    )
    changes = changes.withColumn("one", F.lit(1))
    numbered = sum_preceding(
        changes, ["customer_id"], ["version_seq"], "one", "earlier"
    )
    versions = numbered.selectExpr("*", "state.*", "int(earlier + 1) AS version_no")
    end_times = numbered.selectExpr(
        "customer_id", "int(earlier) AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, _VERSION_KEY, "left").withColumn(
        "is_current", F.isnull("valid_to")
    )


def with_customer_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each order to its customer's highest version as of `order_date`, defaulting to version 1."""
    version_starts = versions.selectExpr(*_VERSION_KEY, "valid_from AS order_date")
    # Version rows have a null source_seq, so they sort before orders with the same timestamp.
    order_by = ["order_date", "source_seq"]
    events = max_preceding(
        union_by_name([orders, version_starts]),
        ["customer_id"],
        order_by,
        "version_no",
        "known",
    )
    versioned_orders = events.filter("version_no IS NULL").withColumn(
        "version_no", F.expr("nvl(known, 1)")
    )
    return lookup_join(
        versioned_orders.drop("known"),
        versions,
        _VERSION_KEY,
        "inner",
        spread_by="source_seq",
    )
