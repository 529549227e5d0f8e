"""Tests for the input statistics that a load collects before writing."""

from __future__ import annotations

from pyspark.sql import functions as F

from trastienda.operators.frames import conform_to_schema
from trastienda.sources.feeds import PAYMENT
from trastienda.warehouse.staging import FACTS, CustomerLookup


def test_measure_returns_row_count_sequence_range_and_hot_keys(
    spark, warehouse, as_if_large
):
    payments_df = spark.range(3000).selectExpr(
        "10 + 2 * id AS seq",
        "CASE id % 3 WHEN 0 THEN 'retried' WHEN 1 THEN string(id) END AS transaction_id",
        "IF(id < 1000, ' Trade@Example.com', id || '@example.com') AS paypal_email",
    )
    feed_df = conform_to_schema(
        payments_df, {"seq": "bigint", "received_at": "timestamp_ntz", **PAYMENT.fields}
    )
    stats = FACTS["orders"].measure(feed_df, CustomerLookup(warehouse["customers"]))

    hashes = (F.xxhash64(F.lit(key)) for key in ("retried", "trade@example.com"))
    hot_id_hash, hot_email_hash = spark.range(1).select(*hashes).first()
    assert (stats.records, stats.first_seq, stats.last_seq) == (3000, 10, 6008)
    assert (list(stats.hot_ids), list(stats.hot_owners)) == (
        [hot_id_hash],
        [hot_email_hash],
    )
