"""Pre-load audits of raw feeds, run before deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import extract_date, parse_date, parse_timestamp
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join, prefilter_by_keys
from trastienda.quality.constraints import ForeignKey, check_foreign_keys, profile_key
from trastienda.scratch import durable
from trastienda.sources.feeds import FEEDS, Feeds
from trastienda.warehouse.limits import limit_breaches
from trastienda.warehouse.tables import Tables

# For each feed, maps its foreign key fields to the dimension whose natural id they reference.
FEED_FOREIGN_KEYS = {
    "payment": {"payment_date": "dim_date"},
    "review": {
        "customer_id": "customers",
        "product_id": "products",
        "review_date": "dim_date",
    },
    "competitor": {"our_product_id": "products"},
    "inventory": {"product_id": "products", "date": "dim_date"},
    "ticket": {"customer_id": "customers", "created_at": "dim_date"},
    "send": {
        "customer_id": "customers",
        "sent_date": "dim_date",
        "open_date": "dim_date",
    },
    "campaign": {"start_date": "dim_date", "end_date": "dim_date"},
}
_DIMENSION_IDS = {
    "customers": "customer_id",
    "products": "product_id",
    "dim_date": "date_pk",
}


def profile_natural_ids(feeds: Feeds) -> DataFrame:
    """Count each feed's null, distinct and duplicated natural ids, and its extra duplicate rows."""
    return union_by_name(
        profile_key(records, FEEDS[name].natural_id).select(
            F.lit(FEEDS[name].table_name).alias("table_name"), "*"
        )
        for name, records in feeds.items()
    )


def find_duplicate_ids(feeds: Feeds) -> DataFrame:
    """Return records that duplicate an earlier natural id, flagging exact copies of the first.

    A duplicate that isn't `identical` contains changes that are lost when only the first is loaded.
    """
    keys = ["feed", "natural_id"]
    feed_dfs = [
        records.select(
            F.lit(name).alias("feed"),
            F.col(FEEDS[name].natural_id).alias("natural_id"),
            F.col("seq").alias("source_seq"),
            extract_date("received_at").alias("day"),
            F.struct(*FEEDS[name].fields).alias("content"),
        ).filter("natural_id IS NOT NULL")
        for name, records in feeds.items()
    ]
    duplicate_keys = durable(
        union_by_name(records.drop("content") for records in feed_dfs)
        .groupBy(*keys)
        .agg(F.min("source_seq").alias("first_seq"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    ids = duplicate_keys.select("natural_id")
    id_count = duplicate_keys.count()

    # Compare SHA-256 digests instead of full records to avoid shuffling long text fields.
    digest = F.unhex(F.sha2(F.to_json("content"), 256))
    candidates = (prefilter_by_keys(records, ids, id_count) for records in feed_dfs)
    hashed = union_by_name(
        records.withColumn("content", digest) for records in candidates
    )
    occurrences = durable(
        lookup_join(hashed, duplicate_keys, keys, "inner", spread_by="source_seq")
    )
    first_struct = F.struct("day", "content").alias("first")
    originals = occurrences.filter("source_seq = first_seq").select(*keys, first_struct)
    duplicates = occurrences.filter("source_seq > first_seq")
    return lookup_join(
        duplicates, originals, keys, "inner", spread_by="source_seq"
    ).selectExpr(
        "feed",
        "source_seq",
        "natural_id",
        "first_seq",
        "content = first.content AS identical",
        "datediff(day, first.day) AS days_later",
    )


def profile_time_formats(feeds: Feeds) -> DataFrame:
    """Count each time field's values by format, with the earliest and latest parsed timestamps."""
    raw_values = union_by_name(
        records.unpivot(
            [], list(FEEDS[name].time_fields), "column_name", "text"
        ).withColumn("table_name", F.lit(FEEDS[name].table_name))
        for name, records in feeds.items()
    )
    format_expr = r"""CASE WHEN text IS NULL THEN 'missing'
                     WHEN time IS NULL THEN 'invalid'
                     WHEN contains(text, '/') THEN 'day_first'
                     WHEN text RLIKE r'(Z|[+-]\d\d:\d\d)$' THEN 'iso_zoned'
                     ELSE 'iso_plain' END"""
    return (
        raw_values.withColumn("time", parse_timestamp("text"))
        .groupBy("table_name", "column_name", F.expr(format_expr).alias("shape"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def find_limit_violations(feeds: Feeds) -> DataFrame:
    """Return one row per value that is too long or too large for its warehouse column."""
    return union_by_name(
        records.select(
            F.lit(FEEDS[name].table_name).alias("table_name"),
            F.col("seq").alias("source_seq"),
            F.inline(limit_breaches(FEEDS[name])),
        )
        for name, records in feeds.items()
    )


def count_orphan_keys(feeds: Feeds, tables: Tables) -> DataFrame:
    """For each customer, product and day that the feeds point to, how often it doesn't exist."""
    foreign_keys, child_tables = [], {}
    for name, parents in FEED_FOREIGN_KEYS.items():
        table_name = FEEDS[name].table_name
        date_columns: dict[str, Column] = {
            field: parse_date(field)
            for field, parent in parents.items()
            if parent == "dim_date"
        }
        child_tables[table_name] = feeds[name].withColumns(date_columns)
        foreign_keys += [
            ForeignKey(table_name, field, parent, _DIMENSION_IDS[parent])
            for field, parent in parents.items()
        ]
    dimensions = {name: tables[name] for name in _DIMENSION_IDS}
    return check_foreign_keys({**child_tables, **dimensions}, foreign_keys)


def find_unknown_customer_records(feeds: Feeds) -> DataFrame:
    """Return the reviews, tickets and sends a load would reject for an unknown customer, and why.

    'customer_dropped' means that the customer appears in the feed, but never with an email.
    """
    customers = (
        feeds["customer"]
        .groupBy("customer_id")
        .agg((F.count("email") > 0).alias("is_stored"))
    )
    records = union_by_name(
        feeds[name].selectExpr(
            f"'{name}' AS feed",
            "seq AS source_seq",
            f"{FEEDS[name].natural_id} AS natural_id",
            "customer_id",
        )
        for name in ("review", "ticket", "send")
    )
    reason = """CASE WHEN customer_id IS NULL THEN 'missing_id'
                     WHEN NOT is_stored THEN 'customer_dropped'
                     ELSE 'unknown_id' END AS reason"""
    return (
        lookup_join(records, customers, ["customer_id"], "left", spread_by="source_seq")
        .filter("is_stored IS NOT TRUE")
        .selectExpr(*records.columns, reason)
    )
