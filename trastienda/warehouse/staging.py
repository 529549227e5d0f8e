"""Validate and deduplicate cleaned records, and resolve their customer keys.

Staging flags an invalid record with a `rejection` reason rather than dropping it, so that a
load can account for every input record.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.dedup import deduplicate_by_id, first_per_key, flag_duplicates
from trastienda.operators.joins import (
    KeySketch,
    hot_keys,
    lookup_join,
    many_to_many_join,
)
from trastienda.operators.sizes import has_small_input
from trastienda.sources import feeds
from trastienda.warehouse import cleaning, schema

# All reasons for which a record can be rejected.
REJECTION_REASONS = (
    "missing_order_id",
    "bad_amount",
    "no_email",
    "missing_customer_id",
    "unknown_customer",
    "duplicate",
)
_BY_EMAIL, _BY_ID = "payer_email", "customer_id"


def stage_customers(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Drop records without an email, then return the first per `customer_id`, cleaned.

    Null ids are treated as one id. With `scope`, records are deduplicated separately for each
    combination of values in those columns.
    """
    with_email = records.filter("email IS NOT NULL")
    deduplicated = first_per_key(with_email, [*scope, "customer_id"], ["seq"])
    return cleaning.clean_customers(deduplicated)


def flag_rejected_customers(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Clean all customer records and set `rejection` on those that `stage_customers` drops."""
    flagged = flag_duplicates(
        cleaning.clean_customers(records),
        claim=F.when(F.isnotnull("email"), F.struct(*scope, "customer_id")),
        arrival="source_seq",
        hot=bool(hot_keys(records, ["customer_id"])),
    )
    rejection = (
        "CASE WHEN email IS NULL THEN 'no_email' WHEN is_repeat THEN 'duplicate' END"
    )
    return flagged.withColumn("rejection", F.expr(rejection))


def merge_customers(versions: DataFrame) -> DataFrame:
    """Merge customer rows as if upserted in surrogate key order, falling back to arrival order.

    Each id keeps the surrogate key, `first_seq` and audit timestamps of its first row, and takes
    all other values from its last. Rows with a null id are never merged, so all are retained.
    """
    immutable_cols = [
        "customer_pk",
        "customer_id",
        "first_seq",
        *schema.CUSTOMERS.stamps,
    ]
    mutable_cols = [
        name for name in schema.CUSTOMERS.columns if name not in immutable_cols
    ]
    order_key = F.coalesce("customer_pk", "source_seq")
    return (
        schema.CUSTOMERS.conform(versions)
        .groupBy("customer_id", F.when(F.isnull("customer_id"), order_key))
        .agg(
            F.min_by(F.struct(*immutable_cols), order_key).alias("first"),
            F.max_by(F.struct(*mutable_cols), order_key).alias("last"),
        )
        .select("first.*", "last.*")
    )


@dataclass(frozen=True)
class CustomerLookup:
    """Customer dimension lookup that resolves the customer keys of fact rows.

    Attributes:
        customers: Rows with `customer_pk`, `customer_id` and `email`.
        precedence: Tie-breaker column for customers that share an email; the lowest value wins.
        scope: Additional join keys between facts and customers.
        hot: The facts' hot customer join keys, if already computed.
    """

    customers: DataFrame
    precedence: str = "customer_pk"
    scope: tuple[str, ...] = ()
    hot: Mapping[int, int] | None = None

    def link(self, facts: DataFrame, join_key: str) -> DataFrame:
        """Join cleaned facts to customers on `join_key`, either `payer_email` or `customer_id`."""
        return (
            self.link_by_email(facts)
            if join_key == _BY_EMAIL
            else self.link_by_id(facts)
        )

    def link_by_email(self, payments: DataFrame) -> DataFrame:
        """Join cleaned payments to customers by email, flagging invalid and unmatched rows.

        For a valid payment, `staged_rows` is the number of customers with its email, although the
        join itself doesn't fan out.
        """
        email_lookup = (
            self.customers.filter("customer_id IS NOT NULL")
            .groupBy(*self.scope, F.col("email").alias("payer_email"))
            .agg(
                F.min_by("customer_pk", self.precedence).alias("customer_pk"),
                F.min_by("customer_id", self.precedence).alias("customer_id"),
                F.count("*").alias("matching"),
            )
        )
        rejection = """CASE WHEN order_id IS NULL THEN 'missing_order_id'
                            WHEN total_amount IS NULL THEN 'bad_amount'
                            WHEN payer_email IS NULL THEN 'no_email' END"""
        validated = payments.withColumn("rejection", F.expr(rejection))
        join_keys = [*self.scope, "payer_email"]
        joined = lookup_join(
            validated, email_lookup, join_keys, "left", "source_seq", self.hot
        )
        unmatched_reason = F.when(F.isnull("customer_pk"), "unknown_customer")
        flagged = joined.withColumn(
            "rejection", F.coalesce("rejection", unmatched_reason)
        )
        return flagged.withColumn(
            "staged_rows", F.expr("IF(rejection IS NULL, matching, 0)")
        )

    def link_by_id(self, facts: DataFrame) -> DataFrame:
        """Look up `customer_pk` by exact `customer_id` match, flagging missing and unknown ids."""
        join_keys = [*self.scope, "customer_id"]
        key_map = self.customers.filter("customer_id IS NOT NULL").select(
            *join_keys, "customer_pk"
        )
        rejection = """CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                            WHEN customer_pk IS NULL THEN 'unknown_customer' END"""
        joined = lookup_join(facts, key_map, join_keys, "left", "source_seq", self.hot)
        return joined.withColumn("rejection", F.expr(rejection))


@dataclass(frozen=True)
class DeliveryStats:
    """Record count, sequence number range and hot keys of a delivery."""

    records: int
    first_seq: int
    last_seq: int
    hot_ids: Mapping[int, int] = field(default_factory=dict)
    hot_owners: Mapping[int, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Fact:
    """An append-only fact table and the staging logic for its feed.

    `link` names the cleaned column used as the customer join key, if there is one.
    """

    table: schema.TableSpec
    feed: feeds.Feed
    clean: Callable[[DataFrame], DataFrame]
    link: str | None = None

    def measure(
        self, records: DataFrame, customers: CustomerLookup | None
    ) -> DeliveryStats:
        """Compute the statistics needed before a load, in one pass over the key columns."""
        natural_id, hashes = self.table.natural_id, {}
        if not has_small_input(records):
            hashes["hot_ids"] = F.when(F.isnotnull(natural_id), F.xxhash64(natural_id))
            if self.link:
                hashes["hot_owners"] = F.xxhash64(*customers.scope, self.link)
        sketch = KeySketch(records.sparkSession)
        aggs = (
            F.count("*"),
            F.zeroifnull(F.min("source_seq")),
            F.zeroifnull(F.max("source_seq")),
        )
        rows = (
            self.clean(records) if hashes else records.selectExpr("seq AS source_seq")
        )
        count, first, last, *sketches = rows.agg(
            *aggs, *map(sketch.of, hashes.values())
        ).first()
        return DeliveryStats(
            count, first, last, **dict(zip(hashes, map(sketch.hot_keys, sketches)))
        )

    def stage(self, records: DataFrame, customers: CustomerLookup | None) -> DataFrame:
        """Clean all records and join them to customers, setting `rejection` on invalid ones.

        `staged_rows` is the record's contribution to the staged row count in the load report.
        """
        rows = self.table.with_date_keys(self.clean(records))
        rows = rows.selectExpr("*", "string(NULL) AS rejection", "1 AS staged_rows")
        return customers.link(rows, self.link) if self.link else rows

    def winners(self, staged: DataFrame) -> DataFrame:
        """Deduplicate valid rows, keeping the first per natural id and all rows with a null id."""
        return deduplicate_by_id(
            staged.filter("rejection IS NULL"), self.table.natural_id, "source_seq"
        )

    def triage(
        self,
        records: DataFrame,
        customers: CustomerLookup | None,
        existing_ids: DataFrame | None = None,
        stats: DeliveryStats | None = None,
    ) -> DataFrame:
        """Stage records, flagging valid rows with a repeated or existing id as 'duplicate'."""
        stats = stats or self.measure(records, customers)
        flagged = flag_duplicates(
            self.stage(records, customers and replace(customers, hot=stats.hot_owners)),
            claim=F.when(F.isnull("rejection"), F.col(self.table.natural_id)),
            arrival="source_seq",
            taken=existing_ids,
            hot=bool(stats.hot_ids),
        )
        return flagged.withColumn(
            "rejection", F.expr("IF(is_repeat, 'duplicate', rejection)")
        )

    def verdicts(self, flagged: DataFrame) -> DataFrame:
        """Select the `triage` results by `source_seq`, for rows with a customer or a rejection."""
        if not self.link:
            return flagged.filter("is_repeat").select(
                "source_seq", "rejection", "staged_rows"
            )
        key_cols = (
            ["customer_pk", "customer_id"]
            if self.link == _BY_EMAIL
            else ["customer_pk"]
        )
        return flagged.select("source_seq", "rejection", "staged_rows", *key_cols)


FACTS = {
    fact.table.name: fact
    for fact in (
        Fact(schema.ORDERS, feeds.PAYMENT, cleaning.clean_payments, _BY_EMAIL),
        Fact(schema.REVIEWS, feeds.REVIEW, cleaning.clean_reviews, _BY_ID),
        Fact(schema.COMPETITOR_PRICING, feeds.COMPETITOR, cleaning.clean_snapshots),
        Fact(schema.SUPPORT_TICKETS, feeds.TICKET, cleaning.clean_tickets, _BY_ID),
        Fact(schema.MARKETING_SENDS, feeds.SEND, cleaning.clean_sends, _BY_ID),
        Fact(schema.CAMPAIGNS, feeds.CAMPAIGN, cleaning.clean_campaigns),
        Fact(schema.INVENTORY_ADJUSTMENTS, feeds.INVENTORY, cleaning.clean_adjustments),
    )
}


def match_payments(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each valid payment to every customer with its email, without deduplicating.

    Loads never build these pairs; they show which orders match more than one customer.
    """
    valid = cleaning.clean_payments(payments).dropna(
        subset=["order_id", "total_amount"]
    )
    customer_emails = customers.selectExpr(
        "email AS payer_email", "customer_id"
    ).dropna()
    return many_to_many_join(
        valid, customer_emails, ["payer_email"], ("source_seq", "customer_id")
    )
