"""Schemas, keys and storage layout of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from trastienda.functions.numbers import MONEY_TYPE
from trastienda.functions.times import extract_date, timestamp_literal
from trastienda.operators.frames import conform_to_schema

TEXT = "string"
INT = "int"
BIGINT = "bigint"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP_NTZ = "timestamp_ntz"


@dataclass(frozen=True)
class TableSpec:
    """The definition of a warehouse table.

    Attributes:
        columns: Maps each column name to its SQL type, in table order.
        surrogate_key: The immutable numeric key that the warehouse assigns to each row.
        natural_id: The natural key from the source. Non-null values are unique.
        date_keys: Maps each date key to its source timestamp column, with the main key first.
        stamps: Audit columns set to the load timestamp on insert.
        not_null: Non-nullable columns, in addition to the surrogate key.
        month: The name of a partition column that holds the month of the main date key.
        sort_by: The sort order within each file, which enables data skipping via Parquet statistics.
        upsert_key: If set, a later row replaces an earlier row with the same key.
        evidence: Diagnostic columns that only quarantined rows have, in addition to `rejection`.
    """

    name: str
    columns: Mapping[str, str]
    surrogate_key: str | None = None
    natural_id: str | None = None
    date_keys: Mapping[str, str] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    month: str | None = None
    sort_by: tuple[str, ...] = ()
    upsert_key: tuple[str, ...] = ()
    evidence: Mapping[str, str] = field(default_factory=dict)

    @property
    def main_date_key(self) -> str | None:
        """The date key that holds a row's event date, if the table has one."""
        return next(iter(self.date_keys), None)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with null."""
        return conform_to_schema(df, self.columns)

    def with_date_keys(self, df: DataFrame) -> DataFrame:
        """Add the date keys. Null timestamps give null keys; dates outside the calendar are kept."""
        return df.withColumns(
            {key: extract_date(column) for key, column in self.date_keys.items()}
        )

    def stamped(self, df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Set the audit columns to `loaded_at` on rows that are about to be inserted."""
        return df.withColumns(dict.fromkeys(self.stamps, timestamp_literal(loaded_at)))


_AUDIT_COLUMNS = {"created_at": TIMESTAMP_NTZ, "updated_at": TIMESTAMP_NTZ}
# The source record's sequence number, its arrival time and, for backfilled rows, the drop id.
_LINEAGE_COLUMNS = {
    "source_seq": BIGINT,
    "received_at": TIMESTAMP_NTZ,
    "drop_id": BIGINT,
}
_SOURCE_FILE_COLUMNS = {"source_file": TEXT, "record_no": INT}
_CUSTOMER_KEY_COLUMNS = {"customer_pk": BIGINT, "customer_id": TEXT}
_PRODUCT_COLUMNS = {
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "subcategory": TEXT,
    "brand": TEXT,
}
CUSTOMER_ATTRIBUTES = {
    "full_name": TEXT,
    "email": TEXT,
    "country": TEXT,
    "language": TEXT,
    "birth_date": DATE,
    "registration_date": TIMESTAMP_NTZ,
}

CUSTOMERS = TableSpec(
    "customers",
    {
        **_CUSTOMER_KEY_COLUMNS,
        **CUSTOMER_ATTRIBUTES,
        **_AUDIT_COLUMNS,
        "first_seq": BIGINT,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="customer_pk",
    natural_id="customer_id",
    stamps=tuple(_AUDIT_COLUMNS),
    sort_by=("customer_pk",),
    upsert_key=("customer_pk",),
    evidence=_SOURCE_FILE_COLUMNS,
)
ORDERS = TableSpec(
    "orders",
    {
        "order_pk": BIGINT,
        "order_id": TEXT,
        **_CUSTOMER_KEY_COLUMNS,
        "total_amount": MONEY_TYPE,
        "currency": TEXT,
        "order_date": TIMESTAMP_NTZ,
        "status": TEXT,
        "date_pk": DATE,
        **_AUDIT_COLUMNS,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="order_pk",
    natural_id="order_id",
    date_keys={"date_pk": "order_date"},
    stamps=tuple(_AUDIT_COLUMNS),
    not_null=("customer_pk",),
    month="order_month",
    sort_by=("customer_pk",),
    evidence={**_SOURCE_FILE_COLUMNS, "payer_email": TEXT, "raw_amount": TEXT},
)
REVIEWS = TableSpec(
    "reviews",
    {
        "review_pk": BIGINT,
        "review_id": TEXT,
        **_CUSTOMER_KEY_COLUMNS,
        "product_id": TEXT,
        "transaction_id": TEXT,
        "title": TEXT,
        "rating": "decimal(2,1)",
        "comment": TEXT,
        "review_date": TIMESTAMP_NTZ,
        "verified_purchase": BOOLEAN,
        "helpful_votes": INT,
        "unhelpful_votes": INT,
        "date_pk": DATE,
        "product_pk": BIGINT,
        "created_at": TIMESTAMP_NTZ,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="review_pk",
    natural_id="review_id",
    date_keys={"date_pk": "review_date"},
    stamps=("created_at",),
    month="review_month",
    sort_by=("product_id", "customer_pk"),
    evidence=_SOURCE_FILE_COLUMNS,
)
COMPETITOR_PRICING = TableSpec(
    "competitor_pricing",
    {
        "pricing_pk": BIGINT,
        "snapshot_id": TEXT,
        "product_id": TEXT,
        "snapshot_date": TIMESTAMP_NTZ,
        "our_price": MONEY_TYPE,
        "competitor_price": MONEY_TYPE,
        "competitor_name": TEXT,
        "stock": BOOLEAN,
        "num_reviews": "decimal(12,2)",
        "rating": "decimal(3,2)",
        "competitor_url": TEXT,
        "product_pk": BIGINT,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="pricing_pk",
    natural_id="snapshot_id",
    sort_by=("product_id", "snapshot_date"),
    evidence=_SOURCE_FILE_COLUMNS,
)
SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    {
        "ticket_pk": BIGINT,
        "ticket_id": TEXT,
        **_CUSTOMER_KEY_COLUMNS,
        "transaction_id": TEXT,
        "subject": TEXT,
        "description": TEXT,
        "priority": TEXT,
        "status": TEXT,
        "category": TEXT,
        # These timestamps come from the source ticket; they are not load audit columns.
        "created_at": TIMESTAMP_NTZ,
        "updated_at": TIMESTAMP_NTZ,
        "resolved_at": TIMESTAMP_NTZ,
        "assigned_to": TEXT,
        "resolution": TEXT,
        "date_pk": DATE,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="ticket_pk",
    natural_id="ticket_id",
    date_keys={"date_pk": "created_at"},
    month="ticket_month",
    sort_by=("customer_pk",),
    evidence=_SOURCE_FILE_COLUMNS,
)
MARKETING_SENDS = TableSpec(
    "marketing_sends",
    {
        "send_pk": BIGINT,
        "send_id": TEXT,
        **_CUSTOMER_KEY_COLUMNS,
        "campaign_id": TEXT,
        "sent_date": TIMESTAMP_NTZ,
        "open_date": TIMESTAMP_NTZ,
        "click_date": TIMESTAMP_NTZ,
        "conversion_date": TIMESTAMP_NTZ,
        "bounced": BOOLEAN,
        "bounce_reason": TEXT,
        "opened": BOOLEAN,
        "clicked": BOOLEAN,
        "converted": BOOLEAN,
        "unsubscribed": BOOLEAN,
        "sent_date_pk": DATE,
        "open_date_pk": DATE,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="send_pk",
    natural_id="send_id",
    date_keys={"sent_date_pk": "sent_date", "open_date_pk": "open_date"},
    month="sent_month",
    sort_by=("customer_pk",),
    evidence=_SOURCE_FILE_COLUMNS,
)
CAMPAIGNS = TableSpec(
    "campaigns",
    {
        "campaign_pk": BIGINT,
        "campaign_id": TEXT,
        "name": TEXT,
        "channel": TEXT,
        "budget": MONEY_TYPE,
        "impressions": INT,
        "clicks": INT,
        "conversions": INT,
        "revenue_generated": MONEY_TYPE,
        "start_date": TIMESTAMP_NTZ,
        "end_date": TIMESTAMP_NTZ,
        "age_min": INT,
        "age_max": INT,
        "target_countries": "array<string>",
        "start_date_pk": DATE,
        "end_date_pk": DATE,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="campaign_pk",
    natural_id="campaign_id",
    date_keys={"start_date_pk": "start_date", "end_date_pk": "end_date"},
    sort_by=("start_date_pk",),
    evidence=_SOURCE_FILE_COLUMNS,
)
INVENTORY_ADJUSTMENTS = TableSpec(
    "inventory_adjustments",
    {
        "inv_pk": BIGINT,
        "adjustment_id": TEXT,
        "product_id": TEXT,
        "movement_type": TEXT,
        "quantity_change": INT,
        "previous_stock": INT,
        "new_stock": INT,
        "warehouse": TEXT,
        "adjustment_date": TIMESTAMP_NTZ,
        "user_name": TEXT,
        "reason": TEXT,
        "date_pk": DATE,
        "product_pk": BIGINT,
        **_LINEAGE_COLUMNS,
    },
    surrogate_key="inv_pk",
    natural_id="adjustment_id",
    date_keys={"date_pk": "adjustment_date"},
    month="adjustment_month",
    sort_by=("product_id",),
    evidence=_SOURCE_FILE_COLUMNS,
)
PRODUCTS = TableSpec(
    "products",
    {**_PRODUCT_COLUMNS, **_AUDIT_COLUMNS},
    natural_id="product_id",
    stamps=tuple(_AUDIT_COLUMNS),
    not_null=("product_id",),
    sort_by=("product_id",),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    {"product_pk": BIGINT, **_PRODUCT_COLUMNS, **_AUDIT_COLUMNS},
    surrogate_key="product_pk",
    natural_id="product_id",
    stamps=tuple(_AUDIT_COLUMNS),
    not_null=("product_id",),
    sort_by=("product_pk",),
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_pk": DATE,
        "year": INT,
        "quarter": INT,
        "month": INT,
        "month_name": TEXT,
        "week_of_year": INT,
        "day_of_month": INT,
        "day_name": TEXT,
        "is_weekend": BOOLEAN,
    },
    natural_id="date_pk",
    not_null=("date_pk",),
    sort_by=("date_pk",),
)

LOADED_TABLES = (
    CUSTOMERS,
    ORDERS,
    REVIEWS,
    COMPETITOR_PRICING,
    SUPPORT_TICKETS,
    MARKETING_SENDS,
    CAMPAIGNS,
    INVENTORY_ADJUSTMENTS,
)
STAR_TABLES = {
    spec.name: spec for spec in (*LOADED_TABLES, PRODUCTS, DIM_PRODUCTS, DIM_DATE)
}
# Fact tables that reference products, in order of source precedence.
PRODUCT_FACTS = (REVIEWS, COMPETITOR_PRICING, INVENTORY_ADJUSTMENTS)
