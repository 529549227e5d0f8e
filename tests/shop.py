"""Factories for test feed records. All people, addresses and payments are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trastienda.operators.frames import create_small_df
from trastienda.sources.feeds import FEEDS

DEFAULT_RECORDS = {
    "customer": {
        "customer_id": "C1",
        "name": "Ana Prueba",
        "email": "ana@shop.example",
        "registration_date": "2023-02-01T09:00:00Z",
        "birth_date": "1990-05-17",
        "preferred_language": "es",
        "address": {"city": "Villa Ficticia", "country": "MX"},
    },
    "payment": {
        "payment_id": "P1",
        "transaction_id": "T1",
        "amount": "10.00",
        "currency": "MXN",
        "payment_date": "2024-03-05T12:00:00Z",
        "status": "completed",
        "email": "ana@shop.example",
    },
    "review": {
        "review_id": "R1",
        "product_id": "lamp",
        "customer_id": "C1",
        "transaction_id": "T1",
        "rating": 4,
        "review_date": "2024-03-09",
    },
    "competitor": {
        "snapshot_id": "S1",
        "our_product_id": "lamp",
        "our_price": 10.0,
        "competitor": "Rival",
        "competitor_price": 9.5,
        "snapshot_date": "2024-03-01T18:00:00Z",
    },
    "inventory": {
        "adjustment_id": "A1",
        "product_id": "lamp",
        "date": "2024-03-05",
        "type": "sale",
        "quantity_change": -1,
        "previous_stock": 5,
        "new_stock": 4,
        "warehouse": "north",
    },
    "ticket": {
        "ticket_id": "K1",
        "customer_id": "C1",
        "transaction_id": "T1",
        "status": "open",
        "created_at": "2024-03-06 10:00:00",
    },
    "send": {
        "send_id": "E1",
        "campaign_id": "M1",
        "customer_id": "C1",
        "sent_date": "01/03/2024",
    },
    "campaign": {
        "campaign_id": "M1",
        "channel": "email",
        "start_date": "2024-03-01",
        "end_date": "2024-03-31",
        "target_audience": {"countries": ["MX"], "age_range": "25-40"},
    },
}

FILE_NAMES = {
    "customer": "customers.json",
    "payment": "payments_march.json",
    "review": "customer_reviews_march.json",
    "competitor": "competitor_prices.json",
    "inventory": "inventory_march.json",
    "ticket": "customer_tickets.json",
    "send": "campaign_sends.json",
    "campaign": "campaigns.json",
}


def make_record(feed: str, **changes) -> dict:
    """Return a default record in its JSON form, with all required keys and `changes` applied."""
    return {**dict.fromkeys(FEEDS[feed].required), **DEFAULT_RECORDS[feed], **changes}


def create_feed_df(
    spark: SparkSession, feed: str, changes: Iterable[Mapping], first_seq: int = 1
) -> DataFrame:
    """Create a feed DataFrame with one default record per mapping of overrides, in order."""
    columns = ["seq", "received_at", *FEEDS[feed].fields]
    records = []
    for seq, overrides in enumerate(changes, start=first_seq):
        fields = {
            "seq": seq,
            "received_at": datetime(2024, 3, 10),
            **make_record(feed, **overrides),
        }
        if isinstance(fields.get("address"), dict):
            fields["address"] = json.dumps(fields["address"])
        records.append([fields.get(column) for column in columns])
    return create_small_df(spark, records, FEEDS[feed].schema)


def create_feed_dfs(
    spark: SparkSession, **feeds: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by feed name, each built by `create_feed_df`."""
    return {
        feed: create_feed_df(spark, feed, changes) for feed, changes in feeds.items()
    }


def write_json_feeds(
    output_dir: Path, overrides: Mapping[str, object] | None = None
) -> str:
    """Write one JSON file per feed, each containing a default record.

    `overrides` maps file names to custom content, or to None to skip the file.
    """
    output_dir.mkdir(parents=True, exist_ok=True)
    default_files = {name: [make_record(feed)] for feed, name in FILE_NAMES.items()}
    for name, content in {**default_files, **(overrides or {})}.items():
        if content is not None:
            text = (
                content if isinstance(content, str) else json.dumps(content, indent=2)
            )
            (output_dir / name).write_text(text, encoding="utf-8")
    return str(output_dir)
