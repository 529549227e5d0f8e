"""Synthetic shop dataset with dirty values in every column.

Values are sampled from short lists, so nulls, duplicates, ties and shared emails are common.
Keys are skewed: one customer, product and campaign each have about a third of the related facts.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trastienda.sources.feeds import FEEDS

FEED_SIZES = {
    **dict.fromkeys(FEEDS, 240),
    "customer": 120,
    "payment": 600,
    "campaign": 30,
}
FIRST_ARRIVAL = datetime(2023, 1, 2, 2)

TIME_FORMATS = (
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.25-06:00",
    "%Y-%m-%dT%H:%M:%S.000001+05:30",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%d/%m/%Y %H:%M:%S",
    "%d/%m/%Y",
)
EDGE_CASE_TIMESTAMPS = (
    "",
    "soon",
    " 2024-01-01",
    "31/02/2024",
    "1970-01-01",
    "2099-12-31T23:59:59Z",
)
NAMES = (
    "Ana Ruiz",
    " ANA RUIZ\t",
    "Ana Ruís",
    "Anna Ruiz",
    "João Sá",
    "Joao Sa",
    "Li",
    "L",
    " ",
)
ADDRESSES = (
    *(
        json.dumps({"country": name})
        for name in ("MX", " MX ", "mx", "BR", "Brasil", "", 7)
    ),
    *("{}", '"MX"', '[{"country": "MX"}]', '{"Country": "MX"}', "no json"),
)
AMOUNTS = ("-3.005", "0", "-0.004", " 1e2 ", ".5", "12,50", "$85.00", "NaN", "1e10", "")
PRICES = (0.0, 1.005, 2.675, 9.99, 10.0, 25.5, 25.5, 120.0, math.nan)
AGE_RANGES = (
    "18-60",
    "18-60",
    " 30 - 35 ",
    "40-20",
    "20-30-40",
    "60+",
    "-17",
    "20.5-30",
)


class EdgeCaseFeedGenerator:
    """Generate random feed records. Each feed has a generator method of the same name."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.now = FIRST_ARRIVAL

    def pick(self, *choices):
        return None if self.random.random() < 0.08 else self.random.choice(choices)

    def flag(self) -> bool | None:
        return self.pick(True, False)

    def known(self, prefix: str, cardinality: int) -> str | None:
        random_id = f"{prefix}{self.random.randrange(cardinality)}"
        return self.pick(
            *[f"{prefix}0"] * 6, *[random_id] * 10, random_id.lower(), f" {random_id}"
        )

    def recent(self, prefix: str, ids_per_day: float = 0.3) -> str | None:
        latest = int((self.now - FIRST_ARRIVAL).days * ids_per_day)
        return self.pick(
            *(f"{prefix}{n}" for n in (0, latest, latest + 1, latest + 2, latest + 3))
        )

    def email(self) -> str | None:
        email = f"persona{self.random.randrange(50)}@shop.example"
        return self.pick(
            *["trade@shop.example"] * 2, email, email, email, f"\t{email.upper()} ", " "
        )

    def time(self) -> str | None:
        if self.random.random() < 0.1:
            return self.random.choice(EDGE_CASE_TIMESTAMPS)
        event_time = self.now - timedelta(
            hours=self.random.choice((1, 3, 26, 100, 168, 400, 2000))
        )
        return self.pick(event_time.strftime(self.random.choice(TIME_FORMATS)))

    def oversized_in(self, year: int, oversized, *choices):
        return (
            self.pick(*choices, oversized)
            if self.now.year == year
            else self.pick(*choices)
        )

    def customer(self) -> dict:
        return {
            "customer_id": self.pick(f"C{self.random.randrange(70)}"),
            "name": self.pick(*NAMES),
            "email": self.email(),
            "phone": self.pick("000-0000", "n/a", f"+99 ({self.random.randrange(90)})"),
            "registration_date": self.time(),
            "birth_date": self.pick(
                "1900-01-01", "29/02/1992", "1992-03-01", "1989-12-31", "?"
            ),
            "preferred_language": self.oversized_in(
                2024, "castellano-mx", " ES ", "pt", ""
            ),
            "address": self.pick(*ADDRESSES),
        }

    def payment(self) -> dict:
        amount = f"{self.random.randrange(1, 40) * 2.5}"
        return {
            "payment_id": self.recent("P", 1),
            "transaction_id": self.recent("T", 1),
            "payment_method": self.pick("card", "wallet"),
            "amount": self.pick(amount, amount, self.random.choice(AMOUNTS)),
            "currency": self.pick("MXN", "mxn", "USD", "BRL", "XXX"),
            "payment_date": self.time(),
            "status": self.pick("completed", " Completed", "REFUNDED", "failed"),
            "fees": self.pick(*PRICES, math.inf),
            "paypal_email": self.pick(None, self.email()),
            "email": self.email(),
            "refund_date": self.pick(None, self.time()),
        }

    def review(self) -> dict:
        return {
            "review_id": self.recent("R"),
            "product_id": self.known("P", 60),
            "customer_id": self.known("C", 80),
            "transaction_id": self.recent("T", 1),
            "rating": self.oversized_in(2025, 80, 1, 2, 3, 4, 5, 5, 0, -1, 6),
            "comment": self.pick('Dijo "sí"\n🙂', "larga " * 2000, ""),
            "review_date": self.time(),
            "verified_purchase": self.flag(),
            "helpful_votes": self.pick(0, 3),
        }

    def competitor(self) -> dict:
        return {
            "snapshot_id": self.recent("S"),
            "our_product_id": self.known("P", 15),
            "our_price": self.oversized_in(2023, 9999999999.995, *PRICES),
            "competitor": self.pick("Rival", "RIVAL", "Otro"),
            "competitor_price": self.oversized_in(2023, -math.inf, *PRICES),
            "snapshot_date": self.time(),
            "in_stock": self.flag(),
            "rating": self.oversized_in(2023, 9.995, 4.255, 9.994, math.nan),
            "num_reviews": self.pick(0, 2**31 - 1),
        }

    def inventory(self) -> dict:
        return {
            "adjustment_id": self.recent("A"),
            "product_id": self.known("P", 10),
            "date": self.pick(self.time(), self.time(), "2024-06-01"),
            "type": self.oversized_in(
                2024, "correction after the count", "sale", "Sale", "return"
            ),
            "quantity_change": self.pick(-2, -1, 0, 1, -(2**31)),
            "previous_stock": self.pick(0, 1, 2),
            "new_stock": self.pick(-1, 0, 1, 2, 2**31 - 1),
            "warehouse": self.pick("north", "south"),
        }

    def ticket(self) -> dict:
        return {
            "ticket_id": self.recent("K"),
            "customer_id": self.known("C", 80),
            "transaction_id": self.recent("T", 1),
            "subject": self.pick("Cobro doble", "No llegó", ""),
            "priority": self.pick("low", " LOW", "high"),
            "status": self.pick("open", "resolved"),
            "category": self.pick("billing", "shipping"),
            **{name: self.time() for name in FEEDS["ticket"].time_fields},
        }

    def send(self) -> dict:
        flags = ("opened", "clicked", "converted", "bounced", "unsubscribed")
        return {
            "send_id": self.recent("E"),
            "campaign_id": self.known("M", 25),
            "customer_id": self.known("C", 80),
            **{name: self.time() for name in FEEDS["send"].time_fields},
            **{name: self.flag() for name in flags},
        }

    def campaign(self) -> dict:
        countries = self.pick(["MX", "Mexico", "MX"], ["BR", None, "MX"], ["mx"], [])
        return {
            "campaign_id": self.pick(f"M{self.random.randrange(20)}"),
            "channel": self.pick("email", "social"),
            "start_date": self.pick(self.time(), "28/02/2023", "2025-03-01"),
            "end_date": self.time(),
            **{name: self.pick(*PRICES) for name in ("budget", "revenue_generated")},
            **{
                name: self.pick(0, 7, 300)
                for name in ("impressions", "clicks", "conversions")
            },
            "target_audience": self.pick(
                {
                    "countries": countries,
                    "age_range": self.pick(*AGE_RANGES),
                    "interests": ["té"],
                }
            ),
        }

    def feed_table(self, feed: str) -> list[dict]:
        records = []
        for index in range(FEED_SIZES[feed]):
            self.now = FIRST_ARRIVAL + timedelta(days=index * 1090 // FEED_SIZES[feed])
            ingestion_metadata = {"seq": 7 * index - 100, "received_at": self.now}
            records.append({**ingestion_metadata, **getattr(self, feed)()})
        if feed == "customer":
            records[0].update(customer_id="C0", email="trade@shop.example")
        self.random.shuffle(records)
        return records

    def file_body(self, feed: str) -> str:
        records = [getattr(self, feed)() for _ in range(self.random.randrange(1, 12))]
        records = [
            {**dict.fromkeys(FEEDS[feed].required), **record} for record in records
        ]
        for record in records:
            record.update(
                {key: None for key, value in record.items() if _is_not_finite(value)}
            )
            if record.get("address") not in (None, "no json"):
                record["address"] = json.loads(record["address"])
        body = json.dumps(
            self.random.choice((records, records, records[0])), indent=self.pick(1)
        )
        if self.random.random() < 0.9:
            return body.replace("\n", self.random.choice(("\n", "\r\n")))
        wrong_key_body = body.replace(f'"{FEEDS[feed].natural_id}"', '"ID"')
        return self.random.choice(
            (body[:-9], body + " x", "", "[]", "[1]", "null", wrong_key_body)
        )

    def archive(self) -> list[dict]:
        files = [
            (drop_id, feed) for drop_id in range(16) for feed in (*FEEDS, "payment")
        ]
        self.random.shuffle(files)
        return [
            {
                "file_id": file_id,
                "drop_id": drop_id,
                "feed": feed,
                "file_name": f"{feed}.json",
                "received_at": self.now,
                "body": self.file_body(feed if feed in FEEDS else "send"),
            }
            for file_id, (drop_id, feed) in enumerate(
                [*files[2:], (3, "weather"), (4, "weather")]
            )
        ]

    def exchange_rates(self) -> list[dict]:
        quotes = []
        for week in range(10, 150, 4):
            self.now = FIRST_ARRIVAL + timedelta(weeks=week)
            quotes += [
                {
                    "date": self.pick(self.time(), f"{self.now:%Y-%m-%d}"),
                    "from_currency": self.pick("USD", "USD", "EUR"),
                    "to_currency": self.pick("MXN", "MXN", "BRL", "USD"),
                    "exchange_rate": self.pick(
                        17.0, 17.0, 18.5, 0.0, math.nan, math.inf
                    ),
                    "source": "bank",
                }
                for _ in range(10)
            ]
        return quotes


def _is_not_finite(value) -> bool:
    return isinstance(value, float) and not math.isfinite(value)


def _arrow_schema(feed: str) -> pa.Schema:
    list_type = pa.list_(pa.string())
    audience_type = pa.struct(
        {"countries": list_type, "age_range": pa.string(), "interests": list_type}
    )
    arrow_types = {
        "string": "string",
        "double": "double",
        "int": "int32",
        "boolean": "bool",
    }
    fields = [
        (name, arrow_types.get(dtype, audience_type))
        for name, dtype in FEEDS[feed].fields.items()
    ]
    return pa.schema(
        [("seq", pa.int64()), ("received_at", pa.timestamp("us")), *fields]
    )


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write the eight feeds, the file archive and the exchange rates as Parquet tables."""
    generator = EdgeCaseFeedGenerator(seed)
    tables = {
        f"{feed}_feed": pa.Table.from_pylist(
            generator.feed_table(feed), _arrow_schema(feed)
        )
        for feed in FEEDS
    }
    tables["landed_files"] = pa.Table.from_pylist(generator.archive())
    tables["exchange_rates"] = pa.Table.from_pylist(generator.exchange_rates())
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
