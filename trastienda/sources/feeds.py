"""Schemas and Parquet readers for the eight raw feeds.

A feed DataFrame has one row per delivered record. The raw values are preceded by two metadata
columns: `seq`, the unique arrival sequence number, and `received_at`, when the file landed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trastienda.functions.times import timestamp_literal
from trastienda.operators.frames import to_ddl

Feeds = Mapping[str, DataFrame]

ARRIVAL_COLUMNS = {"seq": "bigint", "received_at": "timestamp_ntz"}


@dataclass(frozen=True)
class Feed:
    """Schema definition for one record type.

    Attributes:
        natural_id: The natural key that identifies a record in the source system.
        fields: Mapping of field name to SQL type.
        time_fields: The fields that hold date or timestamp strings; the first is the event time.
        optional: The fields that a file may omit entirely.
    """

    name: str
    natural_id: str
    fields: Mapping[str, str]
    time_fields: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        """The name of the feed's Parquet table."""
        return f"{self.name}_feed"

    @property
    def required(self) -> list[str]:
        """The keys that must appear in every file, though their values may be null."""
        return sorted(set(self.fields) - set(self.optional))

    @property
    def schema(self) -> str:
        """The feed's DataFrame schema as a DDL string."""
        return to_ddl({**ARRIVAL_COLUMNS, **self.fields})


def _fields(names: str, **type_overrides: str) -> dict[str, str]:
    """Map whitespace-separated field names to SQL types in order, defaulting to string."""
    return {name: type_overrides.get(name, "string") for name in names.split()}


CUSTOMER = Feed(
    "customer",
    natural_id="customer_id",
    fields=_fields(
        """customer_id name email phone registration_date birth_date gender preferred_language
        address"""
    ),
    time_fields=("registration_date", "birth_date"),
    optional=("phone", "gender"),
)
PAYMENT = Feed(
    "payment",
    natural_id="transaction_id",
    fields=_fields(
        """payment_id transaction_id payment_method amount currency payment_date status gateway
        fees card_last4 card_brand paypal_email email bank_name refund_date""",
        fees="double",
    ),
    time_fields=("payment_date", "refund_date"),
    optional=(
        "payment_id",
        "payment_method",
        "gateway",
        "fees",
        "card_last4",
        "card_brand",
        "paypal_email",
        "email",
        "bank_name",
        "refund_date",
    ),
)
REVIEW = Feed(
    "review",
    natural_id="review_id",
    fields=_fields(
        """review_id product_id customer_id transaction_id rating title comment review_date
        verified_purchase helpful_votes unhelpful_votes""",
        rating="double",
        verified_purchase="boolean",
        helpful_votes="int",
        unhelpful_votes="int",
    ),
    time_fields=("review_date",),
)
COMPETITOR = Feed(
    "competitor",
    natural_id="snapshot_id",
    fields=_fields(
        """snapshot_id our_product_id our_price competitor competitor_price competitor_url
        snapshot_date in_stock rating num_reviews""",
        our_price="double",
        competitor_price="double",
        in_stock="boolean",
        rating="double",
        num_reviews="int",
    ),
    time_fields=("snapshot_date",),
)
INVENTORY = Feed(
    "inventory",
    natural_id="adjustment_id",
    fields=_fields(
        """adjustment_id product_id date type quantity_change previous_stock new_stock reason
        warehouse user""",
        quantity_change="int",
        previous_stock="int",
        new_stock="int",
    ),
    time_fields=("date",),
)
TICKET = Feed(
    "ticket",
    natural_id="ticket_id",
    fields=_fields(
        """ticket_id customer_id transaction_id subject description priority status category
        created_at updated_at resolved_at assigned_to resolution"""
    ),
    time_fields=("created_at", "updated_at", "resolved_at"),
    optional=("category", "assigned_to", "resolution"),
)
SEND = Feed(
    "send",
    natural_id="send_id",
    fields=_fields(
        """send_id campaign_id customer_id email sent_date opened open_date clicked click_date
        converted conversion_date bounced bounce_reason unsubscribed""",
        opened="boolean",
        clicked="boolean",
        converted="boolean",
        bounced="boolean",
        unsubscribed="boolean",
    ),
    time_fields=("sent_date", "open_date", "click_date", "conversion_date"),
    optional=(
        "email",
        "opened",
        "clicked",
        "converted",
        "bounce_reason",
        "unsubscribed",
    ),
)
CAMPAIGN = Feed(
    "campaign",
    natural_id="campaign_id",
    fields=_fields(
        """campaign_id name channel start_date end_date budget impressions clicks conversions
        revenue_generated target_audience""",
        budget="double",
        impressions="int",
        clicks="int",
        conversions="int",
        revenue_generated="double",
        target_audience="struct<countries:array<string>,age_range:string,interests:array<string>>",
    ),
    time_fields=("start_date", "end_date"),
)

FEEDS = {
    feed.name: feed
    for feed in (
        CUSTOMER,
        PAYMENT,
        REVIEW,
        COMPETITOR,
        INVENTORY,
        TICKET,
        SEND,
        CAMPAIGN,
    )
}

FILE_ARCHIVE_SCHEMA = """file_id bigint, drop_id bigint, feed string, file_name string,
    received_at timestamp_ntz, body string"""
EXCHANGE_RATES_SCHEMA = """date string, from_currency string, to_currency string,
    exchange_rate double, source string"""


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read one feed table. Optional columns missing from its files are read as nulls."""
    return spark.read.schema(feed.schema).parquet(
        f"{data_dir}/{feed.table_name}.parquet"
    )


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS.values()
) -> dict[str, DataFrame]:
    """Read the given feed tables (all eight by default), keyed by feed name."""
    return {feed.name: read_feed(spark, data_dir, feed) for feed in feeds}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively and reads the oldest first."""
    # By default Spark would ignore a file that lands with a modification time over a week old.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's records from the Parquet files that land under `folder`.

    Files must land in `seq` order for deduplication to keep the first record of each id.
    """
    return (
        file_stream_reader(spark, files_per_batch).schema(feed.schema).parquet(folder)
    )


def read_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table of unparsed JSON files, one row per file."""
    return spark.read.schema(FILE_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )


def read_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw exchange rate quotes."""
    return spark.read.schema(EXCHANGE_RATES_SCHEMA).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )


def filter_by_arrival(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter to rows with `since <= received_at < before`. Both bounds are optional."""
    if since:
        df = df.filter(F.col("received_at") >= timestamp_literal(since))
    if before:
        df = df.filter(F.col("received_at") < timestamp_literal(before))
    return df
