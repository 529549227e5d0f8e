"""Map each feed's raw records to the warehouse's column names and types.

These are row-level transformations that drop no rows. All other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import parse_amount
from trastienda.functions.people import address_country, parse_age_range, payer_email
from trastienda.functions.text import normalise
from trastienda.functions.times import parse_date, parse_start_of_day, parse_timestamp
from trastienda.warehouse import schema

# Fields not used by any table, quarantine or column limit check, keyed by feed name.
UNUSED_FIELDS = {
    "customer": ("phone", "gender"),
    "payment": (
        "payment_id",
        "payment_method",
        "gateway",
        "fees",
        "card_last4",
        "card_brand",
        "bank_name",
        "refund_date",
    ),
    "send": ("email",),
}


def _rename_columns(records: DataFrame, **renames: str) -> DataFrame:
    return records.withColumnsRenamed({"seq": "source_seq", **renames})


def _cast_decimal_columns(spec: schema.TableSpec, *column_names: str) -> dict:
    """Build casts to each column's decimal type. Non-finite or overflowing values become null."""
    return {name: F.col(name).try_cast(spec.columns[name]) for name in column_names}


def clean_customers(records: DataFrame) -> DataFrame:
    """Normalise email and language, parse the dates, and extract the country from the address."""
    return _rename_columns(records, name="full_name").withColumns(
        {
            "email": normalise("email"),
            "country": address_country("address"),
            "language": normalise("preferred_language"),
            "birth_date": parse_date("birth_date"),
            "registration_date": parse_timestamp("registration_date"),
            "first_seq": F.col("source_seq"),
        }
    )


def clean_payments(records: DataFrame) -> DataFrame:
    """Map each payment to an order row and add `payer_email`."""
    return _rename_columns(
        records, transaction_id="order_id", amount="raw_amount"
    ).withColumns(
        {
            "total_amount": parse_amount("raw_amount"),
            "order_date": parse_timestamp("payment_date"),
            "payer_email": payer_email(),
        }
    )


def clean_reviews(records: DataFrame) -> DataFrame:
    """Parse the review timestamp. Ratings outside 1 to 5 are kept if they fit the column type."""
    return _rename_columns(records).withColumns(
        {
            "review_date": parse_timestamp("review_date"),
            **_cast_decimal_columns(schema.REVIEWS, "rating"),
        }
    )


def clean_snapshots(records: DataFrame) -> DataFrame:
    """Truncate competitor snapshot timestamps to the day and cast measures to two decimal places."""
    renamed = _rename_columns(
        records,
        our_product_id="product_id",
        competitor="competitor_name",
        in_stock="stock",
    )
    decimal_columns = _cast_decimal_columns(
        schema.COMPETITOR_PRICING,
        "our_price",
        "competitor_price",
        "num_reviews",
        "rating",
    )
    return renamed.withColumns(
        {"snapshot_date": parse_start_of_day("snapshot_date"), **decimal_columns}
    )


def clean_adjustments(records: DataFrame) -> DataFrame:
    """Parse the timestamp of each stock movement. Quantities pass through without validation."""
    renamed = _rename_columns(records, type="movement_type", user="user_name")
    return renamed.withColumn("adjustment_date", parse_timestamp("date"))


def clean_tickets(records: DataFrame) -> DataFrame:
    """Parse each ticket's created, updated and resolved timestamps."""
    timestamp_columns = ("created_at", "updated_at", "resolved_at")
    return _rename_columns(records).withColumns(
        {name: parse_timestamp(name) for name in timestamp_columns}
    )


def clean_sends(records: DataFrame) -> DataFrame:
    """Parse the email funnel timestamps. Flags are kept even if they contradict the timestamps."""
    timestamp_columns = ("sent_date", "open_date", "click_date", "conversion_date")
    return _rename_columns(records).withColumns(
        {name: parse_timestamp(name) for name in timestamp_columns}
    )


def clean_campaigns(records: DataFrame) -> DataFrame:
    """Truncate campaign timestamps to the day and flatten the target age range and countries."""
    age_min, age_max = parse_age_range("target_audience.age_range")
    return _rename_columns(records).withColumns(
        {
            "start_date": parse_start_of_day("start_date"),
            "end_date": parse_start_of_day("end_date"),
            "age_min": age_min,
            "age_max": age_max,
            "target_countries": F.col("target_audience.countries"),
            **_cast_decimal_columns(schema.CAMPAIGNS, "budget", "revenue_generated"),
        }
    )
