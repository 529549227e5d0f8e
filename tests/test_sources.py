"""Tests for JSON file discovery, validation and parsing. The invalid files are synthetic."""

from __future__ import annotations

import json
import logging
import re
from datetime import datetime
from decimal import Decimal

import pytest

from tests.shop import FILE_NAMES, create_feed_df, make_record, write_json_feeds
from tests.support import get_physical_plan, rows
from trastienda.operators.frames import create_small_df
from trastienda.scratch import durable
from trastienda.sources import delivery, json_files
from trastienda.sources.delivery import (
    DeliveryError,
    read_delivery,
    require_columns,
    require_rows,
)
from trastienda.sources.extracts import extract_customers, extract_payments
from trastienda.sources.feeds import FEEDS, REVIEW
from trastienda.sources.json_files import (
    find_empty_files,
    parse_records,
    read_files,
    validate_files,
)

FILE_NAME_EXPR = "substring_index(path, '/', -1)"


def create_files_df(spark, feed: str, bodies):
    return create_small_df(
        spark, [(feed, body) for body in bodies], "feed string, body string"
    )


def test_file_must_be_single_object_or_array_of_objects(spark):
    malformed = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[1]",
        "[{}, null]",
        "[[{}]]",
        "[{}",
        "[{},]",
    ]
    malformed += [
        "{} {}",
        "{}, {}",
        "[{}] x",
        "[{}]]",
        "[{}], [{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = {
        "{}": ("ok", 1),
        '\r\n[{"a": [1]}, {}] ': ("ok", 2),
        "[ ]": ("empty", 0),
    }
    expected |= dict.fromkeys(malformed, ("malformed", None))
    validated_files = validate_files(
        create_files_df(spark, "weather", expected)
    ).collect()
    assert {
        file.body: (file.status, file.record_count) for file in validated_files
    } == expected


def test_required_key_must_appear_in_at_least_one_record(spark):
    partial_records = [
        {"transaction_id": None, "amount": 1, "extra": 1},
        {"currency": "USD"},
    ]
    bodies = [
        [*partial_records, {"status": None, "payment_date": ""}],
        [*partial_records, {"Status": "completed"}],
    ]
    validated_df = validate_files(
        create_files_df(spark, "payment", map(json.dumps, bodies))
    )
    assert rows(validated_df, "status", "missing_keys") == [
        ("missing_keys", "payment_date,status"),
        ("ok", None),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    reviews = [
        {
            "review_id": 7,
            "rating": "4.5",
            "helpful_votes": 2.0,
            "verified_purchase": True,
        },
        {
            "review_id": "R",
            "rating": {"stars": 5},
            "helpful_votes": 1e12,
            "verified_purchase": [],
        },
    ]
    parsed_df = parse_records(
        create_files_df(spark, "review", [json.dumps(reviews)]), REVIEW
    )
    columns = ("record_no", "review_id", "rating", "helpful_votes", "verified_purchase")
    assert rows(parsed_df, *columns) == [
        (1, "7", 4.5, 2, True),
        (2, "R", None, None, None),
    ]


def test_numbers_are_quoted_only_when_parsing_could_be_lossy(spark):
    unquoted_cases = {
        '{"rating": 4.50, "helpful_votes":-3}': (None, 4.5, -3),
        '{"title": "1.234,50", "rating":0.30000000000000004}': (
            "1.234,50",
            0.1 + 0.2,
            None,
        ),
    }
    quoted_cases = {
        '{"rating": 4.5, "title"\n:\t1.50 }': ("1.50", 4.5, None),
        '{"title": -0, "rating": 4.5}': ("-0", 4.5, None),
        '{"title": 1E+2}': ("1E+2", None, None),
        '{"title": {"rating": 1.50}}': ('{"rating":"1.50"}', None, None),
        '{"rating": 1e999}': (None, float("inf"), None),
        '{"helpful_votes": 2.49999999999999999}': (None, None, 2),
    }
    files_df = create_files_df(
        spark, "review", unquoted_cases | quoted_cases
    ).selectExpr("*", "body AS sent")
    parsed_rows = rows(
        parse_records(files_df, REVIEW), "sent", "title", "rating", "helpful_votes"
    )
    assert {row[0]: row[1:] for row in parsed_rows} == unquoted_cases | quoted_cases
    unchanged_df = files_df.filter(json_files.lossless_body(REVIEW) == files_df["sent"])
    assert {file.sent for file in unchanged_df.collect()} == set(unquoted_cases)


def test_feed_is_inferred_from_directory_then_file_name(spark, tmp_path):
    input_dir = tmp_path / "tickets + más 100%"
    (input_dir / "feed=payment").mkdir(parents=True)
    extra_files = {
        "feed=payment/reviewed.json": "{}",
        "notes.json": "",
        "payments.csv": "a,b",
    }
    files_df = read_files(spark, write_json_feeds(input_dir, extra_files))
    feed_by_file_name = {name: feed for feed, name in FILE_NAMES.items()}
    assert dict(rows(files_df, FILE_NAME_EXPR, "feed")) == {
        **feed_by_file_name,
        "reviewed.json": "payment",
    }
    assert rows(find_empty_files(files_df), FILE_NAME_EXPR, "feed") == [
        ("notes.json", None)
    ]


def test_records_are_ordered_by_file_name_then_position(spark, tmp_path, caplog):
    files = {
        "customer_reviews_april.json": [
            make_record("review", review_id=review_id) for review_id in "ba"
        ],
        "customer_reviews_june.json": [],
        "customer_reviews_march.json": make_record("review", review_id="c"),
        "opinions.json": "no feed's",
    }
    feeds = read_delivery(spark, write_json_feeds(tmp_path, files))
    assert list(feeds) == list(FEEDS)
    assert rows(feeds["review"], "seq", "review_id") == [(1, "b"), (2, "a"), (3, "c")]
    assert "opinions.json" in caplog.text


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "no payment file"),
        ("", "payments_march.json: malformed"),
        ('[{"amount": 1', "payments_march.json: malformed"),
        ([], "no payment records"),
        (
            {"transaction_id": "T1", "amount": 1, "status": None},
            "currency,payment_date",
        ),
    ],
)
def test_invalid_delivery_is_rejected(spark, tmp_path, content, complaint):
    input_dir = write_json_feeds(tmp_path, {FILE_NAMES["payment"]: content})
    with pytest.raises(DeliveryError, match=complaint):
        read_delivery(spark, input_dir)


def test_file_contents_are_not_shuffled(spark, as_if_large, tmp_path, monkeypatch):
    plans = []

    def durable_spy(df):
        plans.append(get_physical_plan(df))
        return durable(df)

    monkeypatch.setattr(delivery, "durable", durable_spy)
    read_delivery(spark, write_json_feeds(tmp_path))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        re.search(r"\b(body|content)#", columns) for columns in shuffle_inputs
    )


def test_missing_or_empty_directory_is_rejected(spark, tmp_path):
    with pytest.raises(DeliveryError, match="doesn't exist"):
        read_delivery(spark, str(tmp_path / "nowhere"))
    with pytest.raises(DeliveryError, match="no customer file"):
        read_delivery(spark, str(tmp_path))


def test_parquet_feeds_are_validated(spark, tmp_path):
    customers_df = create_feed_df(spark, "customer", [{}])
    customers_df.drop("email").write.parquet(str(tmp_path / "customer_feed.parquet"))
    with pytest.raises(DeliveryError, match="customer_feed lacks the columns email"):
        read_delivery(spark, str(tmp_path))
    with pytest.raises(DeliveryError, match="no records"):
        require_rows(customers_df.limit(0), "customers")
    with pytest.raises(DeliveryError, match="Email"):
        require_columns(customers_df, ["Email"], "customers")


def test_extract_customers_preserves_raw_text(spark, tmp_path, caplog):
    (tmp_path / "customers.json").write_text(
        r"""[{"customer_id": 1.50, "name": "José \"7\" \\", "address": {"city": true}},
             {"customer_id": -1e3, "NAME": "ignored", "address": "{\"city\": \"no object\"}"}]"""
    )
    (tmp_path / "customers_cut.json").write_text('[{"customer_id": "C1"}, {"custo')
    with caplog.at_level(logging.WARNING):
        extracted_df = extract_customers(spark, str(tmp_path))
    assert rows(extracted_df, "record_no", "customer_id", "name", "city") == [
        (1, "1.50", 'José "7" \\', "true"),
        (2, "-1e3", None, None),
    ]
    assert "customers_cut.json" in caplog.text


def test_extract_payments_unions_files_by_field_name(spark, tmp_path):
    (tmp_path / "payments_1.json").write_text(
        '{"amount": 0.28499999999999999999, "fees": "1e0"}'
    )
    (tmp_path / "payments_2.json").write_text(
        '[{"refund_date": "03/04/2024", "amount": "12,50"}]'
    )
    assert rows(
        extract_payments(spark, str(tmp_path)), "amount", "fees", "refund_date"
    ) == [
        (None, None, datetime(2024, 4, 3)),
        (Decimal("0.28"), Decimal("1.00"), None),
    ]
