"""Test parsing and normalisation of dirty values. Emails and phone numbers are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import collect_tuples
from trastienda.functions.numbers import mean, parse_amount, safe_divide
from trastienda.functions.people import address_country, parse_age_range, payer_email
from trastienda.functions.text import normalise, normalize_phone
from trastienda.functions.times import (
    completed_years,
    parse_start_of_day,
    parse_timestamp,
    timestamp_literal,
)
from trastienda.operators.frames import create_small_df


def evaluate_on_texts(spark, expression, texts) -> dict:
    df = create_small_df(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_parse_timestamp_handles_mixed_formats(spark):
    expected = {
        "2021-03-04T23:06:07Z": datetime(2021, 3, 4, 23, 6, 7),
        "2021-03-04T23:06:07": datetime(2021, 3, 4, 23, 6, 7),
        "2021-03-04T23:06:07-06:00": datetime(2021, 3, 5, 5, 6, 7),
        "2021-03-04T00:10:00.5+00:30": datetime(2021, 3, 3, 23, 40, 0, 500_000),
        "2021-03-04T00:10:00.000001-00:30": datetime(2021, 3, 4, 0, 40, 0, 1),
        "2021-03-04 01:02:03": datetime(2021, 3, 4, 1, 2, 3),
        "03/04/2021": datetime(2021, 4, 3),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # Midnight on this date falls in a DST gap in the session time zone.
        "2024-09-08": datetime(2024, 9, 8),
    }
    assert evaluate_on_texts(spark, parse_timestamp("text"), expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "junk",
        "now",
        "10:00:00",
        "2021",
        "2021-3-4",
        "31/02/2021",
        "2023-02-29",
    ]
    texts += [
        " 2021-03-04",
        "2021-03-04\n",
        "2021-03-04T24:00:00",
        "2021-03-04 01:02:03Z",
    ]
    texts += ["2021-03-04T01:02:03.1234567", "2021-03-04T01:02:03+0600", "٢٠٢١-٠٣-٠٤"]
    assert evaluate_on_texts(spark, parse_timestamp("text"), texts) == dict.fromkeys(
        texts
    )


def test_parse_start_of_day_uses_utc_date(spark):
    expected = {"2024-12-31T20:00:00-06:00": datetime(2025, 1, 1)}
    assert evaluate_on_texts(spark, parse_start_of_day("text"), expected) == expected


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_dt = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    assert evaluate_on_texts(spark, timestamp_literal(aware_dt), [""]) == {
        "": datetime(2024, 12, 31, 22)
    }


def test_parse_amount_returns_rounded_decimal_or_null(spark):
    valid = {
        "1e3": "1000",
        " 2.345 ": "2.35",
        "-2.345": "-2.35",
        "+.5": "0.5",
        "7.": "7",
    }
    valid |= {"9999999999.99": "9999999999.99", "1e-99999999": "0", "0e99999999": "0"}
    invalid = [
        "1,5",
        "$85.00",
        "NaN",
        "Infinity",
        "",
        ".",
        "1e",
        "9999999999.995",
        "1e9999",
        None,
    ]
    expected = {
        text: Decimal(number) for text, number in valid.items()
    } | dict.fromkeys(invalid)
    assert evaluate_on_texts(spark, parse_amount("text"), expected) == expected


def test_normalise_trims_unicode_whitespace_and_preserves_accents(spark):
    expected = {"\t A@B.example\n": "a@b.example", " JOSÉ X　": "josé x", "  ": ""}
    assert evaluate_on_texts(spark, normalise("text"), [*expected, None]) == {
        **expected,
        None: None,
    }


def test_normalize_phone_returns_null_for_placeholders(spark):
    expected = {"+999 (01) 23": "9990123", "000-000": None, "n/a": None}
    assert evaluate_on_texts(spark, normalize_phone("text"), expected) == expected


def test_payer_email_falls_back_only_when_paypal_email_is_null(spark):
    emails = [
        ("W@x.example", "p@x.example"),
        (None, " P@x.example"),
        (" ", "p@x.example"),
    ]
    payments_df = create_small_df(
        spark, [*emails, (None, None)], "paypal_email string, email string"
    )
    actual = [
        email
        for (email,) in collect_tuples(payments_df.select(payer_email().alias("payer")))
    ]
    assert actual == ["w@x.example", "p@x.example", "", None]


def test_address_country_requires_string_field_in_json_object(spark):
    expected = {
        '{"country": " MX "}': "Mexico",
        '{"country": "BR"}': "Brasil",
        '{"country": "mx"}': "mx",
        '{"country": "Per\\u00fa"}': "Perú",
        '{"country": " "}': "",
    }
    invalid = [
        None,
        "{}",
        '"MX"',
        '{"country": null}',
        '{"country": 52}',
        '{"Country": "MX"}',
    ]
    invalid += [
        '[{"country": "MX"}]',
        "{'country': 'MX'}",
        '{"country": "MX"',
        '{"country": "MX"}x',
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate_on_texts(spark, address_country("text"), expected) == expected


def test_parse_age_range_requires_two_integers(spark):
    expected = dict.fromkeys(["1-2", " 1 - 2 ", "1-2-3"], (1, 2)) | {"40-20": (40, 20)}
    expected |= dict.fromkeys(
        ["7+", "7-", "7-x", "-5-9", "1.5-2", "", None], (None, None)
    )
    assert (
        evaluate_on_texts(spark, F.struct(*parse_age_range("text")), expected)
        == expected
    )


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 28), date(2024, 2, 29)]
    df = create_small_df(
        spark, [(date(2000, 2, 29), day) for day in days], "born date, day date"
    )
    ages_df = df.select(completed_years("born", "day").alias("age"))
    assert collect_tuples(ages_df) == [(22,), (23,), (23,), (24,)]


def test_mean_preserves_precision_and_division_by_zero_returns_null(spark):
    amounts = [[Decimal(1)], [Decimal(0)], [Decimal(0)], [None]]
    df = create_small_df(spark, amounts, "amount decimal(12,2)")
    result_df = df.agg(mean("amount"), safe_divide(F.max("amount"), F.min("amount")))
    assert collect_tuples(result_df) == [(1 / 3, None)]
