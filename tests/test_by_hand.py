"""Test reports and audits against manually computed results. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.shop import create_feed_df
from tests.support import rows, settings, values
from trastienda.functions.times import Calendar
from trastienda.operators.frames import create_small_df
from trastienda.plans import queries as plans
from trastienda.quality import queries as quality
from trastienda.quality.monitoring import check_delivery_volumes
from trastienda.quality.rules import (
    ERROR,
    SHOP_RULES,
    Rule,
    RuleValidator,
    RuleError,
    parse_rules,
)
from trastienda.reports import queries as reports
from trastienda.sources.feeds import FEEDS
from trastienda.warehouse.tables import FeedTables

ANA = "ana@shop.example"
NEW_ANA = "ana@new.example"
BEA = "bea@shop.example"
JUNE = datetime(2024, 6, 1)
RECORDS = {
    "customer": [
        {"seq": 10},
        {"seq": 20, "customer_id": "C2", "name": " Bea", "email": BEA, "address": None},
        {
            "seq": 30,
            "email": NEW_ANA,
            "address": {"country": "BR"},
            "received_at": JUNE,
        },
    ],
    "payment": [
        {"status": "failed"},
        {"payment_id": "P2", "status": " Completed"},
        {
            "transaction_id": "T2",
            "amount": "30",
            "payment_date": "2024-06-01",
            "currency": "mxn",
        },
        {"transaction_id": "T3", "amount": "50", "email": BEA, "status": "refunded"},
        {"transaction_id": "T4", "amount": "7", "email": NEW_ANA},
        {"transaction_id": "T5", "amount": "1,5", "payment_date": None},
    ],
    "review": [{}, {"review_id": "R2", "rating": 6}],
    "competitor": [{"our_product_id": "desk", "competitor_price": 8.0}],
}
NULL_ATTRIBUTES = (None,) * 4

# Each case is (query, columns to compare, expected rows). An empty string selects all columns.
EXPECTED = [
    (
        reports.total_sales_by_customer,
        "",
        [("C1", "Ana Prueba", 40), ("C2", " Bea", 50)],
    ),
    (reports.vw_avg_ticket, "", [(30,)]),
    (reports.vw_sales_by_country, "", [(None, 50, 1, 50), ("Mexico", 40, 2, 20)]),
    (
        reports.dim_customers,
        "customer_pk customer_id email",
        [(1, "C1", ANA), (2, "C2", BEA)],
    ),
    (plans.load_orders, "order_id customer_pk", [("T1", 1), ("T2", 1), ("T3", 2)]),
    (
        reports.products_view,
        "",
        [("desk", *NULL_ATTRIBUTES), ("lamp", *NULL_ATTRIBUTES)],
    ),
    (
        reports.vw_reviews_by_product,
        "",
        [("desk", None, 0, None), ("lamp", None, 2, 5)],
    ),
    (
        reports.product_scorecard,
        "",
        [("desk", 0, None, 1, 1.25, None, None), ("lamp", 2, 5, 0, None, 1, 4)],
    ),
    (
        reports.order_final_status,
        "order_id attempts final_status status_outdated net_amount",
        [
            ("T1", 2, "completed", True, 10),
            ("T2", 1, "completed", False, 30),
            ("T3", 1, "refunded", False, 0),
        ],
    ),
    (
        reports.orders_as_of_customer,
        "order_id version_no country is_current",
        [("T1", 1, "Mexico", False), ("T2", 2, "Brasil", True), ("T3", 1, None, True)],
    ),
    (quality.dq_critical_nulls, "", [(6, "T5", "1,5", None, ANA)]),
    (
        quality.recoverable_orders,
        "order_id customer_id total_amount",
        [("T4", "C1", 7)],
    ),
    (
        quality.reconcile_payments,
        "",
        [
            ("MXN", "bad_amount", 1, None),
            ("MXN", "duplicate", 1, 10),
            ("MXN", "stored", 2, 60),
            ("MXN", "unknown_customer", 1, 7),
            ("mxn", "stored", 1, 30),
        ],
    ),
    (
        quality.customer_change_log,
        "source_seq attribute old_value new_value",
        [(30, "country", "Mexico", "Brasil"), (30, "email", ANA, NEW_ANA)],
    ),
    (
        quality.apply_quality_rules,
        "",
        [("orders", 3, "currency_code", False), ("reviews", 2, "rating_range", True)],
    ),
]


@pytest.fixture(scope="module")
def tiny_shop(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny_shop")
    for name, feed in FEEDS.items():
        feed_df = create_feed_df(spark, name, RECORDS.get(name, [{}])).coalesce(1)
        feed_df.write.parquet(str(data_dir / f"{feed.table_name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(("query", "columns", "expected"), EXPECTED)
def test_query_returns_expected_rows(spark, tiny_shop, query, columns, expected):
    assert rows(query(spark, tiny_shop), *columns.split()) == expected


def test_row_counts(spark, tiny_shop):
    counts = dict(rows(reports.table_row_counts(spark, tiny_shop)))
    two_row_tables = dict.fromkeys(
        ["customers", "reviews", "products", "dim_products"], 2
    )
    assert len(counts) == 11
    assert counts == dict.fromkeys(counts, 1) | two_row_tables | {
        "orders": 3,
        "dim_date": 1096,
    }


def test_feed_audits(spark, tiny_shop):
    text_audit_df = quality.audit_text_columns(spark, tiny_shop).filter(
        "table_name = 'customer_feed'"
    )
    assert rows(text_audit_df.filter("column_name = 'name'")) == [
        ("customer_feed", "name", 3, 0, 0, 1, 10)
    ]
    delays_df = quality.audit_arrival_delays(spark, tiny_shop).filter(
        "feed = 'payment'"
    )
    assert rows(delays_df) == [("payment", date(2024, 3, 1), 6, 1, 1, 0, 4, 0, 0)]


def test_product_keys_are_independent_of_shuffle_partitions(spark, tiny_shop):
    baseline = rows(
        reports.list_dim_products(spark, tiny_shop), "product_id", "product_pk"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual = rows(
            reports.list_dim_products(spark, tiny_shop), "product_id", "product_pk"
        )
    assert actual == baseline and [product for product, _ in baseline] == [
        "desk",
        "lamp",
    ]


def test_backlog_includes_tickets_opened_before_period(spark, tiny_shop):
    day = date(2024, 3, 7)
    backlog_df = reports.support_daily_backlog(spark, tiny_shop, Calendar(day, day))
    assert rows(backlog_df) == [(day, 0, 0, 1)]


def test_builtin_and_json_rules_are_applied_and_reported(spark, tiny_shop):
    template = (
        '[{"name": "small", "table": "orders", "severity": "error", "condition": "%s"}]'
    )
    rules = [*SHOP_RULES, *parse_rules(template % "total_amount < 40")]
    validator = RuleValidator(FeedTables(spark, tiny_shop), rules)
    counts = dict(rows(validator.report(validator.offenders()), "rule", "offenders"))
    expected_violations = {"small": 1, "currency_code": 1, "rating_range": 1}
    assert counts == {rule.name: 0 for rule in rules} | expected_violations
    assert values(validator.accepted("orders"), "order_id") == ["T1", "T2"]


@pytest.mark.parametrize(
    ("table", "condition"), [("bills", "true"), ("orders", "weight > 0")]
)
def test_rule_with_unknown_table_or_column_raises(spark, tiny_shop, table, condition):
    with pytest.raises(RuleError):
        RuleValidator(
            FeedTables(spark, tiny_shop), [Rule("odd", table, ERROR, condition)]
        )


def test_delivery_volume_check_flags_only_anomalies(spark):
    def create_arrivals_df(*counts: int):
        daily_counts = [
            (JUNE + timedelta(days=n), count) for n, count in enumerate(counts)
        ]
        df = create_small_df(
            spark, daily_counts, "received_at timestamp_ntz, records int"
        )
        return df.selectExpr("received_at", "explode(array_repeat(1, records))")

    feeds = {
        "stopped": create_arrivals_df(*[100] * 14),
        "sparse": create_arrivals_df(*[1, 0, 0] * 20),
        "truncated": create_arrivals_df(*[100] * 30, 10, *[100] * 29),
    }
    alerts_df = (
        check_delivery_volumes(feeds)
        .filter("verdict <> 'normal'")
        .groupBy("feed", "verdict")
        .count()
    )
    assert rows(alerts_df) == [("stopped", "missing", 46), ("truncated", "low", 1)]

    high_volume_df = check_delivery_volumes(
        {"large": create_arrivals_df(1_000_000, *[0] * 6, 1_020_000)}
    )
    assert set(values(high_volume_df, "verdict")) == {"normal"}
