"""Tests that data quality checks detect violations, using synthetic invalid rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import rows, values
from trastienda.operators.frames import to_ddl, create_small_df
from trastienda.quality.checks import (
    find_orphan_product_keys,
    run_post_load_checks,
    find_unlisted_products,
)
from trastienda.quality.constraints import check_constraints
from trastienda.warehouse.dimensions import calendar
from trastienda.warehouse.schema import STAR_TABLES

ONE = Decimal(1)
INVALID_ROWS = {
    "customers": [{"customer_pk": 1, "email": ""}, {"customer_pk": 2, "email": ""}],
    "orders": [
        {"order_pk": 1, "order_id": "T1", "customer_pk": 1, "total_amount": -ONE},
        {"order_pk": 2, "order_id": "T1", "customer_pk": 9, "total_amount": ONE},
        {
            "order_pk": 3,
            "customer_pk": 1,
            "total_amount": ONE,
            "date_pk": date(2099, 1, 1),
        },
    ],
    "reviews": [
        {"review_pk": 1, "product_id": "lamp", "product_pk": 1},
        {"review_pk": 1, "product_id": "desk", "product_pk": 7},
        {},
    ],
    "products": [{"product_id": "lamp"}],
    "dim_products": [{"product_pk": 1, "product_id": "lamp"}],
}


@pytest.fixture
def damaged(spark) -> dict:
    def create_table_df(spec):
        records = [
            [row.get(name) for name in spec.columns]
            for row in INVALID_ROWS.get(spec.name, [])
        ]
        return create_small_df(spark, records, to_ddl(spec.columns))

    return {name: create_table_df(spec) for name, spec in STAR_TABLES.items()} | {
        "dim_date": calendar(spark)
    }


def test_each_post_load_check_detects_violation(spark, damaged):
    assert rows(run_post_load_checks(damaged["orders"], damaged["customers"])) == [
        ("critical_nulls", 3, 1, False),
        ("customers_without_orders", 2, 1, False),
        ("duplicate_emails", 2, 1, False),
        ("negative_amounts", 3, 1, False),
        ("orphan_orders", 3, 1, False),
    ]
    assert values(spark.sql("SELECT * FROM findings_orphan_orders"), "order_pk") == [2]


def test_checks_each_constraint_type(damaged):
    assert rows(check_constraints(damaged).filter("violations > 0")) == [
        ("orders", "customer_pk", "foreign_key", 1),
        ("orders", "date_pk", "foreign_key", 1),
        ("orders", "order_id", "unique", 1),
        ("reviews", "product_id", "foreign_key", 1),
        ("reviews", "product_pk", "foreign_key", 1),
        ("reviews", "review_pk", "not_null", 1),
        ("reviews", "review_pk", "unique", 1),
    ]


def test_finds_products_missing_from_dimensions(damaged):
    reviews_df = damaged["reviews"]
    products_df = damaged["products"]
    assert rows(find_orphan_product_keys(reviews_df, damaged["dim_products"])) == [
        (7, "desk", 1, None)
    ]
    assert values(find_unlisted_products(reviews_df, products_df), "product_id") == [
        "desk"
    ]
    all_unlisted_df = find_unlisted_products(reviews_df, products_df.limit(0))
    assert values(all_unlisted_df, "product_id") == [None, "desk", "lamp"]
