"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from trastienda.quality import queries as quality
from trastienda.reports import queries as reports
from trastienda.reports.views import VIEWS
from trastienda.warehouse.tables import FeedTables

UNSCALABLE_OPERATORS = re.compile(
    "Python|CartesianProduct|NestedLoop|BroadcastExchange"
)


@pytest.mark.parametrize("view", VIEWS)
def test_views_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, as_if_large, odd_shop, view
):
    assert not UNSCALABLE_OPERATORS.search(
        get_physical_plan(VIEWS[view](FeedTables(spark, odd_shop)))
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.customer_360,
        reports.campaign_audience_size,
        reports.daily_sales_trend,
        reports.monthly_sales_in_usd,
        reports.support_daily_backlog,
        reports.top_customers_by_country,
        quality.check_foreign_keys,
        quality.dq_orphan_products,
        quality.reconcile_payments,
    ],
)
def test_joins_avoid_unscalable_operators_and_single_partition(
    spark, as_if_large, odd_shop, query
):
    plan = get_physical_plan(query(spark, odd_shop))
    assert not UNSCALABLE_OPERATORS.search(plan)
    assert "SinglePartition" not in plan


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_shop):
    plan = get_physical_plan(reports.avg_ticket(spark, odd_shop))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "seq:bigint,transaction_id:string,amount:string,paypal_email:string,email:string",
        "seq:bigint,customer_id:string,email:string",
    }
    assert "IsNotNull(email)" in plan


def test_partial_deduplication_runs_before_shuffle(spark, odd_shop):
    plan = get_physical_plan(FeedTables(spark, odd_shop)["inventory_adjustments"])
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.vw_reviews_by_product,
        reports.vw_competitors_by_product,
        reports.vw_inventory_by_product,
        reports.product_scorecard,
    ],
)
def test_product_report_scans_each_feed_once(spark, odd_shop, query):
    assert get_physical_plan(query(spark, odd_shop)).count("ReadSchema") == 4
