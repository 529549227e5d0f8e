"""Tests that each query matches its reference SQL statement run in DuckDB."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_keys_increasing,
    assert_matches_sql,
    collect_tuples,
    rows,
    values,
)
from trastienda.plans import check_sql as plans_sql
from trastienda.plans import queries as plans
from trastienda.plans.etl import open_or_load_warehouse
from trastienda.quality import check_sql as quality_sql
from trastienda.quality import queries as quality
from trastienda.reports import check_sql as reports_sql
from trastienda.reports import queries as reports
from trastienda.warehouse.schema import LOADED_TABLES, STAR_TABLES

# These need only stored rows, so they run on raw feeds as well as on a loaded warehouse.
STORED_ROW_QUERIES = {
    reports.total_sales_by_customer: reports_sql.CUSTOMER_RANKING,
    reports.orders_by_country: reports_sql.ORDERS_BY_COUNTRY,
    reports.avg_ticket: reports_sql.MEAN_ORDER,
    reports.avg_ticket_by_country: reports_sql.MEAN_ORDER_BY_COUNTRY,
    reports.avg_ticket_by_customer: reports_sql.MEAN_ORDER_BY_CUSTOMER,
    reports.orders_by_date: reports_sql.ORDERS_BY_DATE,
    reports.profile_orders: reports_sql.ORDER_PROFILE,
    reports.profile_customers: reports_sql.CUSTOMER_PROFILE,
    reports.table_row_counts: reports_sql.TABLE_ROW_COUNTS,
    reports.product_first_last_seen: reports_sql.PRODUCT_FIRST_LAST_SEEN,
    reports.publish_sql_views: reports_sql.VIEW_SHAPES,
    reports.dim_customers: reports_sql.DIM_CUSTOMERS,
    reports.products_view: reports_sql.PRODUCTS,
    reports.vw_avg_ticket: reports_sql.GLOBAL_MEAN_ORDER,
    reports.vw_sales_by_customer: reports_sql.SALES_BY_CUSTOMER,
    reports.vw_sales_by_country: reports_sql.SALES_BY_COUNTRY,
    reports.vw_sales_by_date: reports_sql.SALES_BY_DATE,
    reports.vw_reviews_by_product: reports_sql.REVIEWS_BY_PRODUCT,
    reports.vw_competitors_by_product: reports_sql.COMPETITORS_BY_PRODUCT,
    reports.vw_inventory_by_product: reports_sql.INVENTORY_BY_PRODUCT,
    reports.vw_marketing_performance: reports_sql.MARKETING_PERFORMANCE,
    reports.top_customers_by_country: reports_sql.TOP_CUSTOMERS_BY_COUNTRY,
    reports.daily_sales_trend: reports_sql.DAILY_SALES_TREND,
    reports.customer_360: reports_sql.CUSTOMER_OVERVIEW,
    reports.customer_value_scores: reports_sql.CUSTOMER_RFM_SCORES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.product_scorecard: reports_sql.PRODUCT_SCORECARD,
    reports.competitor_price_position: reports_sql.COMPETITOR_PRICE_POSITION,
    reports.bias_adjusted_ratings: reports_sql.BIAS_ADJUSTED_RATINGS,
    reports.monthly_stock_balance: reports_sql.MONTHLY_STOCK_BALANCE,
    reports.campaign_return: reports_sql.CAMPAIGN_RETURN,
    reports.campaign_audience_size: reports_sql.CAMPAIGN_AUDIENCE_SIZE,
    reports.email_order_attribution: reports_sql.LAST_CLICK_ATTRIBUTION,
    quality.quality_report: quality_sql.POST_LOAD_REPORT,
    quality.dq_customers_without_orders: quality_sql.CUSTOMERS_WITHOUT_ORDERS,
    quality.apply_quality_rules: quality_sql.RULE_VIOLATIONS,
    quality.dq_negative_amounts: quality_sql.NEGATIVE_AMOUNTS,
    quality.dq_duplicate_emails: quality_sql.DUPLICATE_EMAILS,
    quality.dq_orphan_products: quality_sql.UNLISTED_PRODUCTS,
    quality.stock_ledger_breaks: quality_sql.LEDGER_DISCREPANCIES,
    quality.review_purchase_check: quality_sql.PURCHASE_VERIFICATIONS,
    quality.customer_fuzzy_duplicates: quality_sql.LIKELY_DUPLICATES,
    plans.build_dim_date: plans_sql.DATE_KEY_USAGE,
}
# Query -> (reference SQL without the surrogate key, surrogate key, columns that order the key).
SURROGATE_KEY_QUERIES = {
    plans.load_orders: (plans_sql.LOADED_ORDERS, "order_pk", "source_seq"),
    plans.load_reviews: (plans_sql.LOADED_REVIEWS, "review_pk", "source_seq"),
    plans.load_competitor_pricing: (
        plans_sql.LOADED_SNAPSHOTS,
        "pricing_pk",
        "source_seq",
    ),
    plans.load_support_tickets: (plans_sql.LOADED_TICKETS, "ticket_pk", "source_seq"),
    plans.load_marketing_sends: (plans_sql.LOADED_SENDS, "send_pk", "source_seq"),
    plans.load_campaigns: (plans_sql.LOADED_CAMPAIGNS, "campaign_pk", "source_seq"),
    plans.load_inventory: (plans_sql.LOADED_ADJUSTMENTS, "inv_pk", "source_seq"),
    plans.upsert_customers: (plans_sql.UPSERTED_CUSTOMERS, "customer_pk", "first_seq"),
    plans.append_new_orders: (
        plans_sql.APPENDED_ORDERS,
        "order_pk",
        "run_no",
        "source_seq",
    ),
    plans.build_dim_products: (
        plans_sql.EXTENDED_PRODUCTS,
        "product_pk",
        "run_no",
        "product_pk",
    ),
    reports.list_dim_products: (reports_sql.PRODUCTS, "product_pk"),
}


@pytest.fixture(scope="module")
def sample_warehouse(spark, samples) -> str:
    return open_or_load_warehouse(spark, str(samples / "sf0.01"), STAR_TABLES).path


@pytest.mark.parametrize("query", SURROGATE_KEY_QUERIES)
def test_surrogate_key_query_matches_sql(spark, odd_shop, query):
    reference_sql, surrogate_key, *order_columns = SURROGATE_KEY_QUERIES[query]
    result_df = query(spark, odd_shop)
    assert_matches_sql(result_df, reference_sql, odd_shop, unstated=(surrogate_key,))
    assert_keys_increasing(result_df, surrogate_key, *order_columns)


def test_restarted_run_matches_uninterrupted_run(spark, odd_shop):
    result_df = plans.etl_restart_after_stop(spark, odd_shop)
    assert_matches_sql(
        result_df, plans_sql.ROW_KEYS, odd_shop, unstated=("surrogate_key",)
    )
    for spec in LOADED_TABLES:
        assert_keys_increasing(
            result_df.filter(f"table_name = '{spec.name}'"),
            "surrogate_key",
            "source_seq",
        )


def test_product_keys_map_one_to_one_to_ids_across_facts(spark, odd_shop):
    result_df = plans.attach_product_keys(spark, odd_shop)
    assert_matches_sql(
        result_df, plans_sql.PRODUCT_FACT_ROWS, odd_shop, unstated=("product_pk",)
    )
    null_pair, *pairs = rows(result_df.select("product_id", "product_pk").distinct())
    ids, keys = zip(*pairs, strict=True)
    assert null_pair == (None, None)
    assert len(set(ids)) == len(set(keys)) == len(pairs)
    assert min(keys) > 0


def test_loaded_warehouse_violates_only_date_key_constraints(spark, sample_warehouse):
    violations_df = quality.check_warehouse_constraints(spark, sample_warehouse).filter(
        "violations > 0"
    )
    columns = values(violations_df, "column_name")
    assert columns and all(name.endswith("date_pk") for name in columns)


@pytest.mark.parametrize(
    ("query", "ascending"),
    [
        (reports.total_sales_by_customer, "-total_sales"),
        (reports.orders_by_country, "-total_orders"),
        (reports.orders_by_date, "coalesce(order_date, DATE '9999-12-31')"),
        (reports.vw_sales_by_date, "date_pk"),
        (reports.list_dim_products, "product_pk"),
    ],
)
def test_report_rows_are_sorted(spark, sample_warehouse, query, ascending):
    sort_keys = collect_tuples(query(spark, sample_warehouse), ascending)
    assert sort_keys == sorted(sort_keys)
