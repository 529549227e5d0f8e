"""Entry points that run each report against a data directory.

`data_dir` is a directory of feed tables. Reports that don't read a raw feed also accept a loaded
warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.operators.frames import create_small_df
from trastienda.plans.etl import open_or_load_warehouse
from trastienda.reports import (
    customers,
    inspection,
    inventory,
    marketing,
    payments,
    products,
    sales,
    support,
)
from trastienda.reports.views import VIEWS, register_views
from trastienda.sources.feeds import (
    CUSTOMER,
    PAYMENT,
    TICKET,
    read_exchange_rates,
    read_feed,
)
from trastienda.warehouse.dimensions import get_product_first_last_seen
from trastienda.warehouse.history import (
    CUSTOMER_VERSIONS,
    build_customer_versions,
    with_customer_version,
)
from trastienda.warehouse.schema import PRODUCT_FACTS, STAR_TABLES
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.tables import open_tables, read_tables

_PRODUCT_FACTS = tuple(spec.name for spec in PRODUCT_FACTS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: surrogate key, customer id and attributes."""
    return VIEWS["dim_customers"](
        open_or_load_warehouse(spark, data_dir, ["customers"])
    )


def products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product referenced by a review, price snapshot or stock adjustment."""
    return VIEWS["products_view"](open_tables(spark, data_dir))


def vw_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall average order value as `avg_ticket_global`."""
    return VIEWS["vw_avg_ticket"](open_tables(spark, data_dir))


def vw_sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, order count, average order value, and first and last order time per buyer."""
    return VIEWS["vw_sales_by_customer"](open_tables(spark, data_dir))


def vw_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, order count and average order value per customer country."""
    return VIEWS["vw_sales_by_country"](open_tables(spark, data_dir))


def vw_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with date dimension attributes, sorted by date."""
    return VIEWS["vw_sales_by_date"](open_tables(spark, data_dir))


def vw_reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per product, including unreviewed products."""
    return VIEWS["vw_reviews_by_product"](open_tables(spark, data_dir))


def vw_competitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare our average price with each competitor's per product, including untracked ones."""
    return VIEWS["vw_competitors_by_product"](open_tables(spark, data_dir))


def vw_inventory_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net stock change and highest recorded stock level per product."""
    return VIEWS["vw_inventory_by_product"](open_tables(spark, data_dir))


def vw_marketing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails sent, opens, clicks and conversions per campaign."""
    return VIEWS["vw_marketing_performance"](open_tables(spark, data_dir))


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ten views over the warehouse and return their row counts and column names."""
    required_tables = [
        "orders",
        "marketing_sends",
        *_PRODUCT_FACTS,
        "products",
        "dim_date",
    ]
    register_views(open_or_load_warehouse(spark, data_dir, required_tables))

    views = {name: spark.sql(f"SELECT * FROM {name}") for name in VIEWS}
    view_columns = [
        (name, ",".join(sorted(view.columns))) for name, view in views.items()
    ]
    columns_df = create_small_df(
        spark, view_columns, "view_name string, column_names string"
    )
    return inspection.count_rows(views, "view_name").join(columns_df, "view_name")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eleven star schema tables."""
    tables = open_tables(spark, data_dir)
    return inspection.count_rows(
        {name: tables[name] for name in STAR_TABLES}, "table_name"
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview twenty arbitrary rows each of customers, orders and products, and ten dates."""
    return inspection.build_previews(open_tables(spark, data_dir))


def list_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product dimension, sorted by `product_pk`."""
    dim_products = open_tables(spark, data_dir)["dim_products"]
    return dim_products.drop("created_at", "updated_at").orderBy("product_pk")


def total_sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with orders, sorted by total sales descending."""
    customer_sales = vw_sales_by_customer(spark, data_dir).select(
        "customer_id", "full_name", "total_sales"
    )
    return customer_sales.orderBy(F.desc_nulls_first("total_sales"), "customer_id")


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per customer country, highest first."""
    order_counts = vw_sales_by_country(spark, data_dir).select(
        "country", "total_orders"
    )
    return order_counts.orderBy(F.desc("total_orders"))


def avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall average order value, which is null if there are no orders."""
    return vw_avg_ticket(spark, data_dir).toDF("avg_ticket")


def avg_ticket_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer country."""
    return vw_sales_by_country(spark, data_dir).select("country", "avg_ticket")


def avg_ticket_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value for each customer with orders."""
    return sales.mean_order_by_customer(*read_tables(spark, data_dir, "orders"))


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day, with undated orders in the last row."""
    return sales.orders_per_day(*read_tables(spark, data_dir, "orders"))


def profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, average value and total revenue of all orders."""
    return sales.order_profile(*read_tables(spark, data_dir, "orders"))


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and distinct customer countries."""
    return customers.customer_profile(*read_tables(spark, data_dir, "customers"))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten customers by sales, with their share of the country total."""
    return sales.get_top_customers(*read_tables(spark, data_dir, "orders", "customers"))


def daily_sales_trend(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Return gap-filled daily sales per currency, with 7-day, YTD and prior-year figures."""
    return sales.compute_daily_trend(*read_tables(spark, data_dir, "orders"), period)


def monthly_sales_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per currency, converted to USD at each day's latest known rate."""
    orders = open_tables(spark, data_dir)["orders"]
    return sales.compute_monthly_usd_sales(orders, read_exchange_rates(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Estimate distinct buyers per month and country, with totals that avoid double counting."""
    tables = read_tables(spark, data_dir, "orders", "customers")
    return sales.estimate_distinct_buyers(*tables, period=period)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per currency."""
    return sales.estimate_order_value_quantiles(*read_tables(spark, data_dir, "orders"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with order, review, ticket and marketing engagement metrics."""
    table_names = (
        "customers",
        "orders",
        "reviews",
        "support_tickets",
        "marketing_sends",
    )
    return customers.build_customer_overview(
        *read_tables(spark, data_dir, *table_names)
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value within their country."""
    tables = read_tables(spark, data_dir, "orders", "customers")
    return customers.compute_rfm_scores(*tables, period=period)


def cohort_retention(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Return the share of each monthly cohort of new buyers that orders in each later month."""
    return customers.compute_cohort_retention(
        *read_tables(spark, data_dir, "orders"), period
    )


def product_scorecard(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Return one row per product with review metrics, price index, units sold and current stock."""
    return products.build_scorecard(
        *read_tables(spark, data_dir, *_PRODUCT_FACTS), period
    )


def product_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each product was first and last seen in the first source that contains it."""
    return get_product_first_last_seen(*read_tables(spark, data_dir, *_PRODUCT_FACTS))


def competitor_price_position(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Return each product's cheapest current competitor offer and the gap to our price."""
    return products.compute_price_position(
        *read_tables(spark, data_dir, "competitor_pricing"), period
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for each customer's rating bias."""
    return products.compute_bias_adjusted_ratings(
        *read_tables(spark, data_dir, "reviews")
    )


def monthly_stock_balance(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Return the gap-filled monthly stock balance per product and warehouse."""
    return inventory.compute_monthly_balance(
        *read_tables(spark, data_dir, "inventory_adjustments"), period
    )


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's reported ROI and costs with its email engagement metrics."""
    return marketing.compute_campaign_results(
        *read_tables(spark, data_dir, "campaigns", "marketing_sends")
    )


def campaign_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each campaign's target audience and how many were emailed."""
    table_names = ("campaigns", "customers", "marketing_sends")
    return marketing.compute_audience_sizes(*read_tables(spark, data_dir, *table_names))


def email_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the customer's last marketing email click in the preceding week."""
    orders, sends = read_tables(spark, data_dir, "orders", "marketing_sends")
    return marketing.attribute_to_last_click(orders, sends)


def support_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket resolution times per category and priority."""
    return support.compute_resolution_times(
        support.get_latest_tickets(read_feed(spark, data_dir, TICKET))
    )


def support_daily_backlog(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Count the tickets opened, closed and still pending on each day in `period`."""
    tickets = support.get_latest_tickets(read_feed(spark, data_dir, TICKET))
    return support.compute_daily_backlog(tickets, period)


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment volume, fees, success rate and refunds per month, method and currency."""
    return payments.summarize_payment_methods(read_feed(spark, data_dir, PAYMENT))


def approx_frequent_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payer emails estimated to account for at least 0.5% of payments."""
    return payments.find_frequent_payers(read_feed(spark, data_dir, PAYMENT))


def order_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's final status and net amount after all retries and refunds."""
    orders = open_tables(spark, data_dir)["orders"]
    return payments.resolve_final_statuses(orders, read_feed(spark, data_dir, PAYMENT))


def orders_as_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's email and country as of the order time."""
    history = Warehouse.temporary(spark).table(CUSTOMER_VERSIONS)
    history.overwrite(build_customer_versions(read_feed(spark, data_dir, CUSTOMER)))
    order_columns = ["order_id", "customer_id", "order_date", "total_amount"]
    orders = open_tables(spark, data_dir)["orders"].select(*order_columns, "source_seq")
    return with_customer_version(orders, history.read()).select(
        *order_columns,
        "version_no",
        "version_seq",
        "valid_from",
        "email",
        "country",
        "is_current",
    )
