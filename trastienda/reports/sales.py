"""Sales reports.

Unless noted otherwise, orders of every status are included and amounts are summed across
currencies without conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TOTAL_TYPE, mean, money_sum, safe_divide
from trastienda.functions.times import (
    DEFAULT_REPORTING_PERIOD,
    Calendar,
    truncate_to_month,
    parse_date,
)
from trastienda.operators.dedup import top_n_per_key
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import null_safe_join


def total_aggregates() -> tuple[Column, Column]:
    """Return the `total_sales` and `total_orders` aggregate expressions for orders."""
    return money_sum("total_amount").alias("total_sales"), F.count("*").alias(
        "total_orders"
    )


def _rollup_aggregates() -> tuple[Column, Column]:
    total_sales = money_sum("total_sales")
    total_orders = F.sum("total_orders")
    return total_sales.alias("total_sales"), total_orders.alias("total_orders")


def sales_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales, order count, average order value, and first and last order time per buyer."""
    order_metrics = orders.groupBy("customer_pk").agg(
        *total_aggregates(),
        mean("total_amount").alias("avg_ticket"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_attributes = customers.select(
        "customer_pk", "customer_id", "full_name", "email", "country"
    )
    return customer_attributes.join(order_metrics, "customer_pk").drop("customer_pk")


def mean_order_by_customer(orders: DataFrame) -> DataFrame:
    """Return the average order value for each customer with orders."""
    return orders.groupBy("customer_id").agg(mean("total_amount").alias("avg_ticket"))


def sales_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales, order count and average order value per customer country, including null."""
    country_sales = (
        sales_by_customer(orders, customers)
        .groupBy("country")
        .agg(*_rollup_aggregates())
    )
    return country_sales.withColumn(
        "avg_ticket", safe_divide("total_sales", "total_orders")
    )


def sales_by_date(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return sales and order count for each day in `dim_date` that has orders, sorted by date."""
    dates = dim_date.select(
        "date_pk", "year", "month", "month_name", "week_of_year", "day_of_month"
    )
    return dates.join(
        orders.groupBy("date_pk").agg(*total_aggregates()), "date_pk"
    ).orderBy("date_pk")


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Count orders per day, including days outside the reporting period. Null dates sort last."""
    grouped_by_day = orders.groupBy(F.col("date_pk").alias("order_date"))
    return grouped_by_day.agg(F.count("*").alias("total_orders")).orderBy(
        F.asc_nulls_last("order_date")
    )


def order_profile(orders: DataFrame) -> DataFrame:
    """Return one row with the first and last order time, average order value and total revenue."""
    return orders.agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        mean("total_amount").alias("avg_order_value"),
        money_sum("total_amount").alias("total_revenue"),
    )


def get_top_customers(
    orders: DataFrame, customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return each country's top `n` customers and their share of its sales, breaking ties by id."""
    customer_sales = sales_by_customer(orders, customers).select(
        "country", "customer_id", "total_sales"
    )
    top_customers = top_n_per_key(
        customer_sales,
        ["country"],
        [F.desc("total_sales"), "customer_id"],
        n,
        "sales_rank",
    )
    country_sales = customer_sales.groupBy("country").agg(
        F.sum("total_sales").alias("country_sales")
    )
    return null_safe_join(top_customers, country_sales, ["country"], "inner").select(
        "country",
        "sales_rank",
        "customer_id",
        "total_sales",
        safe_divide("total_sales", "country_sales").alias("sales_share"),
    )


def compute_daily_trend(
    orders: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Compute gap-filled daily sales per currency, with 7-day, YTD and prior-year figures.

    The prior-year comparison uses a 364-day lag so that it falls on the same weekday.
    """
    daily_sales = (
        orders.filter(period.contains("date_pk") & F.col("currency").isNotNull())
        .groupBy("currency", F.col("date_pk").alias("sales_day"))
        .agg(*total_aggregates())
    )
    # Each window partition has one row per day, so its size is independent of order volume.
    sales_day_window = Window.partitionBy("currency").orderBy("sales_day")
    is_first = F.lag("sales_day").over(sales_day_window).isNull()
    date_ranges = daily_sales.withColumns(
        {
            "since": F.when(is_first, period.first_day).otherwise(F.col("sales_day")),
            "until": F.coalesce(
                F.lead("sales_day").over(sales_day_window) - 1, F.lit(period.last_day)
            ),
        }
    )
    gap_filled = date_ranges.withColumn(
        "date_pk", F.explode(F.sequence("since", "until"))
    ).selectExpr(
        "currency",
        "date_pk",
        "IF(date_pk = sales_day, total_orders, 0) AS total_orders",
        "IF(date_pk = sales_day, total_sales, 0) AS total_sales",
    )
    date_window = Window.partitionBy("currency").orderBy("date_pk")
    ytd_window = Window.partitionBy("currency", F.year("date_pk")).orderBy("date_pk")
    return gap_filled.withColumns(
        {
            "sales_7d": F.sum("total_sales")
            .over(date_window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL_TYPE),
            "sales_ytd": F.sum("total_sales").over(ytd_window).cast(MONEY_TOTAL_TYPE),
            "sales_prior_year": F.lag("total_sales", 364).over(date_window),
        }
    )


def compute_daily_usd_rates(quotes: DataFrame) -> DataFrame:
    """Compute daily rates in units of `currency` per USD by averaging distinct valid quotes."""
    valid_quotes = quotes.filter(
        "from_currency = 'USD' AND exchange_rate > 0 AND exchange_rate < double('Infinity')"
    )
    return (
        valid_quotes.select(
            F.col("to_currency").alias("currency"),
            parse_date("date").alias("date_pk"),
            "exchange_rate",
        )
        .dropna()
        .groupBy("currency", "date_pk")
        .agg(F.expr("avg(DISTINCT exchange_rate) AS rate"))
    )


def compute_monthly_usd_sales(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Sum sales by month and upper-cased currency, converting to USD at the rate as of each day."""
    daily_sales = (
        orders.filter("date_pk IS NOT NULL")
        .groupBy(F.upper("currency").alias("currency"), "date_pk")
        .agg(*total_aggregates())
    )
    # Both inputs have one row per currency and day. Rates sort before same-day sales to forward-fill.
    as_of_window = Window.partitionBy("currency").orderBy(
        "date_pk", F.col("rate").isNull()
    )
    latest_rate = F.last("rate", ignorenulls=True).over(as_of_window)
    return (
        union_by_name([daily_sales, compute_daily_usd_rates(quotes)])
        .withColumn(
            "rate", F.when(F.col("currency") == "USD", 1.0).otherwise(latest_rate)
        )
        .filter("total_orders IS NOT NULL")
        .groupBy(truncate_to_month("date_pk").alias("order_month"), "currency")
        .agg(
            *reversed(_rollup_aggregates()),
            F.expr("sum(IF(rate IS NULL, total_orders, 0)) AS unconverted_orders"),
            F.sum(safe_divide("total_sales", "rate")).alias("sales_usd"),
        )
    )


def estimate_distinct_buyers(
    orders: DataFrame,
    customers: DataFrame,
    precision_bits: int = 14,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Estimate distinct buyers by month and country, by month, by country, and overall.

    Rollups merge the HyperLogLog sketches from the finest grain, so orders are scanned once and
    buyers are not double counted. The default precision gives a standard error of 0.8%.
    """
    monthly_order_counts = (
        orders.filter(period.contains("date_pk"))
        .groupBy("customer_pk", truncate_to_month("date_pk").alias("order_month"))
        .count()
    )
    sketches = (
        monthly_order_counts.join(
            customers.select("customer_pk", "country"), "customer_pk"
        )
        .groupBy("order_month", "country")
        .agg(
            F.sum("count").alias("total_orders"),
            F.hll_sketch_agg("customer_pk", precision_bits).alias("sketch"),
        )
    )
    grouping_level = F.lit(["month_country", "month", "country", "all"])[
        F.grouping_id()
    ]
    return (
        sketches.cube("order_month", "country")
        .agg(
            grouping_level.alias("level"),
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "order_month", "country", "total_orders", "buyers")
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per currency.

    Each estimate is an actual order amount, with a relative rank error of at most 1/`accuracy`.
    """
    percentiles = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("currency")
        .agg(F.count("*").alias("total_orders"), percentiles.alias("p"))
        .selectExpr(
            "currency", "total_orders", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )
