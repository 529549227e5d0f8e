"""Queries that run each model on a data directory, training only on historical data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.models.anomalies import score_payment_anomalies
from trastienda.models.forecast import forecast_orders
from trastienda.models.propensity import (
    predict_churn_probabilities,
    predict_open_probabilities,
)
from trastienda.models.recommender import recommend
from trastienda.models.routing import predict_categories
from trastienda.models.segments import segment_customers
from trastienda.sources.feeds import PAYMENT, read_feed
from trastienda.warehouse.tables import read_tables

TRAINING_CUTOFF = datetime(2025, 1, 1)


def ticket_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for every ticket outside the training set."""
    return predict_categories(*read_tables(spark, data_dir, "support_tickets"), cutoff)


def email_open_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the open probability of each marketing email sent on or after `cutoff`."""
    return predict_open_probabilities(
        *read_tables(spark, data_dir, "marketing_sends"), cutoff
    )


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 1),
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Predict each buyer's probability of not ordering from `cutoff` to the end of `period`."""
    return predict_churn_probabilities(
        *read_tables(spark, data_dir, "orders"), cutoff, period
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(*read_tables(spark, data_dir, "orders"), period=period)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend up to ten products to each customer with a rating, by collaborative filtering."""
    return recommend(*read_tables(spark, data_dir, "reviews"), cutoff)


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 10, 1),
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Forecast daily orders per country for the four weeks starting on `first_day`."""
    orders, customers = read_tables(spark, data_dir, "orders", "customers")
    return forecast_orders(orders, customers, first_day, period=period)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusual each payment's amount, time of day and method are for its payer."""
    return score_payment_anomalies(read_feed(spark, data_dir, PAYMENT))
