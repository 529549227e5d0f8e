"""Forecast daily orders per country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.operators.joins import null_safe_join
from trastienda.scratch import durable
from trastienda.warehouse.dimensions import calendar


def forecast_orders(
    orders: DataFrame,
    customers: DataFrame,
    first_day: date,
    horizon_days: int = 28,
    half_life_days: float = 60.0,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Return forecast and actual daily orders per country for `horizon_days` from `first_day`.

    The forecast is the country's level times a seasonal factor. Weekday and month seasonality is
    pooled across countries, as small ones have too little data to estimate their own. The level
    is an exponentially weighted average of past orders. Training uses only days before `first_day`.
    """
    train_end = first_day - timedelta(days=1)
    last_day = first_day + timedelta(days=horizon_days - 1)
    orders_in_range = orders.filter(
        F.col("date_pk").between(period.first_day, last_day)
    )
    daily_orders = durable(
        orders_in_range.groupBy("customer_pk", "date_pk")
        .count()
        .join(customers, "customer_pk")
        .groupBy("country", "date_pk")
        .agg(F.sum("count").alias("actual_orders"))
    )
    history_df = daily_orders.filter(F.col("date_pk") <= train_end)
    if history_df.isEmpty():
        return history_df.withColumn("forecast_orders", F.lit(0.0))

    train_dates = calendar(
        orders.sparkSession, Calendar(period.first_day, train_end)
    ).select("date_pk")
    seasonal_factor = _fit_seasonality(
        history_df, train_dates, range(period.first_day.year, train_end.year + 1)
    )
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(train_end), "date_pk") / half_life_days)
    exposure = train_dates.agg(F.sum(weight * seasonal_factor)).first()[0]
    forecast_df = (
        history_df.groupBy("country")
        .agg((F.sum(weight * F.col("actual_orders")) / exposure).alias("level"))
        .withColumn("date_pk", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    )
    return null_safe_join(
        forecast_df, daily_orders, ["country", "date_pk"], "left"
    ).select(
        "country",
        "date_pk",
        F.zeroifnull("actual_orders").alias("actual_orders"),
        (F.col("level") * seasonal_factor).alias("forecast_orders"),
    )


def _fit_seasonality(
    history_df: DataFrame, train_dates: DataFrame, years: range
) -> Column:
    """Fit a Poisson regression and return the multiplicative weekday and month seasonal factor.

    Each year has its own term so that growth is not mistaken for seasonality.
    """
    seasonal_terms = [f"weekday(date_pk) = {day}" for day in range(7)]
    seasonal_terms += [f"month(date_pk) = {month}" for month in range(1, 13)]
    terms = [*seasonal_terms, *(f"year(date_pk) = {year}" for year in years)]
    features = array_to_vector(
        F.expr(f"array({', '.join(terms)})").cast("array<double>")
    )
    daily_totals = history_df.groupBy("date_pk").agg(
        F.sum("actual_orders").alias("label")
    )
    train_df = durable(train_dates.join(daily_totals, "date_pk", "left").fillna(0))
    regression = GeneralizedLinearRegression(family="poisson", regParam=0.001, tol=1e-3)
    weights = regression.fit(train_df.withColumn("features", features)).coefficients
    return F.exp(
        F.expr(
            " + ".join(
                f"IF({term}, {w:e}, 0)" for term, w in zip(seasonal_terms, weights)
            )
        )
    )
