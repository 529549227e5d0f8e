"""Propensity models for email opens and customer churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.times import (
    DEFAULT_REPORTING_PERIOD,
    Calendar,
    timestamp_literal,
)
from trastienda.operators.joins import lookup_join
from trastienda.scratch import durable


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    If the training data lacks either class, return the smoothed positive rate as a constant.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    assembled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(assembled_df)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def predict_open_probabilities(
    sends: DataFrame, cutoff: datetime, prior_weight: float = 4.0
) -> DataFrame:
    """Train on sends before `cutoff` and predict the open probability of those on or after it.

    The features are the historical open-rate lift over the global average by customer, campaign
    and hour. Each is smoothed with a prior worth `prior_weight` average sends, so the lift shrinks
    toward zero for short histories and is zero without any history.
    """
    group_cols = ("hour", "campaign_id", "customer_id")
    is_past = F.col("sent_date") < timestamp_literal(cutoff)
    eligible_sends = durable(
        sends.filter(~is_past | (is_past & F.col("opened").isNotNull())).select(
            "source_seq",
            "customer_id",
            "campaign_id",
            F.hour("sent_date").alias("hour"),
            "opened",
            is_past.alias("is_past"),
        )
    )
    history_df = eligible_sends.filter("is_past")
    global_open_rate = (
        history_df.agg(F.avg(F.col("opened").cast("int"))).first()[0] or 0.0
    )
    # Leave each training row's own label out of its features to prevent target leakage.
    own_lift = F.when(
        F.col("is_past"), F.col("opened").cast("int") - global_open_rate
    ).otherwise(0.0)
    own_count = F.col("is_past").cast("int")

    features_df = eligible_sends
    for group_col in group_cols:
        stats_df = durable(
            history_df.groupBy(group_col).agg(
                F.sum(own_lift).alias("lift"), F.count("*").alias("n")
            )
        )
        lift = (F.col("lift") - own_lift) / (F.col("n") - own_count + prior_weight)
        features_df = (
            lookup_join(
                features_df, stats_df, [group_col], "left", spread_by="source_seq"
            )
            .withColumn(f"{group_col}_lift", F.zeroifnull(lift))
            .drop("lift", "n")
        )
    features_df = durable(features_df)
    features = [F.col(f"{group_col}_lift") for group_col in group_cols]
    probability = fit_logistic_regression(
        features_df.filter("is_past"), features, "opened"
    )
    return features_df.filter("NOT is_past").select(
        "source_seq", "customer_id", "opened", probability.alias("open_probability")
    )


def predict_churn_probabilities(
    orders: DataFrame, cutoff: date, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Predict each existing buyer's probability of not ordering from `cutoff` to the period's end.

    The model is trained on the window of equal length that ends at the cutoff. The returned
    `churned` column is the observed outcome and is not used for the prediction.
    """
    horizon = period.last_day - cutoff + timedelta(days=1)
    prior_orders_filter = "FILTER (WHERE age > 0)"
    as_of = F.explode(F.lit([cutoff - horizon, cutoff])).alias("as_of")
    snapshots = durable(
        orders.filter(period.contains("date_pk"))
        .select("customer_id", "date_pk", as_of)
        .withColumn("age", F.datediff("as_of", "date_pk"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr(f"count(*) {prior_orders_filter} AS prior_orders"),
            F.expr(f"min(age) {prior_orders_filter} AS recency_days"),
            F.expr(f"max(age) {prior_orders_filter} AS tenure_days"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS last_quarter"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS last_year"),
            F.expr(f"count_if(age <= 0 AND age > -{horizon.days}) = 0 AS churned"),
        )
        .filter("prior_orders > 0")
    )
    count_cols = (
        "prior_orders",
        "recency_days",
        "tenure_days",
        "last_quarter",
        "last_year",
    )
    orders_overdue = F.expr("recency_days * prior_orders / tenure_days")
    features = [
        *map(F.log1p, count_cols),
        F.log1p(orders_overdue),
        F.col("recency_days") / 365,
    ]
    probability = fit_logistic_regression(
        snapshots.filter(F.col("as_of") < cutoff), features, "churned"
    )
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "customer_id",
        "prior_orders",
        "recency_days",
        "churned",
        probability.alias("churn_probability"),
    )
