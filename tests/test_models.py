"""Tests for the models: holdout performance against baselines, data leakage and edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.shop import create_feed_df
from tests.support import assert_matches_sql, rows, values, settings
from trastienda.models import check_sql, queries
from trastienda.models.anomalies import score_payment_anomalies
from trastienda.models.forecast import forecast_orders
from trastienda.models.propensity import (
    predict_churn_probabilities,
    predict_open_probabilities,
)
from trastienda.models.queries import TRAINING_CUTOFF
from trastienda.models.recommender import recommend
from trastienda.models.routing import predict_categories
from trastienda.models.segments import segment_customers
from trastienda.scratch import durable
from trastienda.warehouse.tables import FeedTables

MIDYEAR = date(2025, 7, 1)


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def odd(spark, odd_shop) -> dict:
    tables = FeedTables(spark, odd_shop)
    names = ("customers", "orders", "reviews", "support_tickets", "marketing_sends")
    return {name: durable(tables[name]) for name in names}


def validate_and_collect(
    result_df, sql: str, data_dir: str, prediction_col: str
) -> pd.DataFrame:
    """Check all non-prediction columns against the reference SQL, then collect to pandas."""
    assert_matches_sql(result_df, sql, data_dir, unstated=(prediction_col,))
    pdf = result_df.toArrow().to_pandas()
    assert pdf[prediction_col].notna().all()
    return pdf


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_routing_beats_majority_class_baseline(spark, sample):
    result_df = queries.ticket_category_model(spark, sample)
    labelled = validate_and_collect(
        result_df, check_sql.UNSEEN_TICKETS, sample, "predicted_category"
    )
    labelled = labelled.dropna(subset="category")
    accuracy = (labelled.category == labelled.predicted_category).mean()
    assert accuracy >= labelled.category.value_counts(normalize=True).max() + 0.3


def test_open_probabilities_meet_auc_and_calibration_thresholds(spark, sample):
    result_df = queries.email_open_model(spark, sample)
    sends = validate_and_collect(
        result_df, check_sql.HOLDOUT_SENDS, sample, "open_probability"
    )
    sends = sends.dropna(subset="opened")
    assert roc_auc(sends.opened, sends.open_probability) >= 0.62
    assert sends.open_probability.mean() == pytest.approx(sends.opened.mean(), abs=0.12)


def test_churn_probabilities_meet_auc_threshold(spark, sample):
    result_df = queries.customer_churn_model(spark, sample)
    buyers = validate_and_collect(
        result_df, check_sql.BUYERS_AT_MIDYEAR, sample, "churn_probability"
    )
    assert roc_auc(buyers.churned, buyers.churn_probability) >= 0.8


def test_segments_explain_most_of_the_variance(spark, sample):
    result_df = queries.customer_behaviour_clusters(spark, sample)
    buyers = validate_and_collect(
        result_df, check_sql.SEGMENTED_BUYERS, sample, "segment"
    )
    features = buyers[["recency_days", "total_orders", "total_sales"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled - scaled.groupby(buyers.segment).transform("mean")
    assert set(buyers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


def test_forecast_wape_is_at_most_20_percent(spark, sample):
    result_df = queries.daily_orders_forecast(spark, sample)
    forecast = validate_and_collect(
        result_df, check_sql.FORECAST_PERIOD_ORDERS, sample, "forecast_orders"
    )
    daily = forecast.groupby("date_pk")[["actual_orders", "forecast_orders"]].sum()
    assert (
        daily.actual_orders - daily.forecast_orders
    ).abs().sum() <= 0.2 * daily.actual_orders.sum()


def recommendations_and_bestsellers(reviews_df, result_df) -> tuple[dict, dict, dict]:
    """Return validated recommendations, a popularity baseline and holdout likes per customer."""
    seen = defaultdict(set)
    holdout_likes = defaultdict(set)
    like_counts = Counter()
    valid_df = reviews_df.where("rating BETWEEN 1 AND 5").dropna(
        subset=["product_id", "review_date"]
    )
    columns = ("customer_id", "product_id", "rating", "review_date")
    for customer, product, rating, review_date in rows(valid_df, *columns):
        if review_date < TRAINING_CUTOFF:
            seen[customer].add(product)
            like_counts[product] += rating >= 4
        elif rating >= 4:
            holdout_likes[customer].add(product)

    recommendations = defaultdict(list)
    for customer, rank, product in rows(
        result_df, "customer_id", "list_rank", "product_id"
    ):
        assert product in like_counts and product not in {
            *seen[customer],
            *recommendations[customer],
        }
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    popular = sorted(like_counts, key=lambda product: (-like_counts[product], product))
    baseline = {
        customer: [p for p in popular if p not in rated][:10]
        for customer, rated in seen.items()
    }
    assert all(
        len(recommendations[customer]) == len(baseline[customer]) for customer in seen
    )
    return (
        recommendations,
        baseline,
        {
            customer: (holdout_likes[customer] & set(like_counts)) - seen[customer]
            for customer in seen
        },
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample):
    result_df = queries.product_recommendations(spark, sample)
    *rankings, targets = recommendations_and_bestsellers(
        FeedTables(spark, sample)["reviews"], result_df
    )
    model_hits, baseline_hits = (
        sum(
            bool(relevant & set(ranking[customer]))
            for customer, relevant in targets.items()
        )
        for ranking in rankings
    )
    assert model_hits >= 1.1 * baseline_hits


def test_recommends_full_lists_of_unseen_products_on_skewed_and_edge_case_data(
    odd, as_if_large
):
    recommendations_and_bestsellers(
        odd["reviews"], recommend(odd["reviews"], TRAINING_CUTOFF)
    )


def test_recommendations_are_independent_of_spark_config(spark, samples):
    def collect_recommendations() -> list[tuple]:
        return rows(queries.product_recommendations(spark, str(samples / "sf0.01")))

    expected = collect_recommendations()
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        assert collect_recommendations() == expected


def predictions_match(expected_df, actual_df, *columns: str) -> bool:
    expected = rows(expected_df, *columns)
    return bool(expected) and rows(actual_df, *columns) == [
        pytest.approx(row) for row in expected
    ]


def test_holdout_categories_do_not_leak_into_routing(odd):
    tickets_df = odd["support_tickets"]
    altered_df = tickets_df.withColumn(
        "category", F.expr("IF(year(created_at) < 2025, category, 'x')")
    )
    results = (
        predict_categories(df, TRAINING_CUTOFF) for df in (tickets_df, altered_df)
    )
    assert predictions_match(*results, "source_seq", "predicted_category")


def test_holdout_opens_do_not_leak_into_open_probabilities(odd):
    sends_df = odd["marketing_sends"]
    flipped_df = sends_df.withColumn(
        "opened", F.expr("opened = (year(sent_date) < 2025)")
    )
    results = (
        predict_open_probabilities(df, TRAINING_CUTOFF) for df in (sends_df, flipped_df)
    )
    assert predictions_match(*results, "source_seq", "open_probability")


def test_holdout_orders_do_not_leak_into_churn_or_forecasts(odd):
    order_dfs = odd["orders"], odd["orders"].where(F.col("date_pk") < MIDYEAR)
    churn = (predict_churn_probabilities(df, MIDYEAR) for df in order_dfs)
    forecasts = (forecast_orders(df, odd["customers"], MIDYEAR) for df in order_dfs)
    assert predictions_match(*churn, "customer_id", "churn_probability")
    assert predictions_match(*forecasts, "country", "date_pk", "forecast_orders")


def test_models_handle_empty_training_data(odd):
    early_cutoff = datetime(1900, 1, 1)
    routed_df = predict_categories(odd["support_tickets"], early_cutoff)
    assert set(values(routed_df, "predicted_category")) == {None}
    scored_df = predict_open_probabilities(odd["marketing_sends"], early_cutoff)
    assert set(values(scored_df, "open_probability")) == {0.5}
    assert recommend(odd["reviews"], early_cutoff).isEmpty()
    assert segment_customers(odd["orders"].limit(0)).isEmpty()
    assert forecast_orders(odd["orders"].limit(0), odd["customers"], MIDYEAR).isEmpty()


def test_models_handle_single_training_row(odd):
    order_df = durable(odd["orders"].where("year(date_pk) = 2024").limit(1))
    review_df = odd["reviews"].where(
        "year(date_pk) = 2024 AND rating = 5 AND product_id = 'P0'"
    )
    assert values(segment_customers(order_df), "segment") == [0]
    assert recommend(durable(review_df.limit(1)), TRAINING_CUTOFF).isEmpty()
    forecast = values(
        forecast_orders(order_df, odd["customers"], MIDYEAR), "forecast_orders"
    )
    assert len(forecast) == 28 and all(0 <= orders < 1 for orders in forecast)


def test_injected_anomalies_get_highest_scores(spark):
    # The payers and their anomalous payments are synthetic.
    def make_payment(email: str, amount: int, hour: int, method: str) -> dict:
        paid_at = f"2024-03-05 {hour:02d}:30:00"
        return {
            "email": email,
            "amount": str(amount),
            "payment_date": paid_at,
            "payment_method": method,
        }

    normal = [
        make_payment("day@shop.example", 100 + n % 20, 12, "card") for n in range(200)
    ]
    normal += [
        make_payment("night@shop.example", 9000 + n, 3, "wallet") for n in range(200)
    ]
    malformed = [{"email": None, "amount": "?", "payment_date": None, "currency": None}]
    anomalies = [
        make_payment("day@shop.example", 9000, 12, "card"),
        make_payment("day@shop.example", 110, 3, "card"),
        make_payment("day@shop.example", 110, 12, "wallet"),
    ]
    payments = [
        {**p, "payment_id": f"P{n}"}
        for n, p in enumerate([*anomalies, *normal, *malformed])
    ]
    scored_df = score_payment_anomalies(create_feed_df(spark, "payment", payments))
    ranking = rows(scored_df, "anomaly_score", "source_seq", "main_factor")
    ranking.sort(reverse=True)
    assert len(ranking) == 404 and all(math.isfinite(score) for score, _, _ in ranking)
    assert sorted(row[1:] for row in ranking[:3]) == [
        (1, "amount"),
        (2, "time"),
        (3, "method"),
    ]


def test_duplicate_payments_do_not_change_anomaly_score(spark):
    # The payers and the 100x outlier amount are synthetic.
    normal = [
        {
            "payment_id": f"P{n}",
            "email": f"payer{n % 40}@shop.example",
            "amount": str(50 + n % 11),
        }
        for n in range(400)
    ]
    anomaly = {"payment_id": "fault", "email": "payer0@shop.example", "amount": "5500"}

    def score_anomaly(copies: int) -> list[tuple]:
        scored_df = score_payment_anomalies(
            create_feed_df(spark, "payment", [*normal, *[anomaly] * copies])
        )
        return rows(
            scored_df.where("payment_id = 'fault'"), "is_anomaly", "anomaly_score"
        )

    ((is_anomaly, score),) = score_anomaly(1)
    assert is_anomaly and score_anomaly(3) == [(True, pytest.approx(score))] * 3
