"""Customer reports: profile, activity overview, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TOTAL_TYPE, mean, money_sum, safe_divide
from trastienda.functions.times import (
    DEFAULT_REPORTING_PERIOD,
    Calendar,
    truncate_to_month,
)
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import rank_distinct_values
from trastienda.scratch import durable


def customer_profile(customers: DataFrame) -> DataFrame:
    """Return a single row with the customer count and distinct country count."""
    return customers.agg(
        F.count("*").alias("total_customers"),
        F.count_distinct("country").alias("unique_countries"),
    )


def build_customer_overview(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    tickets: DataFrame,
    sends: DataFrame,
) -> DataFrame:
    """Aggregate order, review, ticket and marketing metrics for each customer with a non-null ID."""
    activity_metrics = (
        orders.groupBy("customer_pk").agg(
            F.count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_sales"),
            F.max("order_date").alias("last_order_date"),
        ),
        reviews.groupBy("customer_pk").agg(
            F.count("*").alias("total_reviews"), mean("rating").alias("avg_rating")
        ),
        tickets.groupBy("customer_pk").agg(
            F.count("*").alias("total_tickets"),
            F.count_if(F.isnull("resolved_at")).alias("unresolved_tickets"),
        ),
        sends.groupBy("customer_pk").agg(
            F.count("*").alias("emails_sent"), F.count_if("opened").alias("opens")
        ),
    )
    overview = customers.select("customer_pk", "customer_id", "country")
    overview = overview.filter("customer_id IS NOT NULL")
    for metrics in activity_metrics:
        overview = overview.join(metrics, "customer_pk", "left")
    count_columns = [name for name, dtype in overview.dtypes if dtype == "bigint"]
    return overview.fillna(0, subset=count_columns).drop("customer_pk")


def compute_rfm_metrics(
    orders: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Compute each buyer's recency, order count and sales in `period`, as of the day after it ends."""
    as_of_date = F.lit(period.last_day + timedelta(days=1))
    return (
        orders.filter(period.contains("date_pk"))
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("date_pk")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            money_sum("total_amount").alias("total_sales"),
        )
    )


def compute_rfm_scores(
    orders: DataFrame,
    customers: DataFrame,
    num_buckets: int = 5,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> DataFrame:
    """Score buyers from 1 to `num_buckets` on recency, frequency and monetary value by country.

    A score is 1 + floor(num_buckets * fraction of the country's buyers ranked strictly lower), so
    ties get the same score. Only each bucket's minimum value is joined back to the buyers.
    """
    metric_by_score = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_sales"),
    }
    rfm_metrics = compute_rfm_metrics(orders, period)
    buyers = durable(
        customers.select("customer_id", "country").join(rfm_metrics, "customer_id")
    )
    metric_values = buyers.unpivot(
        "country",
        [
            metric.cast(MONEY_TOTAL_TYPE).alias(score_name)
            for score_name, metric in metric_by_score.items()
        ],
        "score",
        "merit",
    )
    upper_buckets = range(num_buckets, 1, -1)

    def compute_threshold(score_name: str, bucket: int) -> Column:
        in_bucket_or_above = (F.col("score") == score_name) & (F.col("grade") >= bucket)
        return F.min(F.when(in_bucket_or_above, F.col("merit"))).alias(
            f"{score_name}_{bucket}"
        )

    def assign_score(score_name: str) -> Column:
        candidates = (
            F.when(metric_by_score[score_name] >= F.col(f"{score_name}_{n}"), n)
            for n in upper_buckets
        )
        return F.coalesce(*candidates, F.lit(1)).alias(score_name)

    thresholds = (
        rank_distinct_values(metric_values, ["country", "score"], "merit")
        .withColumn(
            "grade", F.expr(f"1 + {num_buckets} * below DIV (below + copies + above)")
        )
        .groupBy("country")
        .agg(
            *(
                compute_threshold(score_name, bucket)
                for score_name in metric_by_score
                for bucket in upper_buckets
            )
        )
    )
    # Wrap the country in a struct to make the join null-safe.
    join_key = F.struct("country")
    with_thresholds = lookup_join(
        buyers.withColumn("market", join_key),
        thresholds.withColumn("market", join_key).drop("country"),
        ["market"],
        "inner",
        spread_by="customer_id",
    )
    return with_thresholds.select(*buyers.columns, *map(assign_score, metric_by_score))


def compute_cohort_retention(
    orders: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly retention rates for buyer cohorts defined by first order month."""
    # Each customer's set is bounded by the number of months in the period, regardless of order count.
    order_months = F.collect_set(truncate_to_month("date_pk")).alias("months")
    cohort_activity = (
        orders.filter(period.contains("date_pk"))
        .groupBy("customer_pk")
        .agg(order_months)
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide("active_customers", "cohort_size")
    )
