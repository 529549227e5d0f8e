"""Campaign and email performance reports."""

from __future__ import annotations

from datetime import MINYEAR, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import safe_divide
from trastienda.functions.people import country_name
from trastienda.functions.times import completed_years, extract_date
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import last_preceding

FUNNEL_STEPS = {
    "bounces": "bounced",
    "opens": "opened",
    "clicks": "clicked",
    "conversions": "converted",
    "unsubscribes": "unsubscribed",
}


def compute_funnel(sends: DataFrame) -> DataFrame:
    """Count emails sent and each funnel step per campaign. Steps are counted independently."""
    step_counts = (F.count_if(flag).alias(step) for step, flag in FUNNEL_STEPS.items())
    return sends.groupBy("campaign_id").agg(
        F.count("*").alias("emails_sent"), *step_counts
    )


def compute_campaign_results(campaigns: DataFrame, sends: DataFrame) -> DataFrame:
    """Compute each campaign's ROI from advertiser-reported figures, plus its email engagement."""
    is_delivered = ~F.col("bounced").eqNullSafe(True)
    email_metrics = sends.groupBy("campaign_id").agg(
        F.count("*").alias("emails_sent"),
        F.count_if(is_delivered).alias("delivered"),
        safe_divide(
            F.count_if(is_delivered & F.col("opened")), F.count_if(is_delivered)
        ).alias("open_rate"),
        safe_divide(
            F.count_if(is_delivered & F.col("unsubscribed")), F.count_if(is_delivered)
        ).alias("unsubscribe_rate"),
    )
    reported_metrics = campaigns.filter("campaign_id IS NOT NULL").select(
        "campaign_id",
        "channel",
        safe_divide(F.expr("revenue_generated - budget"), "budget").alias("roi"),
        safe_divide("clicks", "impressions").alias("click_through_rate"),
        safe_divide("budget", "conversions").alias("cost_per_conversion"),
    )
    return reported_metrics.join(email_metrics, "campaign_id", "left").fillna(
        {"emails_sent": 0, "delivered": 0}
    )


def attribute_to_last_click(
    orders: DataFrame, sends: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Attribute each dated order to the customer's last email click within `lookback`, if any.

    Orders and clicks are unioned into one timeline per customer to avoid a range join. Clicks
    with the same timestamp are resolved in favour of the lowest `source_seq`.
    """
    clicks = sends.filter("clicked AND click_date IS NOT NULL").selectExpr(
        "customer_pk",
        "click_date AS time",
        "false AS is_order",
        "~source_seq AS latest_delivery_first",
        "struct(source_seq AS send_seq, campaign_id, click_date) AS click",
    )
    dated_orders = orders.filter("order_date IS NOT NULL").selectExpr(
        "customer_pk",
        "order_date AS time",
        "true AS is_order",
        "~source_seq AS latest_delivery_first",
        "order_id",
        "customer_id",
        "total_amount",
    )
    timeline = last_preceding(
        union_by_name([clicks, dated_orders]),
        keys=["customer_pk"],
        order=["time", "is_order", "latest_delivery_first"],
        value="click",
        name="last_click",
    )
    is_within_lookback = F.col("last_click.click_date") >= F.col("time") - F.lit(
        lookback
    )
    return (
        timeline.filter("is_order")
        .withColumn("credited", F.when(is_within_lookback, F.col("last_click")))
        .select("order_id", "customer_id", "total_amount", "credited.*")
    )


def compute_audience_sizes(
    campaigns: DataFrame, customers: DataFrame, sends: DataFrame
) -> DataFrame:
    """Count each campaign's target audience, its email recipients, and their overlap.

    A customer is in the audience if, as of the campaign's start date, they had registered and
    matched its country and age criteria.
    """
    targets = campaigns.filter("campaign_id IS NOT NULL").select(
        "campaign_id",
        "age_min",
        "age_max",
        F.col("start_date_pk").alias("start_day"),
        F.array_distinct(F.transform("target_countries", country_name)).alias(
            "countries"
        ),
    )
    demographics = customers.filter("customer_id IS NOT NULL").select(
        "customer_pk",
        "country",
        "birth_date",
        extract_date("registration_date").alias("registered"),
    )
    recipients = (
        sends.select("campaign_id", "customer_pk")
        .distinct()
        .join(demographics, "customer_pk")
    )
    recipient_counts = (
        lookup_join(
            recipients, targets, ["campaign_id"], "inner", spread_by="customer_pk"
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("mailed_customers"),
            F.count_if(_is_targeted()).alias("mailed_in_audience"),
        )
    )
    return (
        targets.select("campaign_id")
        .join(_count_targeted(targets, demographics), "campaign_id", "left")
        .join(recipient_counts, "campaign_id", "left")
        .fillna(0)
    )


def _is_targeted() -> Column:
    return (
        F.array_contains("countries", F.col("country"))
        & completed_years("birth_date", "start_day").between(
            F.col("age_min"), F.col("age_max")
        )
        & (F.col("registered") <= F.col("start_day"))
    )


def _count_targeted(targets: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute audience sizes from pre-aggregated counts to avoid a customer-level join.

    The exact birth date only matters in the first and last birth year of an age range. For the
    years in between, customers are grouped by country, birth year and registration date.
    """
    birth_date = F.expr(
        "IF(is_exact, birth_date, trunc(birth_date, 'year')) AS birth_date"
    )
    customer_counts = (
        demographics.withColumn("is_exact", F.explode(F.lit([True, False])))
        .groupBy("country", "is_exact", birth_date, "registered")
        .count()
        .withColumn("birth_year", F.year("birth_date"))
    )
    min_birth_year = F.greatest(
        F.year("start_day") - F.col("age_max") - 1, F.lit(MINYEAR - 1)
    )
    max_birth_year = F.greatest(
        F.year("start_day") - F.col("age_min"), F.lit(MINYEAR - 1)
    )
    target_segments = (
        targets.filter("age_min <= age_max AND start_day IS NOT NULL")
        .withColumn("country", F.explode("countries"))
        .withColumn("birth_year", F.explode(F.sequence(min_birth_year, max_birth_year)))
        .withColumn(
            "is_exact", F.col("birth_year").isin(min_birth_year, max_birth_year)
        )
    )
    join_keys = ["country", "birth_year", "is_exact"]
    return (
        lookup_join(
            customer_counts, target_segments, join_keys, "inner", spread_by="registered"
        )
        .filter(_is_targeted())
        .groupBy("campaign_id")
        .agg(F.sum("count").alias("audience_size"))
    )
