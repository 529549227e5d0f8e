"""Dimensions with no source feed: the generated calendar, and products inferred from the facts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join


def calendar(
    spark: SparkSession, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Build the date dimension: one row per day of the period, with English day and month names.

    `week_of_year` is the ISO week but `year` is the calendar year, so 2023-01-01 is week 52 of 2023.
    """
    start, end = period.first_day, period.last_day
    day_offsets = spark.range((end - start).days + 1, numPartitions=1)
    return day_offsets.selectExpr(
        f"date_add(DATE '{start}', int(id)) AS date_pk"
    ).selectExpr(
        "date_pk",
        "year(date_pk) AS year",
        "quarter(date_pk) AS quarter",
        "month(date_pk) AS month",
        "date_format(date_pk, 'MMMM') AS month_name",
        "weekofyear(date_pk) AS week_of_year",
        "dayofmonth(date_pk) AS day_of_month",
        "date_format(date_pk, 'EEEE') AS day_name",
        "weekday(date_pk) >= 5 AS is_weekend",
    )


def get_distinct_product_ids(fact_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct non-null `product_id` values across the facts, without normalising them."""
    return union_by_name(df.select("product_id") for df in fact_dfs).dropna().distinct()


def with_product_keys(facts: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Look up `product_pk` in the product dimension. Unmatched rows get a null key."""
    product_keys = dim_products.select("product_id", "product_pk")
    return lookup_join(
        facts.drop("product_pk"), product_keys, ["product_id"], "left", "source_seq"
    )


def get_product_first_last_seen(
    reviews: DataFrame, snapshots: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return when each product was first and last seen in the highest-priority source containing it.

    Priority follows argument order. Other sources are ignored, even if the chosen source has
    only null timestamps.
    """
    sources = (
        ("reviews", reviews, "review_date"),
        ("competitor_pricing", snapshots, "snapshot_date"),
        ("inventory_adjustments", adjustments, "adjustment_date"),
    )
    product_events = union_by_name(
        df.selectExpr(
            "product_id", f"'{name}' AS source", f"{timestamp_column} AS seen"
        )
        for name, df, timestamp_column in sources
    )

    def aggregate_seen_range(source: str) -> Column:
        is_from_source = F.col("source") == source
        seen_at = F.when(is_from_source, F.col("seen"))
        seen_range = F.struct(
            F.lit(source).alias("source"),
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
        )
        return F.when(F.bool_or(is_from_source), seen_range)

    return (
        product_events.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            F.coalesce(*(aggregate_seen_range(name) for name, _, _ in sources)).alias(
                "span"
            )
        )
        .select("product_id", "span.*")
    )
