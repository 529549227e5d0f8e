"""Monitor the source feeds for delivery volume, latency and completeness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.times import extract_date, truncate_to_month, parse_date
from trastienda.operators.frames import union_by_name
from trastienda.scratch import durable
from trastienda.sources.feeds import FEEDS, Feeds


def measure_arrival_delays(feeds: Feeds) -> DataFrame:
    """Bucket records by days from event date to arrival, per feed and arrival month.

    This shows how long late-arriving data keeps changing a day's metrics. The event date comes
    from the feed's first time field. Records that arrive by the next day are on time.
    """
    delays = union_by_name(
        df.select(
            F.lit(name).alias("feed"),
            truncate_to_month("received_at").alias("received_month"),
            F.datediff("received_at", parse_date(FEEDS[name].time_fields[0])).alias(
                "days"
            ),
        )
        for name, df in feeds.items()
    )
    return delays.groupBy("feed", "received_month").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(days IS NULL) AS undated"),
        F.expr("count_if(days < 0) AS future_dated"),
        F.expr("count_if(days BETWEEN 0 AND 1) AS on_time"),
        F.expr("count_if(days BETWEEN 2 AND 7) AS within_week"),
        F.expr("count_if(days BETWEEN 8 AND 30) AS within_month"),
        F.expr("count_if(days > 30) AS later"),
    )


def check_delivery_volumes(
    feeds: Feeds,
    as_of: date | None = None,
    lookback_weeks: int = 4,
    num_stddevs: float = 5.0,
    relative_tolerance: float = 0.25,
    min_expected: float = 8.0,
) -> DataFrame:
    """Count each feed's daily records from its first delivery through `as_of` and flag anomalies.

    `as_of` defaults to the latest arrival of any feed, so a feed that has stopped shows as missing.
    The baseline, `usual_records`, is the mean for the same weekday over the previous
    `lookback_weeks` or, once a feed has stopped, over its last active weeks. A day with no records
    is 'missing' if the baseline is at least `min_expected`. A day is 'low' or 'high' if it deviates
    by more than both `relative_tolerance` of the baseline and `num_stddevs` Poisson standard
    deviations.
    """
    arrivals = union_by_name(
        df.select(
            F.lit(name).alias("feed"), extract_date("received_at").alias("delivered")
        )
        for name, df in feeds.items()
    )
    daily_counts = durable(arrivals.groupBy("feed", "delivered").count())
    end_date = F.lit(as_of or daily_counts.agg(F.max("delivered")).first()[0]).cast(
        "date"
    )
    # Window partitions hold one row per day, so their size is independent of record volume.
    next_delivery = F.lead("delivered").over(
        Window.partitionBy("feed").orderBy("delivered")
    )
    gap_filled_counts = (
        daily_counts.filter(F.col("delivered") <= end_date)
        .withColumn("until", next_delivery - 1)
        .withColumn(
            "day", F.explode(F.sequence("delivered", F.coalesce("until", end_date)))
        )
        .withColumn("records", F.expr("IF(day = delivered, count, 0)"))
    )
    weekday_window = Window.partitionBy("feed", F.weekday("day")).orderBy("day")
    rolling_avg = F.avg("records").over(weekday_window.rowsBetween(-lookback_weeks, -1))
    active_avg = F.when(
        F.expr("until IS NOT NULL OR day <= delivered + 7"), rolling_avg
    )
    baseline = (
        F.last(active_avg, ignorenulls=True).over(weekday_window).alias("usual_records")
    )
    expected = F.col("usual_records")
    threshold = F.greatest(
        num_stddevs * F.sqrt(expected + 1), relative_tolerance * expected
    )
    verdict = (
        F.when((F.col("records") == 0) & (expected >= min_expected), "missing")
        .when(F.expr("usual_records - records") > threshold, "low")
        .when(F.expr("records - usual_records") > threshold, "high")
        .otherwise("normal")
    )
    return gap_filled_counts.select("feed", "day", "records", baseline).withColumn(
        "verdict", verdict
    )


def profile_text_columns(feeds: Feeds) -> DataFrame:
    """Return null, empty and space-padded value counts and the maximum length per string column.

    IDs are compared exactly, so a padded ID fails to match.
    """

    def build_metrics_sql(field: str) -> str:
        quoted_col = f"`{field}`"
        return f"""struct('{field}' AS column_name, count(*) AS records,
                          count(*) - count({quoted_col}) AS null_values,
                          count_if({quoted_col} = '') AS empty_values,
                          count_if({quoted_col} <> trim({quoted_col})) AS padded_values,
                          max(length({quoted_col})) AS max_length)"""

    def profile_feed(name: str, df: DataFrame) -> DataFrame:
        string_cols = [
            field for field, dtype in FEEDS[name].fields.items() if dtype == "string"
        ]
        metrics = df.selectExpr(
            f"array({', '.join(map(build_metrics_sql, string_cols))}) AS fields"
        )
        return metrics.selectExpr(
            f"'{FEEDS[name].table_name}' AS table_name", "inline(fields)"
        )

    return union_by_name(profile_feed(name, df) for name, df in feeds.items())
