"""Support ticket resolution time and backlog reports.

The warehouse stores each ticket as it was first seen, often still open, so these reports read the
latest state from the ticket feed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.text import normalise
from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar, extract_date
from trastienda.operators.dedup import last_per_key
from trastienda.operators.joins import null_safe_join
from trastienda.operators.ordered import exact_quantiles
from trastienda.warehouse.cleaning import clean_tickets
from trastienda.warehouse.dimensions import calendar


def get_latest_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Return the cleaned latest record per non-null ticket id, even if the customer is unknown."""
    tickets_with_id = raw_tickets.filter("ticket_id IS NOT NULL")
    return clean_tickets(last_per_key(tickets_with_id, ["ticket_id"], ["seq"]))


def compute_resolution_times(tickets: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 of resolution hours by category and priority.

    A ticket counts as resolved if `resolved_at` is at or after `created_at`, regardless of status.
    """
    resolution_seconds = F.expr("cast(resolved_at - created_at AS decimal(20,6))").cast(
        "double"
    )
    group_keys = ["category", "priority"]
    durations = tickets.select(
        "category",
        normalise("priority").alias("priority"),
        F.when(
            F.col("resolved_at") >= F.col("created_at"), resolution_seconds / 3600
        ).alias("hours"),
    )
    summary = durations.groupBy(*group_keys).agg(
        F.count("*").alias("tickets"),
        F.count("hours").alias("resolved_tickets"),
        F.avg("hours").alias("avg_hours"),
    )
    quantiles = exact_quantiles(
        durations, group_keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return null_safe_join(summary, quantiles, group_keys, "left")


def compute_daily_backlog(
    tickets: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Count the tickets opened, closed and pending at end of day for each day in `period`."""
    opened_date = extract_date("created_at")
    closed_date = F.when(
        F.isnotnull("resolved_at"), F.greatest(extract_date("resolved_at"), opened_date)
    )
    years = F.sequence(F.lit(period.first_day.year), F.lit(period.last_day.year))
    year_start = F.greatest(F.expr("make_date(year, 1, 1)"), F.lit(period.first_day))
    daily_changes = (
        tickets.filter("created_at IS NOT NULL")
        .select(
            F.explode(
                F.create_map(F.lit(1), opened_date, F.lit(-1), closed_date)
            ).alias("step", "day")
        )
        .withColumn("year", F.explode(years))
        .filter("year(day) <= year")
        .withColumn("year_start", year_start)
        # Roll earlier events into each year's first day as that year's opening balance.
        .groupBy(F.expr("greatest(day, year_start) AS date_pk"))
        .agg(
            F.expr("count_if(step = 1 AND day >= year_start) AS tickets_opened"),
            F.expr("count_if(step = -1 AND day >= year_start) AS tickets_closed"),
            F.sum("step").alias("net_change"),
        )
    )
    pending_count = F.sum("net_change").over(
        Window.partitionBy("year").orderBy("date_pk")
    )
    return (
        calendar(tickets.sparkSession, period)
        .join(daily_changes, "date_pk", "left")
        .fillna(0)
        .select(
            "date_pk",
            "tickets_opened",
            "tickets_closed",
            pending_count.alias("tickets_pending"),
        )
    )
