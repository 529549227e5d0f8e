"""Stock level reports. Each product has one running ledger per warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.functions.times import (
    DEFAULT_REPORTING_PERIOD,
    Calendar,
    truncate_to_month,
)

LEDGER_KEYS = ("product_id", "warehouse")
LEDGER_ORDER = ("adjustment_date", "source_seq")


def sets_stock_level(period: Calendar) -> Column:
    """Return a predicate for adjustments in `period` with non-null ledger keys and stock level."""
    has_required_fields = F.expr(
        "product_id IS NOT NULL AND warehouse IS NOT NULL AND new_stock IS NOT NULL"
    )
    return has_required_fields & period.contains("adjustment_date")


def latest_stock(among: Column | None = None) -> Column:
    """Return an aggregate for the latest stock level, optionally filtered by the `among` predicate."""
    sort_key = F.struct(*LEDGER_ORDER)
    return F.max_by("new_stock", sort_key if among is None else F.when(among, sort_key))


def compute_monthly_balance(
    adjustments: DataFrame, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly opening stock, movements and closing stock from each ledger's first month.

    Months without adjustments are forward-filled with the last stock level, to the end of `period`.
    """
    active_months = (
        adjustments.filter(sets_stock_level(period))
        .groupBy(
            *LEDGER_KEYS, truncate_to_month("adjustment_date").alias("active_month")
        )
        .agg(
            F.min_by("previous_stock", F.struct(*LEDGER_ORDER)).alias("stock_before"),
            F.expr("sum(greatest(quantity_change, 0)) AS units_in"),
            F.expr("-sum(least(quantity_change, 0)) AS units_out"),
            latest_stock().alias("closing_stock"),
        )
    )
    # Each window partition has at most one row per month, regardless of the number of adjustments.
    ledger_window = Window.partitionBy(*LEDGER_KEYS).orderBy("active_month")
    balance_intervals = active_months.withColumns(
        {
            "opening_stock": F.coalesce(
                F.lag("closing_stock").over(ledger_window), "stock_before"
            ),
            "until": F.coalesce(
                F.lead("active_month").over(ledger_window) - 1, F.lit(period.last_day)
            ),
        }
    )
    exploded_months = F.expr("explode(sequence(active_month, until, INTERVAL 1 MONTH))")
    return balance_intervals.withColumn("stock_month", exploded_months).selectExpr(
        *LEDGER_KEYS,
        "stock_month",
        "IF(stock_month = active_month, opening_stock, closing_stock) AS opening_stock",
        "IF(stock_month = active_month, units_in, 0) AS units_in",
        "IF(stock_month = active_month, units_out, 0) AS units_out",
        "closing_stock",
    )
