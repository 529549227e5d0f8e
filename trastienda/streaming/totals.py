"""Running totals over streamed facts. Late-arriving records update the totals for their group."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TOTAL_TYPE
from trastienda.functions.times import Calendar
from trastienda.plans.loads import Run
from trastienda.reports.inventory import LEDGER_KEYS, sets_stock_level
from trastienda.reports.marketing import FUNNEL_STEPS, compute_funnel
from trastienda.reports.sales import total_aggregates
from trastienda.streaming.runtime import MAX_LOADS
from trastienda.warehouse.schema import (
    BIGINT,
    DATE,
    BOOLEAN,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
)
from trastienda.warehouse.store import Warehouse

# An order is late if its payment is received more than this long after it was made.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=168)


@dataclass(frozen=True)
class RunningTotal:
    """An aggregate table maintained incrementally by a streaming fact load.

    Attributes:
        spec: The table definition. Its upsert key is also the grouping key.
        contribution: Maps newly stored facts and the reporting period to partial aggregates.
        merge: Reduces partial aggregates to one row per group. Defaults to summing non-key columns.
    """

    spec: TableSpec
    contribution: Callable[[DataFrame, Calendar], DataFrame]
    merge: Callable[[DataFrame], DataFrame] | None = None

    def fold_in(
        self,
        warehouse: Warehouse,
        facts: DataFrame,
        fact_count: int,
        run: Run,
        period: Calendar,
    ) -> None:
        """Upsert the groups affected by a run's new facts, unless the run is already committed."""
        table = warehouse.table(self.spec)
        if table.has_run(run.run_id):
            return
        table.compact(MAX_LOADS)
        versions = table.versions_of(self.contribution(facts, period), fact_count)
        merge = self.merge or self._add_up
        table.write(merge(versions)).commit(run.run_id)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return warehouse.table(self.spec).read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        keys = self.spec.upsert_key
        sums = (
            F.sum(name).alias(name) for name in self.spec.columns if name not in keys
        )
        return df.groupBy(*keys).agg(*sums)


def _aggregate_daily_sales(orders: DataFrame, period: Calendar) -> DataFrame:
    is_late = F.col("received_at") - F.col("order_date") > F.lit(LATE_ARRIVAL_THRESHOLD)
    return (
        orders.filter(period.contains("date_pk"))
        .groupBy("date_pk", "currency")
        .agg(*total_aggregates(), F.count_if(is_late).alias("late_orders"))
    )


def _select_stock_readings(adjustments: DataFrame, period: Calendar) -> DataFrame:
    return adjustments.filter(sets_stock_level(period)).selectExpr(
        *LEDGER_KEYS,
        "adjustment_date AS as_of",
        "source_seq",
        "new_stock AS stock_level",
        "1 AS adjustments",
    )


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest stock level per key. Out-of-order adjustments only increase the count."""
    latest_reading = F.max(F.struct("as_of", "source_seq", "stock_level"))
    return (
        readings.groupBy(*LEDGER_KEYS)
        .agg(latest_reading.alias("newest"), F.sum("adjustments").alias("adjustments"))
        .selectExpr(
            *LEDGER_KEYS,
            "newest.*",
            "adjustments",
            "newest.stock_level <= 0 AS out_of_stock",
        )
    )


DAILY_SALES = RunningTotal(
    TableSpec(
        "daily_sales",
        {
            "date_pk": DATE,
            "currency": TEXT,
            "total_orders": BIGINT,
            "total_sales": MONEY_TOTAL_TYPE,
            "late_orders": BIGINT,
        },
        upsert_key=("date_pk", "currency"),
    ),
    _aggregate_daily_sales,
)
CAMPAIGN_FUNNEL = RunningTotal(
    TableSpec(
        "campaign_funnel",
        {
            "campaign_id": TEXT,
            "emails_sent": BIGINT,
            **dict.fromkeys(FUNNEL_STEPS, BIGINT),
        },
        upsert_key=("campaign_id",),
    ),
    lambda sends, _: compute_funnel(sends),
)
STOCK_LEVELS = RunningTotal(
    TableSpec(
        "stock_levels",
        {
            "product_id": TEXT,
            "warehouse": TEXT,
            "stock_level": INT,
            "as_of": TIMESTAMP_NTZ,
            "adjustments": BIGINT,
            "out_of_stock": BOOLEAN,
            "source_seq": BIGINT,
        },
        upsert_key=LEDGER_KEYS,
    ),
    _select_stock_readings,
    _get_latest_readings,
)

# Running totals available for each fact table.
RUNNING_TOTALS_BY_FACT = {
    "orders": (DAILY_SALES,),
    "marketing_sends": (CAMPAIGN_FUNNEL,),
    "inventory_adjustments": (STOCK_LEVELS,),
}
