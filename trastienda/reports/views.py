"""Named views over the warehouse, for analysts who work in SQL."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from trastienda.reports import marketing, products, sales
from trastienda.warehouse.schema import CUSTOMER_ATTRIBUTES, STAR_TABLES
from trastienda.warehouse.store import Table, Warehouse, commit_listeners
from trastienda.warehouse.tables import FeedTables, Tables

View = Callable[[Tables], DataFrame]


def _dim_customers(tables: Tables) -> DataFrame:
    return tables["customers"].select(
        "customer_pk", "customer_id", *CUSTOMER_ATTRIBUTES
    )


def _average_ticket(tables: Tables) -> DataFrame:
    return sales.order_profile(tables["orders"]).selectExpr(
        "avg_order_value AS avg_ticket_global"
    )


def _marketing_performance(tables: Tables) -> DataFrame:
    return marketing.compute_funnel(tables["marketing_sends"]).drop(
        "bounces", "unsubscribes"
    )


def _make_view(report_fn: Callable[..., DataFrame], *table_names: str) -> View:
    return lambda tables: report_fn(*(tables[name] for name in table_names))


def _make_product_view(report_fn: Callable[..., DataFrame], fact_name: str) -> View:
    def build_view(tables: Tables) -> DataFrame:
        if isinstance(tables, FeedTables):
            return report_fn(
                tables.products_beside(fact_name), tables[fact_name], how="full"
            )
        return report_fn(tables["products"], tables[fact_name])

    return build_view


VIEWS: dict[str, View] = {
    "dim_customers": _dim_customers,
    "products_view": lambda tables: tables["products"].drop("created_at", "updated_at"),
    "vw_avg_ticket": _average_ticket,
    "vw_sales_by_customer": _make_view(sales.sales_by_customer, "orders", "customers"),
    "vw_sales_by_country": _make_view(sales.sales_by_country, "orders", "customers"),
    "vw_sales_by_date": _make_view(sales.sales_by_date, "orders", "dim_date"),
    "vw_reviews_by_product": _make_product_view(products.reviews_by_product, "reviews"),
    "vw_competitors_by_product": _make_product_view(
        products.competitors_by_product, "competitor_pricing"
    ),
    "vw_inventory_by_product": _make_product_view(
        products.inventory_by_product, "inventory_adjustments"
    ),
    "vw_marketing_performance": _marketing_performance,
}
# One aggregate per view, chosen to change with almost any load that affects the view.
_CONTROL_TOTALS = {
    "dim_customers": "count(country)",
    "products_view": "NULL",
    "vw_avg_ticket": "sum(avg_ticket_global)",
    "vw_sales_by_customer": "sum(total_sales)",
    "vw_sales_by_country": "sum(total_sales)",
    "vw_sales_by_date": "sum(total_sales)",
    "vw_reviews_by_product": "sum(total_reviews)",
    "vw_competitors_by_product": "sum(avg_competitor_price)",
    "vw_inventory_by_product": "sum(net_stock_change)",
    "vw_marketing_performance": "sum(emails_sent)",
}


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Query the current `row_count` and `control_total` of each registered view."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, count(*) AS row_count,"
            f" double({total_sql}) AS control_total FROM {name}"
            for name, total_sql in _CONTROL_TOTALS.items()
        )
    )


def register_views(tables: Tables, poll_seconds: float | None = None) -> None:
    """Register the ten report views as temporary views in the session.

    Views are not materialised. Warehouse-backed views refresh as soon as this process commits a
    load. Set `poll_seconds` to also pick up commits from other processes.
    """
    _publish_views(VIEWS, tables, poll_seconds)


def register_tables(tables: Tables, poll_seconds: float | None = None) -> None:
    """Register the eleven tables as temporary views, refreshed as in `register_views`."""
    _publish_views(
        {name: itemgetter(name) for name in STAR_TABLES}, tables, poll_seconds
    )


def _publish_views(
    views: Mapping[str, View], tables: Tables, poll_seconds: float | None
) -> None:
    """Register temporary views, replacing any existing views with the same names."""
    if not isinstance(tables, Warehouse):
        for name, view in views.items():
            (df := view(tables)).createOrReplaceTempView(name)
        commit_listeners.pop((df.sparkSession, *views), None)
        return

    listener_key = (tables.spark, *views)
    refresher = _ViewRefresher(views, tables)
    commit_listeners[listener_key] = refresher
    refresher.refresh()

    def poll() -> None:
        while commit_listeners.get(listener_key) is refresher:
            refresher.refresh()
            time.sleep(poll_seconds)

    if poll_seconds:
        threading.Thread(target=poll, name="trastienda-views", daemon=True).start()


class _VersionTrackingReader:
    """Reads warehouse tables and records the version of each table read."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._versions: dict[Table, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        table = self._warehouse.table(STAR_TABLES[name])
        self._versions[table] = table.head().version
        return table.read()

    def is_current(self) -> bool:
        return all(
            table.head().version == version for table, version in self._versions.items()
        )


class _ViewRefresher:
    """Commit listener that re-registers a view when any of its source tables has a new version."""

    def __init__(self, views: Mapping[str, View], warehouse: Warehouse) -> None:
        self._views, self._warehouse = views, warehouse
        self._snapshots: dict[str, _VersionTrackingReader] = {}
        self._lock = threading.Lock()

    def __call__(self, committed_table: Table) -> None:
        if (
            committed_table.path
            == f"{self._warehouse.path}/{committed_table.spec.name}"
        ):
            self.refresh()

    def refresh(self) -> None:
        with self._lock:
            for name, view in self._views.items():
                if (
                    name not in self._snapshots
                    or not self._snapshots[name].is_current()
                ):
                    snapshot = _VersionTrackingReader(self._warehouse)
                    view(snapshot).createOrReplaceTempView(name)
                    self._snapshots[name] = snapshot
