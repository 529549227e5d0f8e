"""Complete the star schema after a load: product and date dimensions, and product keys on facts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.operators.numbering import assign_unique_numbers
from trastienda.plans.loads import Run
from trastienda.session import run_concurrently
from trastienda.warehouse.dimensions import (
    calendar,
    get_distinct_product_ids,
    with_product_keys,
)
from trastienda.warehouse.schema import DIM_DATE, DIM_PRODUCTS, PRODUCT_FACTS, PRODUCTS
from trastienda.warehouse.store import LOAD_ID, Table, Warehouse


def build_star_schema(
    warehouse: Warehouse,
    run: Run | None = None,
    period: Calendar = DEFAULT_REPORTING_PERIOD,
) -> None:
    """Refresh the dimensions and the fact tables' product keys. Idempotent."""

    def refresh_products_and_keys() -> None:
        insert_new_products(
            warehouse, [warehouse[spec.name] for spec in PRODUCT_FACTS], run
        )
        fill_product_keys(warehouse)

    refresh_calendar = partial(write_calendar, warehouse, period)
    run_concurrently(warehouse.spark, [refresh_products_and_keys, refresh_calendar])


def write_calendar(
    warehouse: Warehouse, period: Calendar = DEFAULT_REPORTING_PERIOD
) -> None:
    """Overwrite dim_date with one row per day in `period`."""
    warehouse.table(DIM_DATE).overwrite(calendar(warehouse.spark, period))


def insert_new_products(
    warehouse: Warehouse, facts: Iterable[DataFrame], run: Run | None = None
) -> None:
    """Insert new product ids from `facts` into products and dim_products, keeping existing rows.

    No feed provides product attributes, so name, category and brand are null.
    """
    loaded_at = (run or Run()).loaded_at
    dimension = warehouse.table(DIM_PRODUCTS)
    products = warehouse.table(PRODUCTS)

    new_ids = get_distinct_product_ids(facts).join(
        dimension.read(), "product_id", "left_anti"
    )
    keyed = assign_unique_numbers(
        new_ids, "product_id", "product_pk", start=dimension.head().last_key + 1
    )
    dimension.append(DIM_PRODUCTS.stamped(keyed, loaded_at))
    products.append(dimension.read().join(products.read(), "product_id", "left_anti"))


def fill_product_keys(warehouse: Warehouse) -> None:
    """Backfill `product_pk` on reviews, price snapshots and inventory adjustments.

    Only loads with missing keys are rewritten, and all other columns are unchanged.
    """
    dim_products = warehouse[DIM_PRODUCTS.name]

    def fill_keys(table: Table) -> None:
        df = table.read_loads(table.head().loads)
        missing_keys = df.filter("product_pk IS NULL AND product_id IS NOT NULL")
        if stale_loads := [
            load for (load,) in missing_keys.select(LOAD_ID).distinct().collect()
        ]:
            keyed = with_product_keys(
                df.filter(df[LOAD_ID].isin(stale_loads)), dim_products
            )
            table.write(keyed, replacing=stale_loads).commit()

    run_concurrently(
        warehouse.spark,
        [partial(fill_keys, warehouse.table(spec)) for spec in PRODUCT_FACTS],
    )
