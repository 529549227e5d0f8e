"""Read star schema tables from either a loaded warehouse or raw feeds."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.numbering import assign_unique_numbers
from trastienda.sources.feeds import CUSTOMER, read_feed
from trastienda.warehouse.dimensions import calendar, get_distinct_product_ids
from trastienda.warehouse.schema import PRODUCT_FACTS, PRODUCTS, STAR_TABLES
from trastienda.warehouse.staging import FACTS, CustomerLookup, stage_customers
from trastienda.warehouse.store import Warehouse


class Tables(Protocol):
    """Star schema tables by name: a Warehouse, FeedTables or a plain dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


class FeedTables:
    """Star schema tables derived lazily from a directory of feeds, without materializing them.

    Queries read only the feeds and columns they need. Since nothing is loaded, `source_seq` serves
    as the surrogate key, and load timestamps and the facts' product keys are null.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = STAR_TABLES[name].conform(self._derive(name))
        return self._frames[name]

    def staged(self, name: str) -> DataFrame:
        """Return all cleaned records of a fact's feed, with `rejection` set on invalid ones."""
        fact = FACTS[name]
        customers = CustomerLookup(self["customers"]) if fact.link else None
        return fact.stage(read_feed(self._spark, self._data_dir, fact.feed), customers)

    def products_beside(self, excluded_fact: str) -> DataFrame:
        """Return products from the other facts, for a report that already reads `excluded_fact`."""
        other_facts = (
            self[spec.name] for spec in PRODUCT_FACTS if spec.name != excluded_fact
        )
        return PRODUCTS.conform(get_distinct_product_ids(other_facts))

    def _derive(self, name: str) -> DataFrame:
        if name == "dim_date":
            return calendar(self._spark)
        if name == "products":
            return get_distinct_product_ids(self[spec.name] for spec in PRODUCT_FACTS)
        if name == "dim_products":
            return assign_unique_numbers(self["products"], "product_id", "product_pk")
        if name == "customers":
            rows = stage_customers(read_feed(self._spark, self._data_dir, CUSTOMER))
        else:
            rows = FACTS[name].winners(self.staged(name))
        return rows.withColumn(STAR_TABLES[name].surrogate_key, F.col("source_seq"))


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in `data_dir`, either a loaded warehouse or a directory of feed tables."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.exists() else FeedTables(spark, data_dir)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables via `open_tables`, in the order given."""
    tables = open_tables(spark, data_dir)
    return [tables[name] for name in names]
