"""Row counts and table previews for inspecting a warehouse after a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.warehouse.tables import Tables

# Table name -> (row limit, ID column, detail column).
_PREVIEWS = {
    "customers": (20, "customer_id", "email"),
    "orders": (20, "order_id", "status"),
    "products": (20, "product_id", "product_name"),
    "dim_date": (10, "date_pk", "day_name"),
}


def count_rows(dfs_by_name: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the name and `row_count` of each DataFrame."""
    return union_by_name(
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in dfs_by_name.items()
    )


def build_previews(tables: Tables) -> DataFrame:
    """Return the ID and one detail column for a few arbitrary rows of each main table."""
    return union_by_name(
        tables[name]
        .selectExpr(
            f"struct(string({id_column}) AS natural_id, {detail_column} AS detail) AS shown"
        )
        .limit(row_limit)
        .agg(F.sort_array(F.collect_list("shown")).alias("shown"))
        .selectExpr("posexplode(shown) AS (position, shown)")
        .selectExpr(f"'{name}' AS table_name", "position + 1 AS row_no", "shown.*")
        for name, (row_limit, id_column, detail_column) in _PREVIEWS.items()
    )
