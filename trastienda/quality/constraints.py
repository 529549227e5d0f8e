"""Validate key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import to_ddl, create_small_df, union_by_name
from trastienda.warehouse.schema import (
    CUSTOMERS,
    LOADED_TABLES,
    PRODUCT_FACTS,
    STAR_TABLES,
)
from trastienda.warehouse.tables import Tables


class ForeignKey(NamedTuple):
    """A column whose non-null values must all exist in a column of the parent table."""

    table_name: str
    column_name: str
    parent: str
    parent_column: str


def get_star_foreign_keys() -> list[ForeignKey]:
    """Return all foreign keys from the fact tables to the customer, product and date tables."""
    keys = []
    for spec in LOADED_TABLES:
        if "customer_pk" in spec.columns and spec is not CUSTOMERS:
            keys.append(
                ForeignKey(spec.name, "customer_pk", "customers", "customer_pk")
            )
        if spec in PRODUCT_FACTS:
            keys.append(ForeignKey(spec.name, "product_id", "products", "product_id"))
            keys.append(
                ForeignKey(spec.name, "product_pk", "dim_products", "product_pk")
            )
        keys += [
            ForeignKey(spec.name, key, "dim_date", "date_pk") for key in spec.date_keys
        ]
    return keys


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness and completeness metrics for `key`. Nulls are not duplicates."""
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.count("*").alias("n"))
        .selectExpr(
            f"'{key}' AS key_column",
            "zeroifnull(sum(n)) AS records",
            "zeroifnull(sum(n) FILTER (WHERE key IS NULL)) AS null_keys",
            "count(key) AS distinct_keys",
            "count(key) FILTER (WHERE n > 1) AS repeated_keys",
            "zeroifnull(sum(n - 1) FILTER (WHERE key IS NOT NULL)) AS surplus_records",
        )
    )


def check_foreign_keys(tables: Tables, keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the rows `checked`, `violations` and distinct `missing_keys` for each foreign key.

    Each table is scanned once for all its keys, and values are aggregated before the join.
    """
    fields = ForeignKey._fields

    def build_reference(key: ForeignKey) -> Column:
        labels = (F.lit(label).alias(field) for field, label in key._asdict().items())
        return F.struct(*labels, F.col(key.column_name).cast("string").alias("value"))

    references = [
        tables[name].select(
            F.inline(
                F.array(
                    [build_reference(key) for key in keys if key.table_name == name]
                )
            )
        )
        for name in dict.fromkeys(key.table_name for key in keys)
    ]
    parent_keys = union_by_name(
        tables[parent].selectExpr(
            f"'{parent}' AS parent",
            f"'{column}' AS parent_column",
            f"string(`{column}`) AS value",
            "true AS found",
        )
        for parent, column in dict.fromkeys(
            (key.parent, key.parent_column) for key in keys
        )
    )
    joined_counts = (
        union_by_name(references)
        .dropna()
        .groupBy(*fields, "value")
        .agg(F.count("*").alias("n"))
        .join(parent_keys.distinct(), ["parent", "parent_column", "value"], "left")
    )
    # Include the key definitions so foreign keys with no values still get a result row.
    key_definitions = create_small_df(
        parent_keys.sparkSession, keys, to_ddl(dict.fromkeys(fields, "string"))
    )
    return (
        union_by_name([joined_counts, key_definitions])
        .groupBy("table_name", "column_name", "parent")
        .agg(
            F.expr("zeroifnull(sum(n)) AS checked"),
            F.expr("zeroifnull(sum(n) FILTER (WHERE found IS NULL)) AS violations"),
            F.expr("count(value) FILTER (WHERE found IS NULL) AS missing_keys"),
        )
    )


def check_constraints(tables: Tables) -> DataFrame:
    """Count rows violating each unique, not-null and foreign key constraint in the star schema."""
    violation_counts = []
    for name, spec in STAR_TABLES.items():
        unique_cols = [key for key in (spec.surrogate_key, spec.natural_id) if key]
        not_null_cols = [key for key in (spec.surrogate_key, *spec.not_null) if key]
        for column in dict.fromkeys([*unique_cols, *not_null_cols]):
            rules = ["'unique', surplus_records"] * (column in unique_cols)
            rules += ["'not_null', null_keys"] * (column in not_null_cols)
            violation_counts.append(
                profile_key(tables[name], column).selectExpr(
                    f"'{name}' AS table_name",
                    "key_column AS column_name",
                    f"stack({len(rules)}, {', '.join(rules)}) AS (rule, violations)",
                )
            )
    foreign_key_counts = check_foreign_keys(tables, get_star_foreign_keys()).selectExpr(
        "table_name", "column_name", "'foreign_key' AS rule", "violations"
    )
    return union_by_name([*violation_counts, foreign_key_counts])
