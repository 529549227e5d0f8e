"""Helpers to conform DataFrames to a schema, union them and create small ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the given columns, cast to their SQL types, filling missing ones with null."""
    source_cols = {name: f"`{name}`" for name in df.columns}
    casts = {
        name: f"CAST({source_cols.get(name, 'NULL')} AS {sql_type})"
        for name, sql_type in column_types.items()
    }
    return df.selectExpr(*(f"{cast} AS `{name}`" for name, cast in casts.items()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, that is readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
