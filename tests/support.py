"""Test helpers for collecting and comparing query results."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterator, Mapping
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (0,) if value is None else (1, isinstance(value, float) or value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def collect_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in frame.selectExpr(*columns or "*").collect()]


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sorted(collect_tuples(frame, *columns), key=_row_sort_key)


def values(frame: DataFrame, column: str) -> list:
    """Collect one column's values in sorted order, nulls first."""
    return [value for (value,) in rows(frame, column)]


def run_duckdb_query(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `data_dir` with DuckDB; return column names and sorted rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        result = conn.execute(sql)
        columns = [column[0] for column in result.description]
        return columns, sorted(result.fetchall(), key=_row_sort_key)


def assert_matches_sql(
    frame: DataFrame, sql: str, data_dir: str | Path, unstated: tuple[str, ...] = ()
) -> None:
    """Assert that `frame` matches the DuckDB result, with only the extra columns in `unstated`."""
    columns, expected = run_duckdb_query(sql, data_dir)
    assert sorted(frame.columns) == sorted([*columns, *unstated]), frame.columns
    assert expected, "the input gives nothing to compare"
    actual = rows(frame, *columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert (
            actual_row == approx_row
        ), f"{columns}: {actual_row} instead of {expected_row}"


def assert_keys_increasing(frame: DataFrame, key_column: str, *order_by: str) -> None:
    """Assert that keys are positive, unique and increasing when sorted by `order_by`."""
    keys = [row[-1] for row in rows(frame, *order_by, key_column)]
    assert keys[0] > 0 and keys == sorted(set(keys)), keys


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan printed by explain()."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()
