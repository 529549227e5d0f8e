"""Test that approximate and non-deterministic queries meet their guarantees."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import rows, run_duckdb_query
from trastienda.reports import check_sql, queries


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_shop, samples) -> str:
    return odd_shop if request.param == "odd" else str(samples / "sf0.1")


def test_approx_distinct_buyers_within_five_percent(spark, data_dir):
    columns, exact = run_duckdb_query(check_sql.EXACT_DISTINCT_BUYERS, data_dir)
    estimated = rows(queries.approx_distinct_buyers(spark, data_dir), *columns)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    exact_counts = [row[-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(run_duckdb_query(check_sql.SORTED_AMOUNTS, data_dir)[1])
    estimates = rows(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, len(group)) for name, group in amounts.items()
    ]
    for currency, count, *quantiles in estimates:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts[currency], amount) + 1
            max_rank = bisect_right(amounts[currency], amount)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_frequent_payers_are_complete_and_within_error_bounds(spark, data_dir):
    exact = dict(run_duckdb_query(check_sql.PAYMENTS_PER_PAYER, data_dir)[1])
    total = sum(exact.values())
    estimated = dict(rows(queries.approx_frequent_payers(spark, data_dir)))
    assert {email for email, count in exact.items() if count >= 0.005 * total} <= set(
        estimated
    )
    assert all(exact[email] >= 0.004 * total for email in estimated)
    assert all(
        abs(count - exact[email]) <= 0.001 * total for email, count in estimated.items()
    )


def test_previews_return_stored_rows_without_duplicates(spark, data_dir):
    stored_rows = set(run_duckdb_query(check_sql.PREVIEWABLE_ROWS, data_dir)[1])
    preview = rows(queries.preview_tables(spark, data_dir))
    sizes = {"customers": 20, "dim_date": 10, "orders": 20, "products": 20}
    expected_row_numbers = [
        (table, n + 1) for table, size in sizes.items() for n in range(size)
    ]
    row_counts = Counter(
        (table, natural_id, detail) for table, _, natural_id, detail in preview
    )
    assert [row[:2] for row in preview] == expected_row_numbers
    assert set(row_counts) <= stored_rows and set(row_counts.values()) == {1}
