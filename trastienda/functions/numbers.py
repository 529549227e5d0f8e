"""Monetary parsing and aggregation. Amounts stay decimal; only ratios are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"

_MANTISSA_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_NUMBER_PATTERN = rf"^ *(?>{_MANTISSA_PATTERN})([eE][+-]?0*\d{{1,3}})? *\z"
# Match extreme exponents that round to 0.00 separately, since casting 1e-9999999 takes seconds.
_ROUNDS_TO_ZERO_PATTERN = rf"^ *((?>{_MANTISSA_PATTERN})[eE]-0*[1-9]\d{{3,}}|[+-]?(?>0+\.?0*|\.0+)[eE][+-]?\d+) *\z"


def parse_amount(column: str) -> Column:
    """Parse a string column in plain or scientific notation as money, allowing space padding.

    Half cents round away from zero. Invalid strings ('12,50', '$85', 'NaN') and values that
    overflow the money type return null.
    """
    quoted_col = f"`{column}`"
    return F.expr(
        f"""coalesce(
            CASE WHEN {quoted_col} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({quoted_col} AS {MONEY_TYPE}) END,
            CASE WHEN {quoted_col} RLIKE r'{_ROUNDS_TO_ZERO_PATTERN}' THEN cast(0 AS {MONEY_TYPE}) END)"""
    )


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum of amounts or subtotals."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or `denominator` is zero."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def mean(value: Column | str) -> Column:
    """Return the mean of decimals as a double; Spark's avg() would keep only six decimal places."""
    return safe_divide(F.sum(value), F.count(value))
