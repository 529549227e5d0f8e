"""Column length and precision limits that ensure values fit a relational copy of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.functions.numbers import MONEY_TYPE
from trastienda.functions.people import address_country
from trastienda.functions.text import normalise
from trastienda.sources.feeds import Feed

# Maximum length of each feed's string fields, in code points.
MAX_LENGTHS = {
    "customer": {"customer_id": 100, "address": 50, "preferred_language": 10},
    "payment": {"transaction_id": 100, "status": 50, "currency": 10},
    "review": {
        "review_id": 100,
        "product_id": 100,
        "customer_id": 100,
        "transaction_id": 100,
    },
    "competitor": {"snapshot_id": 100, "our_product_id": 100},
    "inventory": {"adjustment_id": 100, "product_id": 100, "warehouse": 50, "type": 20},
    "ticket": {
        "ticket_id": 100,
        "customer_id": 100,
        "transaction_id": 100,
        "category": 50,
        "priority": 20,
        "status": 20,
    },
    "send": {"send_id": 100, "campaign_id": 100, "customer_id": 100},
    "campaign": {"campaign_id": 100, "channel": 50},
}

# Decimal types that each feed's numeric fields must fit. A payment that overflows is rejected
# without failing the load.
DECIMAL_TYPES = {
    "review": {"rating": "decimal(3,2)"},
    "competitor": {
        "rating": "decimal(3,2)",
        "our_price": MONEY_TYPE,
        "competitor_price": MONEY_TYPE,
    },
    "campaign": {"budget": MONEY_TYPE, "revenue_generated": MONEY_TYPE},
}

# Fields whose limit applies to the cleaned value rather than the raw string.
_COLUMN_TRANSFORMS = {"address": address_country, "preferred_language": normalise}


class ColumnLimitError(ValueError):
    """Raised when a load would store a value that is too long or too large for its column."""


def limit_breaches(feed: Feed) -> Column:
    """Return a raw record's limit violations as an array of (`column_name`, `problem`) structs.

    Nulls and NaN never violate a limit.
    """

    def flag_violation(condition: Column, name: str, problem: str) -> Column:
        return F.when(
            condition,
            F.expr(f"struct('{name}' AS column_name, '{problem}' AS problem)"),
        )

    checks = []
    for name, max_length in MAX_LENGTHS[feed.name].items():
        stored_value = _COLUMN_TRANSFORMS.get(name, F.col)(name)
        checks.append(
            flag_violation(F.length(stored_value) > max_length, name, "too_long")
        )
    for name, decimal_type in DECIMAL_TYPES.get(feed.name, {}).items():
        is_number = F.isnotnull(name) & ~F.isnan(name)
        checks.append(
            flag_violation(
                is_number & F.col(name).try_cast(decimal_type).isNull(),
                name,
                "too_large",
            )
        )
    return F.array_compact(F.array(*checks))


def with_limit_violations(records: DataFrame, feed: Feed) -> DataFrame:
    """Add a `breaches` column to raw records, so violations are preserved through cleaning."""
    return records.withColumn("breaches", limit_breaches(feed))


def enforce_column_limits(staged: DataFrame) -> None:
    """Raise ColumnLimitError, reporting the earliest violation, if any staged row has `breaches`."""
    invalid_count, first_violation = (
        staged.filter("size(breaches) > 0")
        .selectExpr("count(*)", "min(struct(source_seq, breaches[0]))")
        .first()
    )
    if invalid_count:
        seq, (column_name, problem) = first_violation
        raise ColumnLimitError(
            f"{invalid_count} record(s) break a limit; seq {seq}: {column_name} is {problem}"
        )
