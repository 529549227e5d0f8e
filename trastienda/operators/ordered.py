"""Skew-resistant running totals, lags and exact quantiles.

A window function sorts each group in a single task. These operators instead range-partition
the rows into buckets of about equal size, aggregate within each bucket, and combine the partial
aggregates across buckets. A group that holds a third of the table spans a third of the buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.joins import null_safe_join
from trastienda.scratch import durable

_BUCKET_COLUMN = "_slice"
_PRECEDING_BUCKETS_COLUMN = "_from_earlier_slices"


def sum_preceding(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the sum of `value` over the group's preceding rows, or 0 if none."""
    joined, bucket_sum = _aggregate_preceding(
        df, keys, order, value, F.sum, F.sum(value)
    )
    total = F.zeroifnull(bucket_sum) + F.zeroifnull(_PRECEDING_BUCKETS_COLUMN)
    return joined.withColumn(name, total).drop(
        _BUCKET_COLUMN, _PRECEDING_BUCKETS_COLUMN
    )


def max_preceding(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the maximum `value` over the group's preceding rows."""
    joined, bucket_max = _aggregate_preceding(
        df, keys, order, value, F.max, F.max(value)
    )
    running_max = F.greatest(bucket_max, _PRECEDING_BUCKETS_COLUMN)
    return joined.withColumn(name, running_max).drop(
        _BUCKET_COLUMN, _PRECEDING_BUCKETS_COLUMN
    )


def last_preceding(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the last non-null `value` among the group's preceding rows.

    This is an as-of join when applied to the union of both sides, and a lag if `value` is never null.
    """

    def last_non_null(column: str) -> Column:
        return F.last(column, ignorenulls=True)

    partial_agg = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    joined, bucket_last = _aggregate_preceding(
        df, keys, order, value, last_non_null, partial_agg
    )
    last_value = F.coalesce(bucket_last, _PRECEDING_BUCKETS_COLUMN)
    return joined.withColumn(name, last_value).drop(
        _BUCKET_COLUMN, _PRECEDING_BUCKETS_COLUMN
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    agg_func: Callable[[str], Column],
    partial_agg: Column,
) -> tuple[DataFrame, Column]:
    """Aggregate each row's preceding rows in two parts, for the caller to combine.

    Returns `df` joined with the aggregate of the group's preceding buckets, and a window
    expression that aggregates the preceding rows within the current bucket.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    bucketed = durable(partitioned.withColumn(_BUCKET_COLUMN, F.spark_partition_id()))

    def preceding_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    prefix_agg = agg_func(value).over(preceding_window(keys, [_BUCKET_COLUMN]))
    bucket_prefixes = (
        bucketed.groupBy(_BUCKET_COLUMN, *keys)
        .agg(partial_agg.alias(value))
        .select(_BUCKET_COLUMN, *keys, prefix_agg.alias(_PRECEDING_BUCKETS_COLUMN))
        .filter(F.col(_PRECEDING_BUCKETS_COLUMN).isNotNull())
    )
    # Only a bucket's first group can have preceding buckets, so the broadcast side has at most
    # one row per bucket.
    joined = null_safe_join(
        bucketed, F.broadcast(bucket_prefixes), [_BUCKET_COLUMN, *keys], "left"
    )
    return joined, agg_func(value).over(
        preceding_window([_BUCKET_COLUMN, *keys], order)
    )


def rank_distinct_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank each distinct non-null `value` within its group, as the basis for exact quantiles.

    Returns the keys, the value, `copies` (its row count), `below` (the number of rows with a
    lower value) and `above` (the number with a higher one).
    """
    value_counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    partitioned = value_counts.withColumnRenamed("count", "copies").repartitionByRange(
        *keys, value
    )
    bucketed = durable(partitioned.withColumn(_BUCKET_COLUMN, F.spark_partition_id()))

    def count_below_and_above(
        partition_cols: Sequence[str], order_col: str
    ) -> tuple[Column, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_count = F.sum("copies").over(window)
        return (
            running_count - F.col("copies"),
            F.sum("copies").over(full_window) - running_count,
        )

    before, after = count_below_and_above(keys, _BUCKET_COLUMN)
    # Only a bucket's first and last groups can span other buckets, so the broadcast side has at
    # most two rows per bucket.
    offsets = (
        bucketed.groupBy(_BUCKET_COLUMN, *keys)
        .agg(F.sum("copies").alias("copies"))
        .select(_BUCKET_COLUMN, *keys, before.alias("_before"), after.alias("_after"))
        .filter("_before + _after > 0")
    )
    below, above = count_below_and_above([_BUCKET_COLUMN, *keys], value)
    return null_safe_join(
        bucketed, F.broadcast(offsets), [_BUCKET_COLUMN, *keys], "left"
    ).select(
        *keys,
        value,
        "copies",
        (below + F.zeroifnull("_before")).alias("below"),
        (above + F.zeroifnull("_after")).alias("above"),
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value` for each group with non-null values.

    `quantiles` maps output column names to probabilities. Unlike Spark's exact percentile(),
    this doesn't collect all of a group's values in one task's memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(value)))

    def quantile(probability: float) -> Column:
        position = probability * F.expr("below + copies + above - 1")
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    ranks = rank_distinct_values(df, keys, value)
    return ranks.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
