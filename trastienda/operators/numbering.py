"""Assign integer surrogate keys without a single-partition sort.

The keys depend only on row values, not on partitioning, so a task that is retried after an
executor failure assigns the same keys.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.operators.sizes import estimated_bytes, has_small_input
from trastienda.session import get_shuffle_partitions

_BUCKET_COLUMN = "_slice"
_NOTE, _OWN_NOTE = "_note", "_own_note"
# Buckets are hash-partitioned, so the load is balanced only if there are more buckets than tasks.
_BUCKETS_PER_TASK = 4
_MIN_BUCKET_BYTES = 4096
# The assigned keys depend on this count, so it is fixed rather than derived from the session.
_NUM_HASH_BUCKETS = 64


def add_row_numbers(
    df: DataFrame,
    order_col: str,
    output_col: str,
    start: int = 1,
    sort_keys_df: DataFrame | None = None,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Number rows consecutively from `start` in `output_col`, by the unique numeric `order_col`.

    Rows are bucketed by quantiles of `order_col`, numbered per bucket and offset by the preceding
    buckets' sizes. Quantiles and sizes take two passes over `sort_keys_df`, a cheaper DataFrame with
    exactly the same `order_col` values. It defaults to `df`, which must then be stable across passes.

    `notes` holds extra columns for a subset of the rows, with at most one row per `order_col` value.
    They are attached as in a left join, but within the shuffle that numbers the rows.
    """
    sort_keys_df = df if sort_keys_df is None else sort_keys_df
    if notes is not None:
        note_cols = [column for column in notes.columns if column != order_col]
        df = union_by_name(
            [df, notes.select(order_col, F.struct(*note_cols).alias(_NOTE))]
        )
    bucketed_df, offset = _bucket_with_offsets(df, order_col, start, sort_keys_df)
    bucket_window = Window.partitionBy(_BUCKET_COLUMN)
    if notes is None:
        row_number = F.row_number().over(bucket_window.orderBy(order_col))
        return bucketed_df.withColumn(output_col, row_number + offset).drop(
            _BUCKET_COLUMN
        )

    # Each note sorts immediately before its data row, so lag() retrieves it.
    is_data_row = F.isnull(_NOTE)
    ordered_window = bucket_window.orderBy(order_col, is_data_row)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = bucketed_df.withColumns(
        {
            output_col: F.count_if(is_data_row).over(running_window) + offset,
            _OWN_NOTE: F.lag(_NOTE).over(ordered_window),
        }
    )
    note_fields = {column: F.col(_OWN_NOTE)[column] for column in note_cols}
    return (
        numbered_df.filter(is_data_row)
        .withColumns(note_fields)
        .drop(_BUCKET_COLUMN, _NOTE, _OWN_NOTE)
    )


def _bucket_with_offsets(
    df: DataFrame, order_col: str, start: int, sort_keys_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Return `df` with a bucket column, and an expression for each bucket's row number offset."""
    if has_small_input(sort_keys_df):
        # A small input fits in one bucket, which skips both passes and gives the same numbers.
        return df.withColumn(_BUCKET_COLUMN, F.isnull(order_col)), F.lit(
            start - 1
        ).cast("long")
    max_buckets = 2 + estimated_bytes(sort_keys_df) // _MIN_BUCKET_BYTES
    num_buckets = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), max_buckets
    )
    quantiles = sort_keys_df.approxQuantile(
        order_col, [n / num_buckets for n in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=order_col, outputCol=_BUCKET_COLUMN)

    bucket_sizes = dict(
        bucketizer.transform(sort_keys_df).groupBy(_BUCKET_COLUMN).count().collect()
    )
    offsets = accumulate(
        (bucket_sizes.get(n, 0) for n in range(len(splits))), initial=start - 1
    )
    offset = F.expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[int({_BUCKET_COLUMN})]"
    )
    return bucketizer.transform(df), offset


def assign_unique_numbers(
    df: DataFrame, id_col: str, output_col: str, start: int = 1
) -> DataFrame:
    """Set `output_col` to a distinct integer, at least `start`, for each unique `id_col` value.

    Ids are hashed into buckets, and numbers are interleaved across the buckets. This takes a single
    pass and leaves gaps only at the end of the range, where the smaller buckets are exhausted.
    """
    bucket = F.pmod(F.xxhash64(id_col), F.lit(_NUM_HASH_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(id_col)).cast("bigint")
        - 1
    )
    return df.withColumn(
        output_col, start + index_in_bucket * _NUM_HASH_BUCKETS + bucket
    )
