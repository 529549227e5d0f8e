"""Skew-tolerant deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.session import get_shuffle_partitions

_RANK_COLUMN = "_rank"
_DEDUP_KEY_COLUMN = "_claim"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark plans this as a group limit on both sides of the shuffle, so each input task shuffles at
    most `n` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` per key. Null keys are grouped together."""
    return top_n_per_key(df, keys, order_by, 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Null keys are grouped together."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)


def deduplicate_by_id(
    df: DataFrame, id_col: str, arrival: str, taken: DataFrame | None = None
) -> DataFrame:
    """Keep the earliest row per id and all rows with a null id, as a unique index would.

    Rows whose id already exists in `taken` are dropped. `arrival` must be unique and non-null.
    """
    if taken is not None:
        # Union existing ids as rows with a null arrival, which sort first. This avoids a join.
        df = union_by_name([df, taken.select(id_col).dropna()])
    null_id_key = F.when(F.col(id_col).isNull(), F.col(arrival))
    deduped_df = first_per_key(df, [id_col, null_id_key], [arrival])
    return (
        deduped_df if taken is None else deduped_df.filter(F.col(arrival).isNotNull())
    )


def flag_duplicates(
    df: DataFrame,
    claim: Column,
    arrival: str,
    taken: DataFrame | None = None,
    hot: bool = True,
) -> DataFrame:
    """Add `is_repeat`, true if a row's deduplication key `claim` is in an earlier row or `taken`.

    Null keys are never duplicates. `taken` has one column; `arrival` must be unique and non-null.
    Set `hot` if keys may be skewed, to deduplicate within salt buckets first and then across them.
    """
    candidates = df.withColumns(
        {_DEDUP_KEY_COLUMN: claim, "is_repeat": claim.isNotNull()}
    )
    if taken is not None:
        candidates = union_by_name([candidates, taken.toDF(_DEDUP_KEY_COLUMN).dropna()])
    for num_buckets in [get_shuffle_partitions(df.sparkSession), 1] if hot else [1]:
        salt = F.expr(
            f"IF({_DEDUP_KEY_COLUMN} IS NULL, `{arrival}`, pmod(hash(`{arrival}`), {num_buckets}))"
        )
        row_number = F.row_number().over(
            Window.partitionBy(_DEDUP_KEY_COLUMN, salt).orderBy(arrival)
        )
        candidates = candidates.withColumn(
            _DEDUP_KEY_COLUMN, F.when(row_number == 1, F.col(_DEDUP_KEY_COLUMN))
        )
    flagged_df = candidates.withColumn(
        "is_repeat", F.col("is_repeat") & F.isnull(_DEDUP_KEY_COLUMN)
    )
    return flagged_df.filter(F.isnotnull(arrival)).drop(_DEDUP_KEY_COLUMN)
