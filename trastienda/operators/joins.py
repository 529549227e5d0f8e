"""Joins that handle skewed join keys, including null keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.sizes import broadcast_limit, estimated_bytes, has_small_input
from trastienda.session import get_shuffle_partitions

_HASH_BYTES = 8


def hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that is too frequent for one task to its salt bucket count.

    Hot keys are detected in one pass with a fixed-size sketch over the key columns. Inputs below
    the session's broadcast threshold fit in a single task and are not scanned.
    """
    if has_small_input(df):
        return {}
    sketch = KeySketch(df.sparkSession)
    return sketch.hot_keys(df.agg(sketch.of(F.xxhash64(*keys))).first()[0])


class KeySketch:
    """The frequency sketch behind `hot_keys`, for callers that add it to their own aggregation."""

    def __init__(self, spark: SparkSession) -> None:
        # A bucket is at most a quarter of an average partition. Hot keys never outnumber buckets.
        self._parts = min(max(4 * get_shuffle_partitions(spark), 100), 100_000)

    def of(self, key_hash: Column) -> Column:
        """Build a fixed-size sketch aggregate over `key_hash`. A null hash is never hot."""
        top_k_args = F.lit(self._parts), F.lit(10 * self._parts)
        top_keys = F.call_function("approx_top_k", key_hash, *top_k_args)
        return F.struct(F.count("*").alias("total"), top_keys.alias("frequent"))

    def hot_keys(self, sketch_row: Row) -> dict[int, int]:
        """Map hot key hashes to salt bucket counts, given the result of the `of` aggregate."""
        row_count, top_keys = sketch_row
        bucket_counts = {
            key: count * self._parts // row_count
            for key, count in top_keys
            if key is not None
        }
        return {
            key: 2 ** num_buckets.bit_length()
            for key, num_buckets in bucket_counts.items()
            if num_buckets
        }


def compute_salt(
    keys: Sequence[str], hot_key_buckets: Mapping[int, int], spread_by: str
) -> Column:
    """Compute each row's salt by hashing `spread_by`, a column that varies within a key."""
    return F.pmod(F.hash(spread_by), _salt_bucket_count(keys, hot_key_buckets))


def _salt_bucket_count(
    keys: Sequence[str], hot_key_buckets: Mapping[int, int]
) -> Column:
    """Return each row's salt bucket count. Counts are powers of two, so a few set lookups suffice."""
    hashes_by_count = defaultdict(list)
    for hot_hash, num_buckets in hot_key_buckets.items():
        hashes_by_count[num_buckets].append(hot_hash)
    key_hash = F.xxhash64(*keys)
    cases = (
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in hashes_by_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _explode_salts(keys: Sequence[str], hot_key_buckets: Mapping[int, int]) -> Column:
    return F.explode(
        F.sequence(F.lit(0), _salt_bucket_count(keys, hot_key_buckets) - 1)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_key_buckets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join a skewed `df` to a `lookup_df` with few rows per key (inner, left, semi or anti).

    A lookup below the session's broadcast threshold is left for Spark to broadcast, which avoids
    a shuffle. Otherwise hot keys are salted by `spread_by` to distribute them across tasks, and
    only their lookup rows are replicated. Callers that join the same DataFrame repeatedly can
    pass its precomputed `hot_keys` as `hot_key_buckets`.
    """
    if has_small_input(df) or (
        lookup_bytes := estimated_bytes(lookup_df)
    ) <= broadcast_limit(df):
        return df.join(lookup_df, list(keys), how)

    if lookup_bytes / get_shuffle_partitions(df.sparkSession) <= broadcast_limit(df):
        # Each lookup partition fits in memory, so use a shuffle hash join to avoid sorting.
        lookup_df = lookup_df.hint("shuffle_hash")
    hot_key_buckets = hot_keys(df, keys) if hot_key_buckets is None else hot_key_buckets
    if not hot_key_buckets:
        return df.join(lookup_df, list(keys), how)

    salted_df = df.withColumn("_salt", compute_salt(keys, hot_key_buckets, spread_by))
    replicated_df = lookup_df.withColumn("_salt", _explode_salts(keys, hot_key_buckets))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two possibly skewed DataFrames; `spread_by` names the column to salt each by.

    A key that is hot on both sides is salted on both, which distributes its matches across tasks.
    """
    if estimated_bytes(right) <= broadcast_limit(right):
        # Repartition first, as a few input partitions may hold all rows of a high fan-out key.
        repartitioned_df = left.repartition(
            get_shuffle_partitions(left.sparkSession), spread_by[0]
        )
        return repartitioned_df.join(F.broadcast(right), list(keys))

    left_hot_keys = hot_keys(left, keys)
    right_hot_keys = hot_keys(right, keys)
    salt_cols = []
    if left_hot_keys:
        left = left.withColumn(
            "_left_salt", compute_salt(keys, left_hot_keys, spread_by[0])
        )
        right = right.withColumn("_left_salt", _explode_salts(keys, left_hot_keys))
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right = right.withColumn(
            "_right_salt", compute_salt(keys, right_hot_keys, spread_by[1])
        )
        left = left.withColumn("_right_salt", _explode_salts(keys, right_hot_keys))
        salt_cols.append("_right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_key_count: int
) -> DataFrame:
    """Prefilter a large table by the key hashes of `keys_df` to reduce a later shuffle.

    All matching rows are kept, but false positives may remain. `max_key_count` is a counted upper
    bound on the rows of `keys_df`. Filtering is skipped if the hashes exceed the broadcast threshold.
    """
    if max_key_count * _HASH_BYTES > broadcast_limit(df):
        return df
    key_hash = F.xxhash64(*keys_df.columns)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
    return df.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on grouping keys using null-safe equality (inner, left, semi or anti)."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def not_in(df: DataFrame, other_df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Apply `key NOT IN (SELECT key FROM other_df)` without the broadcast Spark would require.

    A null key in `other_df` empties the result. Null keys in `df` are kept only if `other_df` is empty.
    """
    row_count, non_null_count = other_df.agg(F.count("*"), F.count(key)).first()
    if row_count == 0:
        return df
    if non_null_count < row_count:
        return df.filter(F.lit(False))
    non_null_df = df.filter(F.col(key).isNotNull())
    return lookup_join(
        non_null_df, other_df.select(key).distinct(), [key], "left_anti", spread_by
    )
