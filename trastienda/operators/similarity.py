"""Exact similarity self-join for texts at edit distance 1 or 2, without comparing all pairs.

Candidate pairs are generated by blocking texts into buckets. A bucket has a short side and a
long side whose lengths differ by a fixed gap, and its members are known to be identical except
in their unmatched remainder, `rest`. Initially there is one bucket per group, length and gap,
and the remainder is the whole text.

Oversized buckets are split using the pigeonhole principle. A short remainder is divided into
four segments. Two edits affect at most two of them, so a matching long remainder contains the
other two unchanged, at nearly the same offset. Each choice of two unedited segments is the key
of a smaller bucket, and the edited segments become the new remainder. No match is lost, and
every split halves the remainder, so even texts that share most of their characters are
separated after a few splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join, many_to_many_join
from trastienda.scratch import durable

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 2


def find_similar_text_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, comparisons_per_text: int = 32
) -> DataFrame:
    """Find all pairs of distinct texts with equal `keys` and an edit distance of at most 2.

    Returns the keys, `text_a` < `text_b` and their Levenshtein `distance` in code points.
    `comparisons_per_text` is the threshold for splitting a bucket; it only affects performance.
    """
    texts = df.select(*keys, F.col(text_col).alias("text")).dropna().distinct()
    entries = (
        texts.withColumn("gap", F.explode(F.lit(list(range(MAX_EDIT_DISTANCE + 1)))))
        .withColumn("is_long", F.explode(F.lit([False, True])))
        .withColumn("rest", F.col("text"))
        .withColumn("bucket", F.xxhash64(*keys, "gap", _short_length()))
    )
    final_entries = []
    while not (
        oversized := _find_oversized_buckets(entries, comparisons_per_text)
    ).isEmpty():
        flagged = durable(
            lookup_join(entries, oversized, ["bucket"], "left", spread_by="text")
        )
        final_entries.append(flagged.filter("crowded IS NULL").drop("crowded"))
        entries = _expand_edit_variants(flagged.filter("crowded").drop("crowded"))
    entries = union_by_name([*final_entries, entries])

    long_df = entries.filter("is_long").select("bucket", *keys, "text")
    short_df = entries.filter("NOT is_long").select(
        "bucket", *keys, F.col("text").alias("other")
    )
    return (
        many_to_many_join(
            long_df, short_df, ["bucket", *keys], spread_by=("text", "other")
        )
        .filter("text < other OR length(text) > length(other)")
        .select(
            *keys,
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _short_length() -> Column:
    """Return the remainder length on the short side of an entry's bucket."""
    return F.expr("length(rest) - IF(is_long, gap, 0)")


def _find_oversized_buckets(entries: DataFrame, comparisons_per_text: int) -> DataFrame:
    # Texts that differ in at most two characters match, so their buckets aren't worth splitting.
    return durable(
        entries.filter(_short_length() > MAX_EDIT_DISTANCE)
        .groupBy("bucket")
        .agg(F.count_if("is_long").alias("long"), F.count("*").alias("members"))
        .filter(f"double(long) * (members - long) > {comparisons_per_text} * members")
        .selectExpr("bucket", "true AS crowded")
    )


def _expand_edit_variants(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row for each way two of its segments may have been edited.

    `grow_1` and `grow_2` are those segments' length differences relative to the short side.
    """
    variants_sql = ", ".join(
        f"({first}, {second}, {length_delta})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_delta in (-1, 0, 1)
    )
    return (
        entries.withColumn("size", _short_length())
        .selectExpr("*", f"inline(array({variants_sql})) AS (piece_1, piece_2, grow_1)")
        .selectExpr("*", "length(rest) - size - grow_1 AS grow_2")
        .filter("is_long OR grow_1 = 0")
        # Adjacent segments form one span containing both edits; others contain one edit each.
        .filter("IF(piece_2 = piece_1 + 1, grow_1 = 0, abs(grow_2) <= 1)")
        .selectExpr(
            "*",
            f"piece_1 * size DIV {_NUM_SEGMENTS} AS start_1",
            f"(piece_1 + 1) * size DIV {_NUM_SEGMENTS} + grow_1 AS end_1",
            f"piece_2 * size DIV {_NUM_SEGMENTS} + grow_1 AS start_2",
            f"(piece_2 + 1) * size DIV {_NUM_SEGMENTS} + grow_1 + grow_2 AS end_2",
        )
        .filter("start_1 <= end_1 AND start_2 <= end_2")
        .withColumns(
            {
                "bucket": F.expr(
                    """xxhash64(bucket, piece_1, piece_2, substr(rest, 1, start_1),
                       substr(rest, end_1 + 1, start_2 - end_1), substr(rest, end_2 + 1))"""
                ),
                "rest": F.expr("""substr(rest, start_1 + 1, end_1 - start_1)
                       || substr(rest, start_2 + 1, end_2 - start_2)"""),
            }
        )
        .select(*entries.columns)
    )
