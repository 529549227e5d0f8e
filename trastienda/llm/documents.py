"""Helpers for keying documents, tokenising their text and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java, \s matches only the space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"

# The key combines the id with a hash of the text, so null or duplicate ids don't conflate texts.
# Sorting by the key orders documents by id, with nulls last.
DOC_KEY = ["doc", "version"]
_NULL_ID_SENTINEL = 2**63 - 1


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `DOC_KEY` columns, which are never null, followed by `columns`."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return docs.select(
        doc_id.alias("doc"), F.xxhash64("doc_id", "text").alias("version"), *columns
    )


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results` on `DOC_KEY`, nesting document columns in `row` to avoid name collisions.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join with `results` as
    the build side avoids sorting the document texts.
    """
    return select_with_doc_key(docs, F.struct("*").alias("row")).join(
        results.hint("shuffle_hash"), DOC_KEY, how
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_array(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array unless `count` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
