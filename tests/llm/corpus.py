"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.operators.frames import create_small_df

SYLLABLES = "ka lo mi tur ben sa ol é ri ñu dep vo an ith".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc version row count line_no kept score bucket component size lot leaks _rank _salt"


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS.split())
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, long and Unicode texts, duplicate rows and IDs, and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t"),
        (903, generate_text(903, 30_000)),
        (904, "😀 İstanbul ẞ\0"),
        (905, generate_text(905, 60)),
        (905, generate_text(905, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (None, generate_text(908, 60)),
        (None, generate_text(909, 60)),
    ]
