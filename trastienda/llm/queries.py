"""The corpus operators with their production settings, as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source), `benchmark`
(item_id, text) and `labels` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.decontamination import find_leaks
from trastienda.llm.language_id import fit_language_identifier
from trastienda.llm.line_dedup import dedup_lines
from trastienda.llm.mixing import Mix, cyclic_weights
from trastienda.llm.quality_classifier import classify_quality
from trastienda.llm.quality_rules import apply_quality_rules
from trastienda.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from trastienda.llm.simhash import find_near_duplicate_groups
from trastienda.llm.substring_dedup import remove_duplicate_substrings

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each document with a quality classifier trained on heuristic votes."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_identifier(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a SHA-256 of the pattern-matched spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(p.kind)).cast("bigint").alias(f"n_{p.kind}")
            for p in PATTERNS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return Mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all duplicate 200-byte substrings."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by quality rules and by similarity to all documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    good_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    # Labels grow with the corpus, so use a shuffle hash join: no broadcast and no sorting of texts.
    return apply_quality_rules(
        docs, docs.join(good_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    )
