"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. See each operator's docstring for how it handles
nulls and other edge cases. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.llm.decontamination import drop_contaminated
from trastienda.llm.line_dedup import drop_repeated_lines
from trastienda.llm.mixing import Mix, cyclic_weights
from trastienda.llm.quality_classifier import drop_low_quality
from trastienda.llm.queries import SOURCE_WEIGHTS, read_table
from trastienda.llm.simhash import drop_near_duplicates
from trastienda.llm.tasks import staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by the weakly supervised classifier."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash near-duplicate group. Empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into the slots of the training mix, returning one row per document chunk."""
    return Mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).texts()


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each output as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
