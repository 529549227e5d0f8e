"""Queries over delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trastienda.sources.delivery import validate_archive
from trastienda.sources.feeds import read_file_archive


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived file's structure, record count and keys, and flag accepted drops."""
    return validate_archive(read_file_archive(spark, data_dir)).selectExpr(
        "file_id",
        "drop_id",
        "feed",
        "status",
        "record_count",
        "missing_keys",
        "refusal IS NULL AS drop_accepted",
    )
