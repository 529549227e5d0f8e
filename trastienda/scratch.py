"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trastienda.filesystem import Folder

_owned_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trastienda-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Data written there is kept until the application exits."""
    with _lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _owned_folders:
            _owned_folders[key] = Folder(spark, checkpoint_dir).make_temporary(
                "trastienda"
            )
    return f"{_owned_folders[key]}/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that is kept until the application exits."""
    with _lock:
        return Folder(spark, _get_checkpoint_dir(spark)).make_temporary(
            f"trastienda-{label}"
        )


def durable(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and read them back, truncating the lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics,
    so downstream joins are planned on actual sizes rather than compounded estimates.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
