"""Apply Python functions to Arrow batches in bounded memory, and checkpoint to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trastienda.scratch import durable

_ROW_BATCH_SIZE = 512
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and have Spark clean up its upstream shuffle files.

    Those files are never read again, so a multi-step job keeps only one step's files at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return durable(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Flat-map `df`: call `func` with each row's values and output one row per tuple it yields."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark caps input batch size in bytes. Output batches never span two input batches, so
        # they are bounded too.
        for batch in batches:
            results = (
                result for values in _iter_rows(batch) for result in func(*values)
            )
            for chunk in batched(results, _ROW_BATCH_SIZE):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

    return df.mapInArrow(process_batches, spark_schema)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), _ROW_BATCH_SIZE):
        columns = batch.slice(start, _ROW_BATCH_SIZE).columns
        yield from zip(*(column.to_pylist() for column in columns))


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Iterable[np.ndarray]], schema: str
) -> DataFrame:
    """Apply `func` to tables of complete buckets, sorted by the non-null long column `bucket`.

    `func` must return one array per column of `schema`. Unlike a grouped map, a single call can
    process thousands of small buckets. The caller is responsible for limiting bucket size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_buckets(batches):
            yield pa.record_batch(list(func(table)), schema=arrow_schema)

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_batches, schema)
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = table.slice(last_bucket_start).to_batches()
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
    if pending:
        yield pa.Table.from_batches(pending)
