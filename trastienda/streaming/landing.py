"""Ingest JSON files as they land, loading valid files into raw tables and quarantining the rest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trastienda.operators.frames import union_by_name
from trastienda.plans.loads import Run
from trastienda.scratch import cached
from trastienda.session import clone_session, run_concurrently
from trastienda.sources.feeds import FEEDS, Feed
from trastienda.sources.json_files import (
    find_empty_files,
    declared_feed,
    list_batch_files,
    parse_records,
    validate_files,
    read_files_stream,
)
from trastienda.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    get_checkpoint_location,
    start_job,
)
from trastienda.warehouse.schema import INT, TEXT, TIMESTAMP_NTZ, TableSpec
from trastienda.warehouse.store import Warehouse

FILES_PER_BATCH = 50_000
# Spark re-lists a batch's files after discovering them. Do that on the driver, since a listing job
# ships every path to the executors and collects a much larger file status for each. Skip block
# locations, which are of no use for small files that are read in bulk.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(FILES_PER_BATCH),
    "spark.sql.sources.ignoreDataLocality": "true",
}
_JOB = "landing"
_FILE_METADATA_COLUMNS = {"path": TEXT, "feed": TEXT, "received_at": TIMESTAMP_NTZ}

QUARANTINED_FILES = TableSpec(
    "quarantined_files",
    {**_FILE_METADATA_COLUMNS, "status": TEXT, "missing_keys": TEXT, "body": TEXT},
    natural_id="path",
)
# Records of feeds that have no declared schema yet are kept as JSON text.
RAW_UNDECLARED = TableSpec(
    "raw_undeclared", {**_FILE_METADATA_COLUMNS, "record_no": INT, "record": TEXT}
)


def raw_table(feed: Feed) -> TableSpec:
    """Return the table spec for a feed's raw records, including file metadata and position."""
    return TableSpec(
        f"raw_{feed.name}", {**_FILE_METADATA_COLUMNS, "record_no": INT, **feed.fields}
    )


def start_file_ingest(
    folder: str,
    warehouse: Warehouse,
    files_per_batch: int | None = FILES_PER_BATCH,
    trigger: Trigger = AVAILABLE_NOW,
    parallel_listing: bool = False,
) -> StreamingQuery:
    """Ingest each new JSON file under `folder` exactly once, validating files independently.

    The stream runs in a separate session, so use the returned query to await or stop it. Set
    `parallel_listing` to list files on the executors when lookups are slow, as on an object store.
    """
    spark = warehouse.spark

    def ingest_batch(batch: DataFrame, run: Run) -> None:
        # Coalesce first: small files create many tiny partitions that every table write would scan.
        with cached(
            validate_files(batch.coalesce(spark.sparkContext.defaultParallelism))
        ) as files:
            valid_files = files.filter("status = 'ok'").select(
                *_FILE_METADATA_COLUMNS, "body"
            )
            write_jobs = [
                partial(_store_records, warehouse, valid_files, FEEDS.get(name), run)
                for (name,) in valid_files.select(declared_feed()).distinct().collect()
            ]
            run_concurrently(
                spark, [partial(_quarantine_files, warehouse, files, run), *write_jobs]
            )

    stream_session = clone_session(
        spark, {} if parallel_listing else _DRIVER_LISTING_CONF
    )
    files = read_files_stream(stream_session, folder, files_per_batch)
    return start_job(_JOB, files, warehouse, ingest_batch, trigger)


def _quarantine_files(warehouse: Warehouse, files: DataFrame, run: Run) -> None:
    """Quarantine a batch's invalid files, including zero-byte files that Spark lists but skips."""
    listing = list_batch_files(
        warehouse.spark, get_checkpoint_location(warehouse, _JOB), run.batch_id
    )
    invalid_files = union_by_name(
        [
            files.filter("status <> 'ok'"),
            validate_files(find_empty_files(files, listing)),
        ]
    )
    append_batch(warehouse.table(QUARANTINED_FILES), invalid_files, run)


def _store_records(
    warehouse: Warehouse, files: DataFrame, feed: Feed | None, run: Run
) -> None:
    if feed:
        append_batch(warehouse.table(raw_table(feed)), parse_records(files, feed), run)
    else:
        append_batch(
            warehouse.table(RAW_UNDECLARED), _parse_undeclared_records(files), run
        )


def _parse_undeclared_records(files: DataFrame) -> DataFrame:
    records_expr = "coalesce(from_json(body, 'array<string>'), array(body))"
    return (
        files.filter(declared_feed().isNull())
        .selectExpr(
            *_FILE_METADATA_COLUMNS, f"posexplode({records_expr}) AS (position, record)"
        )
        .withColumn("record_no", F.col("position") + 1)
    )


def summarise_ingest(warehouse: Warehouse) -> DataFrame:
    """Count the files ingested and records stored so far, by feed and status."""
    raw_tables = [*map(raw_table, FEEDS.values()), RAW_UNDECLARED]
    valid_files = (
        union_by_name(
            warehouse.table(spec).read().select("feed", "path") for spec in raw_tables
        )
        .groupBy("feed", "path")
        .agg(F.lit("ok").alias("status"), F.count("*").alias("records"))
    )
    invalid_files = (
        warehouse.table(QUARANTINED_FILES)
        .read()
        .selectExpr("feed", "status", "0 AS records")
    )
    return (
        union_by_name([valid_files, invalid_files])
        .groupBy("feed", "status")
        .agg(F.count("*").alias("files"), F.sum("records").alias("records"))
    )
