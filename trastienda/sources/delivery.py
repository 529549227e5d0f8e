"""Validate delivered files and parse them into feeds in arrival order."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.operators.frames import union_by_name
from trastienda.operators.joins import lookup_join
from trastienda.operators.ordered import sum_preceding
from trastienda.scratch import durable
from trastienda.session import run_concurrently
from trastienda.sources.feeds import FEEDS, Feed, read_feeds
from trastienda.sources.json_files import (
    find_empty_files,
    declared_feed,
    parse_records,
    read_files,
    validate_files,
)

log = logging.getLogger(__name__)

FieldsByFeed = Mapping[str, Collection[str]]


class DeliveryError(ValueError):
    """Raised when a delivery fails validation."""


def require_rows(rows: DataFrame | None, name: str) -> None:
    """Raise DeliveryError if the DataFrame is None or empty."""
    if rows is None or rows.isEmpty():
        raise DeliveryError(f"{name} has no records")


def require_columns(rows: DataFrame, required: Iterable[str], name: str) -> None:
    """Raise DeliveryError if any required column is missing. Names are case-sensitive."""
    if missing_columns := sorted(set(required) - set(rows.columns)):
        raise DeliveryError(f"{name} lacks the columns {', '.join(missing_columns)}")


def read_delivery(
    spark: SparkSession, folder: str, skip: FieldsByFeed | None = None
) -> dict[str, DataFrame]:
    """Read all eight feeds from a folder of JSON files or Parquet tables, keyed by feed name.

    Path order defines the arrival order of JSON files. Raises DeliveryError if a feed is missing,
    has no records, lacks a required key or has a malformed file. The fields in `skip` are
    still validated, but aren't extracted from JSON.
    """
    source_dir = Folder(spark, folder)
    if not source_dir.exists("."):
        raise DeliveryError(f"{folder} doesn't exist")
    if any(source_dir.exists(f"{feed.table_name}.parquet") for feed in FEEDS.values()):
        return _read_tables(spark, source_dir)

    files = read_files(spark, folder)
    validated_files = _materialize_file_validation(
        union_by_name([files, find_empty_files(files)])
    )
    _require_valid_files(validated_files)
    return parse_feeds(
        files, validated_files, order=["path"], file_name="path", skip=skip
    )


def _read_tables(spark: SparkSession, place: Folder) -> dict[str, DataFrame]:
    for feed in FEEDS.values():
        name = f"{feed.table_name}.parquet"
        table = (
            spark.read.parquet(f"{place.path}/{name}") if place.exists(name) else None
        )
        require_rows(table, feed.table_name)
        require_columns(table, ["seq", *feed.required], feed.table_name)
    return read_feeds(spark, place.path)


def _materialize_file_validation(files: DataFrame) -> DataFrame:
    return durable(validate_files(files).drop("body").hint("rebalance"))


def _require_valid_files(validated_files: DataFrame) -> None:
    error = F.when(
        F.col("status").isin("malformed", "missing_keys"), _file_error_message("path")
    )
    feed_stats = validated_files.groupBy(declared_feed().alias("feed")).agg(
        F.min("path").alias("first_file"),
        F.sum("record_count").alias("records"),
        F.count(error).alias("bad_files"),
        F.min(error).alias("example"),
    )
    stats_by_feed = {row.feed: row for row in feed_stats.collect()}
    if undeclared := stats_by_feed.get(None):
        log.warning(
            "ignoring files that belong to no feed, such as %s", undeclared.first_file
        )
    errors = []
    for name in FEEDS:
        if name not in stats_by_feed:
            errors.append(f"no {name} file")
        elif invalid_count := stats_by_feed[name].bad_files:
            errors.append(
                f"{invalid_count} bad {name} file(s), e.g. {stats_by_feed[name].example}"
            )
        elif not stats_by_feed[name].records:
            errors.append(f"no {name} records")
    if errors:
        raise DeliveryError("; ".join(errors))


def _file_error_message(file_name: str) -> Column:
    return F.concat_ws(": ", file_name, "status", "missing_keys")


def validate_drops(validated_files: DataFrame) -> DataFrame:
    """Return one row per `drop_id` with its rejection reason in `refusal`, or null if accepted.

    A drop is the folder of files for one run. It needs a file for every feed and no invalid files.
    """
    missing_feeds = F.array_except(F.lit(list(FEEDS)), F.collect_set(declared_feed()))
    missing_message = F.format_string(
        "no file for %s", F.array_join(missing_feeds, ", ")
    )
    feed_error = F.when(F.size(missing_feeds) > 0, missing_message)
    file_error = F.min(
        F.when(F.col("status") != "ok", _file_error_message("file_name"))
    )
    return validated_files.groupBy("drop_id").agg(
        F.coalesce(file_error, feed_error).alias("refusal")
    )


def validate_archive(archive: DataFrame) -> DataFrame:
    """Return each archived file's validation result and its drop's `refusal`, without `body`."""
    validated_files = _materialize_file_validation(archive)
    drops = validate_drops(validated_files)
    return lookup_join(
        validated_files, drops, ["drop_id"], "inner", spread_by="file_id"
    )


def parse_feeds(
    files: DataFrame,
    validated_files: DataFrame,
    order: Sequence[str],
    file_name: str,
    skip: FieldsByFeed | None = None,
) -> dict[str, DataFrame]:
    """Parse the files listed in `validated_files` into the eight feeds, materialized as Parquet.

    The columns in `order` identify a file and define its arrival order. `seq` numbers each feed's
    records by file, then position, and `source_file` comes from the column named by `file_name`.
    The fields in `skip` are omitted.
    """
    record_counts = validated_files.select("feed", *order, "record_count")
    offsets = durable(
        sum_preceding(record_counts, ["feed"], order, "record_count", "earlier_records")
    )

    def parse_feed(feed: Feed) -> DataFrame:
        # Parse before joining so file bodies are never shuffled, regardless of the file count.
        records = parse_records(files, feed, (skip or {}).get(feed.name, ()))
        joined = records.join(offsets, ["feed", *order]).withColumnRenamed(
            file_name, "source_file"
        )
        sequenced = joined.selectExpr("earlier_records + record_no AS seq", "*")
        return durable(sequenced.drop("feed", "record_count", "earlier_records"))

    jobs = [partial(parse_feed, feed) for feed in FEEDS.values()]
    return dict(zip(FEEDS, run_concurrently(files.sparkSession, jobs), strict=True))
