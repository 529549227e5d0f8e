"""Discover, validate and parse delivered JSON files.

A file holds one array of objects or a single object. Such files aren't splittable, so each is
processed by a single task and parallelism is across files. A *files* DataFrame has one row per
file, with at least its `feed` and its text as `body`.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.functions.text import STRICT_JSON_OPTIONS
from trastienda.operators.frames import to_ddl, union_by_name
from trastienda.scratch import durable
from trastienda.sources.feeds import FEEDS, Feed, file_stream_reader

log = logging.getLogger(__name__)

_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches the end of a number with a fraction, exponent or sign. Other numbers parse losslessly.
_LOSSY_NUMBER_PATTERN = r"[.eE+-]\d++\s*+[,}\]]"
# For each numeric type, the potentially lossy literals whose value is preserved in that type.
_PLAIN_NUMBER_PATTERNS = {"double": r"-?\d{1,15}\.\d{1,17}", "int": r"-\d{1,9}"}
# A Unicode noncharacter (reserved for internal use) that distinguishes quoted numbers from strings.
_QUOTED_NUMBER_MARKER = "\uffff"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every *.json file under `folder` as a row of `path`, `feed`, `received_at` and `body`.

    The feed comes from an enclosing feed=<name> folder, or else from the last feed name in the
    file name, so customer_reviews_may.json belongs to the review feed. Spark skips zero-byte
    files; use `find_empty_files` to detect them.
    """
    return _select_file_columns(
        spark.read.format("binaryFile").load(folder, **_LISTING_OPTIONS)
    )


def read_files_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the JSON files under `folder`, with the same columns as `read_files`."""
    reader = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _select_file_columns(reader.load(folder, **_LISTING_OPTIONS))


def find_empty_files(files: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Return the `path`, `feed` and empty `body` of zero-byte files that Spark listed but skipped.

    For a micro-batch of `read_files_stream`, pass the result of `list_batch_files` as `listing`.
    """
    spark = files.sparkSession
    if listing is None:
        # The listing is already in the JVM, so build the DataFrame there without a copy to Python.
        array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        uris = array_seq.unsafeWrapArray(files._jdf.inputFiles())
        encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
        listing = DataFrame(
            spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
        )
    scanned_paths = files.select("path").coalesce(spark.sparkContext.defaultParallelism)
    return (
        listing.select(_uri_to_path(listing[0]).alias("path"))
        .join(scanned_paths, "path", "left_anti")
        .withColumns({"feed": _feed_from_path(F.col("path")), "body": F.lit("")})
    )


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Read the file URIs of one `read_files_stream` micro-batch from the stream's checkpoint."""
    offsets = Folder(spark, checkpoint).read_text(f"offsets/{batch_id}")
    log_offset = json.loads(offsets.splitlines()[-1])["logOffset"]
    source_log = f"{checkpoint}/sources/0/{{{log_offset},{log_offset}.compact}}"
    log_entries = spark.read.json(source_log, schema="path string, batchId bigint")
    return log_entries.filter(F.col("batchId") == log_offset).select("path")


def _uri_to_path(uri: Column) -> Column:
    """Normalize and decode a file URI so that paths from listings and scans match."""
    normalized_uri = F.regexp_replace(uri, "^([^/:]+):///", "$1:/")
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B")))


def _feed_from_path(path: Column) -> Column:
    by_folder = F.regexp_extract(path, ".*/feed=([^/]+)/", 1)
    by_name = F.regexp_extract(F.lower(path), f".*({'|'.join(FEEDS)})[^/]*$", 1)
    return F.when(by_folder != "", by_folder).when(by_name != "", by_name)


def _select_file_columns(scan: DataFrame) -> DataFrame:
    # File metadata filters are pushed down to the listing, so other feeds' files are never opened.
    path = _uri_to_path(F.col("_metadata.file_path"))
    mtime_utc = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return scan.select(
        path.alias("path"),
        _feed_from_path(path).alias("feed"),
        F.expr(mtime_utc).alias("received_at"),
        F.col("content").cast("string").alias("body"),
    )


def declared_feed() -> Column:
    """Return a file's `feed` if it is declared in `FEEDS`, otherwise null."""
    return F.when(F.col("feed").isin(*FEEDS), F.col("feed"))


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's `status`, `record_count` and `missing_keys`.

    The status is 'malformed' unless the body is one object or one array of objects in UTF-8,
    'empty' for an empty array, 'missing_keys' if one of the feed's required keys is missing from
    every record, and otherwise 'ok'.
    """
    # A regex match decodes its entire input, so pass only the prefix up to the first brace.
    is_single_object = F.expr("left(body, instr(body, '{'))").rlike(r"^[ \t\r\n]*\{")
    json_array = F.when(is_single_object, F.expr("'[' || body || ']'")).otherwise(
        F.col("body")
    )
    # Spark ignores trailing content after a complete value, so add a sentinel that it must reach.
    wrapped = F.concat(F.lit("["), json_array, F.lit(', [{"end_mark": ""}]]'))
    parsed = F.from_json(
        wrapped, "array<array<struct<end_mark:string>>>", STRICT_JSON_OPTIONS
    )

    def validate_body(parts: Column) -> Column:
        records = F.get(parts, 0)
        count = F.array_size(F.get(parts, 0))
        is_well_formed = (
            (F.array_size(parts) == 2)
            & F.get(F.get(parts, 1), 0)["end_mark"].isNotNull()
            & F.forall(records, lambda record: record.isNotNull())
            & (~is_single_object | (count == 1))
            & F.is_valid_utf8("body")
        )
        return F.struct(
            F.when(is_well_formed, count.cast("bigint")).alias("record_count"),
            F.when(is_well_formed & (count > 0), _missing_keys(json_array)).alias(
                "missing_keys"
            ),
        )

    # inline() blocks predicate pushdown, so each body is parsed once however the result is used.
    validated = files.select(
        "*", F.inline_outer(F.transform(F.array(parsed), validate_body))
    )
    status = """CASE WHEN record_count IS NULL THEN 'malformed'
                     WHEN record_count = 0 THEN 'empty'
                     WHEN missing_keys <> '' THEN 'missing_keys'
                     ELSE 'ok' END"""
    return validated.withColumns(
        {"status": F.expr(status), "missing_keys": F.expr("nullif(missing_keys, '')")}
    )


def _missing_keys(json_array: Column) -> Column:
    """Return the required keys missing from every record of a well-formed file, comma-separated."""
    cases = (
        f"WHEN '{name}' THEN array{tuple(feed.required)}"
        for name, feed in FEEDS.items()
    )
    required_keys = F.expr(f"CASE feed {' '.join(cases)} ELSE array() END")
    # Fast path: the first record usually has every required key, so the rest needn't be scanned.
    first_record_keys = F.expr("json_object_keys(substr(body, instr(body, '{')))")
    all_keys = F.flatten(
        F.transform(F.from_json(json_array, "array<map<string,string>>"), F.map_keys)
    )
    first_is_complete = (
        F.array_size(F.array_except(required_keys, first_record_keys)) == 0
    )
    present_keys = F.when(first_is_complete, first_record_keys).otherwise(all_keys)
    return F.array_join(F.array_except(required_keys, present_keys), ",")


def parse_records(
    files: DataFrame, feed: Feed, skip: Collection[str] = ()
) -> DataFrame:
    """Parse the feed's well-formed files into one row per record, cast to the declared types.

    All file columns except `body` are kept, and `record_no` is the 1-based position in the file.
    Missing keys and type mismatches become null, and unknown keys are ignored. Numbers in string
    fields keep their original text. The fields in `skip` are omitted and never decoded.
    """
    records = _parse_records_as_strings(
        files.filter(F.col("feed") == feed.name), feed, skip
    )
    to_cast = [
        name
        for name, dtype in feed.fields.items()
        if dtype != "string" and name not in skip
    ]
    return records.withColumns(
        {name: _cast_field(name, feed.fields[name]) for name in to_cast}
    )


def _cast_field(name: str, dtype: str) -> Column:
    if dtype.startswith("struct"):
        return F.from_json(name, dtype, STRICT_JSON_OPTIONS)
    if dtype == "int":
        # Cast via decimal because some exporters write integers as 4.0.
        return F.col(name).try_cast("decimal(18,0)").try_cast(dtype)
    return F.col(name).try_cast(dtype)


def quote_json_numbers(json_col: str, marker: str = "") -> Column:
    """Quote all numbers in a JSON string if Spark would otherwise parse any of them as a double."""
    quoted = F.regexp_replace(json_col, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    return F.when(F.col(json_col).rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(
        F.col(json_col)
    )


def lossless_body(feed: Feed) -> Column:
    """Return a file's `body`, with its numbers quoted if parsing might otherwise change a value.

    Quoting is more expensive than parsing, so it is skipped when the records are flat and the only
    potentially lossy numbers are plain literals in numeric fields, which parse the same either way.
    """
    not_plain = "".join(
        rf'(?<!"{name}": ?{_PLAIN_NUMBER_PATTERNS[dtype]})'
        for name, dtype in feed.fields.items()
        if dtype in _PLAIN_NUMBER_PATTERNS
    )
    lossy_pattern = rf"(?:-\d|\d++[.eE])[\d.eE+-]*+(?=\s*+[,}}]){not_plain}"
    needs_quoting = F.col("body").rlike(rf":\s*+(?:[{{\[]|{lossy_pattern})")
    return F.when(needs_quoting, quote_json_numbers("body")).otherwise(F.col("body"))


def _parse_records_as_strings(
    files: DataFrame, feed: Feed, skip: Collection[str] = ()
) -> DataFrame:
    selected_fields = [name for name in feed.fields if name not in skip]
    # Keep the address as JSON text so strings remain distinguishable from objects and numbers.
    dtypes = {
        name: "variant" if name == "address" else "string" for name in selected_fields
    }
    marker = _QUOTED_NUMBER_MARKER if "address" in dtypes else ""
    body = quote_json_numbers("body", marker) if marker else lossless_body(feed)
    parsed = F.from_json(body, f"array<struct<{to_ddl(dtypes)}>>", STRICT_JSON_OPTIONS)
    records = files.select(
        "*", F.posexplode(parsed).alias("position", "record")
    ).selectExpr(
        *(name for name in files.columns if name != "body"),
        "position + 1 AS record_no",
        "record.*",
    )
    if not marker:
        return records
    address = F.regexp_replace(
        F.expr("nullif(to_json(address), 'null')"), f'"{marker}([^"]*)"', "$1"
    )
    stripped_fields = {
        name: F.expr(f"trim(LEADING '{marker}' FROM `{name}`)") for name in dtypes
    }
    return records.withColumns({**stripped_fields, "address": address})


def read_record_text(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read one feed's records from the files under `folder`, with every field as a raw string.

    Numbers keep their original text. Malformed files are skipped; a warning points to their list.
    """
    all_files = read_files(spark, folder)
    in_feed = F.col("feed") == feed.name
    files = all_files.filter(in_feed)
    validated = validate_files(
        union_by_name([files, find_empty_files(all_files).filter(in_feed)])
    )
    malformed = durable(
        validated.filter("status = 'malformed'").select("path").hint("rebalance")
    )
    count, example = malformed.agg(F.count("*"), F.min("path")).first()
    if count:
        report_dir = malformed.inputFiles()[0].rpartition("/")[0]
        log.warning(
            "skipping %d malformed file(s), such as %s; see %s",
            count,
            example,
            report_dir,
        )
    records = _parse_records_as_strings(files.select("path", "body"), feed)
    return records.join(malformed, "path", "left_anti")
