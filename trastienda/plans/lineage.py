"""Record-level lineage: the load outcome of every record in each backfilled file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.frames import union_by_name
from trastienda.sources.feeds import CUSTOMER, FEEDS, Feed, Feeds
from trastienda.sources.json_files import declared_feed, quote_json_numbers
from trastienda.warehouse.schema import BIGINT, CUSTOMERS, INT, TEXT, TableSpec
from trastienda.warehouse.staging import FACTS
from trastienda.warehouse.store import Table, Warehouse

RECORD_OUTCOMES = ("refused", "rejected", "duplicate", "updated", "inserted")

RECORD_LINEAGE = TableSpec(
    "record_lineage",
    {
        "file_id": BIGINT,
        "record_no": INT,
        "natural_id": TEXT,
        "fate": TEXT,
        "reason": TEXT,
    },
    sort_by=("file_id", "record_no"),
)


def build_load_lineage(warehouse: Warehouse, feeds: Feeds, run_id: str) -> DataFrame:
    """Build lineage for a run's input records from the tables that the run wrote."""
    targets = [
        (CUSTOMER, CUSTOMERS),
        *((fact.feed, fact.table) for fact in FACTS.values()),
    ]
    return union_by_name(
        _classify_outcomes(feeds[feed.name], feed, warehouse.table(spec), run_id)
        for feed, spec in targets
    )


def _classify_outcomes(
    records: DataFrame, feed: Feed, table: Table, run_id: str
) -> DataFrame:
    seq_col = "first_seq" if table.spec is CUSTOMERS else "source_seq"
    inserted = table.inserted_by(run_id).selectExpr(
        f"{seq_col} AS seq", "'inserted' AS fate"
    )
    quarantined = table.quarantined_by(run_id).selectExpr(
        "source_seq AS seq",
        "IF(rejection = 'duplicate', 'duplicate', 'rejected') AS fate",
        "nullif(rejection, 'duplicate') AS reason",
    )
    record_keys = records.selectExpr(
        "seq", "file_id", "record_no", f"{feed.natural_id} AS natural_id"
    )
    return record_keys.join(
        union_by_name([inserted, quarantined]), "seq", "left"
    ).fillna({"fate": "updated"})


def build_refused_lineage(archive: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Build lineage for records in refused drops and in files with an unknown feed."""
    reason = F.coalesce(
        "refusal", F.when(declared_feed().isNull(), "unknown feed")
    ).alias("reason")
    refused_files = (
        validation_df.filter("record_count > 0").select("file_id", reason).dropna()
    )
    id_field = F.coalesce(
        *(F.when(F.col("feed") == f.name, f.natural_id) for f in FEEDS.values())
    )
    records = F.from_json(quote_json_numbers("body"), "array<map<string, string>>")
    single_record = F.array(
        F.from_json(quote_json_numbers("body"), "map<string, string>")
    )
    ids = F.transform(
        F.coalesce(records, single_record),
        lambda record: F.try_element_at(record, id_field),
    )
    return (
        archive.select("file_id", F.posexplode(ids).alias("position", "natural_id"))
        .join(refused_files, "file_id")
        .withColumns({"record_no": F.col("position") + 1, "fate": F.lit("refused")})
    )


def count_outcomes_by_file(archive: DataFrame, lineage: DataFrame) -> DataFrame:
    """Count each archived file's records, in total (`records`) and for each of `RECORD_OUTCOMES`."""
    count_exprs = (
        F.count_if(F.col("fate") == outcome).alias(outcome)
        for outcome in RECORD_OUTCOMES
    )
    counts_by_file = lineage.groupBy("file_id").agg(
        F.count("*").alias("records"), *count_exprs
    )
    files = archive.select("file_id", "drop_id", "feed")
    return files.join(counts_by_file, "file_id", "left").fillna(
        0, ["records", *RECORD_OUTCOMES]
    )
