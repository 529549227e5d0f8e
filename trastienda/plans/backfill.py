"""Backfill the warehouse from an archive of past deliveries in a single run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from trastienda.operators.frames import union_by_name
from trastienda.plans.etl import load_feeds, require_loaded
from trastienda.plans.lineage import (
    RECORD_LINEAGE,
    build_load_lineage,
    build_refused_lineage,
)
from trastienda.plans.loads import LoadReport, Run
from trastienda.sources.delivery import parse_feeds, validate_archive
from trastienda.warehouse.schema import BIGINT, TEXT, TableSpec
from trastienda.warehouse.store import Warehouse

log = logging.getLogger(__name__)

REFUSED_DROPS = TableSpec("refused_drops", {"drop_id": BIGINT, "refusal": TEXT})


def backfill(
    warehouse: Warehouse,
    archive: DataFrame,
    run: Run | None = None,
    trace: bool = False,
) -> list[LoadReport]:
    """Load archived files as if the job had been run on each drop in `drop_id` order.

    All drops share one set of Spark jobs, so runtime depends on data volume rather than on the
    number of drops. A drop with an invalid or missing file is not loaded, and is recorded with
    the reason in the refused_drops table. Facts join only to customers from the same drop.
    With `trace`, every record's outcome is appended to the record_lineage table.
    """
    run = run or Run()
    validation_df = validate_archive(archive)
    refused_table = warehouse.table(REFUSED_DROPS)
    refused_table.append(
        validation_df.select("drop_id", "refusal").dropna().distinct(), run.run_id
    )
    if refused_count := refused_table.rows_of(run.run_id).count():
        log.warning(
            "refused %d drop(s); the causes are in %s",
            refused_count,
            refused_table.path,
        )

    accepted_files = validation_df.filter("refusal IS NULL")
    feeds = parse_feeds(
        archive, accepted_files, order=["drop_id", "file_id"], file_name="file_name"
    )
    reports = load_feeds(warehouse, feeds, run, scope=("drop_id",))
    if trace:
        require_loaded(reports)
        lineage_dfs = [
            build_load_lineage(warehouse, feeds, run.run_id),
            build_refused_lineage(archive, validation_df),
        ]
        warehouse.table(RECORD_LINEAGE).append(union_by_name(lineage_dfs), run.run_id)
    return reports
