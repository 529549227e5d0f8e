"""Shared runtime for streaming jobs: an exactly-once micro-batch sink.

Records can arrive months late and duplicate ids after any delay, so no watermark would be safe.
The jobs therefore keep their state in warehouse tables rather than in Spark's state store. Each
table commit records its source batch, which makes writes idempotent: when Spark replays a batch
after a restart, tables that have already committed it are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trastienda.plans.loads import Run
from trastienda.warehouse.store import Table, Warehouse, make_stream_run_id

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Number of micro-batch loads a table accumulates before it is compacted.
MAX_LOADS = 16


def start_job(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Run], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch, with a run id that is stable across replays.

    The checkpoint is stored inside the warehouse, so the two can't be reset or moved separately.
    """
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(
                df, Run(make_stream_run_id(name, batch_id), batch_id=batch_id)
            )
        )
        .option("checkpointLocation", get_checkpoint_location(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def get_checkpoint_location(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint directory for a streaming job."""
    return f"{warehouse.path}/_streams/{name}"


def append_batch(table: Table, batch_df: DataFrame, run: Run) -> None:
    """Append a micro-batch to a table, skipping it if the run is already committed."""
    if not table.has_run(run.run_id):
        table.compact(MAX_LOADS)
        table.append(batch_df, run.run_id)
