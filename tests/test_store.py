"""Tests for atomic table writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows, values
from trastienda.operators.frames import create_small_df
from trastienda.scratch import durable
from trastienda.warehouse.schema import ORDERS, STAR_TABLES, TableSpec
from trastienda.warehouse.store import Commit, Warehouse, make_stream_run_id

NOTES = TableSpec("notes", {"n": "bigint"}, evidence={"raw": "string"})
TALLIES = TableSpec("tallies", {"name": "string", "n": "bigint"}, upsert_key=("name",))


def create_notes_df(spark, *numbers):
    return create_small_df(spark, [[n] for n in numbers], "n bigint")


def create_orders_df(spark, *customer_date_pairs):
    return create_small_df(
        spark, customer_date_pairs, "customer_pk bigint, date_pk date"
    )


def files_by_month(table) -> dict[str, set[Path]]:
    partitions = Path(table.path).glob("area=rows/order_month=*")
    return {
        partition.name.split("=")[1]: set(partition.rglob("*.parquet"))
        for partition in partitions
    }


def test_rows_are_visible_only_after_commit(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, 1))
    pending_write = table.write(create_notes_df(spark, 2))
    reopened = Warehouse(spark, warehouse.path).table(NOTES)
    assert values(reopened.read(), "n") == [1]
    pending_write.commit()
    assert values(reopened.read(), "n") == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, 1))
    with pytest.raises(Exception, match="broken row"):
        table.overwrite(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('broken row')) n")
        )
    table.append(create_notes_df(spark, 2))
    assert values(table.read(), "n") == [1, 2]


def test_snapshot_remains_readable_after_overwrite(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, 1))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (values(snapshot_df, "n"), values(table.read(), "n")) == ([1], [2])


def test_conflicting_concurrent_commit_fails(spark, warehouse):
    first_write = warehouse.table(NOTES).write(create_notes_df(spark, 1))
    second_write = (
        Warehouse(spark, warehouse.path).table(NOTES).write(create_notes_df(spark, 2))
    )
    first_write.commit()
    with pytest.raises(FileExistsError):
        second_write.commit()
    assert values(second_write.table.read(), "n") == [1]


def test_read_fails_when_committed_load_is_missing(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, 1))
    table.publish(Commit(version=2, loads={**table.head().loads, "gone": 5}))
    with pytest.raises(FileNotFoundError, match="gone"):
        table.read()


def test_append_is_idempotent_per_run_id(spark, warehouse):
    table = warehouse.table(NOTES)
    for run_id, numbers in [("a", [1]), ("a", [1]), ("nothing", []), ("b", [2])]:
        table.append(create_notes_df(spark, *numbers), run_id)
    assert values(table.read(), "n") == [1, 2]
    assert (values(table.rows_of("b"), "n"), values(table.rows_except("b"), "n")) == (
        [2],
        [1],
    )
    assert table.rows_of("nothing").isEmpty()


def test_compaction_skips_large_loads_and_preserves_quarantine(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, *range(10)))
    (large_load,) = table.head().loads
    small_batches = (
        [(10, "10", None), (None, "x", "bad")],
        [(None, "y", "bad")],
        [(11, "11", None)],
    )
    for batch in small_batches:
        table.append(
            create_small_df(spark, batch, "n bigint, raw string, rejection string")
        )

    table.compact(max_loads=3)
    assert large_load in table.head().loads
    assert (len(table.head().loads), len(table.head().quarantine)) == (2, 1)
    assert values(table.read(), "n") == list(range(12))
    assert rows(table.read_quarantine()) == [(None, "x", "bad"), (None, "y", "bad")]


@pytest.mark.parametrize("max_changes", [3, 10**9])
def test_upserts_merge_by_key_and_write_only_changed_keys(
    spark, warehouse, max_changes
):
    table = warehouse.table(TALLIES)
    for changes in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 10), (None, 10)],
        [("a", 5), ("c", 5)],
    ):
        changes_df = create_small_df(spark, changes, "name string, n bigint")
        versions_df = table.versions_of(changes_df, max_changes)
        pending_write = table.write(
            versions_df.groupBy("name").agg(F.sum("n").alias("n"))
        )
        pending_write.commit()

    expected = [(None, 11), ("a", 16), ("b", 1), ("c", 5)]
    assert (rows(table.read()), table.row_count(), pending_write.row_count) == (
        expected,
        4,
        2,
    )
    table.compact()
    assert rows(table.read()) == expected


def test_run_ids_are_retained_after_many_commits(spark, warehouse):
    table = warehouse.table(NOTES)
    table.append(create_notes_df(spark, 1), "first")
    empty_write = table.write(create_notes_df(spark))
    for n in range(150):
        for run_id in (f"night {n}", make_stream_run_id("notes", n)):
            head = table.head()
            replace(
                empty_write, next_version=replace(head, version=head.version + 1)
            ).commit(run_id)

    for run_id in ("first", make_stream_run_id("notes", 3)):
        table.append(create_notes_df(spark, 2), run_id)
    assert values(table.read(), "n") == [1]
    assert len(table.head().runs) == 152 and not table.has_run(
        make_stream_run_id("notes", 150)
    )


def test_orders_are_partitioned_by_month_and_sorted_by_customer(spark, warehouse):
    table = warehouse.table(ORDERS)
    march, april = date(2024, 3, 9), date(2024, 4, 30)
    table.append(
        create_orders_df(
            spark, (3, march), (1, march), (2, march), (1, april), (1, None)
        )
    )
    before = files_by_month(table)
    table.append(create_orders_df(spark, (5, april)))
    after = files_by_month(table)

    assert [month for month in after if after[month] != before[month]] == ["2024-04-01"]
    (march_file,) = after["2024-03-01"]
    assert pq.ParquetFile(march_file).read()["customer_pk"].to_pylist() == [1, 2, 3]
    april_df = table.read().filter("order_month = DATE '2024-04-01'")
    (partition_filters,) = [
        line
        for line in get_physical_plan(april_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "2024-04-01" in partition_filters
    assert values(april_df, "customer_pk") == [1, 5]


def test_create_tables_replaces_existing_tables(spark, warehouse):
    assert not warehouse.exists()
    warehouse.table(ORDERS).append(create_orders_df(spark, (1, None)))
    warehouse.create_tables()
    assert warehouse.exists()
    for name, spec in STAR_TABLES.items():
        assert warehouse[name].isEmpty()
        assert warehouse[name].dtypes[: len(spec.columns)] == list(spec.columns.items())


def test_durable_writes_to_shared_checkpoint_directory(spark):
    materialized_df = durable(create_notes_df(spark, 1, 2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert values(materialized_df, "n") == [1, 2]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
