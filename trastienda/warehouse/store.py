"""Parquet tables with atomic commits.

Every write goes to its own partition, load_id=<id>, and becomes visible only once a small commit
file lists it. Readers scan only the listed loads, so they never see in-progress or interrupted
writes. Commits never overwrite or delete data, so a DataFrame read before a commit stays valid
after it. Each table assumes a single writer at a time.

    orders/_commits/00000002.json
    orders/area=rows/order_month=2025-06-01/load_id=00000001-9f2c41aa/part-....parquet
    orders/area=rows/order_month=2025-06-01/load_id=00000002-07be5d13/part-....parquet
    orders/area=quarantine/...

Rows with a `rejection` are written to the table's quarantine, in the same Spark job and the same
commit as the valid rows.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trastienda.filesystem import Folder
from trastienda.functions.times import truncate_to_month
from trastienda.operators.dedup import last_per_key
from trastienda.operators.frames import (
    to_ddl,
    conform_to_schema,
    create_small_df,
    union_by_name,
)
from trastienda.operators.joins import null_safe_join, prefilter_by_keys
from trastienda.operators.sizes import has_small_input
from trastienda.scratch import new_scratch_path
from trastienda.warehouse.schema import BIGINT, DATE, STAR_TABLES, TEXT, TableSpec

log = logging.getLogger(__name__)

LOAD_ID = "load_id"
_AREA = "area"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_RUN_ID_PATTERN = re.compile(r"(stream:.+:)(\d+)")

# Callbacks invoked with the table after each commit made by this process.
commit_listeners: dict[Hashable, Callable[[Table], None]] = {}


def make_stream_run_id(stream: str, batch_id: int) -> str:
    """Build a micro-batch's run id. Batch ids increase, so a table tracks only the latest."""
    return f"stream:{stream}:{batch_id}"


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table.

    Attributes:
        loads: Row count of each load in this version.
        quarantine: Quarantined row count of each load in this version.
        months: Each load's month partitions that belong to this version.
        superseded: Number of rows replaced by a later row with the same surrogate key.
        last_key: The highest surrogate key ever assigned.
        runs: Loads and report of every batch run and each stream's latest micro-batch, by run id.
    """

    version: int = 0
    loads: Mapping[str, int] = field(default_factory=dict)
    quarantine: Mapping[str, int] = field(default_factory=dict)
    months: Mapping[str, Sequence[str]] = field(default_factory=dict)
    superseded: int = 0
    last_key: int = 0
    runs: Mapping[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingLoad:
    """A load that is written but uncommitted, and so not yet visible to readers."""

    table: Table
    load_id: str
    row_count: int
    quarantined: int
    counts: Mapping[str, int]
    first_key: int
    next_version: Commit

    def commit(self, run_id: str | None = None, report: Mapping | None = None) -> None:
        """Commit the load, recording the run that wrote it and that run's report."""
        runs = dict(self.next_version.runs)
        if run_id:
            if match := _STREAM_RUN_ID_PATTERN.fullmatch(run_id):
                runs = {
                    key: run
                    for key, run in runs.items()
                    if not key.startswith(match[1])
                }
            runs[run_id] = {
                "loads": [self.load_id] if self.row_count else [],
                "quarantine": [self.load_id] if self.quarantined else [],
                "first_key": self.first_key,
                "report": dict(report or {}),
            }
        self.table.publish(replace(self.next_version, runs=runs))


class Table:
    """A versioned Parquet table in a warehouse."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._commits = Folder(spark, f"{path}/_commits")
        self._known = Commit()
        self._own_loads: set[str] = set()
        self._all_columns = {**spec.columns, **spec.evidence, "rejection": TEXT}

    def head(self) -> Commit:
        """Return the latest version; version 0 is the empty table before any commit."""
        # Versions are consecutive, so exponential search finds the latest without listing them.
        version, step = self._known.version, 1
        while step:
            if self._commits.exists(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known.version:
            self._known = Commit(
                **json.loads(self._commits.read_text(_commit_file_name(version)))
            )
        return self._known

    def publish(self, commit: Commit) -> None:
        """Publish a version. Raises FileExistsError if another writer already used its number."""
        self._commits.publish_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit
        for listener in list(commit_listeners.values()):
            try:
                listener(self)
            except Exception:
                log.exception("%s is committed, but a listener failed", self.path)

    def read(self) -> DataFrame:
        """Read the committed rows. Filtering on the month column enables partition pruning."""
        loads = self.head().loads
        return self._newest(self.read_loads(loads), loads)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined rows, each with its `rejection` reason."""
        return self._scan("quarantine", self._all_columns, self.head().quarantine).drop(
            LOAD_ID
        )

    def row_count(self) -> int:
        """Count the committed rows, using commit metadata except for tables of running totals."""
        head, spec = self.head(), self.spec
        if spec.upsert_key and not spec.surrogate_key and len(head.loads) > 1:
            return self.read().count()
        return sum(head.loads.values()) - head.superseded

    def read_loads(self, loads: Collection[str]) -> DataFrame:
        """Read the rows that the given loads added to the table, with their `load_id`."""
        return self._scan("rows", self.spec.columns, loads)

    def _scan(
        self, area: str, columns: Mapping[str, str], loads: Collection[str]
    ) -> DataFrame:
        month_field = {self.spec.month: DATE} if self.spec.month else {}
        schema = to_ddl({**columns, **month_field, LOAD_ID: TEXT})
        if not loads:
            return create_small_df(self.spark, [], schema)
        base_path = f"{self.path}/{_AREA}={area}"
        paths = [
            f"{base_path}/{folder}"
            for load in loads
            for folder in self._folders(area, load)
        ]
        try:
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing_path = error.getMessageParameters()["path"]
            raise FileNotFoundError(
                f"the committed load {missing_path} is missing"
            ) from error

    def _folders(self, area: str, load: str) -> list[str]:
        """Return a load's partition paths, using commit metadata to avoid a directory listing."""
        if not self.spec.month:
            return [f"{LOAD_ID}={load}"]
        months = (
            self._known.months.get(load, ["*"]) if area == "rows" else [_NULL_PARTITION]
        )
        return [f"{self.spec.month}={month}/{LOAD_ID}={load}" for month in months]

    def _newest(self, rows: DataFrame, loads: Collection[str]) -> DataFrame:
        if self.spec.upsert_key and len(loads) > 1:
            rows = last_per_key(rows, self.spec.upsert_key, [LOAD_ID])
        return rows.drop(LOAD_ID)

    def has_run(self, run_id: str | None) -> bool:
        """Return whether the run has already committed to this table."""
        runs = self.head().runs
        if match := _STREAM_RUN_ID_PATTERN.fullmatch(run_id or ""):
            stream_runs = filter(None, map(_STREAM_RUN_ID_PATTERN.fullmatch, runs))
            return any(
                run[1] == match[1] and int(run[2]) >= int(match[2])
                for run in stream_runs
            )
        return run_id in runs

    def report_of(self, run_id: str) -> dict:
        """Return the report recorded with a run's commit."""
        return self.head().runs[run_id]["report"]

    def rows_of(self, run_id: str) -> DataFrame:
        """Read a run's committed rows. The run must be more recent than the last compaction."""
        return self.read_loads(self.head().runs[run_id]["loads"]).drop(LOAD_ID)

    def inserted_by(self, run_id: str) -> DataFrame:
        """Read the rows that a run inserted, i.e. those whose surrogate key it assigned."""
        first_key = self.head().runs[run_id]["first_key"]
        return self.rows_of(run_id).filter(F.col(self.spec.surrogate_key) >= first_key)

    def quarantined_by(self, run_id: str) -> DataFrame:
        """Read the rows that a run quarantined."""
        loads = self.head().runs[run_id]["quarantine"]
        return self._scan("quarantine", self._all_columns, loads).drop(LOAD_ID)

    def rows_except(self, run_id: str) -> DataFrame:
        """Read the committed rows, excluding those of the latest run, `run_id`."""
        head = self.head()
        return self.read_loads(head.loads.keys() - head.runs[run_id]["loads"]).drop(
            LOAD_ID
        )

    def storable(self, rows: DataFrame) -> DataFrame:
        """Drop columns that are in neither the table schema nor the quarantine schema."""
        return rows.select(
            *(name for name in rows.columns if name in self._all_columns)
        )

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str] = (),
        counts: Sequence[Column] = (),
        weights: Sequence[str] = (),
        replacing_quarantine: Collection[str] = (),
        many_rejected: bool = False,
    ) -> PendingLoad:
        """Write rows as a pending load that, once committed, replaces the loads in `replacing`.

        `counts` are named aggregates observed during the write. They may use the table's columns
        and the integer columns `weights`, which aren't stored. With `many_rejected`, rejected rows
        skip the shuffle by month, at the cost of running the last stage of `rows` twice.
        """
        spec, head = self.spec, self.head()
        load_id = f"{head.version + 1:08d}-{uuid4().hex[:8]}"
        self._own_loads.add(load_id)
        rows = conform_to_schema(
            rows, {**self._all_columns, **dict.fromkeys(weights, BIGINT)}
        )
        rows, partition_cols = self._laid_out(rows, load_id, many_rejected)

        # Observe metrics in the write stage so that task retries don't double-count rows.
        observation = Observation()
        month = spec.month or "date(NULL)"
        month_values = (
            f"CAST(collect_set(IF(rejection IS NULL, {month}, NULL)) AS array<string>)"
        )
        null_month = (
            f"IF(any(rejection IS NULL AND {month} IS NULL), '{_NULL_PARTITION}', NULL)"
        )
        rows.observe(
            observation,
            F.expr("count_if(rejection IS NULL) AS stored"),
            F.expr("count(rejection) AS quarantined"),
            F.max(spec.surrogate_key or F.lit(0)).alias("last_key"),
            F.expr(
                f"count_if({spec.surrogate_key or 'NULL'} <= {head.last_key}) AS rewritten"
            ),
            F.expr(f"concat_ws(' ', {month_values}, {null_month}) AS months"),
            *counts,
        ).drop(*weights).write.parquet(
            self.path, "append", partition_cols, compression="zstd"
        )
        metrics = {name: value or 0 for name, value in observation.get.items()}

        stored = metrics.pop("stored")
        quarantined = metrics.pop("quarantined")
        loads = _filter_active_loads({**head.loads, load_id: stored}, replacing)
        months = {**head.months, load_id: sorted((metrics.pop("months") or "").split())}
        rewritten = metrics.pop("rewritten")
        version = replace(
            head,
            version=head.version + 1,
            loads=loads,
            quarantine=_filter_active_loads(
                {**head.quarantine, load_id: quarantined}, replacing_quarantine
            ),
            months={
                load: values
                for load, values in months.items()
                if spec.month and load in loads
            },
            superseded=(
                head.superseded + rewritten if spec.upsert_key and len(loads) > 1 else 0
            ),
            last_key=max(head.last_key, metrics.pop("last_key")),
        )
        return PendingLoad(
            self, load_id, stored, quarantined, metrics, head.last_key + 1, version
        )

    def _laid_out(
        self, rows: DataFrame, load_id: str, many_rejected: bool
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows partitioned and sorted for writing, and the partition column names."""
        spec, is_valid = self.spec, F.isnull("rejection")
        partition_exprs = {_AREA: F.when(is_valid, "rows").otherwise("quarantine")}
        rows = rows.withColumns(
            {name: F.when(~is_valid, F.col(name)) for name in spec.evidence}
        )
        if spec.month:
            rows = rows.withColumn(spec.month, truncate_to_month(spec.main_date_key))
            if many_rejected and not has_small_input(rows):
                rows = union_by_name(
                    [
                        _repartition_by_month(rows.filter(is_valid), spec.month),
                        rows.filter(~is_valid),
                    ]
                )
            else:
                rows = _repartition_by_month(rows, spec.month)
            partition_exprs[spec.month] = F.when(is_valid, F.col(spec.month))
        partition_exprs[LOAD_ID] = F.lit(load_id)
        output = rows.withColumns(partition_exprs)
        sort_cols = list(spec.sort_by)
        if many_rejected:
            # Keep rejected rows in arrival order, where their ids and timestamps compress best.
            sort_cols.insert(0, F.when(~is_valid, F.col("source_seq")))
        # Equivalent to sorting by the partition columns, without the cost of string comparisons.
        partition_order = [is_valid, spec.month] if spec.month else [is_valid]
        return output.sortWithinPartitions(*partition_order, *sort_cols), list(
            partition_exprs
        )

    def append(self, rows: DataFrame, run_id: str | None = None) -> None:
        """Append rows, unless the run `run_id` has already committed to this table."""
        if not self.has_run(run_id):
            self.write(rows).commit(run_id)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self.write(rows, replacing=self.head().loads).commit()

    def versions_of(self, changes: DataFrame, max_changes: int) -> DataFrame:
        """Union `changes` with the existing rows for their keys, to be merged into one per key.

        `max_changes` is a measured upper bound on the row count of `changes`, and only determines
        whether the table is prefiltered before the join. Once the merged rows are written, readers
        select the latest row per key (merge-on-read) until the table is compacted.
        """
        spec, loads = self.spec, self.head().loads
        if not loads:
            return spec.conform(changes)
        ids = changes.select(spec.natural_id).dropna() if spec.natural_id else changes
        ids = ids.select(spec.natural_id or list(spec.upsert_key)).distinct()
        candidates = prefilter_by_keys(self.read_loads(loads), ids, max_changes)
        existing = null_safe_join(candidates, ids, ids.columns, "left_semi")
        return self._newest(existing, loads).unionByName(spec.conform(changes))

    def compact(self, max_loads: int = 1) -> None:
        """Merge the smaller loads into one if there are over `max_loads`. Data is unchanged."""
        head = self.head()
        sizes = Counter(head.loads) + Counter(head.quarantine)
        if len(sizes) <= max_loads:
            return
        # Compact upsert tables in full, or a rewritten stale row would become its key's latest.
        num_retained = 0 if self.spec.upsert_key else max_loads // 2
        to_merge = {load for load, _ in sizes.most_common()[num_retained:]}
        rows = self._newest(self.read_loads(to_merge & head.loads.keys()), head.loads)
        rejected = self._scan(
            "quarantine", self._all_columns, to_merge & head.quarantine.keys()
        )
        self.write(
            union_by_name([rows, rejected]), to_merge, replacing_quarantine=to_merge
        ).commit()

    def compact_months(self) -> None:
        """Compact the month partitions that span multiple loads, leaving the others untouched."""
        head, month = self.head(), self.spec.month
        loads_per_month = Counter(
            name for months in head.months.values() for name in months
        )
        fragmented = {
            name for name, num_loads in loads_per_month.items() if num_loads > 1
        }
        if not fragmented:
            return
        partition_value = F.coalesce(
            F.col(month).cast("string"), F.lit(_NULL_PARTITION)
        )
        rows = self.read_loads(head.loads).filter(partition_value.isin(fragmented))
        moved_counts = dict(rows.groupBy(LOAD_ID).count().collect())
        next_version = self.write(rows).next_version
        loads = _filter_active_loads(
            {
                load: size - moved_counts.get(load, 0)
                for load, size in next_version.loads.items()
            }
        )
        months = {
            load: (
                sorted(set(load_months) - fragmented)
                if load in moved_counts
                else load_months
            )
            for load, load_months in next_version.months.items()
            if load in loads
        }
        self.publish(replace(next_version, loads=loads, months=months))

    def free_replaced(self) -> list[str]:
        """Vacuum partitions written by this instance that the latest version doesn't reference.

        This invalidates DataFrames read from earlier versions. Data written by other runs is never
        deleted; their unreferenced paths are returned for the warehouse operator to remove.
        """
        head, orphaned_paths = self.head(), []
        active_paths = {
            f"{area}/{folder}"
            for area, loads in (("rows", head.loads), ("quarantine", head.quarantine))
            for load in loads
            for folder in self._folders(area, load)
        }
        month_glob = "*/" if self.spec.month else ""
        for path in Folder(self.spark, self.path).glob(
            f"{_AREA}=*/{month_glob}{LOAD_ID}=*"
        ):
            load = path.rpartition("=")[2]
            all_months_active = (
                load in head.loads and self.spec.month and load not in head.months
            )
            if all_months_active or path.rpartition(f"/{_AREA}=")[2] in active_paths:
                continue
            if load in self._own_loads:
                Folder(self.spark, path).remove()
            else:
                orphaned_paths.append(path)
        return orphaned_paths

    def truncate(self) -> None:
        """Empty the table and reset its surrogate key sequence."""
        self.publish(Commit(version=self.head().version + 1))


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _repartition_by_month(rows: DataFrame, month: str) -> DataFrame:
    """Repartition rows by month to reduce the number of output files."""
    if has_small_input(rows):
        # Opening files dominates the write time for small inputs, so do it in parallel.
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, month
        )
    # Rebalancing coalesces small months into one task and splits large ones across many.
    return rows.hint("rebalance", month)


def _filter_active_loads(
    sizes: Mapping[str, int], replaced: Collection[str] = ()
) -> dict[str, int]:
    return {load: size for load, size in sizes.items() if size and load not in replaced}


class Warehouse:
    """A directory of tables. `warehouse["orders"]` reads one table of the star schema."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, for the application's lifetime."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, which is empty until its first commit."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.path}/{spec.name}", spec
            )
        return self._tables[spec.name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(STAR_TABLES[name]).read()

    def exists(self) -> bool:
        """Return whether any star schema table has been created in this warehouse."""
        folder = Folder(self.spark, self.path)
        return any(folder.exists(f"{name}/_commits") for name in STAR_TABLES)

    def create_tables(self) -> None:
        """Create the eleven star schema tables, truncating any that already exist."""
        for spec in STAR_TABLES.values():
            self.table(spec).truncate()
