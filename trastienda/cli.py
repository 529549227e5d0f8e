"""Load, query and export an online shop's warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trastienda.functions.times import DEFAULT_REPORTING_PERIOD, Calendar
from trastienda.models import queries as model_queries
from trastienda.operators.frames import union_by_name
from trastienda.plans import maintenance
from trastienda.plans import queries as load_queries
from trastienda.plans.backfill import backfill
from trastienda.plans.etl import LoadError, require_loaded, run_etl, summarize_reports
from trastienda.plans.export import export_tables, refresh_customers
from trastienda.plans.loads import LoadReport, Run
from trastienda.plans.star import build_star_schema
from trastienda.quality import queries as quality_queries
from trastienda.quality.checks import run_post_load_checks
from trastienda.quality.rules import (
    RULE_VIOLATIONS,
    SHOP_RULES,
    RuleValidator,
    RuleError,
    parse_rules,
)
from trastienda.reports import queries as report_queries
from trastienda.reports.views import register_tables, register_views
from trastienda.session import build_session
from trastienda.sources import queries as source_queries
from trastienda.sources.delivery import DeliveryError
from trastienda.sources.feeds import CUSTOMER, read_feed_stream, read_file_archive
from trastienda.sources.jdbc import Database
from trastienda.streaming.landing import start_file_ingest
from trastienda.streaming.loads import start_customer_upsert, start_fact_load
from trastienda.streaming.runtime import AVAILABLE_NOW, Trigger
from trastienda.streaming.totals import RUNNING_TOTALS_BY_FACT
from trastienda.warehouse.schema import CUSTOMERS, STAR_TABLES
from trastienda.warehouse.staging import FACTS
from trastienda.warehouse.store import Warehouse
from trastienda.warehouse.tables import open_tables

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], None]

QUERY_MODULES = (
    report_queries,
    quality_queries,
    model_queries,
    source_queries,
    load_queries,
)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Every public function of the packages' `queries` modules, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON files or Parquet feeds, then update the dimensions and check them."""
    run = _build_run(args)
    _complete_load(spark, args, run, run_etl(spark, args.input, args.warehouse, run))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every sound drop in the folder's landed_files archive, as if one after the other."""
    run = _build_run(args)
    archive = read_file_archive(spark, args.input)
    reports = backfill(Warehouse(spark, args.warehouse), archive, run, args.trace)
    _complete_load(spark, args, run, reports)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one table from Parquet files as they land, and keep its running totals current."""
    warehouse = Warehouse(spark, args.warehouse)
    trigger = _build_trigger(args)
    if args.table == CUSTOMERS.name:
        records = read_feed_stream(spark, args.input, CUSTOMER)
        job = start_customer_upsert(records, warehouse, trigger)
    else:
        records = read_feed_stream(spark, args.input, FACTS[args.table].feed)
        totals = RUNNING_TOTALS_BY_FACT.get(args.table, ())
        period = Calendar(*args.calendar)
        job = start_fact_load(
            args.table,
            records,
            warehouse,
            totals=totals,
            trigger=trigger,
            period=period,
        )
    job.awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take JSON files into raw tables as they land, and quarantine the bad ones."""
    warehouse = Warehouse(spark, args.warehouse)
    start_file_ingest(
        args.input, warehouse, trigger=_build_trigger(args)
    ).awaitTermination()


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined records whose customer has arrived since."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.retry_quarantine(warehouse).groupBy("feed", "outcome").count().show()
    build_star_schema(warehouse, period=Calendar(*args.calendar))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of repeated loads, and print the folders that can now be deleted."""
    print(*maintenance.compact(Warehouse(spark, args.warehouse)), sep="\n")


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers and their rows, and print the folders that must then be deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = spark.read.parquet(args.requests)
    print(*maintenance.erase_customers(warehouse, requests), sep="\n")


def _rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the tables against quality rules, and keep the offenders in rule_offenders."""
    warehouse = Warehouse(spark, args.warehouse)
    check = RuleValidator(
        warehouse, parse_rules(args.file.read_text()) if args.file else SHOP_RULES
    )
    table = warehouse.table(RULE_VIOLATIONS)
    head = table.head()
    table.write(
        check.offenders(), head.loads, replacing_quarantine=head.quarantine
    ).commit()
    check.report(union_by_name([table.read(), table.read_quarantine()])).show(
        1000, truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named report, check, model or trial load."""
    query = discover_queries()[args.name]
    counts_days = "period" in inspect.signature(query).parameters
    options = {"period": Calendar(*args.calendar)} if counts_days else {}
    _output_result(query(spark, args.data, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the eleven tables and ten views."""
    tables = open_tables(spark, args.data)
    register_tables(tables)
    register_views(tables)
    _output_result(spark.sql(args.statement), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the rows that a relational database lacks, and update its changed customers."""
    warehouse = Warehouse(spark, args.warehouse)
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.url, properties)
    export_tables(
        {name: warehouse[name] for name in args.tables}, database, args.export_no
    )
    if CUSTOMERS.name in args.tables:
        refresh_customers(warehouse[CUSTOMERS.name], database)


def _build_run(args: argparse.Namespace) -> Run:
    named = {"run_id": args.run_id} if args.run_id else {}
    return Run(enforce_limits=args.enforce_limits, key_products=True, **named)


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _complete_load(
    spark: SparkSession, args: argparse.Namespace, run: Run, reports: list[LoadReport]
) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    summarize_reports(spark, reports).show(truncate=120)
    build_star_schema(warehouse, run, Calendar(*args.calendar))
    run_post_load_checks(warehouse["orders"], warehouse["customers"]).show(
        truncate=False
    )
    require_loaded(reports)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trastienda", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Command, **options) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, **options
        )
        subparser.set_defaults(action=action)
        return subparser

    queries = discover_queries()
    listing = "\n".join(
        f"{name:30}{job.__doc__.splitlines()[0]}" for name, job in queries.items()
    )
    load, fill, stream, ingest, sql, export = map(
        command, (_load, _backfill, _stream, _ingest, _sql, _export)
    )
    retry, compact, erase, rules = map(command, (_retry, _compact, _erase, _rules))
    query = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )

    stream.add_argument("table", choices=[CUSTOMERS.name, *FACTS])
    for loader in (load, fill, stream, ingest):
        loader.add_argument("input", help="the folder to read")
        loader.add_argument("warehouse", help="the warehouse's folder")
    for batch_loader in (load, fill):
        batch_loader.add_argument(
            "--run-id", help="give it again to resume a run that stopped"
        )
        batch_loader.add_argument(
            "--enforce-limits",
            action="store_true",
            help="fail a table for an oversized value",
        )
    fill.add_argument(
        "--trace", action="store_true", help="keep each record's fate in a table"
    )
    for dated in (load, fill, stream, retry, query):
        dated.add_argument(
            "--calendar",
            nargs=2,
            type=date.fromisoformat,
            default=(
                DEFAULT_REPORTING_PERIOD.first_day,
                DEFAULT_REPORTING_PERIOD.last_day,
            ),
            metavar=("FIRST", "LAST"),
            help="the days of dim_date, and those that trends, totals and models count",
        )
    for watcher in (stream, ingest):
        watcher.add_argument(
            "--every", help="such as '1 minute'; without it, catch up and stop"
        )

    for upkeep in (retry, compact, erase, rules):
        upkeep.add_argument("warehouse", help="the warehouse's folder")
    erase.add_argument("requests", help="a Parquet table with the column customer_id")
    rules.add_argument(
        "--file", type=Path, help="a JSON array of rules, in place of the shop's"
    )

    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    for reader in (query, sql):
        reader.add_argument("data", help="a warehouse or a folder of Parquet feeds")
        reader.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        reader.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    sql.add_argument("statement")

    export.add_argument("warehouse", help="the warehouse's folder")
    export.add_argument("url", help="the database's JDBC URL")
    export.add_argument(
        "--properties", type=Path, help="a JSON file with user, password and so on"
    )
    export.add_argument(
        "--tables", nargs="+", choices=STAR_TABLES, default=list(STAR_TABLES)
    )
    export.add_argument(
        "--export-no", type=int, default=1, help="recorded in each new row"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Returns 1 for a refused delivery, a failed table or a faulty query."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trastienda").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(args.master), args)
    except (DeliveryError, LoadError, RuleError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
