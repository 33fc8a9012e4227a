"""Run the jobs from the command line: ``python -m starloom <command> --help``."""

import argparse
import dataclasses
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import SettingError, StarloomError
from starloom.operators.merge import OnMatch
from starloom.plans.erasure import anonymise_customers
from starloom.plans.mart.model import GRAINS, MONTHLY
from starloom.plans.mart.refresh import ReportMart, refresh_report
from starloom.plans.nightly import run_nightly
from starloom.plans.report.customers import customer_report
from starloom.plans.report.export import export_report
from starloom.plans.views import register_views
from starloom.plans.warehouse.load import WarehouseLoad, load_warehouse
from starloom.plans.warehouse.repair import repair_duplicates
from starloom.plans.warehouse.star import Star
from starloom.plans.warehouse.store import Warehouse
from starloom.quality.mart import find_mart_drift
from starloom.session import build_session
from starloom.sources.csv_extracts import (
    INGESTED_ORDERS,
    UNREADABLE_ROWS,
    ingest_extract,
)
from starloom.sources.deliveries import delivery_reader
from starloom.sources.parking import (
    PARKED_ORDERS,
    RECORDS,
    retry_parked,
    stage_and_park,
)
from starloom.sources.staging import Sources, open_sources
from starloom.sources.systems import SYSTEMS
from starloom.sources.tables import folder_reader
from starloom.storage.store import Store
from starloom.streaming.jobs import JOBS

_SYSTEMS = {system.name: system for system in SYSTEMS}
_STREAM_JOBS = {job.__name__.replace("_", "-"): job for job in JOBS}

_OPTIONS = {
    "--sources": {
        "required": True,
        "nargs": "+",
        "help": "folder with the source systems' tables, and <system>=<folder> for those elsewhere",
    },
    "--stacked": {
        "action": "store_true",
        "help": "the folder holds a follow-up delivery",
    },
    "--delivery": {"required": True, "help": "folder with a follow-up delivery"},
    "--active-since": {"required": True, "type": date.fromisoformat, "help": "ISO day"},
    "--buckets": {
        "nargs": 2,
        "type": int,
        "help": "for load: buckets per dimension and per month",
    },
    "--tables": {
        "required": True,
        "help": "folder of <name>.parquet tables, or a warehouse",
    },
    "--files": {"required": True, "help": "folder or glob of CSV files"},
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--mart": {"required": True, "help": "location of the report mart"},
    "--location": {
        "required": True,
        "help": "location of a warehouse, mart or other store",
    },
    "--log": {"help": "location of the load log, if it is not kept with the mart"},
    "--run-ts": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; default: now",
    },
    "--systems": {"nargs": "+", "choices": _SYSTEMS, "default": list(_SYSTEMS)},
    "--changes-only": {
        "action": "store_true",
        "help": "restamp and log only rows that differ",
    },
    "--grain": {"choices": GRAINS, "default": MONTHLY.name},
    "--interval": {
        "help": "time between batches, like '5 minutes'; default: stop when caught up"
    },
    "--output": {
        "help": "new folder for the result as Parquet; default: show its first rows"
    },
    "statement": {"help": "a SQL query over the warehouse's and the mart's tables"},
    "job": {"choices": _STREAM_JOBS},
    "name": {
        "help": "a function of the library, like analytics.craftsmen.craftsman_report"
    },
}
_LOAD_OPTIONS = (
    "--sources",
    "--stacked",
    "--warehouse",
    "--run-ts",
    "--systems",
    "--changes-only",
)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing dimension and order tables, without copying them."""
    Warehouse(spark, args.warehouse).adopt(args.tables)


def load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge the sources into the warehouse."""
    return load_warehouse(
        spark,
        _resolve_sources(spark, args),
        args.warehouse,
        **_build_load_options(args),
    )


def reset_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the mart and its load log, and recreate both as empty tables."""
    ReportMart(spark, args.mart, args.log).reset(GRAINS[args.grain])


def refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Refresh the mart from the warehouse."""
    summary = refresh_report(spark, args.warehouse, args.mart, args.log, args.run_ts)
    return dataclasses.asdict(summary)


def nightly(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Load the warehouse, then refresh the mart."""
    locations = _resolve_sources(spark, args), args.warehouse, args.mart
    load_summary, refresh_summary = run_nightly(
        spark, *locations, log_location=args.log, **_build_load_options(args)
    )
    return {"load": load_summary, "refresh": refresh_summary}


def verify_mart(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Count the mart rows that are missing, extra or stale compared with a full build."""
    drift = find_mart_drift(
        ReportMart(spark, args.mart), Warehouse(spark, args.warehouse).star()
    )
    return dict(drift.groupBy("finding").count().collect())


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its last checkpoint."""
    if args.buckets and args.job != "load":
        raise SettingError("only the load has buckets")
    job = _STREAM_JOBS[args.job](spark, args.tables, *(args.buckets or ()))
    job.start(Store(spark, args.location), args.interval).awaitTermination()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge warehouse rows that share a natural key."""
    repair_duplicates(Warehouse(spark, args.warehouse))


def export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the customer report, partitioned by month."""
    report = customer_report(Star.open(spark, args.warehouse))
    return {"folder": export_report(report, args.location)}


def anonymise(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Overwrite the personal data of customers with no orders since a given date."""
    run_ts = args.run_ts or datetime.now(UTC)
    return anonymise_customers(
        spark, args.warehouse, args.mart, args.active_since, run_ts
    )


def stage(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Stage deduplicated source records and quarantine orders with no matching lookup row."""
    store = Store(spark, args.location)
    stage_and_park(open_sources(spark, _resolve_sources(spark, args)), store)
    return {table.name: store.read(table).count() for table in (RECORDS, PARKED_ORDERS)}


def release(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Retry quarantined orders using the lookup rows from a follow-up delivery."""
    store = Store(spark, args.location)
    retry_parked(
        store, folder_reader(spark, args.tables), delivery_reader(spark, args.delivery)
    )
    return {table.name: store.read(table).count() for table in (RECORDS, PARKED_ORDERS)}


def ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Ingest an order extract from CSV files, quarantining malformed rows."""
    store = Store(spark, args.location)
    ingest_extract(args.files, store)
    return {
        table.name: store.read(table).count()
        for table in (INGESTED_ORDERS, UNREADABLE_ROWS)
    }


def load_ingested(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge the most recently ingested extract into the warehouse."""
    records = Store(spark, args.location).read(INGESTED_ORDERS)
    return WarehouseLoad(records, args.run_ts or datetime.now(UTC)).run(
        Warehouse(spark, args.warehouse)
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> dict:
    """List the folders that a store's latest version no longer references."""
    return {"folders": Store(spark, args.location).superseded_folders()}


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check or model on a folder of tables or on a warehouse."""
    _write_or_show(
        pkgutil.resolve_name(f"starloom.{args.name}")(spark, args.tables), args.output
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the warehouse, the mart and the load log by their table names."""
    register_views(spark, args.warehouse, args.mart, args.log)
    _write_or_show(spark.sql(args.statement), args.output)


_COMMANDS: dict[Callable, Sequence[str]] = {
    adopt: ("--tables", "--warehouse"),
    load: _LOAD_OPTIONS,
    reset_mart: ("--mart", "--log", "--grain"),
    refresh: ("--warehouse", "--mart", "--log", "--run-ts"),
    nightly: (*_LOAD_OPTIONS, "--mart", "--log"),
    verify_mart: ("--warehouse", "--mart"),
    stream: ("job", "--tables", "--location", "--interval", "--buckets"),
    repair: ("--warehouse",),
    export: ("--warehouse", "--location"),
    anonymise: ("--warehouse", "--mart", "--active-since", "--run-ts"),
    stage: ("--sources", "--stacked", "--location"),
    release: ("--tables", "--delivery", "--location"),
    ingest: ("--files", "--location"),
    load_ingested: ("--location", "--warehouse", "--run-ts"),
    superseded: ("--location",),
    query: ("name", "--tables", "--output"),
    sql: ("statement", "--warehouse", "--mart", "--log", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result as JSON. Return 1 if it raises ``StarloomError``."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except StarloomError as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, default=_as_json))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _resolve_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.stacked:
        return delivery_reader(spark, args.sources[0])
    defaults, overrides = {}, {}
    for argument in args.sources:
        name, _, folder = argument.partition("=")
        if name in _SYSTEMS and folder:
            overrides[name] = folder
        else:
            defaults = dict.fromkeys(_SYSTEMS, argument)
    return defaults | overrides


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_load_options(args: argparse.Namespace) -> dict:
    return {
        "run_ts": args.run_ts or datetime.now(UTC),
        "systems": [_SYSTEMS[name] for name in args.systems],
        "on_match": OnMatch.IF_DIFFERENT if args.changes_only else OnMatch.ALWAYS,
        "log_changes": args.changes_only,
    }


def _as_json(value: object) -> object:
    return dataclasses.asdict(value) if dataclasses.is_dataclass(value) else str(value)
