"""Command-line interface: `python -m tillhouse COMMAND --store FOLDER ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.jobs import deliveries, history, staging, warehouse
from tillhouse.jobs.backfill import Backfill
from tillhouse.plans.core import CoreView
from tillhouse.reports.stored import STORED_REPORTS
from tillhouse.rules import Rules
from tillhouse.runtime import session_builder
from tillhouse.sources.decoding import ReadOptions
from tillhouse.sources.exports import ExportFolder
from tillhouse.sources.folder import DropFolder
from tillhouse.sources.routing import DEPARTMENTS
from tillhouse.store import Store
from tillhouse.streaming.files import stream_files
from tillhouse.streaming.orders import stream_orders
from tillhouse.tables import (
    FILE_CHECKS,
    FILE_LOADS,
    PRODUCT_HISTORY,
    RAW_ORDERS,
    RAW_PRODUCTS,
    WAREHOUSE_TABLES,
    TableSource,
)

Arguments = argparse.Namespace


def _options(args: Arguments) -> ReadOptions:
    return ReadOptions(trust_pickles=args.trust_pickles)


def _get_staging_source(store: Store, args: Arguments) -> TableSource:
    return ExportFolder(store.spark, args.exports) if args.exports else store


def _refresh(store: Store, args: Arguments) -> DataFrame:
    """stage a drop folder and rebuild every table"""
    return warehouse.refresh(args.folder, store, args.rules, _options(args))


def _inspect(store: Store, args: Arguments) -> DataFrame:
    """tell what staging would make of each file, without staging it"""
    staging.inspect_files(store, args.folder, _options(args))
    return store.read(FILE_CHECKS)


def _stage(store: Store, args: Arguments) -> DataFrame:
    """replace the staging tables of some or all departments"""
    staging.stage_files(store, args.folder, args.departments, _options(args))
    return STORED_REPORTS["file_totals"](store)


def _rebuild(store: Store, args: Arguments) -> DataFrame:
    """rebuild core and star tables from staging"""
    return warehouse.rebuild(_get_staging_source(store, args), store, args.rules)


def _backfill(store: Store, args: Arguments) -> DataFrame:
    """load staged orders week by week, newest first"""
    backfill = Backfill(_get_staging_source(store, args), store)
    if failed_windows := backfill.resume() if args.resume else backfill.run():
        raise warehouse.IncompleteBackfillError(
            f"windows {failed_windows} could not be loaded; retry with --resume"
        )
    return STORED_REPORTS["backfill_progress"](store)


def _deliver(store: Store, args: Arguments) -> DataFrame:
    """carry a delivery of files through to the facts, and list the orders that it added to"""
    return deliveries.deliver(args.folder, store, _options(args)).filter(
        "is_new OR new_sales_rows > 0"
    )


def _history(store: Store, args: Arguments) -> DataFrame:
    """bring the versioned history of the catalogue up to date with staging"""
    history.apply_catalogue_loads(
        store, _get_staging_source(store, args).read(RAW_PRODUCTS)
    )
    return store.read(PRODUCT_HISTORY)


def _restate(store: Store, args: Arguments) -> DataFrame:
    """reload campaigns and restate the orders of those that arrived late"""
    return warehouse.restate_campaigns(
        store, CoreView(_get_staging_source(store, args))
    )


def _watch_files(store: Store, args: Arguments) -> DataFrame:
    """stage files as they are dropped"""
    folder = DropFolder(store.spark, args.folder)
    stream_files(folder, store, _options(args), every=args.every).awaitTermination()
    return STORED_REPORTS["file_totals"](store)


def _watch_orders(store: Store, args: Arguments) -> DataFrame:
    """store orders, lines and facts as exported orders land"""
    exports = ExportFolder(store.spark, args.folder)
    orders = exports.stream(RAW_ORDERS)
    stream_orders(
        orders, exports, store, deliveries=True, sales=True, every=args.every
    ).awaitTermination()
    return STORED_REPORTS["contents"](store)


def _compact(store: Store, args: Arguments) -> DataFrame:
    """merge each table's small loads into one"""
    for table in (*WAREHOUSE_TABLES, FILE_LOADS):
        if not store.is_empty(table):
            store.compact(table)
    return STORED_REPORTS["contents"](store)


def _report(store: Store, args: Arguments) -> DataFrame:
    """run a report on the stored tables"""
    return STORED_REPORTS[args.name](store)


_ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "name": {"choices": STORED_REPORTS},
    "--store": {"required": True, "help": "the warehouse's root folder"},
    "--exports": {
        "help": "take staging from this folder of exported tables, not from the store"
    },
    "--rules": {"type": Rules, "default": Rules.WEEKLY, "metavar": "{weekly,batch}"},
    "--departments": {"nargs": "+", "choices": DEPARTMENTS, "default": DEPARTMENTS},
    "--trust-pickles": {
        "action": "store_true",
        "help": "open pickles, which can run any code",
    },
    "--resume": {"action": "store_true", "help": "continue from the stored ledger"},
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the first and last day of facts",
    },
    "--show": {"type": int, "default": 50, "help": "how many result rows to print"},
    "--output": {"help": "also write the whole result as Parquet to this new folder"},
}
_COMMANDS: dict[str, tuple[Callable[[Store, Arguments], DataFrame], str]] = {
    "refresh": (_refresh, "folder --rules --trust-pickles"),
    "inspect": (_inspect, "folder --trust-pickles"),
    "stage": (_stage, "folder --departments --trust-pickles"),
    "rebuild": (_rebuild, "--exports --rules"),
    "backfill": (_backfill, "--exports --resume"),
    "deliver": (_deliver, "folder --trust-pickles"),
    "history": (_history, "--exports"),
    "restate": (_restate, "--exports"),
    "watch-files": (_watch_files, "folder --trust-pickles --every"),
    "watch-orders": (_watch_orders, "folder --every"),
    "compact": (_compact, ""),
    "report": (_report, "name"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Build and check a retail warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in (
            *arg_names.split(),
            "--store",
            "--calendar",
            "--show",
            "--output",
        ):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = session_builder(f"tillhouse {args.command}").getOrCreate()
    result = args.run(Store(spark, args.store, args.calendar), args)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    result.show(args.show, truncate=False)
