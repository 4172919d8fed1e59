"""The command line: one sub-command for each job, and ``run`` for any query."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from trayline.catalog import QUERIES
from trayline.plans.baskets.combos import Scenarios
from trayline.plans.baskets.end_to_end import analyse_star
from trayline.plans.baskets.revenue import ITEM_EXPORT, PAIR_EXPORT
from trayline.plans.nutrition.graders import (
    URL_SETTING,
    Grader,
    HostedModelGrader,
    keyword_grader,
)
from trayline.plans.star import load
from trayline.plans.star.publish import publish_tables
from trayline.session import build_session, tune_shuffle_partitions
from trayline.sources.csv import export_csv
from trayline.sources.database import Database
from trayline.sources.files import SharedPath
from trayline.sources.store import TableStore
from trayline.streaming.exports import start_export_ingestion

# Database credentials come from the environment, to keep them out of process listings.
_CREDENTIAL_VARIABLES = {"user": "TRAYLINE_DB_USER", "password": "TRAYLINE_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and carry out the command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list(args: argparse.Namespace) -> None:
    """List the queries and what each is for."""
    for name, query in QUERIES.items():
        print(f"{name:26}{inspect.getdoc(query).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Say what a query returns, and which parameters --set can give it."""
    query = QUERIES[args.query]
    parameters = list(inspect.signature(query).parameters)[2:]
    print(f"{inspect.getdoc(query)}\n\nParameters: {', '.join(parameters) or 'none'}")


def _run(args: argparse.Namespace) -> None:
    """Run a query on a data folder or a stored star, and show or save its result."""
    result = QUERIES[args.query](
        _create_session(args.data), args.data, **dict(args.set)
    )
    if args.csv:
        export_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.rows, truncate=40)


def _load(args: argparse.Namespace) -> None:
    """Load landed lines or spreadsheet exports into a stored star."""
    store = TableStore(_create_session(args.exports or args.lines), args.store)
    grader = _resolve_grader(store.spark, args.grader)
    settings = load.LoadSettings(
        args.categories, args.grade_log, grader, **dict(args.set)
    )
    if args.exports:
        load.load_star_from_workbooks(store, args.exports, settings)
        print(f"Rejected files: {store.read_table('rejected_files').count()}")
    else:
        load.load_star(store, args.lines, settings)
    for audit in ("dedup_audit", "quantity_consistency", "load_summary"):
        store.read_table(audit).show()


def _analyse(args: argparse.Namespace) -> None:
    """Write the dashboard exports and the combo scenarios of a stored star."""
    store = TableStore(_create_session(args.store), args.store)
    analyse_star(store, Scenarios(**dict(args.set)))
    store.read_table("scenario_lift_totals").show()
    for export in (PAIR_EXPORT, ITEM_EXPORT):
        print(export, *store.locations(export))


def _publish(args: argparse.Namespace) -> None:
    """Copy stored tables, by default the four of the star, to a relational database."""
    store = TableStore(_create_session(), args.store)
    credentials = {
        name: os.environ[variable]
        for name, variable in _CREDENTIAL_VARIABLES.items()
        if variable in os.environ
    }
    tables = {name: store.read_table(name) for name in args.tables}
    publish_tables(
        store.spark, tables, Database(args.jdbc_url, credentials, args.connections)
    )


def _watch(args: argparse.Namespace) -> None:
    """Append each new spreadsheet export in a folder to a stored raw table."""
    query = start_export_ingestion(
        _create_session(), args.exports, args.store, interval=args.interval
    )
    query.awaitTermination()


def _tables(args: argparse.Namespace) -> None:
    """Show where a store's tables lie, and which of its folders are no longer needed."""
    store = TableStore(_create_session(), args.store)
    for name in store.tables:
        print(name, *store.locations(name))
    for folder in store.superseded():
        print("superseded", folder)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a table that many commits have added to. Run it while no job writes to the store."""
    TableStore(_create_session(args.store), args.store).compact(args.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trayline", description="Point-of-sale analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., None], *positionals: str, settings: str | None = None
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        if settings:
            options = {
                "type": _setting,
                "action": "append",
                "default": [],
                "metavar": "NAME=VALUE",
            }
            sub.add_argument("--set", help=f"for example {settings}", **options)
        return sub

    add(_list)
    add(_describe).add_argument("query", choices=QUERIES, metavar="query")
    add(_tables, "store")
    add(_compact, "store", "table")
    add(_analyse, "store", settings="pair_count=100")

    run = add(_run, settings="pair_count=20")
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("data")
    destination = run.add_mutually_exclusive_group()
    destination.add_argument("--csv", metavar="NEW_FOLDER")
    destination.add_argument("--parquet", metavar="NEW_FOLDER")
    destination.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    loading = add(_load, "store", settings='margins={"Food":0.45}')
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--lines", help="landed sales lines: a Parquet table or a store"
    )
    source.add_argument("--exports", help="a folder of .xlsx exports")
    loading.add_argument(
        "--categories", required=True, help="the sheet: Parquet, .xlsx or .csv"
    )
    loading.add_argument(
        "--grade-log", help="earlier grading calls: a Parquet table or a store"
    )
    loading.add_argument("--grader", help='"hosted", "keyword" or "module:function"')

    publishing = add(_publish, "store", "jdbc_url")
    publishing.add_argument("--tables", nargs="+", default=list(load.STAR_CONTROLS))
    publishing.add_argument("--connections", type=int, default=8)

    watching = add(_watch, "store")
    watching.add_argument(
        "--exports", required=True, help="the folder that exports are moved into"
    )
    watching.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and end'
    )
    return parser


def _setting(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON or else plain text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _resolve_grader(spark: SparkSession, name: str | None) -> Grader | None:
    if name == "hosted":
        grader = HostedModelGrader.from_session(spark)
        if not grader.url:
            raise SystemExit(f"The hosted grader needs the setting {URL_SETTING}.")
        return grader
    if name == "keyword":
        return keyword_grader
    return pkgutil.resolve_name(name) if name else None


def _create_session(input_path: str | None = None) -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session()
    if input_path:
        source = SharedPath(spark, input_path)
        if not source.exists():
            raise SystemExit(f"There is nothing at {input_path}.")
        tune_shuffle_partitions(spark, source.size())
    return spark
