"""Command-line interface. Each command calls one library function and shows or saves its result."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from marketlens.catalog import QUERIES
from marketlens.dashboard.export import export_from_csv
from marketlens.dashboard.slices import Slice
from marketlens.dashboard.view import serve_view
from marketlens.jobs.order_history import OrderHistory
from marketlens.jobs.rebuild import attach_warehouse, rebuild_tables
from marketlens.learning.delivery_time import score_open_orders
from marketlens.learning.review_risk import score_unreviewed_orders
from marketlens.plans.constraints import ConstraintViolation
from marketlens.session import build_session
from marketlens.sources.csv_files import audit_csv
from marketlens.sources.schemas import WAREHOUSE_TABLES
from marketlens.sources.tables import Marketplace

_SCHEMAS = {table.name: table.schema for table in WAREHOUSE_TABLES}
_SCORERS = {"review_risk": score_unreviewed_orders, "delivery_days": score_open_orders}
_SLICE_OPTIONS = ("month_from", "month_to", "state", "category")
# Data or argument errors, such as a missing file or an invalid value. Reported without a traceback.
_HANDLED_ERRORS = (
    AnalysisException,
    ConstraintViolation,
    FileNotFoundError,
    SparkRuntimeException,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {_get_summary(query)}")
        return 0
    if command == "describe":
        print(_get_description(_resolve_query(parser, options)))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    output_path = options.pop("save", None)
    num_rows = options.pop("rows")
    action = options.pop("action") or _resolve_query(parser, options)
    if "file_names" in options:
        options["file_names"] = dict(options["file_names"])
    try:
        result = action(build_session(), **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=False)
    except _HANDLED_ERRORS as error:
        print(f"marketlens: {error}", file=sys.stderr)
        return 1
    return 0


def _run_sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over a warehouse's tables and views."""
    attach_warehouse(spark, warehouse_dir)
    return spark.sql(statement)


def _audit_csv(
    spark: SparkSession, path: str, table: str, by_header: bool = False
) -> DataFrame:
    """Report which files in a CSV dataset would fail to load, and at which record."""
    return audit_csv(spark, path, _SCHEMAS[table], by_header).orderBy(
        "loadable", "file_name"
    )


def _score_orders(
    spark: SparkSession, tables_dir: str, model_dir: str, model: str
) -> DataFrame:
    """Score unreviewed or undelivered orders with a saved model."""
    return _SCORERS[model](Marketplace.read(spark, tables_dir), model_dir)


def _read_orders_as_of(
    spark: SparkSession, history_dir: str, moment: datetime
) -> DataFrame:
    """Read a point-in-time snapshot of orders from a stored history."""
    return OrderHistory(spark, history_dir).as_of(moment)


def _resolve_query(
    parser: ArgumentParser, options: dict[str, Any]
) -> Callable[..., DataFrame]:
    """Look up the requested query and convert ``options`` in place to its keyword arguments."""
    name = options.pop("query")
    if name not in QUERIES:
        parser.error(f"there is no query {name!r}; see 'marketlens list'")
    filters = {
        option: options.pop(option) for option in _SLICE_OPTIONS if option in options
    }
    if filters:
        options["slices"] = [Slice("chosen", **filters)]
    unsupported_options = (
        options.keys() - inspect.signature(QUERIES[name]).parameters.keys()
    )
    if unsupported_options:
        parser.error(f"{name} does not take {', '.join(sorted(unsupported_options))}")
    return QUERIES[name]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "marketlens",
        description="Marketplace analytics on Spark.",
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and jobs that 'run' accepts.")
    commands.add_parser("describe", help="Tell what a query or job does.").add_argument(
        "query"
    )

    def add_command(
        name: str, action: Callable[..., DataFrame] | None, *positional_args: str
    ) -> ArgumentParser:
        summary = (
            _get_summary(action)
            if action
            else "Run a query or job on tables or a warehouse."
        )
        command = commands.add_parser(
            name, help=summary, description=summary, argument_default=SUPPRESS
        )
        command.set_defaults(action=action)
        for arg in positional_args:
            command.add_argument(arg)
        command.add_argument(
            "--save", metavar="DIR", help="write the whole result as Parquet"
        )
        command.add_argument(
            "--rows", type=int, default=50, help="rows to show (default: 50)"
        )
        return command

    rebuild = add_command("rebuild", rebuild_tables, "csv_dir", "warehouse_dir")
    audit = add_command("audit", _audit_csv, "path")
    run = add_command("run", None, "query", "tables_dir")
    add_command("sql", _run_sql, "warehouse_dir", "statement")
    export = add_command("export", export_from_csv, "csv_dir", "export_dir")
    panels = add_command("panels", serve_view, "export_dir")
    score = add_command("score", _score_orders, "tables_dir", "model_dir")
    add_command("as-of", _read_orders_as_of, "history_dir").add_argument(
        "moment", type=datetime.fromisoformat
    )

    rebuild.add_argument(
        "--store-views",
        action="store_true",
        help="store the joined views, for faster reports",
    )
    rebuild.add_argument(
        "--database", help="also publish tables and views in this database"
    )
    score.add_argument("model", choices=_SCORERS)
    audit.add_argument("table", choices=_SCHEMAS)
    audit.add_argument("--by-header", action="store_true", help="bind columns by name")
    run.add_argument(
        "--output-dir", help="where a job keeps its tables, progress or model"
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream polling, e.g. '1 minute'"
    )
    run.add_argument(
        "--lanes", type=int, help="tasks that share one order's complaints"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="first day not to learn from"
    )
    for command in (rebuild, run):
        command.add_argument(
            "--strict", action="store_true", help="fail on a violated constraint"
        )
    for command in (rebuild, export):
        command.add_argument(
            "--file",
            dest="file_names",
            nargs=2,
            action="append",
            metavar=("TABLE", "NAME"),
            help="a table's file or folder, if it is not <table>.csv",
        )
    for command in (run, panels):
        command.add_argument(
            "--from", dest="month_from", type=_parse_month, metavar="YYYY-MM"
        )
        command.add_argument(
            "--to", dest="month_to", type=_parse_month, metavar="YYYY-MM"
        )
        command.add_argument("--state", help="a buyer state (default: all)")
        command.add_argument(
            "--category", help="an English category name (default: all)"
        )
    return parser


def _parse_month(text: str) -> str | None:
    return Slice(month_from=text).month_from


def _get_summary(function: Callable[..., DataFrame]) -> str:
    return _get_description(function).splitlines()[0]


def _get_description(function: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(function).replace("``", "")
