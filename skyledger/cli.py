"""CLI with one subcommand per file job, plus `query` to run any query on a data directory."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skyledger import catalog
from skyledger.errors import RejectedInputError
from skyledger.ingest.truncation import screen_files
from skyledger.plans import full_run, prepare, reports, warehouse
from skyledger.session import get_session
from skyledger.sources.csv_files import write_csv
from skyledger.sources.deliveries import collect_lines
from skyledger.sources.tables import write_table
from skyledger.sources.weather_files import FORMATS

# Option value parsers, keyed by the parameter's type annotation.
_PARSERS = {"int": int, "float": float, "str": str, "Mapping[str, int]": json.loads}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    save: str | None = None,
    save_format: str = "parquet",
) -> None:
    """Run a query from `list` on a data directory, and show or save its result.

    `--output` is the directory for any tables, models and checkpoints that the query writes.
    `--save` writes the result rows to a directory; without it, the first rows are printed.
    """
    query = catalog.queries()[name]
    if output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{name} keeps nothing of its own; use --save to store its result"
        )
    result = query(spark, data_dir, output=output) if output else query(spark, data_dir)
    if save is None:
        result.show(truncate=False)
    elif save_format == "csv":
        write_csv(result, save)
    else:
        write_table(result, save)


COMMANDS = {
    "prepare": prepare.prepare_weather,
    "recent-extract": prepare.recent_extract,
    "district-stats": reports.district_monthly_stats,
    "peak-month": reports.peak_precipitation_month,
    "radiation-share": reports.radiation_share,
    "weekly-max-positional": reports.weekly_max_positional,
    "weekly-max-calendar": reports.weekly_max_calendar,
    "all-reports": full_run.all_reports,
    "warehouse": warehouse.load_warehouse,
    "location-days": warehouse.load_location_days,
    "collect-lines": collect_lines,
    "screen-files": screen_files,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:35}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        COMMANDS[command](get_session(f"skyledger {command}"), **options)
    except (FileExistsError, FileNotFoundError, RejectedInputError) as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="Daily weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries and what they are for.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it is keyword-only."""
    if parameter.name == "name":
        parser.add_argument("name", choices=catalog.queries(), metavar="name")
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    else:
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif parameter.name.endswith("_format"):
            kwargs = {"choices": FORMATS}
        else:
            kwargs = {"type": _PARSERS[type_name]}
        flag = "--" + parameter.name.replace("_", "-")
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, **kwargs)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
