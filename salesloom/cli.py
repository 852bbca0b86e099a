"""Command-line interface for running a query or job on a folder of raw tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from salesloom.jobs.analyses import ANALYSES, analyse_stored
from salesloom.jobs.changes import compare_runs
from salesloom.jobs.manifest import refresh_from_manifest
from salesloom.queries import (
    cleaning,
    holidays,
    loads,
    models,
    oil,
    promotions,
    quality,
    sales,
    store_series,
    streams,
    traffic,
)
from salesloom.runtime.session import build_session
from salesloom.sinks.database import Database
from salesloom.sinks.folder import Folder
from salesloom.sources.catalog import Delivery

_QUERY_MODULES = (
    loads,
    quality,
    cleaning,
    sales,
    holidays,
    promotions,
    oil,
    traffic,
    store_series,
    models,
    streams,
)
_DOWNSTREAM_JOBS = (analyse_stored, compare_runs, refresh_from_manifest)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions and the downstream jobs, keyed by command name."""
    query_commands = {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
    return query_commands | {job.__name__: job for job in _DOWNSTREAM_JOBS}


def _database_from_file(path: str) -> Database:
    """Load JDBC settings from a JSON file, which keeps credentials out of the process list."""
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return Database(options.pop("url"), options)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in get_commands().items():
        summary = inspect.getdoc(function).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "folder", help="folder with the input tables, as Parquet or CSV"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="store the result as Parquet here"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting; overrides the recommended one",
        )
        command.add_argument(
            "--file",
            type=_setting,
            action="append",
            default=[],
            metavar="TABLE=NAME",
            help="the file of an input table that is delivered under another name",
        )
        parameters = inspect.signature(function).parameters
        if "output" in parameters:
            # Jobs need a stable output path to overwrite or resume a previous run.
            required = function is not loads.run_analyses
            command.add_argument(
                "--output", required=required, help="folder for the job's tables"
            )
        if "partition_by" in parameters:
            command.add_argument(
                "--partition-by",
                nargs="+",
                default=(),
                metavar="COLUMN",
                help="store the sales table with one folder per value, for example of date",
            )
        if "analysis" in parameters:
            command.add_argument("analysis", choices=sorted(ANALYSES))
        if "manifest" in parameters:
            command.add_argument(
                "--manifest", required=True, help="JSON list of changed inputs"
            )
        if "previous" in parameters:
            command.add_argument(
                "--previous", required=True, help="output of the earlier run"
            )
        if "multi_line" in parameters:
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted CSV fields hold line breaks",
            )
        if "ids_per_part" in parameters:
            command.add_argument(
                "--ids-per-part",
                type=int,
                default=parameters["ids_per_part"].default,
                help="ids in a partition of a new table; about a day's bookings",
            )
        if "database" in parameters:
            command.add_argument(
                "--database",
                type=_database_from_file,
                metavar="FILE",
                help='JSON file with the JDBC "url" and options such as "user" and "password"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Exit non-zero on any failure."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    folder = options.pop("folder")
    save_path = options.pop("save")
    folder = Delivery(folder, dict(options.pop("file")))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)

    spark = build_session(dict(options.pop("conf")))
    result_df = get_commands()[name](spark, folder, **options)
    if save_path:
        result_df = Folder(save_path).replace(name, result_df)
    result_df.show(truncate=40)
