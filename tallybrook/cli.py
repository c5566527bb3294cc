"""Command-line interface: one subcommand per job, report and stream, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from tallybrook import jobs, reports, streaming
from tallybrook.session import build_session
from tallybrook.sources.store import Store

# Parameters that default to the current UTC date on the command line.
_DATE_PARAMS_DEFAULTING_TO_TODAY = ("as_of", "end_date", "run_date")
_PARSERS = {"int": int, "float": float, "date": date.fromisoformat}


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `jobs`, `reports` and `streaming` that take (spark, source), keyed by name."""
    entry_points = {}
    for package in (jobs, reports, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    entry_points[name] = function
    return entry_points


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    type_name = parameter.annotation.removesuffix(" | None")
    default = (
        datetime.now(timezone.utc).date()
        if parameter.name in _DATE_PARAMS_DEFAULTING_TO_TODAY
        else parameter.default
    )
    if type_name == "bool":
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = (
            {"nargs": "+"}
            if type_name.startswith("Sequence")
            else {"type": _PARSERS.get(type_name, str)}
        )
    if default is parameter.empty:
        command.add_argument(flag, required=True, **kwargs)
    else:
        command.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallybrook", description="Bank ledgers and merchant resolution on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_entry_points().items():
        doc = inspect.getdoc(function)
        parameters = inspect.signature(function).parameters
        command = subparsers.add_parser(
            name.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(function=function)
        command.add_argument(
            "source", help="a store, or a folder of <table>.parquet files"
        )
        if "output" in parameters:
            command.add_argument(
                "output", help="the store to publish to; may be the source itself"
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the resulting rows to a new folder, as JSON lines",
        )
    return parser


def _print_json_lines(df: DataFrame) -> None:
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A report or dry run prints its rows as JSON lines; a job prints its metrics."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    spark = build_session()
    will_publish = "output" in options and not options.get("dry_run")
    store_before = (
        Store.for_job(spark, options["source"], options["output"])
        if will_publish
        else None
    )
    result_df = function(spark, **options)
    if save_path:
        result_df.write.json(save_path, ignoreNullFields=False)
    if store_before:
        store_after = store_before.reopened()
        for job in store_after.jobs_since(store_before):
            _print_json_lines(
                store_after.report(job).select(lit(job).alias("job"), "*")
            )
    elif not save_path:
        _print_json_lines(result_df)
