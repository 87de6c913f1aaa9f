"""Command-line interface for listing and running queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from marginloom import catalog
from marginloom.jobs.output import RESULT_TABLE, JobOutput
from marginloom.operators.frames import MissingColumnsError
from marginloom.session import build_session
from marginloom.streaming.feeds import ChangedHistoryError

Queries = Mapping[str, Callable[..., DataFrame]]


def _build_parser(queries: Queries) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marginloom", description="List or run queries and jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what they are for")
    run_parser = subparsers.add_parser(
        "run", help="run a query or job and show its first rows"
    )
    run_parser.add_argument("query", choices=queries, metavar="QUERY")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder to write to; a stopped job resumes from it"
    )
    run_parser.add_argument(
        "--folder", help="drop folder of raw files, in place of the archive in --data"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the query",
    )
    run_parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default 20)",
    )
    return parser


def _parse_value(text: str, target_type: Any) -> Any:
    """Parse a string as a parameter's annotated type. List items are comma-separated."""
    if isinstance(target_type, UnionType):
        return _parse_value(text, get_args(target_type)[0])
    if get_args(target_type):
        return tuple(
            _parse_value(item, get_args(target_type)[0])
            for item in text.split(",")
            if item
        )
    if target_type is bool:
        return bool(["false", "true"].index(text.lower()))
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )


def _parse_query_arguments(
    settings: Sequence[str], query_params: Mapping[str, inspect.Parameter]
) -> dict[str, Any]:
    names, arguments = list(query_params)[2:], {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in names:
            raise ValueError(
                f"there is no argument {name}; the query takes {', '.join(names) or 'none'}"
            )
        try:
            arguments[name] = _parse_value(text, query_params[name].annotation)
        except ValueError:
            raise ValueError(f"{text!r} is not a valid {name}") from None
    return arguments


def main(argv: Sequence[str] | None = None, queries: Queries | None = None) -> None:
    """Run the CLI. ``queries`` defaults to all queries in the catalog."""
    queries = queries or catalog.queries()
    parser = _build_parser(queries)
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in queries.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return

    query = queries[options.query]
    query_params = inspect.signature(query).parameters
    if options.folder and "folder" not in query_params:
        parser.error(f"{options.query} reads no drop folder")
    if not all("=" in setting for setting in options.conf):
        parser.error("--conf takes NAME=VALUE")
    path_args = {"output_dir": options.output, "folder": options.folder}
    query_kwargs = {
        name: value for name, value in path_args.items() if name in query_params
    }
    try:
        query_kwargs |= _parse_query_arguments(options.set, query_params)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("marginloom").setLevel(logging.INFO)

    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        result = query(spark, options.data, **query_kwargs)
    except (
        AnalysisException,
        ChangedHistoryError,
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
    ) as exc:
        raise SystemExit(f"marginloom: {str(exc).splitlines()[0]}") from None
    if options.output and "output_dir" not in query_params:
        with JobOutput(spark, options.query, options.output) as output:
            result = output.store(RESULT_TABLE, result)
    result.show(options.show, truncate=40)
