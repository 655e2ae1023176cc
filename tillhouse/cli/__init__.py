"""Build, query and evaluate a sales warehouse on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.cli import asking, loading, measuring, streams
from tillhouse.cli.commands import Argument, Command
from tillhouse.errors import SourceError, TableError
from tillhouse.session import build_session

COMMANDS = (
    loading.command.members
    | streams.command.members
    | asking.command.members
    | measuring.command.members
)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser(
    program: str, description: str, commands: Mapping[Command, Sequence[Argument]]
) -> argparse.ArgumentParser:
    """Build an argument parser with the global options and one subparser per command."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as NAME=VALUE",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        help="rows of a result to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arguments in commands.items():
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for arg_name, options in arguments:
            subparser.add_argument(arg_name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the tillhouse CLI."""
    run(build_parser("tillhouse", __doc__, COMMANDS), argv)


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected command and print its result."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result = args.command(build_session(args.master, dict(args.conf)), args)
    except (SourceError, TableError) as error:
        raise SystemExit(f"error: {error}") from error

    if dataclasses.is_dataclass(result):
        result = dataclasses.asdict(result)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif isinstance(result, dict):
        print(json.dumps(result))
    elif result:
        print(result)
