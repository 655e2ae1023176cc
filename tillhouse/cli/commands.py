"""Subcommand registration and shared CLI arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources.generator import SCALES_GB

Command = Callable[[SparkSession, Namespace], Any]
Argument = tuple[str, dict[str, Any]]


class CommandGroup:
    """A decorator that registers a function as a subcommand named after it, with its docstring as help text."""

    def __init__(self) -> None:
        self.members: dict[Command, Sequence[Argument]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(func: Command) -> Command:
            self.members[func] = arguments
            return func

        return register


def argument(name: str, text: str, **options: Any) -> Argument:
    """Define a CLI argument from its name, help text and additional `argparse` options."""
    return name, {
        "help": text + (" (default: %(default)s)" if "default" in options else ""),
        **options,
    }


STANDARD_SCALE_OPTIONS = {"type": int, "choices": SCALES_GB}
SOURCE_ARG = argument("source", "folder of input tables or CSV files")
TABLE_ARG = argument("table", "path of the wide table")
WAREHOUSE_ARG = argument("warehouse", "path of a wide table or of a layout's folder")
ROOT_ARG = argument("root", "folder to work in")
