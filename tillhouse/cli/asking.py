"""Commands that query the warehouse or its inputs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.commands import WAREHOUSE_ARG, CommandGroup, argument
from tillhouse.operators import latency
from tillhouse.operators.revenue import QUERY_CLASSES
from tillhouse.plans import layouts, loads
from tillhouse.plans.suite import (
    BENCHMARK_REPEATS,
    union_query_results,
    run_benchmark,
    run_suite,
)
from tillhouse.queries import all_queries
from tillhouse.sources.table import Table

command = CommandGroup()

_CLASSES_ARG = argument(
    "--classes",
    "difficulty classes",
    nargs="+",
    choices=QUERY_CLASSES,
    default=QUERY_CLASSES,
)


@command(WAREHOUSE_ARG, argument("target", "path of the export"))
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the denormalized sales as CSV files, overwriting any previous export."""
    loads.export_csv(layouts.open_warehouse(spark, args.warehouse), args.target)


@command(
    WAREHOUSE_ARG, argument("statement", "a Spark SQL query over the view `sales`")
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the warehouse."""
    layouts.create_view(spark, args.warehouse)
    return spark.sql(args.statement)


@command(
    WAREHOUSE_ARG, argument("results", "folder for the result tables"), _CLASSES_ARG
)
def suite(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the standard query suite and save each result."""
    return union_query_results(
        run_suite(
            layouts.open_warehouse(spark, args.warehouse), args.results, args.classes
        )
    )


@command(
    WAREHOUSE_ARG,
    argument("target", "path of the CSV timings"),
    argument("--repeats", "executions per query", type=int, default=BENCHMARK_REPEATS),
    _CLASSES_ARG,
)
def benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark the standard queries and summarize their latency per class."""
    wide_df = layouts.open_warehouse(spark, args.warehouse)
    return latency.latency_summary(
        run_benchmark(wide_df, args.target, args.repeats, args.classes)
    )


@command()
def list_queries(spark: SparkSession, args: Namespace) -> str:
    """List the named queries."""
    return "\n".join(
        f"{name}: {func.__doc__}" for name, func in sorted(all_queries().items())
    )


@command(
    argument("name", "a name from list-queries", choices=all_queries(), metavar="name"),
    argument("folder", "folder of input tables"),
    argument("--save", "also store the whole result as a table at this path"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a directory of input tables."""
    result = all_queries()[args.name](spark, args.folder)
    if not args.save:
        return result
    table = Table(spark, args.save)
    return table.read(table.recreate(result).number)
