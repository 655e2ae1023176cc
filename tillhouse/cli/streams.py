"""Streaming commands that process files as they arrive. Each resumes from its checkpoint."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cli.commands import SOURCE_ARG, TABLE_ARG, CommandGroup, argument
from tillhouse.sources.inputs import open_dimensions, open_source, stream_input
from tillhouse.streaming import measurements, sales

command = CommandGroup()

Reader = Callable[[SparkSession, str], Any]


class StreamingJob(NamedTuple):
    """A streaming job's start function and the readers that load its inputs from a directory."""

    start: Callable[..., StreamingQuery]
    inputs: Sequence[Reader]


def _make_stream_reader(name: str) -> Reader:
    return partial(stream_input, name=name)


JOBS = {
    "deduplicate": StreamingJob(
        sales.deduplicate_sales, [_make_stream_reader("sale_facts")]
    ),
    "monthly-revenue": StreamingJob(
        sales.keep_monthly_revenue, [_make_stream_reader("sale_facts"), open_dimensions]
    ),
    "merge": StreamingJob(
        sales.apply_updates, [_make_stream_reader("sale_updates"), open_source]
    ),
    "ranking": StreamingJob(
        sales.keep_top_year_categories,
        [_make_stream_reader("sale_updates"), open_source],
    ),
    "hourly-latency": StreamingJob(
        measurements.keep_hourly_latency, [_make_stream_reader("query_timings")]
    ),
    "scorecard": StreamingJob(
        measurements.keep_scorecard,
        [_make_stream_reader("load_runs"), _make_stream_reader("query_timings")],
    ),
    "cpu-busy": StreamingJob(
        measurements.keep_cpu_busy, [_make_stream_reader("metric_samples")]
    ),
}

_CHECKPOINT_ARG = argument("progress", "folder in which the stream keeps its progress")
_INTERVAL_ARG = argument(
    "--interval", "keep polling at this interval, such as '1 minute'"
)


@command(
    argument("landing", "folder in which sales CSV files arrive"),
    argument("dimensions", "folder of the three dimensions"),
    TABLE_ARG,
    _CHECKPOINT_ARG,
    argument(
        "--quarantine", "table of rejected lines; otherwise beside the wide table"
    ),
    _INTERVAL_ARG,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the sales files that have landed since the last run."""
    dimensions = open_dimensions(spark, args.dimensions)
    quarantine_path = args.quarantine or f"{args.table.rstrip('/')}_quarantine"
    sales.load_landed_files(
        spark,
        args.landing,
        dimensions,
        args.table,
        quarantine_path,
        args.progress,
        args.interval,
    ).awaitTermination()


@command(
    argument("job", "what to keep current", choices=JOBS),
    SOURCE_ARG,
    argument("target", "path of the job's table, or of its folder of tables"),
    _CHECKPOINT_ARG,
    _INTERVAL_ARG,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in the input tables."""
    job = JOBS[args.job]
    inputs = [reader(spark, args.source) for reader in job.inputs]
    job.start(*inputs, args.target, args.progress, args.interval).awaitTermination()
