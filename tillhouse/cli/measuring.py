"""Commands that run experiments and evaluate their metrics."""

from __future__ import annotations

import dataclasses
from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.commands import (
    ROOT_ARG,
    SOURCE_ARG,
    STANDARD_SCALE_OPTIONS,
    CommandGroup,
    argument,
)
from tillhouse.functions.scores import STANDARD_WEIGHTS, ScoreWeights
from tillhouse.operators import bootstrap, counters, cpu, scoring
from tillhouse.plans import cpu_history, experiments, layouts
from tillhouse.schemas import DOUBLE, TEXT, schema_of
from tillhouse.sources.inputs import (
    create_inline_table,
    read_json_payloads,
    read_validated_input,
)
from tillhouse.sources.run_history import read_history

command = CommandGroup()

_INLINE_RUN_SCHEMA = schema_of(
    layout=TEXT, etl_sec=DOUBLE, query_sec=DOUBLE, throughput_gbh=DOUBLE
)


def _parse_inline_run(text: str) -> tuple[str, float, float, float]:
    layout, etl_sec, query_sec, throughput_gbh = text.split(",")
    return layout, float(etl_sec), float(query_sec), float(throughput_gbh)


@command(
    ROOT_ARG,
    argument("--scale", "size in GB", default=1, **STANDARD_SCALE_OPTIONS),
    argument(
        "--repeats",
        "executions per query",
        type=int,
        default=experiments.EVALUATION_REPEATS,
    ),
)
def evaluate(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Generate data if it is missing, load it, and benchmark three queries."""
    evaluation = experiments.evaluate_scale(spark, args.root, args.scale, args.repeats)
    return {
        **dataclasses.asdict(evaluation.load),
        "mean_query_sec": evaluation.mean_query_sec,
    }


@command(
    ROOT_ARG,
    argument(
        "--scales",
        "sizes in GB",
        nargs="+",
        default=experiments.EXPERIMENT_SCALES_GB,
        **STANDARD_SCALE_OPTIONS,
    ),
    argument(
        "--layouts",
        "layouts to compare",
        nargs="+",
        choices=layouts.LAYOUTS,
        default=layouts.LAYOUTS,
    ),
    argument(
        "--counts",
        "timed row counts per run",
        type=int,
        default=experiments.COUNT_QUERY_REPEATS,
    ),
)
def experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load, benchmark and score each layout at each scale, and append the results to ROOT/history."""
    return experiments.layout_experiment(
        spark, args.root, args.scales, args.layouts, args.counts
    )


@command(SOURCE_ARG, argument("history", "history folder"))
def score_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the full loads in load_runs and append new runs to the history."""
    runs, timings = (
        read_validated_input(spark, args.source, name)
        for name in ("load_runs", "query_timings")
    )
    return experiments.record_scores(runs, timings, args.history)


@command(
    argument("history", "history folder or file"),
    argument(
        "--intervals", "show bootstrap intervals of the means", action="store_true"
    ),
)
def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the layouts over a run history."""
    runs = read_history(spark, args.history)
    comparison = (
        bootstrap.layout_intervals(runs)
        if args.intervals
        else scoring.compare_layouts(runs)
    )
    return comparison.orderBy(comparison.columns[:3])


@command(
    argument("--history", "history folder or file"),
    argument(
        "--run",
        "a literal run",
        type=_parse_inline_run,
        action="append",
        metavar="LAYOUT,ETL_SEC,QUERY_SEC,GBH",
    ),
    argument(
        "--weights",
        "of load, query and throughput",
        type=float,
        nargs=3,
        default=tuple(STANDARD_WEIGHTS),
    ),
)
def efficiency(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score stored or inline runs, normalized so that the best run scores 1."""
    runs = create_inline_table(spark, args.run or [], _INLINE_RUN_SCHEMA)
    if args.history:
        runs = runs.union(read_history(spark, args.history).select(runs.columns))
    return scoring.relative_efficiency(runs, ScoreWeights(*args.weights))


@command(
    SOURCE_ARG,
    argument(
        "--end",
        "end of the range in epoch seconds; otherwise the newest sample",
        type=int,
    ),
    argument("--minutes", "length of the range", type=int, default=cpu.USAGE_MINUTES),
)
def cpu_usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each instance's mean CPU utilisation from metric_samples."""
    samples = read_validated_input(spark, args.source, "metric_samples")
    return cpu.cpu_usage(
        samples,
        counters.latest_epoch_second(samples) if args.end is None else args.end,
        args.minutes,
    )


@command(SOURCE_ARG, argument("history", "folder of the stored CPU history"))
def merge_replies(spark: SparkSession, args: Namespace) -> str:
    """Merge unprocessed responses from metric_responses into the CPU history."""
    points_table = cpu_history.merge_responses(
        read_json_payloads(spark, args.source, "metric_responses"), args.history
    )
    return f"{points_table.read().count()} points stored"
