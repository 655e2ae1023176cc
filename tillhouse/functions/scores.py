"""Throughput and the two efficiency scores of a benchmark run."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import bround, lit, when

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import SECONDS_PER_HOUR

# Number of decimal places recorded for each run metric.
METRIC_PRECISION = {"etl_sec": 1, "throughput_gbh": 1, "query_sec": 3, "score": 5}


class ScoreWeights(NamedTuple):
    """Weights of load time, query time and throughput in a score."""

    load: float | Column = 0.4
    query: float | Column = 0.3
    throughput: float | Column = 0.3


STANDARD_WEIGHTS = ScoreWeights()


def load_throughput(scale_gb: Column, seconds: Column) -> Column:
    """Compute throughput in GB per hour: zero if the duration is not positive, null if either input is null."""
    inputs_not_null = scale_gb.isNotNull() & seconds.isNotNull()
    return when(
        seconds > 0, safe_divide(scale_gb.cast("double") * SECONDS_PER_HOUR, seconds)
    ).when(inputs_not_null, 0.0)


def weighted_score(
    load_time: Column,
    query_time: Column,
    throughput: Column,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> Column:
    """Compute the weighted sum of inverse load time, inverse query time and throughput.

    Accepts any units. Returns null if either time is zero.
    """
    speed_score = safe_divide(lit(weights.load), load_time) + safe_divide(
        lit(weights.query), query_time
    )
    return speed_score + throughput * weights.throughput


def efficiency_score(
    etl_sec: Column,
    query_sec: Column,
    throughput_gbh: Column,
    weights: ScoreWeights = STANDARD_WEIGHTS,
) -> Column:
    """Compute the recorded score, with load time in hours, query time in seconds and throughput in 100 GB/h."""
    return weighted_score(
        etl_sec / SECONDS_PER_HOUR, query_sec, throughput_gbh / 100, weights
    )


def round_run_metrics() -> dict[str, Column]:
    """Return expressions that round each run metric to its recorded precision using half-even rounding."""
    return {name: bround(name, digits) for name, digits in METRIC_PRECISION.items()}
