"""Query latency statistics. A null, NaN or infinite duration indicates a failed execution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_arrays,
    min_by,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    window,
)

from tillhouse.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    safe_divide,
)
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sizes import can_broadcast
from tillhouse.sources.scratch import materialize

BASELINE_LAYOUT = "star"
SETUP_KEYS = ["layout", "scale_gb"]
QUARTILES = {"q25_sec": 0.25, "median_sec": 0.5, "q75_sec": 0.75}
REPORTED_PERCENTILES = (25, 50, 75, 95, 99)


def latency_summary(timings: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per query class."""
    labelled_df = timings.filter(col("query_class").isNotNull())
    duration = finite_or_null("duration_sec")
    stats_df = labelled_df.groupBy("query_class").agg(
        count(duration).alias("executions"),
        avg(duration).alias("mean_sec"),
        stddev_samp(duration).alias("stddev_sec"),
        F.min(duration).alias("min_sec"),
        F.max(duration).alias("max_sec"),
    )
    quartiles_df = exact_quantiles(
        labelled_df, ["query_class"], "duration_sec", QUARTILES
    )
    return stats_df.join(quartiles_df, "query_class", "left").select(
        "query_class",
        "executions",
        "mean_sec",
        "stddev_sec",
        "min_sec",
        *QUARTILES,
        "max_sec",
    )


def approximate_quantiles(
    timings: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per query class from one sketch, with a relative rank error of at most 1 / `accuracy`."""
    valid_df = timings.filter(
        col("query_class").isNotNull() & is_finite("duration_sec")
    )
    estimates = percentile_approx(
        "duration_sec", [percentile / 100 for percentile in percentiles], accuracy
    )
    per_class_df = valid_df.groupBy("query_class").agg(
        count("*").alias("executions"), estimates.alias("estimates")
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate_sec"
    )
    return per_class_df.select("*", pairs).select(
        "query_class", "pct", "executions", "estimate_sec"
    )


def mean_latency(
    timings: DataFrame, group_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return the count and mean duration of successful executions per group, across all queries."""
    successful_df = timings.filter(is_finite("duration_sec"))
    return successful_df.groupBy(*group_keys).agg(
        count("*").alias("executions"), avg("duration_sec").alias("query_sec")
    )


def with_setup(timings: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the `layout` and `scale_gb` of each timing's run, null if unknown, for work in several passes.

    A join that has to shuffle the timings is done only once.
    """
    setups_df = runs.select("run_id", *SETUP_KEYS)
    if can_broadcast(setups_df):
        return timings.join(broadcast(setups_df), "run_id", "left")
    return materialize(timings.join(setups_df, "run_id", "left"))


def ratio_to_baseline(metric_col: str, group_keys: Sequence[str]) -> Column:
    """Return the ratio of a layout's metric to the star layout's. Expects one row per layout in each group."""
    baseline = F.max(when(col("layout") == BASELINE_LAYOUT, col(metric_col)))
    return safe_divide(metric_col, baseline.over(Window.partitionBy(*group_keys)))


def latency_by_layout(timings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean, exact median, exact p95 and ratio to the star layout per scale, layout and query class."""
    keys = ["scale_gb", "layout", "query_class"]
    valid_df = with_setup(
        timings.filter(is_finite("duration_sec")).drop("finished_at"), runs
    ).dropna(subset=keys)
    means_df = valid_df.groupBy(*keys).agg(
        count("*").alias("executions"), avg("duration_sec").alias("mean_sec")
    )
    quantiles_df = exact_quantiles(
        valid_df, keys, "duration_sec", {"median_sec": 0.5, "p95_sec": 0.95}
    )
    stats_df = means_df.join(quantiles_df.drop("n"), keys)
    return stats_df.withColumn(
        "ratio_to_star", ratio_to_baseline("mean_sec", ["scale_gb", "query_class"])
    )


def hourly_latency(timings: DataFrame) -> DataFrame:
    """Aggregate executions, failures and latency per UTC hour and query class. Supports streaming input."""
    duration = finite_or_null("duration_sec")
    hourly_df = timings.groupBy(window("finished_at", "1 hour"), "query_class").agg(
        count("*").alias("executions"),
        count_if(duration.isNull()).alias("failures"),
        avg(duration).alias("mean_sec"),
        F.min(duration).alias("min_sec"),
        F.max(duration).alias("max_sec"),
    )
    return hourly_df.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def cold_start_penalty(timings: DataFrame) -> DataFrame:
    """Return the slowdown of a run's first execution relative to its later ones, per query class.

    `penalty` is a geometric mean over the `runs` with two or more positive durations, so that neither a
    run's overall speed nor an outlier dominates it. A penalty well above 1 calls for a warm-up before timing.
    Ties on `finished_at` are broken by treating the slowest execution as the first.
    """
    valid_df = timings.filter(
        col("query_class").isNotNull() & is_positive("duration_sec")
    )
    log_sec = log("duration_sec")
    per_run_df = valid_df.groupBy("run_id", "query_class").agg(
        count("*").alias("n"),
        F.sum(log_sec).alias("total"),
        min_by(log_sec, struct("finished_at", -log_sec)).alias("first"),
    )
    log_first = col("first")
    log_later = (col("total") - col("first")) / (col("n") - 1)
    log_metrics = {
        "first_sec": log_first,
        "later_sec": log_later,
        "penalty": log_first - log_later,
    }
    by_class = per_run_df.filter("n > 1").groupBy("query_class")
    return by_class.agg(
        count("*").alias("runs"),
        *(exp(avg(expr)).alias(name) for name, expr in log_metrics.items()),
    )
