"""Compute CPU utilisation from the counters of the machines that load and query the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from tillhouse.functions.numbers import ceil_div, floor_div, is_finite, safe_divide
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket_index,
)
from tillhouse.operators.counters import (
    STEP_SEC,
    StepGrid,
    counter_increases,
    rates_on_grid,
    select_series,
)
from tillhouse.sources.scratch import materialize

CPU_METRIC = "node_cpu_seconds_total"
USAGE_MINUTES = 10


def idle_samples(samples: DataFrame) -> DataFrame:
    """Filter samples to the per-CPU idle time counters."""
    return select_series(samples, CPU_METRIC, mode="idle")


def busy_by_instance(samples: DataFrame, grid: StepGrid) -> DataFrame:
    """Return the number of `cpus` with an idle rate and the unclamped `busy_pct` per instance and step."""
    grouped_rates = rates_on_grid(idle_samples(samples), grid).groupBy(
        "instance", "step_ts"
    )
    return grouped_rates.agg(
        count("*").alias("cpus"), (100 - 100 * avg("rate")).alias("busy_pct")
    )


def mean_over_time(usage: DataFrame) -> DataFrame:
    """Return each instance's number of `steps` with a value and their unweighted mean, ignoring NaN."""
    by_instance = usage.filter(~isnan("busy_pct")).groupBy("instance")
    return by_instance.agg(
        count("busy_pct").alias("steps"), avg("busy_pct").alias("mean_busy_pct")
    )


def cpu_usage(samples: DataFrame, end: int, minutes: int = USAGE_MINUTES) -> DataFrame:
    """Compute each instance's mean utilisation over the last `minutes` up to `end` (epoch seconds).

    `is_first` marks the first instance by name, for dashboards that show a single value.
    """
    means = mean_over_time(busy_by_instance(samples, StepGrid.trailing(end, minutes)))
    usage = materialize(means)
    return usage.withColumn(
        "is_first", col("instance") == usage.agg(F.min("instance")).scalar()
    )


def mode_shares(samples: DataFrame, window_sec: int = 300) -> DataFrame:
    """Compute CPU seconds per instance, time window and mode, and each mode's share of the window total."""
    window_start = (time_bucket_index("ts", window_sec) * window_sec).alias(
        "window_start"
    )
    mode_totals = (
        counter_increases(select_series(samples, CPU_METRIC))
        .groupBy("instance", window_start, "mode")
        .agg(F.sum("increase").alias("cpu_seconds"))
    )
    window_total = F.sum("cpu_seconds").over(
        Window.partitionBy("instance", "window_start")
    )
    return mode_totals.withColumn("share", safe_divide("cpu_seconds", window_total))


def saturation_episodes(
    usage: DataFrame, threshold_pct: float = 90, step: int = STEP_SEC
) -> DataFrame:
    """Find maximal intervals of two or more consecutive steps at or above the threshold, with their peaks.

    Values are rounded to six decimals for comparison so that floating-point noise does not split an episode.
    Intervals are merged within each hour first, then across hours.
    """
    saturated = usage.filter(F.round("busy_pct", 6) >= threshold_pct).select(
        "instance",
        floor_div("step_ts", SECONDS_PER_HOUR).alias("hour"),
        col("step_ts").alias("first_step"),
        col("step_ts").alias("last_step"),
        col("busy_pct").alias("peak_busy_pct"),
    )
    episodes = _merge_adjacent_intervals(
        _merge_adjacent_intervals(saturated, ["instance", "hour"], step),
        ["instance"],
        step,
    )
    return episodes.filter("last_step > first_step")


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], step: int
) -> DataFrame:
    """Merge intervals using gaps-and-islands: adjacent intervals share the same cumulative gap time."""
    duration = col("last_step") - col("first_step") + step
    island_key = col("last_step") - F.sum(duration).over(
        Window.partitionBy(*keys).orderBy("first_step")
    )
    return (
        intervals.withColumn("uncovered", island_key)
        .groupBy(*keys, "uncovered")
        .agg(
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.max("peak_busy_pct").alias("peak_busy_pct"),
        )
        .drop("uncovered")
    )


def busy_during_loads(
    usage: DataFrame, runs: DataFrame, step: int = STEP_SEC
) -> DataFrame:
    """Compute the count, mean and peak of the instance's `busy_pct` during each load, with inclusive bounds.

    Step timestamps must be multiples of `step`. A range join between loads and steps would be quadratic
    when loads overlap. Instead, steps are pre-aggregated into aligned spans of 1, 2, 4, ... steps, as in
    a segment tree, and each load is equi-joined to the spans that cover it, at most two per level.
    """
    indexed_steps = materialize(
        usage.select("instance", floor_div("step_ts", step).alias("number"), "busy_pct")
    )
    min_index, max_index = (
        index or 0
        for index in indexed_steps.agg(F.min("number"), F.max("number")).first()
    )
    levels = explode(sequence(lit(0), lit((max_index - min_index).bit_length())))

    span_stats = (
        indexed_steps.withColumn("level", levels)
        .groupBy(
            "instance",
            "level",
            expr(f"shiftright(number - {min_index}, level)").alias("span"),
        )
        .agg(
            count("*").alias("steps"),
            F.sum("busy_pct").alias("busy_sum"),
            F.max("busy_pct").alias("peak"),
        )
    )
    low, high = _load_step_range(step, min_index, max_index)
    run_spans = (
        runs.filter(is_finite("duration_sec") & (col("duration_sec") >= 0))
        .select(
            "run_id",
            "instance",
            (low - min_index).alias("low"),
            (high - min_index + 1).alias("end"),
        )
        .filter("low < end")
        .withColumn("level", levels)
        .selectExpr(
            "run_id",
            "instance",
            "level",
            "-shiftright(-low, level) AS low",
            "shiftright(end, level) AS end",
        )
        .filter("low < end")
        .withColumn(
            "span",
            expr(
                "explode(array(if(low % 2 = 1, low, NULL), if(end % 2 = 1, end - 1, NULL)))"
            ),
        )
    )
    run_stats = (
        run_spans.join(span_stats, ["instance", "level", "span"])
        .groupBy("run_id")
        .agg(
            F.sum("steps").alias("steps"),
            (F.sum("busy_sum") / F.sum("steps")).alias("mean_busy_pct"),
            F.max("peak").alias("peak_busy_pct"),
        )
    )
    return (
        runs.select("run_id", "layout")
        .join(run_stats, "run_id", "left")
        .fillna({"steps": 0})
    )


def _load_step_range(
    step: int, min_index: int, max_index: int
) -> tuple[Column, Column]:
    """Return the indexes of a load's first and last step, clipped to the available range."""
    start_micros = unix_micros("started_at")
    step_micros = step * MICROS_PER_SECOND
    end_sec = least(
        start_micros / MICROS_PER_SECOND + col("duration_sec"), lit(max_index * step)
    )
    nearest = floor(end_sec / step + 0.5)
    in_range = (nearest * step_micros - start_micros) / MICROS_PER_SECOND <= col(
        "duration_sec"
    )
    return greatest(ceil_div(start_micros, step_micros), lit(min_index)), when(
        in_range, nearest
    ).otherwise(nearest - 1)
