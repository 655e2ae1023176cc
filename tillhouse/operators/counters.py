"""Compute rates from cumulative counters.

A series is identified by its four labels, which may be null. Null, NaN and infinite values are
ignored, and samples with the same timestamp are deduplicated to the maximum value. A decrease is
treated as a counter reset, in which case the increase is the new value. Skewed series that hold a
large share of all samples are split across multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import ceil_div, is_finite
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    time_bucket_index,
    seconds_between,
)
from tillhouse.operators.ordered import Sequences

SERIES_KEYS = ("metric", "instance", "cpu", "mode")

STEP_SEC = 30
LOOKBACK_SEC = 300

# The scrape interval is 10 s; an interval longer than this threshold counts as a gap.
GAP_SEC = 15

# Sorts compare the first column fastest. Labels share long prefixes, so sort by their hash first.
_SERIES_BY_TIME = Sequences(keys=("series", *SERIES_KEYS), order=("ts", "value"))


@dataclass(frozen=True)
class StepGrid:
    """Evenly spaced evaluation times in epoch seconds, ending at `last` and bounded below by `first` if set."""

    last: int
    first: int | None = None
    step: int = STEP_SEC
    lookback: int = LOOKBACK_SEC

    @classmethod
    def aligned(cls, end: int, step: int = STEP_SEC) -> StepGrid:
        """Create a grid of all multiples of `step` up to `end`."""
        return cls(last=end - end % step, step=step)

    @classmethod
    def trailing(cls, end: int, minutes: int) -> StepGrid:
        """Create a grid covering the last `minutes` up to `end`, with inclusive bounds."""
        return cls(last=end, first=end - minutes * 60)


def latest_epoch_second(samples: DataFrame) -> int:
    """Return the latest sample timestamp in whole epoch seconds, or 0 if there are no samples."""
    return samples.agg(unix_seconds(F.max("ts"))).first()[0] or 0


def select_series(samples: DataFrame, metric: str, **labels: str) -> DataFrame:
    """Filter samples by metric name and label values."""
    for name, value in {"metric": metric, **labels}.items():
        samples = samples.filter(col(name) == value)
    return samples


def filter_samples_for_grid(samples: DataFrame, grid: StepGrid) -> DataFrame:
    """Filter samples to the grid's time range plus lookback. Literal bounds allow predicate pushdown."""
    samples = samples.filter(col("ts") <= timestamp_seconds(lit(grid.last)))
    if grid.first is None:
        return samples
    return samples.filter(
        col("ts") > timestamp_seconds(lit(grid.first - grid.lookback))
    )


def counter_increases(samples: DataFrame) -> DataFrame:
    """Compute `increase`, `rate` and `is_reset` for every sample after the first in its series.

    `previous_ts` and `next_ts` are the timestamps of the adjacent samples.
    """
    finite_df = samples.filter(is_finite("value")).select(
        xxhash64(*SERIES_KEYS).alias("series"), *SERIES_KEYS, "ts", "value"
    )
    with_lag_lead = _SERIES_BY_TIME.calculate(
        finite_df,
        lambda df, series: series.with_neighbours(df, _lag_lead_columns),
        ordinary=_deduplicate_by_window,
        hot=_deduplicate_by_aggregate,
    )
    value = col("value")
    previous_value = col("previous_value")
    increase = when(value < previous_value, value).otherwise(value - previous_value)
    return with_lag_lead.filter(col("previous_ts").isNotNull()).select(
        *SERIES_KEYS,
        "ts",
        "previous_ts",
        "next_ts",
        increase.alias("increase"),
        (increase / seconds_between("previous_ts", "ts")).alias("rate"),
        (value < previous_value).alias("is_reset"),
    )


def instant_rates(samples: DataFrame) -> DataFrame:
    """Compute the per-second rate between consecutive samples of each series."""
    return counter_increases(samples).select(*SERIES_KEYS, "ts", "rate", "is_reset")


def rates_on_grid(samples: DataFrame, grid: StepGrid) -> DataFrame:
    """Compute each series' rate at each step t from its last two samples in (t - lookback, t], if it has two.

    To avoid a range join, each sample is exploded into the steps its rate applies to. These end when
    the next sample arrives or the previous one falls outside the lookback window.
    """
    step = grid.step * MICROS_PER_SECOND
    lookback = grid.lookback * MICROS_PER_SECOND
    last = grid.last * MICROS_PER_SECOND
    valid_from = greatest(
        unix_micros("ts"),
        lit(None if grid.first is None else grid.first * MICROS_PER_SECOND),
    )
    valid_until = least(
        unix_micros("next_ts"), unix_micros("previous_ts") + lookback, lit(last + 1)
    )
    step_ranges = counter_increases(filter_samples_for_grid(samples, grid)).select(
        *SERIES_KEYS,
        "rate",
        ceil_div(valid_from - last, step).alias("low"),
        (ceil_div(valid_until - last, step) - 1).alias("high"),
    )
    steps = step_ranges.filter("low <= high").withColumn(
        "offset", explode(sequence("low", "high"))
    )
    return steps.select(
        *SERIES_KEYS, (col("offset") * grid.step + grid.last).alias("step_ts"), "rate"
    )


def scrape_gaps(samples: DataFrame, gap_sec: int = GAP_SEC) -> DataFrame:
    """Find periods longer than `gap_sec` in which an instance reported no samples for any metric.

    A gap that extends to the latest sample overall is `still_open`. No gap fits within a time bucket of
    `gap_sec`, so each instance's samples are pre-aggregated to the first and last timestamp per bucket.
    """
    buckets = samples.groupBy(
        "instance", time_bucket_index("ts", gap_sec).alias("slot")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("gap_start"))
    by_instance = Sequences(
        keys=["instance"],
        order=["slot"],
        block=time_bucket_index("first_ts", SECONDS_PER_DAY),
    )
    with_next_ts = by_instance.with_neighbours(
        buckets, lambda window: {"next_ts": lead("first_ts").over(window)}
    )
    with_gap_end = with_next_ts.withColumn(
        "gap_end", coalesce("next_ts", samples.agg(F.max("ts")).scalar())
    )
    gaps = with_gap_end.select(
        "instance",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_sec"),
        col("next_ts").isNull().alias("still_open"),
    )
    return gaps.filter(col("gap_sec") > gap_sec)


def _deduplicate_by_window(samples: DataFrame) -> DataFrame:
    """Keep the maximum value per series and timestamp, reusing the shuffle and sort needed for lag/lead."""
    is_duplicate = lead("ts").over(_SERIES_BY_TIME.window()).eqNullSafe(col("ts"))
    return (
        samples.withColumn("is_outdone", is_duplicate)
        .filter("NOT is_outdone")
        .drop("is_outdone")
    )


def _deduplicate_by_aggregate(samples: DataFrame) -> DataFrame:
    """Keep the maximum per series and timestamp, combining map-side as a hot series may be mostly duplicates."""
    return samples.groupBy(*_SERIES_BY_TIME.keys, "ts").agg(
        F.max("value").alias("value")
    )


def _lag_lead_columns(series: WindowSpec) -> dict[str, Column]:
    return {
        "previous_ts": lag("ts").over(series),
        "previous_value": lag("value").over(series),
        "next_ts": lead("ts").over(series),
    }
