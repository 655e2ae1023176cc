"""Score benchmark runs and compare layouts across the run history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, grouping, when

from tillhouse.functions.numbers import finite_or_null, safe_divide
from tillhouse.functions.scores import (
    STANDARD_WEIGHTS,
    ScoreWeights,
    efficiency_score,
    load_throughput,
    round_run_metrics,
    weighted_score,
)
from tillhouse.operators.frames import join_groups
from tillhouse.operators.latency import mean_latency
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources.scratch import materialize

COMPARED_MEASURES = ("score", "etl_sec", "throughput_gbh", "query_sec")


def with_score(runs: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS) -> DataFrame:
    """Add `throughput_gbh` and `score` to runs that have `scale_gb`, `etl_sec` and `query_sec`."""
    throughput = load_throughput(col("scale_gb"), col("etl_sec"))
    score = efficiency_score(col("etl_sec"), col("query_sec"), throughput, weights)
    return runs.withColumns({"throughput_gbh": throughput, "score": score})


def run_scorecard(
    runs: DataFrame, timings: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Return one scored row per full load. Metrics are rounded to their stored precision only after scoring."""
    full_loads = runs.filter(col("load_type") == "full").withColumn(
        "etl_sec", finite_or_null("duration_sec")
    )
    scored = with_score(
        full_loads.join(mean_latency(timings), "run_id", "left"), weights
    )
    rounded_metrics = round_run_metrics()
    return scored.withColumns(rounded_metrics).select(
        "run_id", "scale_gb", "layout", *rounded_metrics
    )


def normalize_by_max(
    df: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` as `column` divided by its global or per-group maximum, so the top row has a value of 1.

    The maximum is computed with an aggregate rather than a window to avoid shuffling a whole group into one task.
    """
    max_values = df.groupBy(*by).agg(F.max(column).alias("_max"))
    if not by:
        return df.withColumn(name, safe_divide(column, max_values.scalar()))
    joined = join_groups(df, broadcast_if_small(materialize(max_values)), by)
    return joined.withColumn(name, safe_divide(column, "_max")).drop("_max")


def relative_efficiency(
    runs: DataFrame, weights: ScoreWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add `raw_score` (weighted score from seconds and GB per hour) and `relative_score` (1 for the best run)."""
    raw_score = weighted_score(
        col("etl_sec"), col("query_sec"), col("throughput_gbh"), weights
    )
    return normalize_by_max(
        runs.withColumn("raw_score", raw_score), "raw_score", "relative_score"
    )


def compare_layouts(runs: DataFrame) -> DataFrame:
    """Average the recorded metrics per layout, across all scales (scope `all`) and per scale (scope `scale`)."""
    means = {f"mean_{name}": avg(name) for name in COMPARED_MEASURES}
    scope = when(grouping("scale_gb") == 1, "all").otherwise("scale")
    return (
        runs.filter(col("layout").isNotNull())
        .groupingSets([["layout"], ["layout", "scale_gb"]], "layout", "scale_gb")
        .agg(
            scope.alias("scope"),
            count("*").alias("runs"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .select("layout", "scope", "scale_gb", "runs", *means)
    )


def weight_sensitivity(runs: DataFrame) -> DataFrame:
    """Return each layout's mean score per scale, and its ratio to the best, over a weight grid with a step of 0.1.

    The score is linear in its weights, so runs are pre-aggregated to three component means per layout
    and scale before the 66 weight combinations are applied.
    """
    metrics = [col("etl_sec"), col("query_sec"), col("throughput_gbh")]
    valid_runs = runs.dropna(subset=["layout", "scale_gb"]).filter(
        "etl_sec > 0 AND query_sec > 0 AND throughput_gbh > 0"
    )
    unit_weights = {
        field: ScoreWeights(0, 0, 0)._replace(**{field: 1})
        for field in ScoreWeights._fields
    }
    component_means = valid_runs.groupBy("scale_gb", "layout").agg(
        *(
            avg(efficiency_score(*metrics, weights)).alias(field)
            for field, weights in unit_weights.items()
        )
    )
    weight_cols = [f"{field}_tenths" for field in ScoreWeights._fields]
    grid = (
        component_means.withColumn("load_tenths", expr("explode(sequence(0, 10))"))
        .withColumn("query_tenths", expr("explode(sequence(0, 10 - load_tenths))"))
        .withColumn("throughput_tenths", expr("10 - load_tenths - query_tenths"))
        .withColumn(
            "mean_score",
            sum(col(field) * col(f"{field}_tenths") for field in ScoreWeights._fields)
            / 10,
        )
    )
    max_score = F.max("mean_score").over(Window.partitionBy(*weight_cols, "scale_gb"))
    return grid.select(
        *weight_cols,
        "scale_gb",
        "layout",
        "mean_score",
        safe_divide("mean_score", max_score).alias("relative_score"),
    )
