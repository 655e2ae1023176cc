"""Statistics and models of measured load times."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    exp,
    get,
    greatest,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    rint,
    size,
    sort_array,
    stack,
    unix_micros,
    when,
)

from tillhouse.functions.numbers import (
    finite_or_null,
    floor_div,
    is_positive,
    safe_divide,
)
from tillhouse.functions.scores import load_throughput
from tillhouse.functions.times import MICROS_PER_SECOND
from tillhouse.operators.latency import ratio_to_baseline
from tillhouse.operators.ordered import Sequences
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.schemas import DOUBLE, TEXT, schema_of
from tillhouse.sources.inputs import create_inline_table
from tillhouse.sources.scratch import materialize

_EFFECT_TOLERANCE = 1e-10

# Exact arithmetic would need only one iteration per unknown.
_ITERATIONS_PER_UNKNOWN = 10


def comparable_loads(runs: DataFrame) -> DataFrame:
    """Filter to full loads with a non-null layout, a positive scale and a positive, finite duration."""
    is_eligible = (
        (col("load_type") == "full") & col("layout").isNotNull() & (col("scale_gb") > 0)
    )
    return runs.filter(is_eligible & is_positive("duration_sec"))


def with_throughput(runs: DataFrame) -> DataFrame:
    """Add each load's nominal `throughput_gbh` and its actual `rows_per_sec`."""
    seconds = finite_or_null("duration_sec")
    return runs.withColumns(
        {
            "throughput_gbh": load_throughput(col("scale_gb"), seconds),
            "rows_per_sec": when(seconds > 0, safe_divide("rows_loaded", seconds)),
        }
    )


def throughput_summary(runs: DataFrame) -> DataFrame:
    """Return total and unmeasured load counts and overall rows per second per load type, layout and scale."""
    is_measured = is_positive("duration_sec") & col("rows_loaded").isNotNull()
    totals_df = runs.groupBy("load_type", "layout", "scale_gb").agg(
        F.count("*").alias("loads"),
        (F.count("*") - count_if(is_measured)).alias("unmeasured_loads"),
        F.sum(when(is_measured, col("rows_loaded")).otherwise(0)).alias("total_rows"),
        F.sum(when(is_measured, col("duration_sec")).otherwise(0.0)).alias("total_sec"),
    )
    return totals_df.withColumn("rows_per_sec", safe_divide("total_rows", "total_sec"))


def layout_slowdown(runs: DataFrame) -> DataFrame:
    """Return the exact median load time, its throughput and its ratio to the star layout, per scale and layout."""
    medians_df = exact_quantiles(
        comparable_loads(runs),
        ["scale_gb", "layout"],
        "duration_sec",
        {"median_sec": 0.5},
    )
    return medians_df.withColumnRenamed("n", "runs").withColumns(
        {
            "throughput_gbh": load_throughput(col("scale_gb"), col("median_sec")),
            "slowdown": ratio_to_baseline("median_sec", ["scale_gb"]),
        }
    )


def load_regressions(
    runs: DataFrame, max_slowdown: float = 1.5, baseline_runs: int = 5
) -> DataFrame:
    """Flag regressions against the rolling median of preceding loads with the same instance, layout and scale."""

    def get_preceding_durations(window: WindowSpec) -> dict[str, Column]:
        durations = (
            lag("duration_sec", offset).over(window)
            for offset in range(1, baseline_runs + 1)
        )
        return {"preceding": sort_array(array_compact(array(*durations)))}

    sequences = Sequences(
        keys=["instance", "layout", "scale_gb"], order=["started_at", "run_id"]
    )
    loads_df = sequences.calculate(
        comparable_loads(runs),
        lambda df, seq: seq.with_neighbours(
            df, get_preceding_durations, reach=baseline_runs
        ),
    )
    count = size("preceding")
    lower, upper = (
        get("preceding", floor_div(position, 2).cast("int"))
        for position in (count - 1, count)
    )
    baselines_df = loads_df.withColumns(
        {"baseline_runs": count, "baseline_sec": lower / 2 + upper / 2}
    )
    slowdown = safe_divide("duration_sec", "baseline_sec")
    is_regression = coalesce(slowdown > max_slowdown, lit(False))
    return baselines_df.select(
        "run_id",
        "baseline_runs",
        "baseline_sec",
        slowdown.alias("slowdown"),
        is_regression.alias("is_regression"),
    )


def concurrent_loads(runs: DataFrame) -> DataFrame:
    """For each load with a positive, finite duration, count the others running on its instance when it started.

    Concurrent loads share a machine, so their durations are a less reliable measure of the layout. Instead
    of a self-join, this takes a running sum of start (+1) and end (-1) events in time order. A load that
    ends exactly when another starts does not overlap it, and simultaneous starts are ordered by `run_id`.
    """
    start = unix_micros("started_at").cast("double")
    end = start + greatest(rint(col("duration_sec") * MICROS_PER_SECOND), lit(1.0))
    events_df = runs.filter(is_positive("duration_sec")).select(
        "run_id",
        "instance",
        stack(lit(2), start, lit(1), end, lit(-1)).alias("moment", "change"),
    )
    concurrency_df = Sequences(
        keys=["instance"], order=["moment", "change", "run_id"]
    ).calculate(
        events_df,
        lambda df, seq: seq.with_running(df, "already_running", F.sum, col("change")),
    )
    return (
        concurrency_df.filter("change = 1")
        .select("run_id", "instance", "already_running")
        .fillna({"already_running": 0})
    )


def load_time_model(runs: DataFrame, target_gb: float = 1000) -> DataFrame:
    """Fit duration = base_sec * scale^exponent per layout by log-log least squares, and extrapolate to `target_gb`."""
    x, y = log("scale_gb"), log("duration_sec")
    has_multiple_scales = F.min("scale_gb") < F.max("scale_gb")
    coefficients_df = (
        comparable_loads(runs)
        .groupBy("layout")
        .agg(
            F.count("*").alias("runs"),
            when(has_multiple_scales, regr_intercept(y, x)).alias("intercept"),
            when(has_multiple_scales, regr_slope(y, x)).alias("exponent"),
        )
    )
    predicted_sec = exp(col("intercept") + col("exponent") * log(lit(target_gb)))
    return coefficients_df.select(
        "layout",
        "runs",
        exp("intercept").alias("base_sec"),
        "exponent",
        predicted_sec.alias("predicted_sec"),
        load_throughput(lit(target_gb), predicted_sec).alias("predicted_gbh"),
    )


def load_time_factors(runs: DataFrame) -> DataFrame:
    """Estimate a load slowdown factor for each instance and each layout, controlling for the other.

    The centred logarithm of seconds per GB is fitted as an instance effect plus a layout effect, with
    a unit ridge penalty. Given the layout effects, every instance's effect is a simple average. That
    leaves one unknown per layout, solved by conjugate gradients in about as many passes over the
    (instance, layout) totals as there are layouts. Only per-layout values are collected to the driver.
    """
    y = log("duration_sec") - log("scale_gb")
    totals_df = materialize(
        comparable_loads(runs)
        .groupBy("instance", "layout")
        .agg(F.count("*").alias("runs"), F.sum(y).alias("y"))
    )
    layout_totals = (
        totals_df.groupBy("layout")
        .agg(F.sum("runs").alias("runs"), F.sum("y").alias("y"))
        .collect()
    )
    layouts = [row["layout"] for row in layout_totals]
    weights = np.array([row["runs"] for row in layout_totals], dtype=float)
    mean_y = sum(row["y"] for row in layout_totals) / max(float(weights.sum()), 1.0)
    centred_y = col("y") - col("runs") * mean_y

    def with_layout_effects(effects: np.ndarray) -> DataFrame:
        effects_df = create_inline_table(
            runs.sparkSession,
            zip(layouts, effects.tolist()),
            schema_of(layout=TEXT, b=DOUBLE),
        )
        return totals_df.join(effects_df, "layout")

    def fit_instance_effects(df: DataFrame, target: Column) -> DataFrame:
        effect = F.sum(target - col("runs") * col("b")) / (F.sum("runs") + 1)
        return df.groupBy("instance").agg(
            effect.alias("a"), F.sum("runs").alias("instance_runs")
        )

    def compute_gradient(effects: np.ndarray, target: Column) -> np.ndarray:
        df = with_layout_effects(effects)
        error_sum = F.sum(col("runs") * (col("a") + col("b")) - target)
        errors = dict(
            df.join(fit_instance_effects(df, target), "instance")
            .groupBy("layout")
            .agg(error_sum)
            .collect()
        )
        return effects + np.array([errors[layout] for layout in layouts])

    layout_effects = _conjugate_gradients(
        lambda effects: compute_gradient(effects, lit(0.0)),
        -compute_gradient(np.zeros(len(layouts)), centred_y),
        weights + 1,
    )
    fitted_df = with_layout_effects(layout_effects)
    per_instance_df = fit_instance_effects(fitted_df, centred_y).selectExpr(
        "'instance'", "instance", "instance_runs", "exp(a)"
    )
    per_layout_df = fitted_df.groupBy(lit("layout"), "layout").agg(
        F.sum("runs"), exp(F.max("b"))
    )
    return per_instance_df.union(per_layout_df).toDF("kind", "name", "runs", "factor")


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system given its matrix-vector product, using a diagonal preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    for _ in range(_ITERATIONS_PER_UNKNOWN * (len(rhs) + 1)):
        if np.linalg.norm(residual) <= _EFFECT_TOLERANCE:
            return solution
        product = matvec(direction)
        rho = residual @ (residual / preconditioner)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / preconditioner
            + direction * (residual @ (residual / preconditioner)) / rho
        )
    raise ArithmeticError("The layout effects did not converge.")
