"""Forecast monthly revenue per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    median,
    sequence,
    when,
)

from tillhouse.functions.money import sum_amounts
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.frames import join_groups
from tillhouse.schemas import TOTAL_TYPE
from tillhouse.sources.scratch import materialize

_CATEGORY = "product_category"
_CATEGORY_MONTH_KEYS = [_CATEGORY, "year", "month"]
_FORECAST_KEYS = [_CATEGORY, "target"]


def revenue_forecast(wide_sales: DataFrame) -> DataFrame:
    """Return actual and forecast revenue per category and month for the latest year with sales and the next.

    The latest year is a backtest: each forecast is fitted on all preceding years, and only on those.
    The model adds the category's median yearly growth to its latest yearly level, then multiplies by its monthly
    seasonal index. Medians are used throughout so that one missing or outlier month does not distort the next
    year. If the model would not have beaten a seasonal naive baseline (the same month a year earlier) in the
    category's earlier years, the baseline is used instead. The sales are scanned once.
    """
    dated_sales = wide_sales.filter(col("year").isNotNull())
    actuals = materialize(
        dated_sales.groupBy(*_CATEGORY_MONTH_KEYS).agg(
            sum_amounts().alias("actual_revenue")
        )
    )
    # `year` is a 16-bit column, which bounds the size of this list and of the input to every median below.
    years = sorted(year for (year,) in actuals.select("year").distinct().collect()) or [
        0
    ]
    latest_year = years[-1]
    target_years = explode(lit([latest_year, latest_year + 1]))
    months = explode(sequence(lit(1), lit(12)))

    # Expand each year in which a category had sales to all 12 months, once for each later target year.
    calendar = actuals.select(_CATEGORY, "year").distinct().withColumn("month", months)
    calendar = calendar.withColumn(
        "target", explode(lit([*years, latest_year + 1]))
    ).filter("year < target")
    revenue = coalesce(col("actual_revenue").cast("double"), lit(0.0))
    history = materialize(
        join_groups(calendar, actuals, _CATEGORY_MONTH_KEYS, "left").withColumn(
            "revenue", revenue
        )
    )

    seasonality = _seasonal_indexes(history)
    predictions = join_groups(
        _projected_levels(history, seasonality), seasonality, _FORECAST_KEYS
    ).select(
        _CATEGORY,
        col("target").alias("year"),
        "month",
        (col("level") * col("season")).alias("modelled"),
    )
    forecasts = _select_best_forecast(predictions, actuals)
    grid = (
        actuals.select(_CATEGORY)
        .distinct()
        .withColumn("year", target_years)
        .withColumn("month", months)
    )
    joined = join_groups(
        join_groups(grid, actuals, _CATEGORY_MONTH_KEYS, "left"),
        forecasts,
        _CATEGORY_MONTH_KEYS,
        "left",
    )
    actual_revenue = when(
        col("year") == latest_year, coalesce("actual_revenue", lit(0).cast(TOTAL_TYPE))
    )
    return joined.withColumn("actual_revenue", actual_revenue).fillna(
        {"forecast_revenue": 0.0}
    )


def backtest_error() -> list[Column]:
    """Return aggregate expressions for the backtest year's total absolute error and relative error (WAPE)."""
    actual = col("actual_revenue").cast("double")
    abs_error = F.sum(F.abs(col("forecast_revenue") - actual))
    return [
        abs_error.alias("absolute_error"),
        safe_divide(abs_error, F.sum(F.abs(actual))).alias("relative_error"),
    ]


def _select_best_forecast(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Select the model or the seasonal naive baseline, whichever had lower error in the category's earlier years."""
    revenue = col("actual_revenue").cast("double")
    baseline = actuals.select(
        _CATEGORY, (col("year") + 1).alias("year"), "month", revenue.alias("repeated")
    )
    joined = join_groups(
        join_groups(predictions, baseline, _CATEGORY_MONTH_KEYS, "left"),
        actuals,
        _CATEGORY_MONTH_KEYS,
        "left",
    )
    joined = joined.withColumn("actual", revenue).fillna(
        0.0, ["modelled", "repeated", "actual"]
    )
    prior_years = (
        Window.partitionBy(_CATEGORY)
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    errors = {
        name: F.sum(F.abs(col(name) - col("actual"))).over(prior_years)
        for name in ("modelled", "repeated")
    }
    best_forecast = when(
        errors["modelled"] < errors["repeated"], col("modelled")
    ).otherwise(col("repeated"))
    return joined.select(*_CATEGORY_MONTH_KEYS, best_forecast.alias("forecast_revenue"))


def _seasonal_indexes(history: DataFrame) -> DataFrame:
    """Compute the median ratio of monthly revenue to its year's median, per category, target year and month."""
    year_median = median("revenue").over(Window.partitionBy(*_FORECAST_KEYS, "year"))
    ratios = history.withColumn(
        "relative", when(year_median > 0, safe_divide("revenue", year_median))
    )
    return ratios.groupBy(*_FORECAST_KEYS, "month").agg(
        coalesce(median("relative"), lit(1.0)).alias("season")
    )


def _projected_levels(history: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Project the seasonally adjusted monthly revenue for each category and target year."""
    adjusted_revenue = when(col("season") > 0, safe_divide("revenue", "season"))
    monthly_revenue = join_groups(history, seasonality, [*_FORECAST_KEYS, "month"])
    yearly_levels = monthly_revenue.groupBy(_CATEGORY, "target", "year").agg(
        median(adjusted_revenue).alias("level")
    )
    window = Window.partitionBy(_CATEGORY, "target").orderBy("year")
    growth = safe_divide(
        col("level") - lag("level").over(window), col("year") - lag("year").over(window)
    )
    level = max_by("level", "year") + coalesce(median("growth"), lit(0.0))
    return (
        yearly_levels.withColumn("growth", growth)
        .groupBy(_CATEGORY, "target")
        .agg(level.alias("level"))
    )
