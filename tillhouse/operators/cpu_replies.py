"""Extract CPU utilisation from stored range-query responses, whose values are already busy percentages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    isnan,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.numbers import is_finite, parse_metric_value, safe_divide
from tillhouse.sources.metric_replies import parse_responses, explode_points

# Ordering columns for deduplicating reports of the same point. The report that sorts last is kept.
REPORT_ORDER = ("fetched_at", "response_id", "series_no", "point_no")


def first_series_usage(responses: DataFrame) -> DataFrame:
    """Return each response's `outcome` and the instance, point count and mean of its first series.

    NaN and unparseable values are skipped, and infinities propagate. No shuffle is required.
    """
    series = col("series")
    first_series = get("series", 0)
    parsed_values = transform(
        first_series["values"], lambda point: parse_metric_value(get(point, 1))
    )
    valid_values = coalesce(
        F.filter(parsed_values, lambda value: value.isNotNull() & ~isnan(value)),
        array(),
    )
    outcome = (
        when(series.isNull(), "unusable")
        .when(size(series) == 0, "no_series")
        .otherwise("ok")
    )
    point_count = size("numbers").cast("long")
    mean = safe_divide(
        aggregate("numbers", lit(0.0), lambda acc, value: acc + value), point_count
    )
    return (
        parse_responses(responses)
        .withColumn("numbers", valid_values)
        .select(
            "response_id",
            outcome.alias("outcome"),
            first_series["metric"]["instance"].alias("instance"),
            point_count.alias("points"),
            mean.alias("mean_busy_pct"),
        )
    )


def point_reports(responses: DataFrame) -> DataFrame:
    """Return one report of `busy_pct` at `step_ts` for each finite point with a non-null instance."""
    points = explode_points(parse_responses(responses)).filter(
        col("instance").isNotNull() & is_finite("value")
    )
    return points.selectExpr(
        "instance",
        "floor(ts) AS step_ts",
        "value AS busy_pct",
        "1L AS reports",
        *REPORT_ORDER,
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report and total `reports` per instance and step. The output can be re-aggregated."""
    points = reports.groupBy("instance", "step_ts").agg(
        F.sum("reports").alias("reports"),
        F.max(struct(*REPORT_ORDER, "busy_pct")).alias("latest"),
    )
    return points.select("instance", "step_ts", "reports", "latest.*")
