"""Parse stored range query responses from a monitoring server.

A valid response is complete JSON of this form, where the labels, points and result list may be empty:

    {"status": "success", "data": {"result": [{"metric": {...}, "values": [[1760000000, "12.5"]]}]}}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, forall, get, posexplode, size, when

from tillhouse.functions.numbers import is_finite, parse_metric_value
from tillhouse.functions.text import parse_strict_json, evaluate_once

_SERIES_DDL = "struct<metric: struct<instance: string, job: string>, values: array<array<string>>>"
_RESPONSE_DDL = f"struct<status: string, data: struct<result: array<{_SERIES_DDL}>>>"


def parse_responses(
    responses_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Replace each response's `body` with a parsed `series` array, which is null if the response is invalid.

    If provided, `observation` records the number of invalid responses as `unusable`.
    """
    result = col("reply.data.result")
    is_valid = (col("reply.status") == "success") & forall(result, _is_valid_series)
    parsed_df = (
        responses_df.withColumn(
            "reply", evaluate_once(parse_strict_json(col("body"), _RESPONSE_DDL))
        )
        .withColumn("series", evaluate_once(when(is_valid, result)))
        .drop("body", "reply")
    )
    if observation is None:
        return parsed_df
    return parsed_df.observe(
        observation, count_if(col("series").isNull()).alias("unusable")
    )


def explode_points(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per point, with its 1-based positions, labels, `ts` and `value`."""
    passthrough_columns = [name for name in parsed_df.columns if name != "series"]
    series_df = parsed_df.select(
        *passthrough_columns, posexplode("series").alias("series_offset", "one")
    )
    points_df = series_df.select(
        *passthrough_columns,
        "series_offset",
        "one.metric.*",
        posexplode("one.values").alias("point_offset", "point"),
    )
    return points_df.select(
        *passthrough_columns,
        (col("series_offset") + 1).alias("series_no"),
        (col("point_offset") + 1).alias("point_no"),
        "instance",
        "job",
        get("point", 0).try_cast("double").alias("ts"),
        parse_metric_value(get("point", 1)).alias("value"),
    )


def _is_valid_series(series: Column) -> Column:
    return series["metric"].isNotNull() & forall(series["values"], _is_valid_point)


def _is_valid_point(point: Column) -> Column:
    return (size(point) == 2) & is_finite(get(point, 0).try_cast("double"))
