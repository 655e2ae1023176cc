"""Mergeable quantile sketches stored as rows (DDSketch; Masson, Rim and Lee, 2019). Uses only built-in functions.

A sketch counts values in logarithmic buckets. Sketches are merged by summing the counts per bucket, so even the
largest group is merged across many tasks. The result is deterministic regardless of partitioning, task completion
order or retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

# At this relative error, 4,300 buckets cover all values from 2^-31 to 2^31.
RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, key: str, values: Mapping[str, Column]) -> DataFrame:
    """Build a sketch of finite, non-negative values per key, as rows of the key, `name`, `bucket` and count `n`.

    Null values are ignored. Zeros go in the null bucket because their logarithm is undefined.
    """
    value_array = array(*(value.cast("double") for value in values.values()))
    unpivoted = df.select(
        key,
        explode(map_from_arrays(lit(list(values)), value_array)).alias("name", "value"),
    )
    bucket = ceil(log("value") / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy(key, "name", bucket)
        .agg(count("*").alias("n"))
    )


def estimate_quantiles(
    sketches: DataFrame, key: str, names: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per key with a `quantiles` struct (one array per name) and `n`, the largest count of any name.

    `sketches` may be a union of several sketches, such as those from earlier crawls. Each estimate is within
    `RELATIVE_ERROR` of the smallest value whose cumulative fraction reaches the given probability, or null if there
    are no values.
    """
    bucket_value = coalesce(
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    bucket = struct(bucket_value.alias("value"), "n")
    sorted_buckets = (
        sort_array(collect_list(when(col("name") == name, bucket))) for name in names
    )
    histograms = sketches.groupBy(key).agg(
        array(*sorted_buckets).alias("buckets"),
        array(*(F.sum(when(col("name") == name, col("n"))) for name in names)).alias(
            "totals"
        ),
    )
    quantile_arrays = (
        array(
            *(
                _value_at_rank(col("buckets")[i], probability * col("totals")[i])
                for probability in probabilities
            )
        ).alias(name)
        for i, name in enumerate(names)
    )
    return histograms.select(
        key, struct(*quantile_arrays).alias("quantiles"), array_max("totals").alias("n")
    )


def _value_at_rank(buckets: Column, rank: Column) -> Column:
    """Return the value of the first bucket whose cumulative count reaches `max(rank, 1)`."""

    def accumulate(acc: Column, bucket: Column) -> Column:
        is_below_rank = acc["n"] < greatest(rank, lit(1))
        return when(
            is_below_rank, bucket.withField("n", acc["n"] + bucket["n"])
        ).otherwise(acc)

    initial = struct(
        lit(None).cast("double").alias("value"), lit(0).cast("long").alias("n")
    )
    return aggregate(buckets, initial, accumulate)["value"]
