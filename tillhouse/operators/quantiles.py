"""Exact quantiles for groups of any size.

Spark's `percentile` buffers all distinct values of a group in one task's memory. This module only
counts values in logarithmic histogram buckets. The counts identify the bucket containing each target
rank, and the next pass refines only those buckets. No pass shuffles the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    struct,
    when,
)

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.frames import join_groups
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources.scratch import materialize

# Buckets per power of two, for each pass. All doubles fit in about a million coarse buckets.
# Each splits into 2^22 fine buckets, and each of those holds fewer than 2^23 distinct doubles.
_BUCKETS_PER_OCTAVE = (2**8, 2**30)

# Values are ranked directly once no target bucket has more rows than this.
MAX_ROWS_TO_RANK = 1_000_000

# Offset that keeps the base-2 logarithm of the smallest positive double above zero.
_OCTAVE_OFFSET = 1_100


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    get_ranks: Callable[[Column], Mapping[str, Column]],
    max_rows_to_rank: int = MAX_ROWS_TO_RANK,
) -> DataFrame:
    """Return one row per group with finite values, containing their count `n` and the values at the given ranks.

    `get_ranks` takes the column `n` and returns a mapping from output column names to zero-based ranks.
    """
    values_df = df.filter(is_finite(value_col)).select(
        *keys, col(value_col).alias("_value")
    )
    target_ranks = get_ranks(col("n"))
    named_ranks = array(
        *(struct(lit(name), rank.cast("long")) for name, rank in target_ranks.items())
    )

    coarse, fine = (_bucket_index(resolution) for resolution in _BUCKETS_PER_OCTAVE)
    targets_df = (
        _count_by_bucket(values_df, keys, coarse)
        .withColumn("n", F.sum("_rows").over(Window.partitionBy(*keys)))
        .select("*", inline(named_ranks).alias("_name", "_rank"))
    )
    observation = Observation()
    targets_df = materialize(
        _select_rank_bucket(targets_df).observe(
            observation, F.max("_rows").alias("rows")
        )
    )
    bucket = coarse
    if (observation.get["rows"] or 0) > max_rows_to_rank:
        targets_df = materialize(
            _refine_buckets(values_df, targets_df, keys, bucket, fine)
        )
        bucket = fine
    resolved_df = _refine_buckets(values_df, targets_df, keys, bucket, col("_value"))
    pivot_exprs = (
        F.max(when(col("_name") == name, col("_cell"))).alias(name)
        for name in target_ranks
    )
    return resolved_df.groupBy(*keys, "n").agg(*pivot_exprs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_rows_to_rank: int = MAX_ROWS_TO_RANK,
) -> DataFrame:
    """Return one row per group with finite values, containing their count `n` and the named quantiles.

    Each quantile is linearly interpolated at position p * (n - 1) of the sorted values.
    """

    def get_bounding_ranks(n: Column) -> dict[str, Column]:
        lower_ranks = {
            f"{name}_below": floor((n - 1) * p) for name, p in probabilities.items()
        }
        return lower_ranks | {
            f"{name}_above": ceil((n - 1) * p) for name, p in probabilities.items()
        }

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        weight = ((col("n") - 1) * probabilities[name]) % 1
        return (
            when(lower == upper, lower)
            .otherwise(lower * (1 - weight) + upper * weight)
            .alias(name)
        )

    bounds_df = values_at_ranks(
        df, keys, value_col, get_bounding_ranks, max_rows_to_rank
    )
    return bounds_df.select(*keys, "n", *map(interpolate, probabilities))


def _bucket_index(buckets_per_octave: int) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing in `_value`."""
    value = col("_value")
    magnitude = (
        floor(log2(F.abs(value)) * buckets_per_octave)
        + _OCTAVE_OFFSET * buckets_per_octave
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _count_by_bucket(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each bucket's row count and the cumulative count of the preceding buckets in its group."""
    counts_df = values_df.groupBy(*keys, bucket.alias("_cell")).agg(
        count("*").alias("_rows")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_cell")
    return counts_df.withColumn(
        "_before", F.sum("_rows").over(cumulative_window) - col("_rows")
    )


def _select_rank_bucket(candidates_df: DataFrame) -> DataFrame:
    """Keep the bucket containing each rank, and make the rank relative to the start of that bucket."""
    relative_ranks_df = candidates_df.withColumn(
        "_rank", col("_rank") - col("_before")
    ).drop("_before")
    return relative_ranks_df.filter("_rank >= 0 AND _rank < _rows")


def _refine_buckets(
    values_df: DataFrame,
    targets_df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    sub_bucket: Column,
) -> DataFrame:
    """Narrow each target from its current bucket to the sub-bucket containing its rank."""
    join_keys = [*keys, "_parent"]
    parents_df = (
        broadcast_if_small(targets_df)
        .withColumnRenamed("_cell", "_parent")
        .drop("_rows")
    )
    matched_df = join_groups(
        values_df.withColumn("_parent", bucket), parents_df, join_keys, "left_semi"
    )
    return _select_rank_bucket(
        join_groups(
            _count_by_bucket(matched_df, join_keys, sub_bucket), parents_df, join_keys
        )
    ).drop("_parent")
