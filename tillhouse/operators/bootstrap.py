"""Bootstrap confidence intervals for the means of groups of any size.

Each resample draws n values with replacement from a group's n values. The group is hash-partitioned
by value into blocks. A single multinomial draw, which every task reproduces from the same seed,
allocates a resample's draws across the blocks, and each task then samples from its own block. The
result is an exact bootstrap in which no task holds more than one block in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.functions.numbers import ceil_div, is_finite
from tillhouse.operators.frames import join_groups
from tillhouse.operators.scoring import COMPARED_MEASURES
from tillhouse.sizes import broadcast_if_small, shuffle_tasks
from tillhouse.sources.scratch import materialize

# Target number of distinct values per block. Duplicate values are shuffled as one row with a count.
BLOCK_VALUES = 8_192

_MIN_COPIES_TO_GROUP = 16


def layout_intervals(
    runs: DataFrame,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute confidence intervals for each layout's mean score, load time, throughput and latency."""
    measures = runs.filter(col("layout").isNotNull()).unpivot(
        "layout", list(COMPARED_MEASURES), "measure", "value"
    )
    intervals = bootstrap_means(
        measures, ["layout", "measure"], "value", num_resamples, confidence, seed
    )
    return intervals.withColumnRenamed("n", "runs")


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 42,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the count `n`, `mean_value` and bounds `ci_low` and `ci_high` for each group's finite values.

    Groups with no finite values are omitted. Results for a given seed do not depend on input partitioning.
    """
    finite_df = df.filter(is_finite(value_col))
    value_counts = materialize(
        finite_df.groupBy(*keys, col(value_col).alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    totals = value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("n"),
        (F.sum(col("value") * col("copies")) / F.sum("copies")).alias("mean_value"),
        ceil_div(F.count("*"), block_values).alias("blocks"),
    )
    group_stats = broadcast_if_small(materialize(totals))
    with_blocks = join_groups(
        value_counts, group_stats.drop("mean_value"), keys
    ).withColumn("block", pmod(xxhash64("value"), "blocks"))

    # Cumulative block sizes give each block's start offset within the group's positions 0 to n - 1.
    block_keys = [*keys, "block"]
    block_sizes = with_blocks.groupBy(*block_keys).agg(F.sum("copies").alias("size"))
    start_offset = F.sum("size").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "size"
    )
    with_offsets = join_groups(
        with_blocks,
        block_sizes.select(*block_keys, start_offset.alias("start")),
        block_keys,
    )

    # Resampling is CPU-bound, so base the partition count on cores rather than data size.
    partial_schema = f"{df.select(*keys).schema.toDDL()}, resample long, part double"
    partial_means = (
        with_offsets.withColumn(
            "group_seed", shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
        )
        .repartition(shuffle_tasks(df.sparkSession), *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(_block_resampler(list(keys), num_resamples), partial_schema)
    )

    # With only one row per group and resample, the exact percentile needs little memory.
    resample_means = partial_means.groupBy(*keys, "resample").agg(
        F.sum("part").alias("mean")
    )
    tail_prob = (1 - confidence) / 2
    bounds = resample_means.groupBy(*keys).agg(
        percentile("mean", tail_prob).alias("ci_low"),
        percentile("mean", 1 - tail_prob).alias("ci_high"),
    )
    return join_groups(group_stats.drop("blocks"), bounds, keys)


def _block_resampler(
    keys: list[str], num_resamples: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that computes a block's contribution to each resample mean, using only NumPy and Arrow."""

    def count_draws_before(position: int, n: int, group_seed: int) -> np.ndarray:
        """Count each resample's draws below `position` by bisecting the range with binomial splits."""
        low, high = 0, n
        num_before = np.zeros(num_resamples, dtype=np.int64)
        num_in_range = np.full(num_resamples, n)
        while low < position < high:
            mid = (low + high) // 2
            num_left = np.random.default_rng([group_seed, 0, low, high]).binomial(
                num_in_range, (mid - low) / (high - low)
            )
            if position <= mid:
                high, num_in_range = mid, num_left
            else:
                low = mid
                num_before = num_before + num_left
                num_in_range = num_in_range - num_left
        return num_before if position == low else num_before + num_in_range

    def compute_sample_sums(
        values: np.ndarray,
        frequencies: np.ndarray,
        draw_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> list[float]:
        """Sum each resample's draws, sampling directly at low frequencies and from a multinomial otherwise."""
        block_size = int(frequencies.sum())
        if block_size <= _MIN_COPIES_TO_GROUP * len(values):
            expanded = np.repeat(values, frequencies)
            return [
                expanded.take(rng.integers(block_size, size=count)).sum()
                for count in draw_counts
            ]
        return [
            (rng.multinomial(count, frequencies / block_size) * values).sum()
            for count in draw_counts
        ]

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("value")
        values = block["value"].to_numpy()
        frequencies = block["copies"].to_numpy()
        n, start, group_seed = (
            block[name][0].as_py() for name in ("n", "start", "group_seed")
        )
        block_size = int(frequencies.sum())
        draw_counts = count_draws_before(
            start + block_size, n, group_seed
        ) - count_draws_before(start, n, group_seed)
        sums = np.array(
            compute_sample_sums(
                values,
                frequencies,
                draw_counts,
                np.random.default_rng([group_seed, 1, start]),
            )
        )
        key_table = block.select(keys).take(np.zeros(num_resamples, dtype=np.int64))
        return pa.table(
            {
                **dict(zip(keys, key_table.columns)),
                "resample": np.arange(num_resamples),
                "part": sums / n,
            }
        )

    return resample_block
