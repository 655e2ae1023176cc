"""Skew-tolerant window calculations over sequences that may be too large for a single task.

A standard window sends all rows of a key to one task. That is fastest for non-skewed keys, so they
use it. The rows of a hot key are range-partitioned into blocks instead. The window runs within each
block, and a second window over a few rows per block propagates values across block boundaries. Both
strategies produce the same results.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillhouse.sizes import shuffle_tasks
from tillhouse.sources.scratch import materialize

# Keys with at most this many rows are never worth splitting.
SHORT_SEQUENCE_ROWS = 20_000

_EARLIER = (Window.unboundedPreceding, -1)

Calculation = Callable[[DataFrame, "Sequences"], DataFrame]


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by `order`. If set, `block` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None

    def calculate(
        self,
        df: DataFrame,
        calculation: Calculation,
        counted: DataFrame | None = None,
        ordinary: Callable[[DataFrame], DataFrame] = lambda df: df,
        hot: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply a calculation using standard windows for non-skewed keys and per-block windows for hot keys.

        Pass `counted` to detect hot keys from a DataFrame that is cheaper to scan than `df`. `ordinary` and `hot`
        preprocess the non-skewed and hot-key rows, and their output must be unique on the key and order columns.
        """
        is_hot = self._hot_keys(df if counted is None else counted)
        if is_hot is None:
            return calculation(ordinary(df), self)

        # Range boundaries are sampled, so materialize the block IDs before anything depends on them.
        partitioned_df = hot(df.filter(is_hot)).repartitionByRange(
            shuffle_tasks(df.sparkSession), *self.keys, *self.order
        )
        blocks_df = materialize(
            partitioned_df.withColumn("_range", spark_partition_id())
        )
        hot_result_df = calculation(
            blocks_df, dataclasses.replace(self, block=col("_range"))
        ).drop("_range")
        return calculation(ordinary(df.filter(~is_hot)), self).unionByName(
            hot_result_df
        )

    def window(self) -> WindowSpec:
        """Return the standard window spec over a whole sequence."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        reach: int = 1,
    ) -> DataFrame:
        """Add window columns that lag or lead by at most `reach` rows.

        Only rows near a block boundary can depend on another block, so only those rows and their neighbours
        go through the second window. Both branches reuse the same shuffle.
        """
        if self.block is None:
            return df.withColumns(build_columns(self.window()))
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

        def is_near_boundary(distance: int) -> Column:
            before, after = (
                shift("_block", distance).over(block_window) for shift in (lag, lead)
            )
            return before.isNull() | after.isNull()

        flagged_df = df.withColumn("_block", self.block).withColumns(
            {
                **build_columns(block_window),
                "_edge": is_near_boundary(reach),
                "_margin": is_near_boundary(2 * reach),
            }
        )
        boundary_df = (
            flagged_df.filter("_margin")
            .withColumns(build_columns(self.window()))
            .filter("_edge")
        )
        return (
            flagged_df.filter("NOT _edge")
            .unionByName(boundary_df)
            .drop("_block", "_edge", "_margin")
        )

    def with_running(
        self,
        df: DataFrame,
        name: str,
        agg_func: Callable[[Column], Column],
        value: Column,
    ) -> DataFrame:
        """Add column `name` with the running aggregate of `value` over preceding rows, or null if there are none.

        `agg_func` must be able to merge its own partial results, as `sum` and `max` can. Each block gets
        one extra leading row that holds the aggregate of all preceding blocks.
        """
        if self.block is None:
            return df.withColumn(
                name, agg_func(value).over(self.window().rowsBetween(*_EARLIER))
            )
        agg_expr = agg_func(col("_value"))
        blocks_df = df.withColumns(
            {"_block": self.block, "_value": value, "_carried": lit(False)}
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys).orderBy("_block").rowsBetween(*_EARLIER)
        )
        carry_df = (
            blocks_df.groupBy(*self.keys, "_block")
            .agg(agg_expr.alias("_value"))
            .withColumns(
                {"_value": agg_expr.over(preceding_blocks), "_carried": lit(True)}
            )
        )
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(
            desc("_carried"), *self.order
        )
        return (
            blocks_df.unionByName(carry_df, allowMissingColumns=True)
            .withColumn(name, agg_expr.over(block_window.rowsBetween(*_EARLIER)))
            .filter("NOT _carried")
            .drop("_block", "_value", "_carried")
        )

    def _hot_keys(self, df: DataFrame) -> Column | None:
        """Return a predicate for keys with over half an average task's rows, or None if there are none.

        There are fewer than two per task. Keys are counted by hash, and a collision only sends a
        non-skewed key down the slower path.
        """
        max_hot_keys = 2 * shuffle_tasks(df.sparkSession)
        key_hash = xxhash64(*self.keys)
        observation = Observation()
        counts_df = (
            df.groupBy(key_hash)
            .count()
            .observe(observation, F.sum("count").alias("rows"))
        )
        top_counts = (
            counts_df.filter(col("count") > SHORT_SEQUENCE_ROWS)
            .orderBy(desc("count"))
            .limit(max_hot_keys)
            .collect()
        )
        hot_hashes = [
            key
            for key, count in top_counts
            if count * max_hot_keys > observation.get["rows"]
        ]
        return key_hash.isin(hot_hashes) if hot_hashes else None
