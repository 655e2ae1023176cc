"""Partition a corpus into shards, minimizing the maximum shard size. Uses only built-in Spark functions.

Identical texts form a group that is never split across shards. Groups are ordered by digest, which also randomizes
the corpus order. A binary search finds the minimum capacity at which greedily filling the shards in order fits all
the data, and that greedy fill determines the shard boundaries.

There may be billions of groups, so the search runs on a summary: a subset of the group boundaries, with the ranges
between them assumed to be splittable at any offset. The resulting capacity is therefore a lower bound. Ranges that
contain a shard boundary are refined until every shard boundary is a group boundary, at which point the result is exact.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    floor,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from tillhouse.llm.expressions import row_struct
from tillhouse.sources.scratch import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, buckets_per_shard: int = 256
) -> DataFrame:
    """Add `size` (the text's UTF-8 byte length plus one), `shard` and `slot` (zero-based position within the shard).

    Null and empty texts form one group. Rows within a group are ordered by `doc_id`, and each duplicate row gets its
    own slot. Trailing shards stay empty if fewer are enough, e.g. when one group holds a large share of the bytes. All
    columns of `docs` are preserved; call `shard_by_size` directly to drop the text first.
    """
    return shard_by_size(add_size_and_digest(docs), n_shards, buckets_per_shard).drop(
        "text_digest"
    )


def add_size_and_digest(docs: DataFrame) -> DataFrame:
    """Add the `size` and `text_digest` columns required by `shard_by_size`."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    return docs.withColumns(
        {"size": length(text).cast("long") + 1, "text_digest": unhex(sha2(text, 256))}
    )


def shard_by_size(
    df: DataFrame, n_shards: int, buckets_per_shard: int = 256
) -> DataFrame:
    """Add `shard` and `slot` to the output of `add_size_and_digest`.

    Each refinement of the summary collects `buckets_per_shard` rows per shard. This does not affect the boundaries.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id = monotonically_increasing_id().alias("arrival")
    indexed = materialize(
        df.drop("shard", "slot").select(
            row_id, "text_digest", "doc_id", "size", row_struct()
        )
    )
    offsets = _add_row_offsets(indexed.drop("row"))
    groups = materialize(
        offsets.groupBy("text_digest").agg(
            F.min("start").alias("start"), F.sum("size").alias("size")
        )
    )
    shard_ends = _find_minimax_boundaries(
        groups, n_shards, n_shards * buckets_per_shard
    )

    sharded = offsets.withColumn("shard", _bisect_right(col("start"), shard_ends[:-1]))
    first_rows = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    assignments = sharded.join(broadcast(first_rows), "shard").selectExpr(
        "arrival", "shard", "number - first AS slot"
    )
    return indexed.join(assignments.hint("shuffle_hash"), "arrival").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in filename order yields its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")


def _add_row_offsets(df: DataFrame) -> DataFrame:
    """Add a global row `number` and the byte offset `start`. Large groups are spread across partitions to avoid skew."""
    sort_cols = "text_digest", "doc_id", "arrival"
    partitioned = materialize(
        df.repartitionByRange(*sort_cols).withColumn("block", spark_partition_id())
    )
    # This global window is safe because its input has only one row per partition.
    preceding = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("block")
        .agg(count("*").alias("n"), F.sum("size").alias("bytes"))
        .select(
            "block",
            *(
                coalesce(F.sum(name).over(preceding), lit(0)).alias(f"{name}_before")
                for name in ("n", "bytes")
            ),
        )
    )
    partition_window = (
        Window.partitionBy("block")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return materialize(
        partitioned.join(broadcast(partition_offsets), "block").select(
            "text_digest",
            "size",
            "arrival",
            (col("n_before") + row_number().over(partition_window) - 1).alias("number"),
            (
                col("bytes_before") + F.sum("size").over(partition_window) - col("size")
            ).alias("start"),
        )
    )


def _find_minimax_boundaries(
    groups: DataFrame, n_shards: int, summary_rows: int
) -> list[int]:
    """Return the end byte offset of each shard, minimizing the maximum shard size."""
    total_bytes = groups.agg(F.sum("size")).first()[0] or 0
    # Maps each known boundary to whether exactly one group lies between it and the next.
    is_atomic = {0: False, total_bytes: True}
    while True:
        known_boundaries = sorted(is_atomic)

        def fill_shards(capacity: int) -> list[int]:
            ends = [0]
            for _ in range(n_shards):
                limit = ends[-1] + capacity
                boundary = known_boundaries[bisect_right(known_boundaries, limit) - 1]
                ends.append(boundary if is_atomic[boundary] else limit)
            return ends[1:]

        shard_ends = fill_shards(
            bisect_left(
                range(total_bytes + 1),
                True,
                key=lambda capacity: fill_shards(capacity)[-1] == total_bytes,
            )
        )
        unresolved_ranges = sorted(
            {
                bisect_right(known_boundaries, end)
                for end in shard_ends
                if end not in is_atomic
            }
        )
        if not unresolved_ranges:
            return shard_ends
        edges = [
            edge for i in unresolved_ranges for edge in known_boundaries[i - 1 : i + 1]
        ]
        is_atomic |= _summarize_ranges(
            groups, edges, max(2, summary_rows // len(unresolved_ranges))
        )


def _summarize_ranges(
    groups: DataFrame, edges: Sequence[int], n_buckets: int
) -> dict[int, bool]:
    """Split each range (a pair of `edges`) into buckets and find the first and last group start offset in each bucket."""
    edge_index = col("passed")
    low = element_at(_array_literal(edges), edge_index)
    high = element_at(_array_literal(edges), edge_index + 1)
    buckets = (
        groups.filter(col("start").between(edges[0], edges[-1]))
        .withColumn("passed", _bisect_right(col("start"), edges))
        .filter(edge_index % 2 == 1)
        .groupBy(edge_index, floor((col("start") - low) / (high - low) * n_buckets))
        .agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            count("*").alias("n"),
        )
        .collect()
    )
    return {bucket.first: bucket.n <= 2 for bucket in buckets} | {
        bucket.last: True for bucket in buckets
    }


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single JSON string, avoiding one call per element."""
    return from_json(lit(json.dumps(values)), "array<long>")


def _bisect_right(value: Column, edges: Sequence[int]) -> Column:
    """Count the sorted `edges` that are less than or equal to `value`, using binary search."""
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(edges).bit_length() + 1)))
    )
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(
            get(_array_literal(edges), n + step - 1) <= value, n + step
        ).otherwise(n),
    )
