"""DataFrame size estimates for choosing join strategies and parallelism.

Estimates start from optimizer statistics, which do not trigger a Spark job. For file-backed DataFrames they
are based on file sizes. Join results are greatly overestimated, so `materialize` them first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from tillhouse.session import enable_skew_join_optimization

# Broadcast thresholds: compressed size on disk, and size in memory.
BROADCAST_BYTES = 32 * 2**20
BROADCAST_MEMORY_BYTES = 256 * 2**20

# Spark's default minimum file split size.
SMALLEST_SPLIT_BYTES = 4 * 2**20

_UNKNOWN_BYTES = 2**63 - 1


def can_broadcast(
    rows: DataFrame,
    stored_as: Sequence[DataFrame] = (),
    memory_bytes: int | None = None,
) -> bool:
    """Return whether broadcast joins are enabled and the DataFrame is within the broadcast thresholds.

    Repeated values compress very well, so the in-memory size is also checked, however small the files
    are. For the result of a lookup join, pass its underlying tables as `stored_as`. If `memory_bytes`
    is given, it is the only size checked.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if memory_bytes is not None:
        return memory_bytes <= BROADCAST_MEMORY_BYTES
    stored_bytes = _stored_bytes(stored_as or [rows])
    if stored_bytes > BROADCAST_BYTES:
        return False
    app_id = rows.sparkSession.sparkContext.applicationId
    cache_key = _PlanCacheKey(
        (app_id, rows.semanticHash(), tuple(rows.dtypes), stored_bytes), rows
    )
    return _estimate_memory_bytes(cache_key) <= BROADCAST_MEMORY_BYTES


def broadcast_if_small(
    rows: DataFrame,
    stored_as: Sequence[DataFrame] = (),
    memory_bytes: int | None = None,
) -> DataFrame:
    """Add a broadcast hint to the smaller, file-backed side of a join if it is within the thresholds.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits the other side's skewed
    partitions. AQE cannot do so if this side is still being aggregated, which is another reason to
    materialize it first.
    """
    if can_broadcast(rows, stored_as, memory_bytes):
        return broadcast(rows)
    enable_skew_join_optimization(rows.sparkSession)
    # Force a sort-merge join where Spark might still auto-broadcast based on file size alone.
    return (
        rows.hint("merge")
        if _stored_bytes(stored_as or [rows]) <= BROADCAST_BYTES
        else rows
    )


def has_low_scan_parallelism(rows: DataFrame) -> bool:
    """Return whether the input files are too small to produce one split per core."""
    scans = _optimized_plan(rows).collectLeaves()
    total_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return (
        total_bytes
        < rows.sparkSession.sparkContext.defaultParallelism * SMALLEST_SPLIT_BYTES
    )


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files, excluding other sources, whose size estimates are unreliable."""
    leaves = _optimized_plan(rows).collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a direct Parquet scan, so that row index metadata is available."""
    node = plan = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return is_parquet and plan.metadataOutput().nonEmpty()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _stored_bytes(dfs: Sequence[DataFrame]) -> int:
    return sum(_optimized_plan(df).stats().sizeInBytes() for df in dfs)


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that lets DataFrames with the same plan and input size share one memory estimate."""

    identity: tuple
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _estimate_memory_bytes(side: _PlanCacheKey) -> int:
    """Estimate in-memory size as 8 bytes per value, 8 per row for the null bitmap, and each string's byte length."""
    df = side.rows
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return (
        df.agg(F.sum(sum(string_sizes, lit(8 * (len(df.columns) + 1))))).first()[0] or 0
    )
