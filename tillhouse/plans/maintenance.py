"""Maintenance jobs for the wide table. Each rewrite commits atomically, so an interruption leaves it unchanged."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, nvl2, struct

from tillhouse.operators.frames import prefix_columns
from tillhouse.schemas import CUSTOMERS_SCHEMA
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import (
    WRITE,
    Partition,
    CommitMetadata,
    Table,
    get_distinct_partitions,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

# Compact a partition's small write folders once its folder count exceeds this threshold.
MOST_WRITES = 16


def partition_sizes(table: Table) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) of each partition."""
    partitions = table.data_files().groupBy(*table.version().storage.partition_by)
    return partitions.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    ).filter("files > 0")


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions with undersized or overlapping files and return the number of partitions rewritten.

    A partition within the target size becomes one sorted file. Larger ones are range-partitioned on the sort
    key, so their files do not overlap and date filters can skip most of them.
    """
    storage = table.version().storage
    fragmented = _fragmented_partitions(table, target_file_bytes)
    small_partitions = [
        partition for partition, size in fragmented.items() if size <= target_file_bytes
    ]
    large_partitions = [
        partition for partition, size in fragmented.items() if size > target_file_bytes
    ]
    large_bytes = sum(fragmented[partition] for partition in large_partitions)
    if not fragmented:
        return 0

    compacted_df = table.read_partitions(small_partitions).repartition(
        max(1, len(small_partitions)), *storage.partition_by
    )
    if large_partitions:
        # Use the source file's row index as a tiebreaker so that identical rows can be split across ranges.
        range_columns = [*storage.partition_by, *storage.sort_by, "position"]
        indexed_df = table.read_partitions(large_partitions).withColumn(
            "position", col("_metadata.row_index")
        )
        repartitioned_df = indexed_df.repartitionByRange(
            math.ceil(large_bytes / target_file_bytes), *range_columns
        )
        compacted_df = compacted_df.union(repartitioned_df.drop("position"))
    table.replace_partitions(
        small_partitions + large_partitions,
        compacted_df,
        _carry_over_metadata(table),
        arranged=True,
    )
    log.info(
        "Compacted %d partitions of %s",
        len(small_partitions + large_partitions),
        table.path,
    )
    return len(small_partitions + large_partitions)


def _fragmented_partitions(
    table: Table, target_file_bytes: int
) -> dict[Partition, int]:
    """Return the byte size of each partition to compact. Scans the sort key only where file sizes are inconclusive."""
    storage = table.version().storage
    is_undersized = col("length") < target_file_bytes / 2
    partitions = table.data_files().groupBy(*storage.partition_by)
    sizes_df = partitions.agg(
        F.sum("length"), count_if(is_undersized), count("*").alias("files")
    ).filter("files > 1")
    fragmented, overlap_candidates = {}, {}
    for *partition, size, undersized_count, _ in sizes_df.collect():
        # Range-partitioning several partitions together can leave each with an undersized first and last file.
        (
            fragmented
            if size <= target_file_bytes or undersized_count > 2
            else overlap_candidates
        )[tuple(partition)] = size
    if not overlap_candidates or not storage.sort_by:
        return fragmented

    sort_key = struct(*storage.sort_by)
    window = Window.partitionBy(*storage.partition_by).orderBy("first", "last")
    by_file = table.read_partitions(overlap_candidates).groupBy(
        *storage.partition_by, "_metadata.file_path"
    )
    key_ranges_df = by_file.agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    overlaps_df = key_ranges_df.withColumn("reached", lag("last").over(window)).filter(
        col("first") < col("reached")
    )
    return fragmented | {
        partition: overlap_candidates[partition]
        for partition in get_distinct_partitions(overlaps_df, storage.partition_by)
    }


def compact_small_writes(table: Table) -> None:
    """Compact small incremental writes to limit the folder count per partition. Most calls are no-ops.

    In a partition over the threshold, a folder is rewritten only if merged with at least as many bytes from other
    folders. This bounds write amplification: a row is rewritten about once each time its partition doubles in size.
    """

    def select_folders_to_compact(folders: Sequence[str]) -> list[str]:
        if len(folders) <= MOST_WRITES:
            return []
        sizes, sorted_folders = zip(
            *sorted(
                (files.size(table.spark, f"{table.path}/{path}"), path)
                for path in folders
            )
        )
        eligible_indices = (
            i for i, total in enumerate(accumulate(sizes)) if 2 * sizes[i] <= total
        )
        return list(sorted_folders[: max(eligible_indices, default=-1) + 1])

    folders_by_partition = defaultdict(list)
    for folder in table.partition_folders():
        folders_by_partition[folder.partition("/")[2]].append(folder)
    data_folders = [
        folder
        for folders in folders_by_partition.values()
        for folder in select_folders_to_compact(folders)
    ]
    rejected_folders = select_folders_to_compact(table.version().rejected_folders)
    if data_folders or rejected_folders:
        table.fold(data_folders, rejected_folders, _carry_over_metadata(table))


def unused_folders(table: Table, kept_versions: int = 2) -> list[str]:
    """List the folders not referenced by the latest `kept_versions` versions, for a retention job to delete.

    They contain overwritten rows or output from failed writes. An in-progress write is also unreferenced,
    so call this only when the table has no active writer.
    """
    if kept_versions < 1:
        raise ValueError(
            f"At least the current version must be kept, got {kept_versions}."
        )
    latest = table.version().number
    versions = [
        table.version(number)
        for number in range(max(1, latest - kept_versions + 1), latest + 1)
    ]
    referenced = {
        folder
        for version in versions
        for folder in (*version.folders, *version.rejected_folders)
    }
    referenced_parents = {
        str(parent) for folder in referenced for parent in PurePosixPath(folder).parents
    }

    def find_unreferenced(pattern: str) -> Iterator[str]:
        for folder in sorted(
            set(files.glob_paths(table.spark, table.path, pattern)) - referenced
        ):
            yield from (
                find_unreferenced(f"{folder}/*=*")
                if folder in referenced_parents
                else [f"{table.path}/{folder}"]
            )

    return list(find_unreferenced(f"{WRITE}=*"))


def refresh_customers(
    wide_table: Table, customers: Table, exported_df: DataFrame
) -> DataFrame:
    """Upsert customer attributes (one row per customer) into the dimension and propagate them to the wide table.

    Returns the IDs of the customers whose sales changed. Only the affected partitions are rewritten.
    The wide table is compared directly with the exports, so a run interrupted after updating the dimension
    can be completed by rerunning it.
    """
    join_key, *attributes = CUSTOMERS_SCHEMA.names
    partition_by = wide_table.version().storage.partition_by
    updates_df = materialize(exported_df)
    customers.replace(
        customers.read().join(updates_df, join_key, "left_anti").unionByName(updates_df)
    )

    lookup_df = prefix_columns(broadcast_if_small(updates_df), "new_")
    join_condition = col(join_key) == col(f"new_{join_key}")
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM new_{name}" for name in attributes
    )
    stale_df = materialize(
        wide_table.read()
        .join(lookup_df, join_condition)
        .filter(has_changed)
        .select(join_key, *partition_by)
    )

    affected_partitions = get_distinct_partitions(stale_df, partition_by)
    updated_columns = {
        name: nvl2(f"new_{join_key}", f"new_{name}", name) for name in attributes
    }
    refreshed_df = (
        wide_table.read_partitions(affected_partitions)
        .join(lookup_df, join_condition, "left")
        .withColumns(updated_columns)
    )
    wide_table.replace_partitions(
        affected_partitions,
        refreshed_df.drop(*lookup_df.columns),
        _carry_over_metadata(wide_table),
    )
    return materialize(stale_df.select(join_key).distinct())


def _carry_over_metadata(table: Table) -> CommitMetadata:
    """Reuse the current commit notes, which stay valid if a rewrite adds no sales and moves none between partitions."""
    return CommitMetadata(notes=table.version().notes)
