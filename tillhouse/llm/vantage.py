"""Exact Hamming-distance search over 64-bit fingerprints using a vantage-point tree.

Each node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, a
query's distance to that boundary is a lower bound on its distance to every fingerprint on the other side.

Distances over all 64 bits concentrate around 32, where that bound prunes little, so each level measures distance on
a disjoint subset of the bits. The per-level bounds are then additive, and a query with radius 4 crosses at most 4
boundaries: its cost is polynomial in the tree depth rather than in the number of fingerprints.

The upper half of the levels defines the shards. Spark shuffles each fingerprint to its own shard as a member, and to
the shards within its search radius as a query. Each task builds the lower half for a shard and runs the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from tillhouse.llm.arrays import chunk_by_size, concat_ranges, find_run_boundaries
from tillhouse.llm.sharing import broadcast_value
from tillhouse.sizes import shuffle_tasks

LEAF_ROWS = 16

# The upper levels are fitted on a sample, which affects shard balance but never the results.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 2**20

# Limits on the size of the arrays that a task processes at once.
ROUTED_BATCHES = 100
VISIT_BATCH_SIZE = 2**20
PAIR_BATCH_SIZE = 2**16


class TreeLevel(NamedTuple):
    """A tree level's bit mask, and the vantage point and radius of each of its nodes."""

    mask: np.uint64
    points: np.ndarray
    radii: np.ndarray


class ShardPlan(NamedTuple):
    """The upper tree levels, and the number of parts each shard's members and queries are split into to fit a task."""

    levels: list[TreeLevel]
    member_parts: np.ndarray
    query_parts: np.ndarray


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = 2**21
) -> DataFrame:
    """Return edges `(node, other)` with the same connected components as the graph of all near-duplicate pairs.

    The input must be materialized and have distinct `fingerprint` values. Each task reduces its pairs to a spanning
    forest, so a dense cluster emits few edges. A shard with more than `rows_per_task` members or queries is split
    into tiles, one for each combination of member part and query part.
    """
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    depth = max(2, (count // LEAF_ROWS).bit_length())
    masks = [
        np.uint64(sum(1 << bit for bit in range(level, 64, depth)))
        for level in range(depth)
    ]
    upper_masks = masks[: depth // 2]
    lower_masks = masks[depth // 2 :]

    values = fingerprints.select("fingerprint")
    sample_modulus = max(
        1, math.ceil(count / min(MAX_SAMPLE, SAMPLE_PER_SHARD << len(upper_masks)))
    )
    sample = (
        values.filter(xxhash64("fingerprint") % sample_modulus == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    shard_plan = broadcast_value(
        spark,
        _plan_shards(
            np.sort(sample).view(np.uint64),
            upper_masks,
            max_distance,
            rows_per_task / sample_modulus,
        ),
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while arrays := [
            batch["fingerprint"].to_numpy() for batch in islice(batches, ROUTED_BATCHES)
        ]:
            yield from _route_to_shards(
                np.concatenate(arrays).view(np.uint64), shard_plan.value, max_distance
            )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, lower_masks, max_distance)

    routed = values.mapInArrow(
        route,
        "shard long, part long, spent long, copies long, fingerprints array<long>",
    )
    is_member = col("spent") < 0
    tiles = routed.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    ).select(
        "shard",
        when(is_member, col("part")).otherwise(col("copy")).alias("member_part"),
        when(is_member, col("copy")).otherwise(col("part")).alias("query_part"),
        "spent",
        "fingerprints",
    )
    tile_keys = "shard", "member_part", "query_part"
    # The search is compute-heavy relative to its input size, so AQE must not coalesce these partitions.
    return (
        tiles.repartition(shuffle_tasks(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search, "node long, other long")
    )


def _build_tree(
    values: np.ndarray, masks: Sequence[np.uint64]
) -> tuple[list[TreeLevel], np.ndarray]:
    """Build a tree with one level per mask, and return its levels and each value's leaf index."""
    levels, node = [], np.zeros(len(values), np.int64)
    for depth, mask in enumerate(masks):
        points = np.zeros(2**depth, np.uint64)
        n_bins = int(mask).bit_count() + 1
        points[node] = values
        distance = np.bitwise_count((values ^ points[node]) & mask)
        cumulative_counts = (
            np.bincount(node * n_bins + distance, minlength=n_bins << depth)
            .reshape(-1, n_bins)
            .cumsum(axis=1)
        )
        radii = (
            np.abs(2 * cumulative_counts - cumulative_counts[:, -1:])
            .argmin(axis=1)
            .astype(np.int8)
        )
        levels.append(TreeLevel(mask, points, radii))
        node = 2 * node + (distance > radii[node])
    return levels, node


def _traverse_tree(
    levels: Sequence[TreeLevel],
    queries: np.ndarray,
    initial_bound: int,
    max_distance: int,
    one_way: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query, candidate leaf, accumulated lower bound on the distance) as parallel arrays.

    When both fingerprints of a pair search the same tree, `one_way` finds the pair from one side only: a query's first
    boundary crossing must be outward. The tiles of a shard build different trees, so they must search both ways.
    """
    max_leaves_per_query = sum(
        math.comb(len(levels), crossings)
        for crossings in range(max_distance - initial_bound + 1)
    )
    batch_size = max(1, VISIT_BATCH_SIZE // max_leaves_per_query)
    for start in range(0, len(queries), batch_size):
        values = queries[start : start + batch_size]
        node = np.zeros(len(values), np.int64)
        lower_bound = np.full(len(values), initial_bound, np.int8)
        for mask, points, radii in levels:
            margin = (
                np.bitwise_count((values ^ points[node]) & mask).view(np.int8)
                - radii[node]
            )
            is_outside = margin > 0
            sibling_bound = lower_bound + np.maximum(margin, 1 - margin)
            may_match = sibling_bound <= max_distance
            crossing_indices = np.flatnonzero(
                may_match & ~(is_outside & (lower_bound == 0)) if one_way else may_match
            )
            node = 2 * node + is_outside
            values = np.append(values, values[crossing_indices])
            node = np.append(node, node[crossing_indices] ^ 1)
            lower_bound = np.append(lower_bound, sibling_bound[crossing_indices])
        yield values, node, lower_bound


def _plan_shards(
    sample: np.ndarray,
    masks: Sequence[np.uint64],
    max_distance: int,
    rows_per_part: float,
) -> ShardPlan:
    levels, shard_ids = _build_tree(sample, masks)
    count_per_shard = partial(np.bincount, minlength=2 ** len(masks))
    member_counts = count_per_shard(shard_ids)
    visits = _traverse_tree(levels, sample, 0, max_distance, one_way=True)
    query_counts = sum(
        (count_per_shard(shard) for _, shard, _ in visits), 0 * member_counts
    )
    return ShardPlan(
        levels,
        *(
            (counts // rows_per_part).astype(np.int64) + 1
            for counts in (member_counts, query_counts)
        ),
    )


def _route_to_shards(
    fingerprints: np.ndarray, plan: ShardPlan, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield member and query batches. The `spent` column is -1 for members and the distance lower bound for queries."""
    for values, shard, lower_bound in _traverse_tree(
        plan.levels, fingerprints, 0, max_distance, one_way=True
    ):
        is_member = lower_bound == 0
        yield _batch_by_tile(
            values[is_member],
            shard[is_member],
            lower_bound[is_member] - 1,
            plan.member_parts,
            plan.query_parts,
        )
        yield _batch_by_tile(
            values, shard, lower_bound, plan.query_parts, plan.member_parts
        )


def _batch_by_tile(
    values: np.ndarray,
    shard: np.ndarray,
    lower_bound: np.ndarray,
    n_parts: np.ndarray,
    n_copies: np.ndarray,
) -> pa.RecordBatch:
    """Group values with the same destination tiles and distance lower bound into one row."""
    # Use Fibonacci hashing because near-duplicates tend to share their low bits.
    part = ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).view(
        np.int64
    ) % n_parts[shard]
    group_key = (shard * n_parts.max() + part) * 128 + lower_bound
    order = np.argsort(group_key)
    boundaries = find_run_boundaries(group_key[order])
    first_indices = order[boundaries[:-1]]
    return pa.record_batch(
        {
            "shard": shard[first_indices],
            "part": part[first_indices],
            "spent": lower_bound[first_indices].astype(np.int64),
            "copies": n_copies[shard[first_indices]],
            "fingerprints": pa.ListArray.from_arrays(
                boundaries.astype(np.int32), values[order].view(np.int64)
            ),
        }
    )


def _search_tile(
    tile: pa.Table, masks: Sequence[np.uint64], max_distance: int
) -> pa.Table:
    def select_fingerprints(lower_bound: int) -> np.ndarray:
        fingerprint_lists = tile["fingerprints"].filter(
            tile["spent"].to_numpy() == lower_bound
        )
        return fingerprint_lists.combine_chunks().flatten().to_numpy().view(np.uint64)

    members = select_fingerprints(-1)
    levels, leaves = _build_tree(members, masks)
    members = members[np.argsort(leaves)]
    leaf_sizes = np.bincount(leaves, minlength=2 ** len(masks))
    leaf_offsets = np.cumsum(leaf_sizes) - leaf_sizes
    edges = np.empty((2, 0), np.uint64)
    compaction_threshold = PAIR_BATCH_SIZE
    for lower_bound in range(max_distance + 1):
        for queries, leaf, _ in _traverse_tree(
            levels, select_fingerprints(lower_bound), lower_bound, max_distance
        ):
            for chunk in chunk_by_size(leaf_sizes[leaf], PAIR_BATCH_SIZE):
                counts = leaf_sizes[leaf[chunk]]
                left = np.repeat(queries[chunk], counts)
                right = members[concat_ranges(leaf_offsets[leaf[chunk]], counts)]
                matches = np.flatnonzero(
                    (np.bitwise_count(left ^ right) <= max_distance) & (left != right)
                )
                if len(matches):
                    edges = np.hstack([edges, [left[matches], right[matches]]])
                if edges.shape[1] > compaction_threshold:
                    edges = _spanning_forest(edges)
                    compaction_threshold = 2 * edges.shape[1] + PAIR_BATCH_SIZE
    return pa.table(
        list(_spanning_forest(edges).view(np.int64)), names=["node", "other"]
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.view(np.int64).ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[root]
    return np.array([nodes[is_non_root], nodes[root][is_non_root]]).view(np.uint64)
