"""Bulk-synchronous best-fit packing of token pieces into training sequences.

Each superstep assigns many pieces in parallel:

1. Open new empty sequences, using a lower bound on the number the pending pieces need.
2. Range-sort the pending pieces together with the gaps (free capacity) of the open sequences, largest first.
3. Scan in that order and assign each piece to the smallest free gap that fits it. When pieces compete for the
   same gap, the first by rank gets it and the next falls back to the next smallest gap.
4. Subtract the assigned sizes from the gaps, and repeat with the unassigned pieces.

The loop shuffles only ids and sizes, and collects only per-size counts to the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.expressions import row_struct
from tillhouse.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
ROW_BITS = 33


def pack_best_fit(
    pieces: DataFrame, capacity: int = 4096, slack: float = 0.0005
) -> DataFrame:
    """Pack pieces into sequences, adding `sequence_id` and `offset`. Raise if a `length` is not from 1 to `capacity`.

    Every row, including duplicates, is assigned exactly once, and pieces are contiguous within a sequence. Ties on
    length are broken by read order. The final superstep may open extra sequences, up to a `slack` fraction of those
    already open, to avoid a long tail of supersteps that each assign only a few small pieces.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        pieces.select(monotonically_increasing_id().alias("id"), row_struct())
    )
    is_piece = col("is_piece")
    null_sequence_id = lit(None).cast("long").alias("sequence_id")
    state = indexed.select(
        lit(True).alias("is_piece"), "id", col("row.length").cast("long").alias("size")
    )
    step_results = [state.select("*", null_sequence_id)]
    n_sequences = 0
    while True:
        piece_counts, gap_counts = _count_sizes(state, capacity)
        if not piece_counts.any():
            break
        n_new = _estimate_new_sequences(
            piece_counts, gap_counts, spare=int(slack * n_sequences)
        )
        new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
            lit(False), "id", lit(capacity).cast("long")
        )
        gap_counts[capacity] += n_new
        n_sequences += n_new
        step_results.append(
            materialize(
                _match_pieces_to_gaps(
                    _split_gaps(state.union(new_gaps), piece_counts, gap_counts)
                )
            )
        )
        state = step_results[-1].filter(col("sequence_id").isNull()).drop("sequence_id")

    assigned = reduce(DataFrame.union, step_results).filter(
        is_piece & col("sequence_id").isNotNull()
    )
    end_offset = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "id")
    )
    assignments = assigned.select(
        "id", "sequence_id", (end_offset - col("size")).alias("offset")
    )
    return indexed.join(assignments.hint("shuffle_hash"), "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _count_sizes(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return size histograms of the pending pieces and of the gaps."""
    size_bucket = when(col("size").between(1, capacity), col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in (
        state.groupBy("is_piece", size_bucket).count().collect()
    ):
        counts[int(is_piece), size] = count
    gap_counts, piece_counts = counts
    if piece_counts[0]:
        raise ValueError(
            f"{piece_counts[0]} pieces do not have a length from 1 to {capacity}."
        )
    return piece_counts, gap_counts


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _estimate_new_sequences(
    piece_counts: np.ndarray, gap_counts: np.ndarray, spare: int
) -> int:
    """Return a lower bound on the new sequences needed, or enough for all pieces if that is at most `spare` more.

    Pieces of at least a given length fit only in gaps at least that large, which gives one bound by token count and
    another by piece count.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    lengths = np.flatnonzero(piece_counts)
    n_pieces = _suffix_sums(piece_counts)
    n_gaps = _suffix_sums(gap_counts)
    free_slots = np.array([n_gaps[length::length].sum() for length in lengths])
    token_bound = -(
        -_suffix_sums((piece_counts - gap_counts) * sizes).max() // capacity
    )
    count_bound = (-(-(n_pieces[lengths] - free_slots) // (capacity // lengths))).max()
    lower_bound = max(0, token_bound, count_bound)
    upper_bound = -(-(piece_counts.sum() - free_slots[-1]) // (capacity // lengths[-1]))
    return int(
        upper_bound if lower_bound < upper_bound <= lower_bound + spare else lower_bound
    )


def _split_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Drop gaps too small for any pending piece, and split those that fit the longest piece more than once.

    This lets a sequence receive many short pieces in one superstep. The number of pending pieces caps the splitting.
    """
    min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    max_parts = (
        int(
            np.searchsorted(
                np.cumsum(_suffix_sums(gap_counts)[max_length::max_length]),
                piece_counts.sum(),
            )
        )
        + 1
    )
    n_parts = greatest(
        lit(1), least(floor(col("size") / max_length), lit(max_parts))
    ).cast("int")
    remainder = col("size") - (n_parts - 1) * max_length
    sizes = array_append(
        array_repeat(lit(max_length).cast("long"), n_parts - 1), remainder
    )
    return state.filter(col("size") >= min_length).withColumn("size", explode(sizes))


def _match_pieces_to_gaps(entries: DataFrame) -> DataFrame:
    """Assign each piece the `sequence_id` of its matched gap, if any, and compute each sequence's remaining capacity.

    In descending size order, each gap is pushed onto a stack and each piece pops the top one, so a piece matches the
    previous entry at the same stack height. Heights are a prefix sum, so all matches are computed in parallel. Each
    height occurs at most twice per size, so many pieces of equal length do not cause skew.
    """
    sort_cols = desc("size"), "is_piece", "id"
    ordered = entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranked = materialize(ordered.withColumn("rank", monotonically_increasing_id()))
    ranked = ranked.withColumn("part", shiftright("rank", ROW_BITS))

    run_keys = ["part", "size", "is_piece"]
    # Safe to collect: there are at most two runs per size, plus one per partition.
    runs = (
        ranked.groupBy(run_keys)
        .agg(F.min("rank").alias("first"), F.count("*").alias("n"))
        .toArrow()
        .sort_by("first")
    )
    deltas = np.where(runs["is_piece"].to_numpy(), -1, 1) * runs["n"].to_numpy()
    base_heights = entries.sparkSession.createDataFrame(
        runs.append_column("base", pa.array(np.cumsum(deltas) - deltas))
    )

    is_piece = col("is_piece")
    run_offset = col("rank") - col("first")
    height_window = Window.partitionBy("height").orderBy("rank")
    matched = (
        ranked.join(broadcast(base_heights), run_keys)
        .withColumn(
            "height",
            col("base") + when(is_piece, -run_offset).otherwise(run_offset + 1),
        )
        .withColumns(
            {
                "gap": lag("id").over(height_window),
                "taken": lead("size", 1, 0).over(height_window),
            }
        )
    )
    return matched.groupBy("is_piece", "id").agg(
        F.sum(col("size") - when(is_piece, 0).otherwise(col("taken"))).alias("size"),
        F.max(when(is_piece, col("gap"))).alias("sequence_id"),
    )
