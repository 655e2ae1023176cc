"""Infer what is missing from the timing log: which query ran and, for unlabelled rows, its class."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.functions.numbers import is_positive, safe_divide
from tillhouse.operators.frames import join_groups
from tillhouse.operators.latency import SETUP_KEYS, with_setup
from tillhouse.operators.quantiles import values_at_ranks
from tillhouse.operators.revenue import STANDARD_QUERIES
from tillhouse.sources.scratch import materialize

QUERIES_PER_CLASS = Counter(query.query_class for query in STANDARD_QUERIES.values())

_GROUP_KEYS = [*SETUP_KEYS, "query_class"]
_CLUSTER_IDS = range(1, max(QUERIES_PER_CLASS.values()) + 1)

# Maximum number of groups for which centroids are broadcast, at about 100 bytes per group.
BROADCAST_GROUPS = 50_000

# The classifier's bin width on the log duration, and how many bins may be pooled for a majority vote.
# All ratios of two doubles fit in fewer than 24,000 bins, so the model can always be broadcast.
_BIN_WIDTH = 0.125
_BIN_POOL_SIZES = [1, 4, 16]
_MIN_ROWS_PER_BIN = 5


def latency_clusters(
    timings: DataFrame,
    runs: DataFrame,
    iterations: int = 10,
    broadcast_groups: int = BROADCAST_GROUPS,
) -> DataFrame:
    """Estimate the typical latency of each query in a class, per layout and scale.

    Runs k-means on the log durations, with one cluster per query in the class and centroids
    initialized at evenly spaced ranks. All groups are fitted together. Each iteration is one
    scan of two numeric columns and one aggregation that shuffles a row per group.
    """
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, got {iterations}.")
    k_by_class = create_map(
        *(lit(item) for pair in QUERIES_PER_CLASS.items() for item in pair)
    )
    groups_df = materialize(
        runs.select(*SETUP_KEYS)
        .dropna()
        .distinct()
        .select("*", explode(k_by_class).alias("query_class", "k"))
        .withColumn("group_no", monotonically_increasing_id())
    )
    valid_df = with_setup(timings.filter(is_positive("duration_sec")), runs).join(
        groups_df, _GROUP_KEYS
    )
    points = materialize(
        valid_df.select("group_no", "k", log("duration_sec").alias("x"))
    )

    truncate_lineage = (
        _broadcast_copy if groups_df.count() <= broadcast_groups else materialize
    )
    centres = values_at_ranks(points, ["group_no", "k"], "x", _initial_centroid_ranks)
    for _ in range(iterations):
        centres = _update_centroids(
            points,
            truncate_lineage(
                centres.select("group_no", *(f"centre_{j}" for j in _CLUSTER_IDS))
            ),
        )

    stack_args = ", ".join(f"{j}, size_{j}, exp(centre_{j})" for j in _CLUSTER_IDS)
    stack_expr = f"stack({len(_CLUSTER_IDS)}, {stack_args}) AS (cluster_no, executions, typical_sec)"
    return (
        centres.join(groups_df, "group_no")
        .selectExpr(*_GROUP_KEYS, stack_expr)
        .filter("executions > 0")
    )


def _broadcast_copy(centres: DataFrame) -> DataFrame:
    """Broadcast a copy without lineage, so that the query plan does not grow with every iteration."""
    return broadcast(
        centres.sparkSession.createDataFrame(centres.toArrow(), centres.schema)
    )


def _initial_centroid_ranks(n: Column) -> dict[str, Column]:
    """Return the midpoint ranks of k equal-sized slices, or null for cluster IDs above the class's k."""
    k = col("k")
    return {
        f"centre_{j}": when(k >= j, call_function("div", n * (2 * j - 1) - 1, 2 * k))
        for j in _CLUSTER_IDS
    }


def _update_centroids(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Run one k-means iteration. Updating by the mean offset avoids rounding drift in a cluster of equal values."""
    distances = [f"abs(x - centre_{j})" for j in _CLUSTER_IDS]
    when_clauses = " ".join(
        f"WHEN {distance} THEN {j}" for j, distance in zip(_CLUSTER_IDS, distances)
    )
    assigned_df = points.join(centres, "group_no").selectExpr(
        "*", f"CASE least({', '.join(distances)}) {when_clauses} END AS nearest"
    )
    size_exprs = (f"count_if(nearest = {j}) AS size_{j}" for j in _CLUSTER_IDS)
    centroid_exprs = (
        f"max(centre_{j}) + coalesce(avg(if(nearest = {j}, x - centre_{j}, NULL)), 0) AS centre_{j}"
        for j in _CLUSTER_IDS
    )
    return assigned_df.groupBy("group_no").agg(
        *map(expr, [*size_exprs, *centroid_exprs])
    )


class Classification(NamedTuple):
    """Timings with their predicted class, and the accuracy on labelled, held-out rows."""

    timings: DataFrame
    accuracy: float | None


def classify_timings(
    timings: DataFrame, runs: DataFrame, held_out: Column
) -> Classification:
    """Add `held_out` and `predicted_class` to every timing with a positive, finite duration.

    Layout and scale affect all latencies of a run multiplicatively, so each duration is first normalized by
    the geometric mean for its layout and scale. The prediction is the majority training class in the finest
    bin of normalized duration with enough training rows. Held-out and unlabelled rows are excluded from
    training. The model consists of two lookup tables, built by aggregation and applied by joins.
    """
    valid_df = timings.filter(is_positive("duration_sec")).withColumn(
        "held_out", held_out
    )
    features_df = with_setup(valid_df, runs).withColumn("x", log("duration_sec"))
    is_labelled = col("query_class").isNotNull()

    setup_means_df = materialize(
        _mean_log_latency_by_setup(features_df, is_labelled & ~col("held_out"))
    )
    fallback_mean = setup_means_df.agg(avg("level")).scalar()
    normalized = col("x") - coalesce("level", fallback_mean)
    binned_df = join_groups(features_df, setup_means_df, SETUP_KEYS, "left").withColumn(
        "bin", floor(normalized / _BIN_WIDTH)
    )

    grouped = binned_df.filter(is_labelled).groupBy("held_out", "bin", "query_class")
    counts_df = materialize(grouped.agg(count("*").alias("rows")))
    train_df = counts_df.filter("NOT held_out")
    model_df = broadcast(materialize(_predict_class_by_bin(train_df)))
    majority_class = _majority_vote(train_df, []).first()["winner"]

    def predict(df: DataFrame) -> DataFrame:
        return df.join(model_df, "bin", "left").withColumn(
            "predicted_class", coalesce("winner", lit(majority_class))
        )

    correct_count = F.sum(
        when(col("predicted_class") == col("query_class"), col("rows")).otherwise(0)
    )
    (accuracy,) = (
        predict(counts_df.filter("held_out"))
        .agg(safe_divide(correct_count, F.sum("rows")))
        .first()
    )
    return Classification(
        predict(binned_df).select(*valid_df.columns, "predicted_class"), accuracy
    )


def _mean_log_latency_by_setup(df: DataFrame, is_training: Column) -> DataFrame:
    """Return the mean log duration per layout and scale. Without training rows, use the mean of that scale's layouts."""
    means_df = df.groupBy(*SETUP_KEYS).agg(
        avg(when(is_training, col("x"))).alias("level")
    )
    return means_df.withColumn(
        "level", coalesce("level", avg("level").over(Window.partitionBy("scale_gb")))
    )


def _predict_class_by_bin(counts_df: DataFrame) -> DataFrame:
    """Return, for each bin, the majority class of the smallest enclosing pool that has enough rows."""
    exploded_df = counts_df.withColumn("size", explode(lit(_BIN_POOL_SIZES)))
    pooled_df = exploded_df.withColumn("start", expr("bin - pmod(bin, size)"))
    votes_df = _majority_vote(pooled_df, ["size", "start"]).filter(
        col("rows") >= _MIN_ROWS_PER_BIN
    )
    bins_df = votes_df.withColumn(
        "bin", expr("explode(sequence(start, start + size - 1))")
    )
    return bins_df.groupBy("bin").agg(min_by("winner", "size").alias("winner"))


def _majority_vote(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    class_counts_df = counts_df.groupBy(*keys, "query_class").agg(
        F.sum("rows").alias("rows")
    )
    majority_class = max_by("query_class", struct("rows", "query_class"))
    return class_counts_df.groupBy(*keys).agg(
        majority_class.alias("winner"), F.sum("rows").alias("rows")
    )
