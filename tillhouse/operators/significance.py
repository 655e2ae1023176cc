"""Test whether differences in run metrics between layouts are statistically significant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tillhouse.operators.ordered import Sequences
from tillhouse.operators.scoring import COMPARED_MEASURES
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources.scratch import materialize

# Critical value for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

_SAMPLE_KEYS = ["scale_gb", "measure"]
_PAIR_KEYS = [*_SAMPLE_KEYS, "layout_a", "layout_b"]


def layout_significance(runs: DataFrame) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test for each pair of layouts, per scale and measure.

    The test is rank-based, so it is robust to outliers. `share_greater` is the probability that a `layout_a` run has
    the greater value, with ties counted as half. `z` is null if all values are equal. To avoid a pairwise join, runs
    are counted per value, and a running total ordered by value gives the other layout's number of lower-valued runs.
    """
    valid_runs = runs.dropna(subset=["layout", "scale_gb"])
    unpivoted = valid_runs.unpivot(
        ["scale_gb", "layout"], list(COMPARED_MEASURES), "measure", "value"
    )
    value_counts = materialize(
        unpivoted.filter(col("value").isNotNull())
        .groupBy(*_SAMPLE_KEYS, "layout", "value")
        .count()
    )
    other_layouts = materialize(
        value_counts.select(*_SAMPLE_KEYS, col("layout").alias("rival")).distinct()
    )

    pair_cols = least("layout", "rival").alias("layout_a"), greatest(
        "layout", "rival"
    ).alias("layout_b")
    pair_counts = materialize(
        value_counts.join(broadcast_if_small(other_layouts), _SAMPLE_KEYS)
        .filter(col("layout") != col("rival"))
        .groupBy(*_SAMPLE_KEYS, *pair_cols, "value")
        .agg(
            expr("sum(if(layout < rival, count, 0)) AS a"),
            expr("sum(if(layout > rival, count, 0)) AS b"),
        )
    )
    cumulative_counts = Sequences(_PAIR_KEYS, ["value"]).calculate(
        pair_counts,
        lambda df, sequences: sequences.with_running(df, "b_below", F.sum, col("b")),
    )

    tie_size = (col("a") + col("b")).cast("double")
    totals = cumulative_counts.groupBy(_PAIR_KEYS).agg(
        F.sum("a").alias("runs_a"),
        F.sum("b").alias("runs_b"),
        F.sum(col("a") * (coalesce("b_below", lit(0)) + col("b") / 2)).alias("wins"),
        F.sum(tie_size * tie_size * tie_size - tie_size).alias("ties"),
        count("*").alias("distinct_values"),
    )
    n_a = col("runs_a").cast("double")
    n_b = col("runs_b").cast("double")
    n = n_a + n_b
    share_greater = col("wins") / (n_a * n_b)
    variance_factor = n + 1 - col("ties") / (n * (n - 1))
    z = when(
        col("distinct_values") > 1,
        (share_greater - 0.5) * sqrt(12 * n_a * n_b / variance_factor),
    )
    result_cols = {
        "share_greater": share_greater,
        "z": z,
        "differs": coalesce(F.abs(z) > CRITICAL_Z, lit(False)),
    }
    return totals.withColumns(result_cols).select(
        *_PAIR_KEYS, "runs_a", "runs_b", *result_cols
    )
