"""Single-pass approximate aggregations using sampling and fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    when,
)

from tillhouse.functions.money import sum_amounts
from tillhouse.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, bernoulli_sample
from tillhouse.schemas import DIMENSION_IDS, TOTAL_TYPE

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. This many
# counters per possible heavy hitter keep the error below a quarter of the requested share.
_COUNTERS_PER_KEY = 20


def distinct_customers(wide_sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct customers per month, per year and in total.

    A HyperLogLog sketch is built for each month, and those sketches are merged for the years and the total.
    """
    monthly_sketches = wide_sales.groupBy("year", "month").agg(
        count("*").alias("sales"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
    )
    grain = (
        when(grouping("year") == 1, "total")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    rollup_df = monthly_sketches.rollup("year", "month").agg(
        grain.alias("grain"),
        F.sum("sales").alias("sales"),
        hll_union_agg("sketch").alias("sketch"),
    )
    # Union each sketch with itself, because an unmerged sketch uses an estimator that depends on input order.
    customer_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return rollup_df.select(
        "grain", "year", "month", "sales", customer_count.alias("customers")
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = tuple(DIMENSION_IDS.values()),
    min_share: float = 0.002,
) -> DataFrame:
    """Find the values in each column, including null, that account for at least `min_share` of the rows.

    All such values are reported, and none below half that share. Only the sketches are shuffled,
    regardless of cardinality.
    """
    max_keys = math.ceil(1 / min_share)
    sketches = df.agg(
        count("*").alias("total_rows"),
        *(
            expr(
                f"approx_top_k(`{name}`, {2 * max_keys}, {_COUNTERS_PER_KEY * max_keys})"
            ).alias(name)
            for name in columns
        ),
    )
    candidates = sketches.unpivot(
        "total_rows", list(columns), "column_name", "keys"
    ).select(
        "column_name", inline("keys").alias("key_value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * (0.75 * min_share)
    )


def revenue_from_sample(
    wide_sales: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate revenue per year and category by scaling up a seeded sample.

    The sample is a filter on `sale_id`, which Spark pushes below any joins that produce `wide_sales`.
    """
    estimate = (sum_amounts() / Decimal(str(fraction))).cast(TOTAL_TYPE)
    return (
        bernoulli_sample(wide_sales, "sale_id", fraction, seed)
        .groupBy("year", "product_category")
        .agg(count("*").alias("sampled_rows"), estimate.alias("estimated_revenue"))
    )
