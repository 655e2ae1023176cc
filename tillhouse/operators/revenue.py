"""Revenue queries over the wide (denormalized) columns, independent of the underlying layout.

All queries use map-side partial aggregation, so only group totals are shuffled, regardless of skew.
Monetary amounts are summed exactly. String keys are matched exactly, and null forms its own group.

The eight standard queries accept either individual sales or totals at a finer grain (see `totals_by`).
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    grouping,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.money import sum_amounts, sum_totals
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.frames import join_groups
from tillhouse.schemas import AMOUNT_TYPE, TOTAL_TYPE

# Parameters of the standard queries.
REPORT_YEAR = 2023
MEAN_AMOUNT_THRESHOLD = 500
TOP_N = 10

ROLLUP_GRAINS = {
    "total": (),
    "year": ("year",),
    "month": ("year", "month"),
    "category": ("product_category",),
    "year_category": ("year", "product_category"),
    "month_category": ("year", "month", "product_category"),
}


def totals_by(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `sales`, `revenue` and `max_amount` per group, from individual sales or finer-grained totals.

    Spark prunes any aggregates that are not used downstream. Supports streaming input.
    """
    if "amount" in df.columns:
        return df.groupBy(*keys).agg(*sale_aggregates(), _max_amount("amount"))
    return df.groupBy(*keys).agg(*rollup_aggregates(), _max_amount("max_amount"))


def sales_count(wide: DataFrame) -> DataFrame:
    """Return the number of sales as a single row."""
    return totals_by(wide).select(col("sales").alias("sales_count"))


def revenue_for_year(wide: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return a year's revenue as a single row. Partition pruning applies if the table is partitioned by year."""
    return totals_by(wide.filter(col("year") == year)).select(
        lit(year).alias("year"), "revenue"
    )


def max_sale_amount(wide: DataFrame) -> DataFrame:
    """Return the maximum sale amount as a single row, or zero if there are no sales."""
    return totals_by(wide).select("max_amount")


def revenue_by_category(wide: DataFrame) -> DataFrame:
    """Return revenue per product category."""
    return totals_by(wide, "product_category").select("product_category", "revenue")


def revenue_by_month(wide: DataFrame) -> DataFrame:
    """Return revenue for each calendar month with sales, in chronological order."""
    return (
        totals_by(wide, "year", "month")
        .select("year", "month", "revenue")
        .orderBy("year", "month")
    )


def cities_above_threshold(
    wide: DataFrame, threshold: Decimal | float = MEAN_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return cities whose mean amount is strictly above the threshold, comparing exact sums instead of dividing."""
    cities_df = totals_by(wide, "customer_city").filter(
        col("revenue") - col("sales") * Decimal(str(threshold)) > 0
    )
    return cities_df.select(
        "customer_city", safe_divide("revenue", "sales").alias("mean_amount")
    )


def top_year_categories(wide: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the overall top (year, category) pairs in descending order of revenue."""
    return rank_year_categories(totals_by(wide, "year", "product_category"), places)


def rank_year_categories(totals_df: DataFrame, places: int = TOP_N) -> DataFrame:
    """Rank the top totals by revenue, starting at 1. Break ties by ascending year, then category, nulls last."""
    sort_order = [
        desc("revenue"),
        asc_nulls_last("year"),
        asc_nulls_last("product_category"),
    ]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        totals_df.orderBy(*sort_order)
        .limit(places)
        .select(rank, "year", "product_category", "revenue")
    )


def revenue_year_over_year(wide: DataFrame) -> DataFrame:
    """Return the change in revenue from the previous calendar year, where both years have sales.

    Each total is emitted for its own year and, negated, for the next year, so the sales are scanned once
    rather than twice as in a self-join.
    """
    yearly_df = totals_by(wide.filter(col("year").isNotNull()), "year")
    entries_df = yearly_df.selectExpr(
        "stack(2, year, revenue, year + 1, -revenue) AS (year, entry)"
    )
    deltas_df = entries_df.groupBy("year").agg(
        sum_totals("entry").alias("revenue_delta"), count("*").alias("years")
    )
    return deltas_df.filter("years = 2").select(
        "year", (col("year") - 1).alias("previous_year"), "revenue_delta"
    )


def sale_aggregates() -> list[Column]:
    """Return the `sales` and `revenue` aggregate expressions for individual sales."""
    return [count("*").alias("sales"), sum_amounts().alias("revenue")]


def rollup_aggregates() -> list[Column]:
    """Return the `sales` and `revenue` aggregate expressions for pre-aggregated totals or their deltas."""
    return [
        expr("coalesce(sum(sales), 0) AS sales"),
        sum_totals("revenue").alias("revenue"),
    ]


def month_category_totals(wide: DataFrame) -> DataFrame:
    """Aggregate sales, revenue and maximum amount per year, month and category. Supports streaming input."""
    return totals_by(wide, *ROLLUP_GRAINS["month_category"])


def standard_totals(wide: DataFrame) -> DataFrame:
    """Pre-aggregate for all standard queries in one scan: by month and category, and by city (flagged `by_city`)."""
    monthly_keys = ROLLUP_GRAINS["month_category"]
    grouped = wide.groupingSets(
        [monthly_keys, ["customer_city"]], *monthly_keys, "customer_city"
    )
    return grouped.agg(
        (grouping("customer_city") == 0).alias("by_city"),
        *sale_aggregates(),
        _max_amount("amount"),
    )


def revenue_rollup(wide: DataFrame) -> DataFrame:
    """Aggregate sales, revenue and maximum amount at every grain in `ROLLUP_GRAINS`.

    The grand total row is always present. Coarser grains are rolled up from the finest totals, so
    individual sales are not duplicated for each grain.
    """
    keys = ROLLUP_GRAINS["month_category"]
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            *(when(lit(key in grain_keys), col(key)).alias(key) for key in keys),
        )
        for grain, grain_keys in ROLLUP_GRAINS.items()
    ]
    exploded_df = month_category_totals(wide).select(
        inline(array(*grain_structs)), "sales", "revenue", "max_amount"
    )
    zero_total_df = wide.sparkSession.sql("SELECT 'total' AS grain, 0L AS sales")
    return totals_by(
        exploded_df.unionByName(zero_total_df, allowMissingColumns=True), "grain", *keys
    )


def category_year_over_year(wide: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous calendar year."""
    year_window = Window.partitionBy("product_category", "month").orderBy("year")
    monthly_df = wide.groupBy("product_category", "year", "month").agg(
        sum_amounts().alias("revenue")
    )
    lagged_df = monthly_df.withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "previous_revenue": lag("revenue").over(year_window),
        }
    )
    delta = (col("revenue") - col("previous_revenue")).cast(TOTAL_TYPE)
    return (
        lagged_df.filter(col("previous_year") == col("year") - 1)
        .drop("previous_year")
        .withColumns(
            {"revenue_delta": delta, "growth": safe_divide(delta, "previous_revenue")}
        )
    )


def top_customers_per_city(
    sales: DataFrame, customers: DataFrame, places: int = TOP_N
) -> DataFrame:
    """Return each city's top customers by revenue, with their share of the city's revenue.

    Sales are aggregated per customer before the join. Spark also applies the rank limit on the map
    side, so a large city shuffles at most `places` rows per task to its window partition.
    """
    customer_totals_df = (
        sales.groupBy("customer_id")
        .agg(sum_amounts().alias("revenue"))
        .join(customers, "customer_id")
    )
    rank_window = Window.partitionBy("customer_city").orderBy(
        desc("revenue"), "customer_id"
    )
    top_customers_df = customer_totals_df.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    city_totals_df = customer_totals_df.groupBy("customer_city").agg(
        F.sum("revenue").alias("city_revenue")
    )
    share = safe_divide("revenue", "city_revenue").alias("city_share")
    return join_groups(top_customers_df, city_totals_df, ["customer_city"]).select(
        "customer_city", "place", "customer_id", "customer_name", "revenue", share
    )


def _max_amount(amount_col: str) -> Column:
    return expr(
        f"cast(coalesce(max({amount_col}), 0) AS {AMOUNT_TYPE.simpleString()}) AS max_amount"
    )


class StandardQuery(NamedTuple):
    """A query in the standard suite, its difficulty class, and the `standard_totals` grouping set it can run on."""

    query_class: str
    answer: Callable[[DataFrame], DataFrame]
    by_city: bool = False


STANDARD_QUERIES = {
    "sales_count": StandardQuery("simple", sales_count),
    "revenue_for_year": StandardQuery("simple", revenue_for_year),
    "max_sale_amount": StandardQuery("simple", max_sale_amount),
    "revenue_by_category": StandardQuery("medium", revenue_by_category),
    "revenue_by_month": StandardQuery("medium", revenue_by_month),
    "cities_above_threshold": StandardQuery(
        "medium", cities_above_threshold, by_city=True
    ),
    "top_year_categories": StandardQuery("complex", top_year_categories),
    "revenue_year_over_year": StandardQuery("complex", revenue_year_over_year),
}
QUERY_CLASSES = ("simple", "medium", "complex")
