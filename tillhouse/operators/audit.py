"""Audit the rows that a load would drop or duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.functions.money import sum_amounts, sum_totals
from tillhouse.operators.denormalize import (
    UNKNOWN_FLAGS,
    lookup_dimensions,
    screen_sales,
)
from tillhouse.operators.id_sets import by_word, count_distinct_ids
from tillhouse.sources.inputs import Dimensions
from tillhouse.sources.table import REJECTION_COLUMN


def reconcile_load(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the row count, distinct sales and total amount per year and outcome (`loaded` or the rejection reason)."""
    outcome = coalesce(REJECTION_COLUMN, lit("loaded")).alias("outcome")
    partial_aggregates = by_word(
        screen_sales(sales, dimensions), ["year", outcome]
    ).agg(*_bitmap_word_aggregates())
    return (
        partial_aggregates.groupBy("year", "outcome")
        .agg(*_group_aggregates())
        .withColumnRenamed("revenue", "total_amount")
    )


def orphan_keys(
    facts: DataFrame, updates: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return foreign keys in facts or updates that have no dimension row, with the affected row counts and revenue."""
    combined = facts.select(
        *UNKNOWN_FLAGS, "amount", lit(True).alias("is_fact")
    ).unionByName(
        updates.select(*UNKNOWN_FLAGS, lit(False).alias("is_fact")),
        allowMissingColumns=True,
    )
    missing_id_columns = {
        key.removesuffix("_id"): when(col(flag), col(key))
        for key, flag in UNKNOWN_FLAGS.items()
    }
    return (
        lookup_dimensions(combined, dimensions)
        .filter(" OR ".join(UNKNOWN_FLAGS.values()))
        .withColumns(missing_id_columns)
        .unpivot(
            ["is_fact", "amount"], list(missing_id_columns), "dimension", "missing_id"
        )
        .filter(col("missing_id").isNotNull())
        .groupBy("dimension", "missing_id")
        .agg(
            count_if("is_fact").alias("fact_rows"),
            count_if(~col("is_fact")).alias("update_rows"),
            sum_amounts().alias("fact_amount"),
        )
    )


def monthly_profile(wide_df: DataFrame) -> DataFrame:
    """Return the row count, distinct sales, revenue and date range per month, for before/after table comparisons."""
    partial_aggregates = by_word(wide_df, ["year", "month"]).agg(
        *_bitmap_word_aggregates(),
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
    )
    return partial_aggregates.groupBy("year", "month").agg(
        *_group_aggregates(),
        F.min("first_day").alias("min_date_id"),
        F.max("last_day").alias("max_date_id"),
    )


def _bitmap_word_aggregates() -> list[Column]:
    """Return partial aggregates per bitmap word, avoiding `count_distinct`, which would shuffle one row per sale."""
    return [
        count("*").alias("row_count"),
        count_distinct_ids().alias("distinct_sales"),
        sum_amounts().alias("revenue"),
    ]


def _group_aggregates() -> list[Column]:
    counts = (F.sum(name).alias(name) for name in ("row_count", "distinct_sales"))
    return [*counts, sum_totals("revenue").alias("revenue")]
