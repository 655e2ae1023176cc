"""Operators for sale versions: the exported fact row and its subsequent updates.

The current version is the accepted update with the latest `issued_at`, with ties broken by the highest
`update_id`, or the fact row if there is none. Fact rows that share a `sale_id` are duplicates. Most sales have
a single row and no updates, so they are split off by id and skip version resolution. To handle skew, the versions
of a hot key are never shuffled to a single task: they are either aggregated map-side or windowed in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.money import sum_amounts
from tillhouse.functions.numbers import as_column
from tillhouse.functions.times import epoch_seconds
from tillhouse.operators.denormalize import matched_sales, screen_sales
from tillhouse.operators.id_sets import IdSet, build_id_bitmap, build_duplicate_bitmap
from tillhouse.operators.ordered import Sequences
from tillhouse.schemas import SALE_COLUMNS, TOTAL_TYPE
from tillhouse.sources.inputs import Dimensions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import REJECTION_COLUMN

# The `update_ts` of a row that has never been updated.
DEFAULT_UPDATE_TS = 0.0

_SALE_VALUE_COLUMNS = SALE_COLUMNS[1:]


def with_fact_version(facts: DataFrame) -> DataFrame:
    """Add the version columns `update_ts` and `update_id` to fact rows."""
    return facts.withColumns(
        {"update_ts": lit(DEFAULT_UPDATE_TS), "update_id": lit(None).cast("long")}
    )


def with_update_version(updates: DataFrame) -> DataFrame:
    """Replace the updates' `issued_at` with the version column `update_ts`."""
    return updates.withColumn("update_ts", epoch_seconds("issued_at")).drop("issued_at")


def union_batches(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Union facts and updates as versioned rows, keeping duplicates. Update-only columns are null for facts."""
    return with_fact_version(facts).unionByName(
        with_update_version(updates), allowMissingColumns=True
    )


def version_order(update_ts: Column | str = "update_ts") -> Column:
    """Return a sort key that is greater for newer versions. Updates sort after fact rows regardless of timestamp."""
    update_ts = as_column(update_ts)
    update_id = col("update_id")
    is_update = update_id.isNotNull() | (update_ts != DEFAULT_UPDATE_TS)
    return struct(
        is_update.alias("is_update"),
        update_ts.alias("update_ts"),
        update_id.alias("update_id"),
    )


def latest_versions(versions: DataFrame, order: Column | None = None) -> DataFrame:
    """Return the latest version of each sale by `order`, which defaults to `version_order`."""
    value_struct = struct(*(name for name in versions.columns if name != "sale_id"))
    latest_values = max_by(value_struct, version_order() if order is None else order)
    return (
        versions.groupBy("sale_id")
        .agg(latest_values.alias("newest"))
        .select("sale_id", "newest.*")
    )


def distinct_sales(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by `sale_id`. If the duplicate ids can be broadcast, only their rows are shuffled."""
    duplicate_ids = IdSet(build_duplicate_bitmap(facts))
    if not duplicate_ids.is_broadcast:
        return facts.dropDuplicates(["sale_id"])
    return duplicate_ids.drop(facts).unionByName(
        duplicate_ids.keep(facts).dropDuplicates(["sale_id"])
    )


def first_versions(
    facts: DataFrame, dimensions: Dimensions, only: IdSet | None = None
) -> DataFrame:
    """Return deduplicated, accepted fact rows with category, year and month, limited to the ids in `only` if given."""
    deduplicated = (
        distinct_sales(facts)
        if only is None
        else only.keep(facts).dropDuplicates(["sale_id"])
    )
    return matched_sales(deduplicated, dimensions)


def append_inflation(
    facts: DataFrame, updates: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Compare the yearly row counts and revenue of an append-only load with those of the current versions."""
    changed_or_duplicate_ids = IdSet(
        build_id_bitmap(updates), build_duplicate_bitmap(facts)
    )
    accepted = matched_sales(
        union_batches(changed_or_duplicate_ids.keep(facts), updates), dimensions
    )
    versions = materialize(
        accepted.select("sale_id", "update_ts", "update_id", "year", "amount")
    )
    amounts = (
        matched_sales(changed_or_duplicate_ids.drop(facts), dimensions)
        .selectExpr("year", "amount AS appended", "amount AS current")
        .union(versions.selectExpr("year", "amount", "NULL"))
        .union(latest_versions(versions).selectExpr("year", "NULL", "amount"))
    )
    totals = amounts.groupBy("year").agg(
        count("appended").alias("appended_rows"),
        sum_amounts("appended").alias("appended_revenue"),
        count("current").alias("current_rows"),
        sum_amounts("current").alias("current_revenue"),
    )
    return totals.withColumn(
        "excess_revenue",
        (col("appended_revenue") - col("current_revenue")).cast(TOTAL_TYPE),
    )


def change_feed(
    facts: DataFrame, updates: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return each update's change type and its old and new amounts, as if applied in `update_id` order.

    `change_type` is `rejected`, `insert`, `stale`, `unchanged` or `update`. There is no need to replay
    the feed: the state before an update is the latest accepted version among the preceding rows. A fact row
    has neither a timestamp nor an `update_id`, so it sorts first by both.
    """
    is_accepted = col(REJECTION_COLUMN).isNull()
    value_struct = struct(*_SALE_VALUE_COLUMNS)
    version = when(
        is_accepted, struct("issued_at", "update_id", value_struct.alias("content"))
    )
    validated = screen_sales(updates, dimensions).select(
        "update_id", "issued_at", *SALE_COLUMNS, REJECTION_COLUMN
    )
    initial_versions = first_versions(
        facts, dimensions, only=IdSet(build_id_bitmap(updates))
    ).select(*SALE_COLUMNS)
    feed = Sequences(keys=["sale_id"], order=["update_id"]).calculate(
        validated.unionByName(initial_versions, allowMissingColumns=True),
        lambda df, sale: sale.with_running(df, "held", F.max, version),
        counted=updates,
    )

    old_values = col("held.content")
    is_stale = col("held.issued_at") > col("issued_at")
    change_type = (
        when(~is_accepted, "rejected")
        .when(old_values.isNull(), "insert")
        .when(is_stale, "stale")
        .when(old_values == value_struct, "unchanged")
        .otherwise("update")
    )
    return feed.filter(col("update_id").isNotNull()).select(
        "update_id",
        "sale_id",
        change_type.alias("change_type"),
        old_values["amount"].alias("old_amount"),
        when(~is_accepted | is_stale, old_values["amount"])
        .otherwise(col("amount"))
        .alias("new_amount"),
    )


def version_history(
    facts: DataFrame, updates: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build each sale's SCD Type 2 history: one row per change, numbered from 1, valid from `valid_from` to `valid_to`.

    A null bound is open-ended. A fact row has no timestamp, so it sorts before all updates.
    """
    update_versions = (
        matched_sales(updates, dimensions)
        .groupBy("sale_id", col("issued_at").alias("valid_from"))
        .agg(*(max_by(name, "update_id").alias(name) for name in _SALE_VALUE_COLUMNS))
    )
    ids_to_resolve = IdSet(build_id_bitmap(updates), build_duplicate_bitmap(facts))
    initial_versions = first_versions(facts, dimensions, only=ids_to_resolve).select(
        *SALE_COLUMNS
    )
    periods = Sequences(keys=["sale_id"], order=["valid_from"]).calculate(
        initial_versions.unionByName(update_versions, allowMissingColumns=True),
        _validity_periods,
        counted=updates,
    )
    history = periods.unionByName(
        matched_sales(ids_to_resolve.drop(facts), dimensions), allowMissingColumns=True
    )
    version_no = (
        (coalesce("versions_before", lit(0)) + 1).cast("int").alias("version_no")
    )
    return history.select(*SALE_COLUMNS, version_no, "valid_from", "valid_to")


def _validity_periods(versions: DataFrame, sale: Sequences) -> DataFrame:
    value_struct = struct(*_SALE_VALUE_COLUMNS)
    with_previous = sale.with_neighbours(
        versions, lambda window: {"previous": lag(value_struct).over(window)}
    )
    changes = with_previous.filter(~value_struct.eqNullSafe(col("previous"))).drop(
        "previous"
    )
    numbered = sale.with_running(changes, "versions_before", F.sum, lit(1))
    return sale.with_neighbours(
        numbered, lambda window: {"valid_to": lead("valid_from").over(window)}
    )


def as_of(history: DataFrame, timestamp: Column) -> DataFrame:
    """Return the versions in `history` that were valid at `timestamp`."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    return history.filter(
        has_started & (col("valid_to").isNull() | (col("valid_to") > timestamp))
    )


def net_changes(
    existing: DataFrame, updates: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the net change in `sales` and `revenue` per group for each batch of accepted updates.

    `existing` holds versioned rows from before the first batch, and `updates` holds versioned updates with
    their `batch_no`. An update applies only if it is newer than all preceding versions: it is added to its group,
    and the version it replaces is subtracted from the old group. A sale's window holds one row per batch.
    """
    columns = ["sale_id", "update_ts", "update_id", "amount", *group_columns]
    versions = updates.select("batch_no", *columns).unionByName(
        existing.select(*columns), allowMissingColumns=True
    )
    preceding_window = (
        Window.partitionBy("sale_id")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    upserts = (
        versions.groupBy("sale_id", "batch_no")
        .agg(
            F.max(
                struct(version_order().alias("order"), "amount", *group_columns)
            ).alias("new")
        )
        .withColumn("old", F.max("new").over(preceding_window))
        .filter("batch_no IS NOT NULL AND (old IS NULL OR new.order > old.order)")
    )
    deltas = upserts.selectExpr(
        "batch_no", "stack(2, 1, new, -1, old) AS (sign, version)"
    )
    return (
        deltas.filter(col("version").isNotNull())
        .select("batch_no", "sign", "version.*")
        .groupBy("batch_no", *group_columns)
        .agg(
            F.sum("sign").alias("sales"),
            sum_amounts(times=col("sign")).alias("revenue"),
        )
    )
