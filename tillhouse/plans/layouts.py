"""Three storage layouts for the same warehouse, all read through a common wide view.

* `star`: one fully denormalized table.
* `normalized`: a fact table and the three source dimensions, unchanged.
* `snowflake`: like `normalized`, with cities, categories and months moved to lookup tables.

The fact table keeps its partition columns in every layout, so year filters always get partition pruning.
It is committed last and pins the matching versions of the other tables, so a reload switches
all tables atomically.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    first,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.operators.conform import is_conforming
from tillhouse.operators.denormalize import (
    INVALID,
    UNKNOWN_FLAGS,
    lookup_dimensions,
    require_unique_ids,
)
from tillhouse.operators.frames import join_groups
from tillhouse.operators.revenue import sale_aggregates
from tillhouse.plans.appends import IncrementalReport, append_and_report
from tillhouse.plans.loads import (
    UNMATCHED,
    YEARLY_STORAGE,
    LoadReport,
    repartition_for_sort,
    validate_for_storage,
    store_and_report,
)
from tillhouse.schemas import DIMENSION_IDS, WIDE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sizes import broadcast_if_small, shuffle_tasks
from tillhouse.sources.inputs import Dimensions, Source
from tillhouse.sources.table import REJECTION_COLUMN, StorageSpec, Table

LAYOUTS = ("star", "snowflake", "normalized")
LOAD_TYPES = ("full", "incremental")
FACTS = "sales"


class Lookup(NamedTuple):
    """Columns that the snowflake layout moves out of a dimension, and the surrogate key that replaces them."""

    dimension: str
    key: str
    columns: tuple[str, ...]


LOOKUPS = {
    "cities": Lookup("customers", "city_id", ("customer_city",)),
    "categories": Lookup("products", "category_id", ("product_category",)),
    "months": Lookup("dates", "month_id", ("year", "month")),
}

_HASH_BITS = 47


def load_layout(
    source: Source,
    target: str,
    scale_gb: float | None = None,
    load_type: str = "full",
    layout: str = "star",
) -> LoadReport | IncrementalReport:
    """Run a full or incremental load of one warehouse layout. Each layout has its own folder under `target`."""
    if load_type not in LOAD_TYPES:
        raise ValueError(
            f"The load type must be one of {LOAD_TYPES}, got {load_type!r}."
        )
    if load_type == "full":
        return store_layout(source, f"{target}/{layout}", layout, scale_gb=scale_gb)
    return append_to_layout(source, f"{target}/{layout}")


def store_layout(
    source: Source,
    folder: str,
    layout: str,
    storage: StorageSpec = YEARLY_STORAGE,
    keep_unmatched: bool = False,
    scale_gb: float | None = None,
) -> LoadReport:
    """Recreate all tables of a layout in `folder`. Invalid sales are quarantined alongside the fact table.

    With `keep_unmatched`, the view also includes valid sales with unmatched dimension keys, with null attributes.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"The layout must be one of {LAYOUTS}, got {layout!r}.")
    start_time = time.perf_counter()
    spark = source.sales.sparkSession
    require_unique_ids(source.dimensions)
    dimension_dfs = _dimension_and_lookup_rows(source.dimensions, layout, {})

    def recreate_table(name: str) -> int:
        return (
            Table(spark, f"{folder}/{name}", StorageSpec(codec=storage.codec))
            .recreate(dimension_dfs[name])
            .number
        )

    versions = dict(
        zip(
            dimension_dfs,
            run_concurrently(
                spark, [partial(recreate_table, name) for name in dimension_dfs]
            ),
        )
    )
    properties = {
        "layout": layout,
        "tables": versions,
        "join": "left" if keep_unmatched else "inner",
    }
    fact_table = Table(spark, f"{folder}/{FACTS}", storage)
    fact_df = _fact_rows(source, layout, storage, keep_unmatched)
    return store_and_report(
        partial(fact_table.recreate, unstored=[UNMATCHED]),
        fact_df,
        scale_gb,
        start_time,
        layout,
        properties,
    )


def append_to_layout(
    source: Source, folder: str, update_ts: float | None = None
) -> IncrementalReport:
    """Append timestamped sales or updates to the layout in `folder`, preserving existing sales, attributes and lookup keys.

    New dimension ids and lookup values are inserted into their tables and become visible atomically with the sales.
    """
    start_time = time.perf_counter()
    spark = source.sales.sparkSession
    require_unique_ids(source.dimensions)
    fact_table = Table(spark, f"{folder}/{FACTS}")
    version = fact_table.version()
    layout = version.properties["layout"]
    pinned_versions = version.properties["tables"]
    tables = {
        name: Table(spark, f"{folder}/{name}", StorageSpec(codec=version.storage.codec))
        for name in pinned_versions
    }
    existing = {
        name: table.read(pinned_versions[name]) for name, table in tables.items()
    }
    new_rows = _dimension_and_lookup_rows(source.dimensions, layout, existing)

    def insert_new_rows(name: str) -> int:
        if new_rows[name].isEmpty():
            return pinned_versions[name]
        return tables[name].recreate(existing[name].unionByName(new_rows[name])).number

    new_versions = dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(insert_new_rows, name) for name in tables]
            ),
        )
    )
    fact_df = _fact_rows(
        source,
        layout,
        version.storage,
        keep_unmatched=version.properties["join"] == "left",
    )
    return append_and_report(
        fact_table, fact_df, update_ts, start_time, layout, {"tables": new_versions}
    )


def wide_view(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a denormalized view of any layout in `folder`, with the eleven wide columns and any `extra_columns`.

    Each lookup is joined to its dimension first, so the facts need three joins instead of six. If the view keeps
    unmatched sales, Spark eliminates the joins to dimensions that a query does not reference.
    """
    fact_table = Table(spark, f"{folder}/{FACTS}")
    version = fact_table.version()
    view, pinned_versions, join_type = (
        fact_table.read(version.number),
        version.properties["tables"],
        version.properties["join"],
    )
    tables = {
        name: Table(spark, f"{folder}/{name}").read(version_no)
        for name, version_no in pinned_versions.items()
    }
    for key, dimension in _denormalized_dimensions(tables):
        attributes = dimension.select(
            key, *(column for column in dimension.columns if column not in view.columns)
        )
        view = view.join(
            (
                _with_uniqueness_hint(attributes, key)
                if join_type == "left"
                else attributes
            ),
            key,
            join_type,
        )
    return view.select(*WIDE_COLUMNS, *extra_columns)


def open_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Read denormalized sales from `path`, which can be a wide table or a layout folder."""
    table = Table(spark, path)
    return table.read() if table.exists() else wide_view(spark, path)


def create_view(spark: SparkSession, path: str, name: str = "sales") -> None:
    """Register the result of `open_warehouse` as a temporary view."""
    open_warehouse(spark, path).createOrReplaceTempView(name)


def layout_tables(spark: SparkSession, folder: str) -> list[Table]:
    """Return all tables of the layout in `folder`, with the fact table first."""
    fact_table = Table(spark, f"{folder}/{FACTS}")
    return [
        fact_table,
        *(
            Table(spark, f"{folder}/{name}")
            for name in fact_table.properties()["tables"]
        ),
    ]


def build_lookup_table(
    dimension: DataFrame,
    lookup: Lookup,
    existing: DataFrame | None = None,
    hash_bits: int = _HASH_BITS,
) -> DataFrame:
    """Return the distinct lookup values missing from `existing`, including null, each with a unique surrogate key.

    The key combines a hash of the value with its rank among values that share the hash, existing values first.
    This avoids global row numbering, is deterministic across runs, and keeps keys unique despite hash collisions.
    """
    values = dimension.select(lit(None).cast("long").alias(lookup.key), *lookup.columns)
    values = values if existing is None else values.unionByName(existing)
    distinct_values = values.groupBy(*lookup.columns).agg(
        F.max(lookup.key).alias("stored_key")
    )
    value_hash = shiftrightunsigned(xxhash64(*lookup.columns), 64 - hash_bits)
    rank = row_number().over(
        Window.partitionBy(value_hash).orderBy(
            asc_nulls_last("stored_key"), *lookup.columns
        )
    )
    keyed = distinct_values.withColumn(
        lookup.key, shiftleft(value_hash, 63 - hash_bits) + rank
    )
    return keyed.filter(col("stored_key").isNull()).select(lookup.key, *lookup.columns)


def aggregate_layout_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the same aggregates per year and category for each layout's view, exercising all of its tables."""
    aggregates = (
        view.groupBy(lit(layout).alias("layout"), "year", "product_category").agg(
            *sale_aggregates(),
            F.max("amount").alias("max_amount"),
            count_distinct("customer_city").alias("cities"),
            count_distinct("month").alias("months"),
        )
        for layout, view in views.items()
    )
    return reduce(DataFrame.union, aggregates)


def find_layout_mismatches(
    aggregates: DataFrame, layout_count: int = len(LAYOUTS)
) -> DataFrame:
    """Return the year and category pairs whose aggregates do not match across all layouts."""
    match_counts = aggregates.groupBy(
        *(name for name in aggregates.columns if name != "layout")
    ).count()
    return (
        match_counts.filter(col("count") < layout_count)
        .select("year", "product_category")
        .distinct()
    )


def _denormalized_dimensions(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (join key, dimension) for each dimension table, joined to its lookup table if it has one."""
    for name, lookup in LOOKUPS.items():
        key = DIMENSION_IDS[lookup.dimension]
        dimension = tables.get(lookup.dimension)
        if name in tables:
            yield key, broadcast_if_small(
                dimension.join(tables[name], lookup.key), [dimension, tables[name]]
            )
        elif dimension is not None:
            yield key, broadcast_if_small(dimension)


def _with_uniqueness_hint(dimension: DataFrame, key: str) -> DataFrame:
    """Aggregate by `key` so the optimizer knows it is unique. Every load validates uniqueness, so no rows change.

    A left join on a unique key preserves the row count, so Spark can eliminate it when no dimension column is used.
    Coalescing gives the join its own shuffle, which is required to split a hot key's skewed partition.
    """
    attributes = (
        first(column).alias(column) for column in dimension.columns if column != key
    )
    deduplicated = (
        dimension.groupBy(key).agg(*attributes)
        if len(dimension.columns) > 1
        else dimension.distinct()
    )
    return deduplicated.coalesce(shuffle_tasks(dimension.sparkSession))


def _fact_rows(
    source: Source, layout: str, storage: StorageSpec, keep_unmatched: bool
) -> DataFrame:
    """Build a layout's fact rows. Narrow fact tables store every valid sale and defer dimension matching to the view."""
    if layout == "star":
        return validate_for_storage(source, storage, keep_unmatched)
    fact_cols = [
        *source.sales.columns,
        *storage.partition_by,
        when(~is_conforming(), INVALID).alias(REJECTION_COLUMN),
    ]
    customers, products, dates = source.dimensions
    if keep_unmatched:
        sales = repartition_for_sort(source.sales, [dates], storage)
        return sales.join(broadcast_if_small(dates), "date_id", "left").select(
            *fact_cols
        )
    pruned_dimensions = Dimensions(
        customers.select("customer_id"), products.select("product_id"), dates
    )
    joined = lookup_dimensions(
        repartition_for_sort(source.sales, pruned_dimensions, storage),
        pruned_dimensions,
    )
    return joined.select(
        *fact_cols,
        (is_conforming() & greatest(*UNKNOWN_FLAGS.values())).alias(UNMATCHED),
    )


def _dimension_and_lookup_rows(
    dimensions: Dimensions, layout: str, existing: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return a layout's dimension and lookup rows that are missing from `existing`, keyed by table name."""
    if layout == "star":
        return {}
    tables = {
        name: (
            df.join(existing[name], DIMENSION_IDS[name], "left_anti")
            if existing
            else df
        )
        for name, df in dimensions._asdict().items()
    }
    for name, lookup in LOOKUPS.items() if layout == "snowflake" else ():
        dimension = tables[lookup.dimension]
        tables[name] = build_lookup_table(dimension, lookup, existing.get(name))
        lookup_df = (
            tables[name].unionByName(existing[name]) if existing else tables[name]
        )
        tables[lookup.dimension] = join_groups(
            dimension, lookup_df, lookup.columns
        ).drop(*lookup.columns)
    return tables
