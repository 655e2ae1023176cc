"""Join sales to their dimensions.

Small dimensions are broadcast. Larger ones use a shuffle join, where adaptive query execution
splits skewed partitions. The customer dimension is the one that grows, so each function joins it
at the point where the rows are fewest and narrowest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from tillhouse.errors import SourceError
from tillhouse.operators.conform import is_conforming
from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.schemas import ATTRIBUTE_COLUMNS
from tillhouse.sizes import broadcast_if_small, can_broadcast
from tillhouse.sources.inputs import Dimensions, Source
from tillhouse.sources.table import REJECTION_COLUMN

INVALID = "invalid"
UNKNOWN_FLAGS = {
    "customer_id": "unknown_customer",
    "product_id": "unknown_product",
    "date_id": "unknown_date",
}


def denormalize(
    sales: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Add the five dimension attributes. An `inner` join drops unmatched sales and a `left` join keeps them."""
    wide_sales = sales
    for key, dimension in reversed(dimensions.by_id().items()):
        wide_sales = wide_sales.join(broadcast_if_small(dimension), key, how)
    return wide_sales.select(*sales.columns, *ATTRIBUTE_COLUMNS)


def loadable_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize the sales that satisfy the type constraints and match all three dimensions."""
    return denormalize(sales.filter(is_conforming()), dimensions)


def matched_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the same rows as `loadable_sales`, without the customer name and city.

    Customers only need an existence check. If there are too many ids to broadcast, they are packed into a
    bitmap, which avoids shuffling the sales for up to 64 times as many customers.
    """
    customers, products, dates = dimensions
    matched = sales.filter(is_conforming()).join(broadcast_if_small(dates), "date_id")
    matched = matched.join(broadcast_if_small(products), "product_id")
    customer_ids = customers.select("customer_id")
    if can_broadcast(customer_ids):
        matched = matched.join(broadcast(customer_ids), "customer_id", "left_semi")
    else:
        matched = IdSet(build_id_bitmap(customer_ids, "customer_id")).keep(
            matched, "customer_id"
        )
    return matched.select(*sales.columns, "product_category", "year", "month")


def filter_to_year(source: Source, year: int) -> Source:
    """Restrict the date dimension to one year and push its `date_id` range down to the sales scan."""
    dates = source.dimensions.dates.filter(col("year") == year)
    min_date_id, max_date_id = dates.agg(F.min("date_id"), F.max("date_id")).first()
    sales = source.sales.filter(col("date_id").between(min_date_id, max_date_id))
    return Source(sales, source.dimensions._replace(dates=dates))


def lookup_dimensions(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Left join each dimension and flag unmatched keys in columns such as `unknown_customer`."""
    for key, dimension in dimensions.by_id().items():
        joined = sales.join(
            broadcast_if_small(dimension).withColumn("_found", lit(True)), key, "left"
        )
        sales = joined.withColumn(UNKNOWN_FLAGS[key], col("_found").isNull()).drop(
            "_found"
        )
    return sales


def screen_sales(
    sales: DataFrame, dimensions: Dimensions, keep_unmatched: bool = False
) -> DataFrame:
    """Denormalize every sale and record its first rejection reason, if any, in `rejection`.

    The reasons are `invalid`, `unknown_customer`, `unknown_product` and `unknown_date`. With
    `keep_unmatched`, only `invalid` applies, and an unmatched key leaves its attributes null.
    """
    reason = when(~is_conforming(), INVALID)
    if not keep_unmatched:
        for flag in UNKNOWN_FLAGS.values():
            reason = reason.when(col(flag), flag)
    return lookup_dimensions(sales, dimensions).select(
        *sales.columns, *ATTRIBUTE_COLUMNS, reason.alias(REJECTION_COLUMN)
    )


def require_unique_ids(dimensions: Dimensions) -> None:
    """Raise `SourceError` if a dimension has duplicate ids, which would fan out sales in a join."""
    id_dfs = (
        dimension.select(lit(key).alias("key"), col(key).alias("id"))
        for key, dimension in dimensions.by_id().items()
    )
    duplicate = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("key", "id")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate is not None:
        raise SourceError(
            f"{duplicate['key']} {duplicate['id']} is given {duplicate['count']} times."
        )
