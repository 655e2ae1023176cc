"""Read the tables in an input folder using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.errors import SourceError
from tillhouse.schemas import DATASET_SCHEMAS, DIMENSION_IDS, INPUT_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sizes import has_low_scan_parallelism
from tillhouse.sources import files
from tillhouse.sources.csv_format import read_csv, read_csv_by_name

# Maps each source dataset to its input table.
DATASET_INPUTS = {
    "sales": "sale_facts",
    "customers": "customer_dim",
    "products": "product_dim",
    "dates": "date_dim",
}

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
STREAM_BATCH_BYTES = 64 * 2**30


class Dimensions(NamedTuple):
    """The customer, product and date dimension tables."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame

    def by_id(self) -> dict[str, DataFrame]:
        """Return the dimensions keyed by ID column name."""
        return dict(zip(DIMENSION_IDS.values(), self))


class Source(NamedTuple):
    """The sales facts and dimension tables that a load reads."""

    sales: DataFrame
    dimensions: Dimensions


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_json_payloads(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table of JSON payloads, which cost far more to parse than their compressed size suggests.

    A table too small to give every core a split is repartitioned. Larger tables are not shuffled.
    """
    payloads_df = read_input(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        payloads_df.repartition(parallelism, payloads_df.columns[0])
        if has_low_scan_parallelism(payloads_df)
        else payloads_df
    )


def read_validated_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `read_input`, but raise SourceError if a declared column is missing or has the wrong type."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    actual_types = {column.name: column.dataType for column in df.schema}
    mismatches = [
        column.simpleString()
        for column in INPUT_SCHEMAS[name]
        if actual_types.get(column.name) != column.dataType
    ]
    if mismatches:
        raise SourceError(
            f"{name} does not have the declared columns {', '.join(mismatches)}."
        )
    return df.select(INPUT_SCHEMAS[name].names)


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Read the Parquet dimension tables from an input folder."""
    return Dimensions(
        *(read_input(spark, folder, DATASET_INPUTS[name]) for name in DIMENSION_IDS)
    )


def read_source(spark: SparkSession, folder: str) -> Source:
    """Read the Parquet sales and dimension tables from an input folder."""
    return Source(
        read_input(spark, folder, "sale_facts"), read_dimensions(spark, folder)
    )


def open_source(spark: SparkSession, folder: str) -> Source:
    """Read a folder's sales and dimensions for a load, validating them against their declared schemas.

    Each of the four datasets is either Parquet or well-formed CSV, such as `sales.csv`. CSV dimension
    columns are resolved by name and may use the legacy names `full_name`, `city` and `category`.
    """
    sales_df, *dimension_dfs = run_concurrently(
        spark, [partial(open_dataset, spark, folder, name) for name in DATASET_SCHEMAS]
    )
    return Source(sales_df, Dimensions(*dimension_dfs))


def open_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Like `open_source`, but read only the dimensions, so the folder need not contain sales."""
    return Dimensions(*(open_dataset(spark, folder, name) for name in DIMENSION_IDS))


def open_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read one of the four `open_source` datasets from Parquet, falling back to CSV."""
    if files.exists(spark, f"{folder}/{DATASET_INPUTS[dataset]}.parquet"):
        return read_validated_input(spark, folder, DATASET_INPUTS[dataset])
    if dataset in DIMENSION_IDS:
        return read_csv_by_name(
            spark, resolve_csv_path(spark, folder, dataset), DATASET_SCHEMAS[dataset]
        )
    return read_csv(
        spark, [resolve_csv_path(spark, folder, dataset)], DATASET_SCHEMAS[dataset]
    )


def open_increment(spark: SparkSession, folder: str) -> Source:
    """Read the source for an incremental load, using the folder's `sale_updates` if present, otherwise its sales."""
    if files.exists(spark, f"{folder}/sale_updates.parquet"):
        return Source(
            read_validated_input(spark, folder, "sale_updates"),
            open_dimensions(spark, folder),
        )
    return open_source(spark, folder)


def resolve_csv_path(spark: SparkSession, folder: str, dataset: str) -> str:
    """Return the path to `<dataset>.csv`, a file or a folder of files. Raise SourceError if it is missing."""
    path = f"{folder}/{dataset}.csv"
    if not files.exists(spark, path):
        raise SourceError(f"{path} is missing.")
    return path


def stream_input(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read the named input table as a stream of existing and newly arriving files."""
    path = f"{folder}/{name}.parquet"
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size from literal rows. Using Arrow avoids starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
