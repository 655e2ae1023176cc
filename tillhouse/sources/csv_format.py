"""The CSV dialect that this library writes, and a strict reader for files that follow it.

The dialect is RFC 4180 with a header. Null is an empty field and an empty string is `""`, so both
round-trip, as does the literal string NULL. For files that may be malformed, see `csv_exports`.
"""

from __future__ import annotations

import csv
import time
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import SourceError
from tillhouse.sources import files

# Maps legacy header names to current column names.
LEGACY_COLUMN_NAMES = {
    "full_name": "customer_name",
    "city": "customer_city",
    "category": "product_category",
}

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable on read, so cap their size.
_WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": "1000000"}

# Spark reads an unquoted empty field as this marker and the marker as null. The default marker is the
# empty string, which would turn `""` into null too.
_NULL_MARKER = uuid.uuid4().hex

_DATA_FILE_GLOB = "part-*.csv"
_SUCCESS_MARKER = "_SUCCESS"


def write_csv(df: DataFrame, folder: str, label: str = "") -> None:
    """Write a DataFrame to a folder as plain CSV files, replacing any previous output.

    New files are staged first, so a failed job leaves the output unchanged. Previous files are archived under
    `_replaced`, which readers skip. `_SUCCESS` contains `label` and is absent while the files are swapped.
    """
    spark, timestamp = df.sparkSession, time.time_ns()
    staging_folder = f"{folder}/_new/{timestamp}"
    archive_folder = f"{folder}/_replaced/{timestamp}"
    df.write.options(**_WRITE_OPTIONS).csv(staging_folder)
    for name in [
        *files.glob_paths(spark, folder, _SUCCESS_MARKER),
        *files.glob_paths(spark, folder, _DATA_FILE_GLOB),
    ]:
        files.move(spark, f"{folder}/{name}", f"{archive_folder}/{name}")
    for name in files.glob_paths(spark, staging_folder, _DATA_FILE_GLOB):
        files.move(spark, f"{staging_folder}/{name}", f"{folder}/{name}")
    files.publish_text(spark, f"{folder}/{_SUCCESS_MARKER}", label)


def read_success_label(spark: SparkSession, folder: str) -> str | None:
    """Return the label of the folder's last `write_csv`, or None if that write did not complete."""
    marker_path = f"{folder}/{_SUCCESS_MARKER}"
    return (
        files.read_text(spark, marker_path)
        if files.exists(spark, marker_path)
        else None
    )


def read_csv(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files, failing on an invalid header or value. Files without string columns stay splittable."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    strict_options = {
        "nullValue": _NULL_MARKER,
        "multiLine": has_string_columns,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, **strict_options, **options)
        .csv(list(map(files.literal, paths)))
    )


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like `read_csv`, but resolve each file's columns by name, allowing any order, extra columns and legacy names."""
    paths_by_header = defaultdict(list)
    for file_path in files.data_files(spark, path):
        paths_by_header[
            tuple(next(csv.reader([files.first_line(spark, file_path)])))
        ].append(file_path)

    def read_file_group(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        names = [LEGACY_COLUMN_NAMES.get(raw_name, raw_name) for raw_name in header]
        if any(names.count(name) != 1 for name in schema.names):
            raise SourceError(
                f"The header of {paths[0]} does not name each of {', '.join(schema.names)} once."
            )
        types = (
            schema[name].dataType if name in schema.names else StringType()
            for name in names
        )
        file_schema = StructType(list(map(StructField, header, types)))
        return read_csv(spark, paths, file_schema).toDF(*names).select(schema.names)

    dfs = [read_file_group(header, paths) for header, paths in paths_by_header.items()]
    return reduce(DataFrame.union, dfs) if dfs else read_csv(spark, [path], schema)
