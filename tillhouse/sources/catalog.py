"""Register stored tables in the Spark catalog.

Each table is exposed as a view of its declared columns, backed by an external table with a partition for each
current folder. Two backing tables alternate, so the view switches to the next version in a single statement.
Both are external, so dropping them or their database does not delete any data files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import TableError
from tillhouse.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PATH_PROPERTY = "tillhouse.path"


class CatalogEntry(NamedTuple):
    """Catalog metadata for one table version. Paths in `folders` have one level per `partition_by` column."""

    path: str
    number: int
    schema: StructType
    declared: Sequence[str]
    defaults: Mapping[str, Any]
    partition_by: Sequence[str]
    folders: Sequence[str]


def validate_name_available(spark: SparkSession, name: str) -> None:
    """Raise `TableError` if the name is malformed or conflicts with a table or view not created by this library."""
    if not re.fullmatch(r"\w+\.\w+", name):
        raise TableError(f"Expected a name of the form database.table, got {name!r}.")
    for table_name in (
        name,
        _backing_table_name(name, 0),
        _backing_table_name(name, 1),
    ):
        if (
            spark.catalog.tableExists(table_name)
            and get_table_location(spark, table_name) is None
        ):
            raise TableError(
                f"{table_name} belongs to another table, which is left as it is."
            )


def is_name_available(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether the name is unused or already refers to the table at `path`."""
    return not spark.catalog.tableExists(name) or get_table_location(
        spark, name
    ) == files.qualify_path(spark, path)


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's storage path, or None if it does not exist or was not registered by this library."""
    if not spark.catalog.tableExists(name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_PATH_PROPERTY)


def register_table_version(spark: SparkSession, name: str, entry: CatalogEntry) -> None:
    """Point the `database.table` view at the given version, creating the database if it does not exist."""
    location = files.qualify_path(spark, entry.path)
    backing_table = _backing_table_name(name, entry.number)
    columns = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in entry.schema
    )
    partition_by = ", ".join(f"`{column}`" for column in entry.partition_by)
    view_columns = ", ".join(
        _view_column_sql(column, entry.defaults.get(column))
        for column in entry.declared
    )
    properties = f"TBLPROPERTIES ({_PATH_PROPERTY!r} = {location!r})"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
    spark.sql(
        f"CREATE TABLE {backing_table} ({columns}) USING parquet PARTITIONED BY ({partition_by}) LOCATION {location!r} {properties}"
    )
    if entry.folders:
        spark.sql(
            f"ALTER TABLE {backing_table} ADD {' '.join(map(_partition_clause, entry.folders))}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} {properties} AS SELECT {view_columns} FROM {backing_table}"
    )


def _backing_table_name(name: str, version: int) -> str:
    return f"{name}__files_{version % 2}"


def _view_column_sql(name: str, default: Any) -> str:
    return (
        f"`{name}`"
        if default is None
        else f"coalesce(`{name}`, {default!r}) AS `{name}`"
    )


def _partition_clause(folder: str) -> str:
    partition_values = (segment.split("=") for segment in folder.split("/"))
    specs = (
        f"`{name}` = {'null' if value == NULL_PARTITION else int(value)}"
        for name, value in partition_values
    )
    return f"PARTITION ({', '.join(specs)})"
