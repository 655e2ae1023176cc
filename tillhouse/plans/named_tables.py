"""Manage a wide table by its catalog name. SQL queries see the current data after every operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.errors import TableError
from tillhouse.functions.money import sum_amounts
from tillhouse.operators.versions import DEFAULT_UPDATE_TS
from tillhouse.plans import appends, loads, merges
from tillhouse.schemas import WIDE_SCHEMA
from tillhouse.sources import catalog
from tillhouse.sources.inputs import Source
from tillhouse.sources.table import Table


class NamedTable:
    """A wide table partitioned by year and registered in the catalog as `database.table`."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        catalog.validate_name_available(spark, name)
        self.spark, self.name = spark, name

    def create(self, path: str | None = None) -> None:
        """Create an empty table, dropping any existing one. `path` defaults to its current location, then Spark's warehouse."""
        default_path = (
            f"{self.spark.conf.get('spark.sql.warehouse.dir')}/tillhouse/{self.name}"
        )
        path = path or catalog.get_table_location(self.spark, self.name) or default_path
        Table(self.spark, path, loads.YEARLY_STORAGE, self.name).create(WIDE_SCHEMA)

    def load(self, source: Source) -> loads.LoadReport:
        """Overwrite the table with the loadable sales, preserving the schema."""
        return loads.full_load(source, self._path())

    def widen(self) -> None:
        """Add the `update_ts` column if it is missing. Existing rows default to 0."""
        appends.add_update_ts_column(Table(self.spark, self._path()))

    def append(self, source: Source) -> appends.IncrementalReport:
        """Append the loadable sales or updates with the current timestamp."""
        return appends.append_sales(source, self._path())

    def merge(self, updates: Source) -> appends.IncrementalReport:
        """Upsert the updates, keeping only the latest version of each sale."""
        return merges.merge_updates(*updates, self._path())

    def truncate(self) -> None:
        """Remove all rows, preserving the schema. Does nothing if the table does not exist."""
        if path := catalog.get_table_location(self.spark, self.name):
            Table(self.spark, path).truncate()

    def profile(self) -> DataFrame:
        """Return a one-row summary of the catalog table: `column_count`, `row_count`, `stamped_rows` and `revenue`."""
        df = self.spark.table(self.name)
        has_update_ts = (
            col("update_ts") != DEFAULT_UPDATE_TS
            if "update_ts" in df.columns
            else lit(False)
        )
        return df.agg(
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_if(has_update_ts).alias("stamped_rows"),
            sum_amounts().alias("revenue"),
        )

    def _path(self) -> str:
        if path := catalog.get_table_location(self.spark, self.name):
            return path
        raise TableError(f"There is no table {self.name}.")
