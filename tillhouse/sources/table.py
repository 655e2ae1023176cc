"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the
table and a concurrent reader sees partial data. A `Table` writes each change to a new directory,
then commits a small version file listing the directories that now make up the table:

    <table>/write=<id>/year=2023/part-....parquet
    <table>/_versions/000000000007.json

Files are never overwritten or deleted. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import dataclasses
import json
import time
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.errors import TableError
from tillhouse.schemas import LONG, TEXT
from tillhouse.sizes import shuffle_tasks
from tillhouse.sources import catalog, files
from tillhouse.task_size import small_tasks

LZ4 = "lz4_raw"

# When dictionary encoding is ineffective, Parquet v1 uses eight bytes per id and amount, while v2 uses delta encoding.
_PARQUET_OPTIONS = {"parquet.writer.version": "v2"}

# Rows with a rejection reason in this optional column are quarantined by the same write that stores the valid rows.
REJECTION_COLUMN = "rejection"

WRITE = "write"

# Minimum number of shuffle buckets when rebalancing, to limit hash collisions between table partitions.
_MIN_BUCKETS = 64

# Integer values for a table's partition columns, or for a prefix of those columns.
Partition = tuple[int | None, ...]
WHOLE_TABLE: Partition = ()


@dataclass(frozen=True)
class StorageSpec:
    """A table's physical layout: directory partitioning, sort order within files and clustering across files.

    Writes shuffle rows by partition, since every task would otherwise add a small file to every partition.
    `few_partitions` skips the shuffle for tables where those files are already large enough.
    `hidden` columns are internal to the jobs that maintain the table and are not exposed to readers.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    few_partitions: bool = False
    codec: str = LZ4
    hidden: Sequence[str] = ()


DEFAULT_STORAGE = StorageSpec()


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata committed atomically with a write.

    `properties` persist until they are set again or all rows are replaced; `notes` apply to this write only.
    `measures` are aggregates over the rows being written, computed without an extra pass and stored in the notes.
    """

    properties: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    measures: Mapping[str, Column] = field(default_factory=dict)


EMPTY_COMMIT_METADATA = CommitMetadata()


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Writes record `rows_written`, `rows_rejected` and `duration_sec` in `notes`."""

    number: int
    schema: StructType
    storage: StorageSpec
    defaults: Mapping[str, Any] = field(default_factory=dict)
    folders: Sequence[str] = ()
    rejected_folders: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None

    @property
    def declared(self) -> list[str]:
        """The names of the columns visible to readers."""
        return [
            column for column in self.schema.names if column not in self.storage.hidden
        ]

    def to_json(self) -> str:
        payload = {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "storage": vars(self.storage),
        }
        return json.dumps(payload, indent=1)

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        payload = json.loads(text)
        storage_options = {
            name: value
            for name, value in payload["storage"].items()
            if hasattr(StorageSpec, name)
        }
        schema = StructType.fromJson(payload["schema"])
        storage = StorageSpec(**storage_options)
        return cls(**{**payload, "schema": schema, "storage": storage})


class Table:
    """A versioned table stored at `path`. `storage` applies when the table is created or recreated.

    If `name` is given as `database.table`, the next commit registers the table in the Spark catalog. The name
    is persisted, and every later commit updates the catalog entry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        storage: StorageSpec = DEFAULT_STORAGE,
        name: str | None = None,
    ) -> None:
        if name:
            catalog.validate_name_available(spark, name)
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = storage
        self.name = name
        # Versions and written directories are immutable, so they are safe to cache.
        self._seen: TableVersion | None = None
        self._listed: dict[str, list[str]] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest() is not None

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the requested version, or the latest by default."""
        version = (
            self._read_version(version_number) if version_number else self._latest()
        )
        if version is None:
            raise TableError(f"There is no table at {self.path}.")
        return version

    def properties(self) -> Mapping[str, Any]:
        """Return the current properties, or an empty mapping if the table does not exist."""
        return self.version().properties if self.exists() else {}

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self.version().folders]

    def partition_folders(self) -> list[str]:
        """Return the current leaf partition directories, relative to the table path."""
        version = self.version()
        return self._innermost(version, version.folders)

    def data_files(self) -> DataFrame:
        """Return the partition values and `length` in bytes of each current data file, without opening it."""
        version = self.version()
        columns = [
            *(version.schema[name] for name in version.storage.partition_by),
            StructField("length", LONG),
        ]
        if not version.folders:
            return _create_empty_df(self.spark, StructType(columns))
        paths = [files.literal(folder) for folder in self.folders()]
        files_df = self.spark.read.load(paths, format="binaryFile", basePath=self.path)
        return files_df.select(
            [col(column.name).cast(column.dataType) for column in columns]
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the requested version, or the latest by default. Later writes do not affect the DataFrame."""
        version = self.version(version_number)
        return self._scan(version, version.folders, version.schema).drop(
            *version.storage.hidden
        )

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions, including hidden columns, without listing files in other partitions."""
        version = self.version()
        return self._scan(version, self._split(version, partitions)[0], version.schema)

    def rejected(self) -> DataFrame:
        """Return the rows quarantined since the last full overwrite, with their `rejection` reason."""
        version = self.version()
        return self._scan_rejected(version, version.rejected_folders).drop(
            *version.storage.partition_by
        )

    def create(self, schema: StructType) -> TableVersion:
        """Create an empty table, replacing any existing definition."""
        return self._publish(self._new_definition(schema))

    def recreate(
        self,
        df: DataFrame,
        metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
        unstored: Sequence[str] = (),
    ) -> TableVersion:
        """Create the table from `df`, replacing any existing definition. `unstored` columns are only used by measures."""
        return self._write(
            self._new_definition(df.drop(*unstored).schema), df, metadata
        )

    def replace(
        self, df: DataFrame, metadata: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> TableVersion:
        """Overwrite all rows and properties, keeping the table definition if there is one."""
        return self._write(
            self._emptied() if self.exists() else self._new_definition(df.schema),
            df,
            metadata,
        )

    def append(
        self, df: DataFrame, metadata: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> TableVersion:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        return self._write(
            self._draft() if self.exists() else self._new_definition(df.schema),
            df,
            metadata,
        )

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        df: DataFrame,
        metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
        arranged: bool = False,
    ) -> TableVersion:
        """Drop the given partitions and append `df`. Files in other partitions are not rewritten.

        Set `arranged` if `df` is already distributed by partition, to write it without another shuffle.
        """
        pending_version = self._draft()
        retained_folders = self._split(pending_version, partitions)[1]
        return self._write(
            dataclasses.replace(pending_version, folders=retained_folders),
            df,
            metadata,
            arranged,
        )

    def readmit(self, df: DataFrame) -> TableVersion:
        """Append the revalidated rows that have no `rejection`, and replace the quarantined rows with the rest."""
        return self._write(self._draft(rejected_folders=()), df, EMPTY_COMMIT_METADATA)

    def fold(
        self,
        folders: Sequence[str],
        rejected_folders: Sequence[str],
        metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    ) -> TableVersion:
        """Compact the given partition directories and rejected-row directories into fewer files."""
        pending_version = self._draft()
        df = self._scan(pending_version, folders, pending_version.schema)
        df = df.unionByName(
            self._scan_rejected(pending_version, rejected_folders),
            allowMissingColumns=True,
        )
        retained_folders = sorted(
            set(self._innermost(pending_version, pending_version.folders))
            - set(folders)
        )
        retained_rejected_folders = sorted(
            set(pending_version.rejected_folders) - set(rejected_folders)
        )
        pending_version = dataclasses.replace(
            pending_version,
            folders=retained_folders,
            rejected_folders=retained_rejected_folders,
        )
        return self._write(
            pending_version,
            rebalance_by_partition(df, pending_version.storage),
            metadata,
            arranged=True,
        )

    def truncate(self) -> None:
        """Empty the table, if it exists, and keep its definition."""
        if self.exists():
            self._publish(self._emptied())

    def add_column(
        self, name: str, data_type: DataType, default: Any = None, hidden: bool = False
    ) -> None:
        """Add a column if it is missing. Data files and notes are unchanged; existing rows get `default` on read."""
        latest = self.version()
        if name not in latest.schema.names:
            changes = {
                "schema": StructType([*latest.schema, StructField(name, data_type)]),
                "defaults": {**latest.defaults, name: default},
                "storage": dataclasses.replace(
                    latest.storage, hidden=[*latest.storage.hidden, *[name] * hidden]
                ),
            }
            self._publish(
                dataclasses.replace(latest, number=latest.number + 1, **changes)
            )

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog as `database.table` immediately, without changing its data."""
        catalog.validate_name_available(self.spark, name)
        self.name, latest = name, self.version()
        self._publish(dataclasses.replace(latest, number=latest.number + 1))

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"

    def _read_version(self, version_number: int) -> TableVersion:
        return TableVersion.from_json(
            files.read_text(self.spark, self._version_file(version_number))
        )

    def _latest(self) -> TableVersion | None:
        """Return the latest version, listing version files only if the cached version is missing or stale."""
        if self._seen is None or files.exists(
            self.spark, self._version_file(self._seen.number + 1)
        ):
            filename = files.find_last_match(
                self.spark, f"{self.path}/_versions", "*.json"
            )
            self._seen = (
                self._read_version(int(filename.removesuffix(".json")))
                if filename
                else None
            )
        return self._seen

    def _new_definition(self, schema: StructType) -> TableVersion:
        table_schema = StructType(
            [
                StructField(column.name, column.dataType)
                for column in schema
                if column.name != REJECTION_COLUMN
            ]
        )
        if latest := self._latest():
            return TableVersion(
                latest.number + 1, table_schema, self.storage, name=latest.name
            )
        return TableVersion(1, table_schema, self.storage)

    def _emptied(self) -> TableVersion:
        return self._draft(folders=(), rejected_folders=(), properties={})

    def _draft(self, **changes: Any) -> TableVersion:
        latest = self.version()
        return dataclasses.replace(
            latest, number=latest.number + 1, notes={}, **changes
        )

    def _publish(self, version: TableVersion) -> TableVersion:
        version = dataclasses.replace(version, name=self.name or version.name)
        if not files.publish_text(
            self.spark, self._version_file(version.number), version.to_json()
        ):
            raise TableError(
                f"Another writer changed {self.path}; this change was not applied."
            )
        self._seen = TableVersion.from_json(version.to_json())
        self._listed = {
            folder: self._listed[folder]
            for folder in version.folders
            if folder in self._listed
        }
        # Do not reclaim a catalog name that has since been assigned to another table.
        if self.name or (
            version.name
            and catalog.is_name_available(self.spark, version.name, self.path)
        ):
            catalog.register_table_version(
                self.spark, version.name, self._catalog_entry(version)
            )
        return version

    def _catalog_entry(self, version: TableVersion) -> catalog.CatalogEntry:
        schema = StructType([*version.schema, StructField(WRITE, LONG)])
        partition_columns = [WRITE, *version.storage.partition_by]
        folders = self._innermost(version, version.folders)
        return catalog.CatalogEntry(
            self.path,
            version.number,
            schema,
            version.declared,
            version.defaults,
            partition_columns,
            folders,
        )

    def _innermost(self, version: TableVersion, folders: Sequence[str]) -> list[str]:
        pattern = "".join(f"/{name}=*" for name in version.storage.partition_by)
        for folder in folders:
            if "/" not in folder and folder not in self._listed:
                self._listed[folder] = files.glob_paths(
                    self.spark, self.path, folder + pattern
                )
        return [
            leaf for folder in folders for leaf in self._listed.get(folder, [folder])
        ]

    def _split(
        self, version: TableVersion, partitions: Iterable[Partition]
    ) -> tuple[list[str], list[str]]:
        """Split the version's directories into those that match `partitions` and those that do not."""
        prefixes = tuple(
            _partition_prefix(version.storage, partition) for partition in partitions
        )
        matched_folders, unmatched_folders = [], []
        for folder in version.folders:
            leaf_folders = self._innermost(version, [folder])
            matches = {
                leaf
                for leaf in leaf_folders
                if f"{leaf}/".partition("/")[2].startswith(prefixes)
            }
            matched_folders += (
                [folder] if len(matches) == len(leaf_folders) else sorted(matches)
            )
            unmatched_folders += (
                [leaf for leaf in leaf_folders if leaf not in matches]
                if matches
                else [folder]
            )
        return matched_folders, unmatched_folders

    def _scan(
        self, version: TableVersion, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField(WRITE, LONG)])
        ).option("basePath", self.path)
        df = reader.parquet(
            *(files.literal(f"{self.path}/{folder}") for folder in folders)
        )
        defaults = {
            name: value for name, value in version.defaults.items() if value is not None
        }
        return (df.fillna(defaults) if defaults else df).select(schema.names)

    def _scan_rejected(
        self, version: TableVersion, folders: Sequence[str]
    ) -> DataFrame:
        return self._scan(
            version,
            folders,
            StructType([*version.schema, StructField(REJECTION_COLUMN, TEXT)]),
        )

    def _write(
        self,
        pending_version: TableVersion,
        df: DataFrame,
        metadata: CommitMetadata,
        arranged: bool = False,
    ) -> TableVersion:
        start_time = time.perf_counter()
        write_id = time.time_ns()
        df = _distribute_for_write(
            _align_to_schema(df, pending_version), pending_version.storage, arranged
        )

        # Observe metrics in the write stage, where a retried or recomputed task is counted only once.
        observation = Observation()
        is_accepted = _is_accepted(df)
        metrics = {
            "rows_written": count_if(is_accepted),
            "rows_rejected": count_if(~is_accepted),
            **metadata.measures,
        }
        df = df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        with (
            small_tasks(df)
            if _is_unbounded_local_sort(df, pending_version.storage, arranged)
            else nullcontext()
        ):
            self._save(df, pending_version, write_id)

        notes = {
            **metadata.notes,
            **observation.get,
            "duration_sec": time.perf_counter() - start_time,
        }
        new_folders = [f"{WRITE}={write_id}"] if notes["rows_written"] else []
        new_rejected_folders = (
            [f"{WRITE}={-write_id}"] if notes["rows_rejected"] else []
        )
        return self._publish(
            dataclasses.replace(
                pending_version,
                folders=[*pending_version.folders, *new_folders],
                rejected_folders=[
                    *pending_version.rejected_folders,
                    *new_rejected_folders,
                ],
                properties={**pending_version.properties, **metadata.properties},
                notes=notes,
            )
        )

    def _save(
        self, df: DataFrame, pending_version: TableVersion, write_id: int
    ) -> None:
        """Write the data files. The same job writes rejected rows to the directory for the negated write id.

        Spark sorts by every partition column, even a constant one, so partition by write id only when it can vary.
        """
        storage = pending_version.storage
        if REJECTION_COLUMN in df.columns:
            write_id_column = (
                when(_is_accepted(df), write_id).otherwise(-write_id).alias(WRITE)
            )
            df = df.select(
                *pending_version.schema.names, REJECTION_COLUMN, write_id_column
            )
            path = self.path
            extra_partition_columns = [WRITE]
        else:
            df = df.select(*pending_version.schema.names)
            path = f"{self.path}/{WRITE}={write_id}"
            extra_partition_columns = []
        if sort_columns := [
            *extra_partition_columns,
            *storage.partition_by,
            *storage.sort_by,
        ]:
            df = df.sortWithinPartitions(*sort_columns)
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path,
            "append",
            [*extra_partition_columns, *storage.partition_by],
            storage.codec,
        )


def rebalance_by_partition(df: DataFrame, storage: StorageSpec) -> DataFrame:
    """Rebalance rows by the table's partition and clustering columns.

    Rebalancing coalesces small partitions and splits large ones, even if their rows are identical. Range
    repartitioning cannot split those, and its sampling pass would compute the input twice.
    """
    num_buckets = max(_MIN_BUCKETS, shuffle_tasks(df.sparkSession))
    return df.hint("rebalance", num_buckets, *storage.partition_by, *storage.cluster_by)


def get_distinct_partitions(
    df: DataFrame, partition_by: Sequence[str]
) -> list[Partition]:
    """Collect the distinct partition values in `df`, one tuple per partition directory."""
    return [
        tuple(partition) for partition in df.select(*partition_by).distinct().collect()
    ]


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def _partition_prefix(storage: StorageSpec, partition: Partition) -> str:
    values = (
        catalog.NULL_PARTITION if value is None else int(value) for value in partition
    )
    return "".join(
        f"{name}={value}/" for name, value in zip(storage.partition_by, values)
    )


def _align_to_schema(df: DataFrame, version: TableVersion) -> DataFrame:
    """Validate `df` against the table schema, filling in defaults for any added columns it lacks."""
    input_types = {column.name: column.dataType for column in df.schema}
    for column in version.schema:
        if column.name not in input_types and column.name in version.defaults:
            df = df.withColumn(
                column.name, lit(version.defaults[column.name]).cast(column.dataType)
            )
        elif input_types.get(column.name) != column.dataType:
            raise TableError(f"The table needs the column {column.simpleString()}.")
    return df


def _is_accepted(df: DataFrame) -> Column:
    return (
        col(REJECTION_COLUMN).isNull() if REJECTION_COLUMN in df.columns else lit(True)
    )


def _is_unbounded_local_sort(
    df: DataFrame, storage: StorageSpec, arranged: bool
) -> bool:
    """Return whether each write task sorts its entire input with no preceding shuffle to limit its size."""
    if storage.partition_by:
        return storage.few_partitions and not arranged
    return bool(storage.sort_by) or REJECTION_COLUMN in df.columns


def _distribute_for_write(
    df: DataFrame, storage: StorageSpec, arranged: bool
) -> DataFrame:
    """Distribute rows across write tasks. Rejected rows all go to the null partition to avoid many small files."""
    df = df.withColumns(
        {name: when(_is_accepted(df), col(name)) for name in storage.partition_by}
    )
    if storage.partition_by and not arranged and not storage.few_partitions:
        return rebalance_by_partition(df, storage)
    return df
