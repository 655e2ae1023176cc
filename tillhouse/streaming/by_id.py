"""Tables for streaming lookups by sale id, where cost scales with batch size rather than table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright

from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.plans.maintenance import compact_small_writes
from tillhouse.sources.table import (
    EMPTY_COMMIT_METADATA,
    CommitMetadata,
    StorageSpec,
    Table,
    get_distinct_partitions,
)

# Each range covers 16 million consecutive ids. Range numbers wrap around to cap the partition count for sparse ids.
ID_RANGE_BITS = 24
NUM_ID_RANGES = 4096

_ID_RANGE_STORAGE = StorageSpec(
    partition_by=("id_range",), sort_by=("sale_id",), hidden=("id_range",)
)


class SalesById(Table):
    """A table partitioned by `sale_id` range and sorted by `sale_id`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _ID_RANGE_STORAGE)

    def start_with(self, df: DataFrame) -> None:
        """Create or replace the table from `df`."""
        self.recreate(_with_id_range(df))

    def add(
        self, df: DataFrame, metadata: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> None:
        """Append a batch and compact small files as needed."""
        self.append(_with_id_range(df), metadata)
        compact_small_writes(self)

    def rows_for(self, ids_df: DataFrame) -> DataFrame:
        """Return the stored rows whose `sale_id` is in `ids_df`, listing and reading only the matching partitions."""
        id_ranges = get_distinct_partitions(
            _with_id_range(ids_df), _ID_RANGE_STORAGE.partition_by
        )
        return (
            IdSet(build_id_bitmap(ids_df))
            .keep(self.read_partitions(id_ranges))
            .drop("id_range")
        )


def _with_id_range(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "id_range", pmod(shiftright("sale_id", ID_RANGE_BITS), lit(NUM_ID_RANGES))
    )
