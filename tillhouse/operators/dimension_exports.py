"""Build deduplicated dimensions from parsed exports that may contain duplicate ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, max_by, struct

from tillhouse.schemas import ATTRIBUTE_COLUMNS, DATASET_SCHEMAS, DIMENSION_IDS
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_exports import get_accepted_lines
from tillhouse.sources.inputs import Dimensions
from tillhouse.sources.scratch import materialize


def dimension_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the accepted lines of all three dimensions, each with its `dimension_id` and attributes."""
    accepted_lines = parsed_lines.filter(
        col("reason").isNull() & col("dataset").isin(*DIMENSION_IDS)
    )
    dimension_id = coalesce(*DIMENSION_IDS.values()).alias("dimension_id")
    return accepted_lines.select(
        "dataset", "file_id", "line_no", dimension_id, *ATTRIBUTE_COLUMNS
    )


def find_duplicate_ids(parsed_lines: DataFrame) -> DataFrame:
    """Return duplicate ids with their counts of lines, files and distinct attribute versions."""
    by_id = dimension_lines(parsed_lines).groupBy("dataset", "dimension_id")
    id_counts = by_id.agg(
        count("*").alias("line_count"),
        count_distinct("file_id").alias("file_count"),
        count_distinct(struct(*ATTRIBUTE_COLUMNS)).alias("versions"),
    )
    return id_counts.filter(col("line_count") > 1)


def latest_dimension(parsed_lines: DataFrame, dataset: str) -> DataFrame:
    """Return the latest accepted record for each id, ordered by `file_id` and then `line_no`."""
    key, *attributes = DATASET_SCHEMAS[dataset].names
    latest_record = max_by(struct(*attributes), struct("file_id", "line_no")).alias(
        "last"
    )
    return (
        get_accepted_lines(parsed_lines, dataset)
        .groupBy(key)
        .agg(latest_record)
        .select(key, "last.*")
    )


def latest_dimensions(parsed_lines: DataFrame) -> Dimensions:
    """Deduplicate all three dimensions and materialize them so joins can decide whether to broadcast each."""
    jobs = [
        partial(materialize, latest_dimension(parsed_lines, dataset))
        for dataset in DIMENSION_IDS
    ]
    return Dimensions(*run_concurrently(parsed_lines.sparkSession, jobs))
