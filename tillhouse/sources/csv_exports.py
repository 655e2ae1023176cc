"""Read possibly malformed CSV exports, tracking the source file and line number of every line.

Exports are RFC 4180 text with a header and one record per LF or CRLF line. Columns are resolved by header
name, so each file may order them differently or add others. Reading has two steps: `explode_lines`
or `lines_of_files` numbers the lines, and `parse_lines` parses them or records a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from tillhouse.functions.text import split_csv_line, csv_unquote, evaluate_once
from tillhouse.schemas import (
    AMOUNT_TYPE,
    DATASET_SCHEMAS,
    TEXT,
    UPPER_LIMITS,
    schema_of,
)
from tillhouse.session import run_concurrently
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources.csv_format import LEGACY_COLUMN_NAMES
from tillhouse.sources.files import literal
from tillhouse.sources.inputs import resolve_csv_path, create_inline_table
from tillhouse.sources.scratch import materialize

INTEGER_PATTERN = "[0-9]{1,18}"
AMOUNT_PATTERN = "-?[0-9]{1,10}(?:[.][0-9]{1,2})?"

_LINES_PER_CHUNK = 2_000


def explode_lines(exports_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Explode a DataFrame with one file per row (`file_id`, `dataset`, `body`) into numbered lines.

    Lines are repartitioned in chunks so that multiple tasks can parse a large file.
    """
    lines = col("lines")
    body = replace(coalesce("body", lit("")), lit("\r\n"), lit("\n"))
    files_df = exports_df.filter(col("dataset").isin(*datasets)).select(
        "dataset", "file_id", evaluate_once(split(body, "\n")).alias("lines")
    )
    chunks_df = (
        _add_header_positions(files_df, lines[0], datasets)
        .withColumn(
            "first_line", explode(sequence(lit(1), size(lines), lit(_LINES_PER_CHUNK)))
        )
        .withColumn("lines", F.slice(lines, "first_line", _LINES_PER_CHUNK))
        .hint("rebalance", "file_id", "first_line")
    )
    exploded_df = chunks_df.select("*", posexplode(lines).alias("offset", "line"))
    line_no = (col("first_line") + col("offset")).alias("line_no")
    return exploded_df.select(
        "dataset", "file_id", "width", "positions", line_no, "line"
    )


def lines_of_files(
    spark: SparkSession, paths: list[str], dataset: str, datasets: Sequence[str]
) -> DataFrame:
    """Read one dataset's files as numbered lines. `file_id` is the file path, so files are ordered by name.

    Files of any size are read in splits, without sorting the lines. A lookup table with one row per split
    supplies the header and the split's line offset. Split boundaries may differ between scans, so the lines
    are materialized with their row IDs from a single scan. An empty file counts as one empty line.
    """
    raw_df = spark.read.text([literal(path) for path in paths], lineSep="\n")
    text_df = materialize(
        raw_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    splits_df = materialize(
        text_df.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "file_id",
            "split",
            (
                F.sum("lines").over(file_window) - col("lines") + 1 - col("first_place")
            ).alias("place_to_line"),
            first("first_place").over(file_window).alias("place"),
        )
    )
    headers_df = text_df.select("place", "line", lit(dataset).alias("dataset")).join(
        broadcast_if_small(splits_df), "place"
    )
    split_metadata_df = materialize(
        _add_header_positions(headers_df, col("line"), datasets).drop("place", "line")
    )
    joined_df = text_df.join(
        broadcast_if_small(split_metadata_df), ["file_id", "split"]
    )
    line_no = (col("place") + col("place_to_line")).alias("line_no")
    lines_df = joined_df.select(
        "dataset", "file_id", "width", "positions", line_no, "line"
    )

    # Normalize URIs with an empty authority: scan metadata uses `file:/`, but `inputFiles` uses `file:///`.
    file_ids = ((path.replace(":///", ":/", 1),) for path in raw_df.inputFiles())
    empty_files_df = create_inline_table(spark, file_ids, schema_of(file_id=TEXT)).join(
        splits_df, "file_id", "left_anti"
    )
    empty_files_df = empty_files_df.withColumns(
        {"dataset": lit(dataset), "line_no": lit(1), "line": lit("")}
    )
    return lines_df.unionByName(empty_files_df, allowMissingColumns=True)


def parse_lines(lines_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Parse numbered lines into `dataset`, `file_id`, `line_no`, `reason`, `raw_line` and typed data columns.

    `reason` is null for an accepted line. A file whose header does not contain each of its dataset's
    columns exactly once yields a single `bad_header` row. Other lines are rejected with `bad_shape` (quoting
    or field count), `missing_value` or `bad_number`, in that order. Empty lines are skipped, empty
    strings become null and whitespace is not trimmed.
    """
    columns = _get_dataset_fields(datasets)
    line = col("line")
    fields = col("fields")
    positions = col("positions")
    has_valid_header = positions.isNotNull()
    is_first_line = col("line_no") == 1
    records_df = lines_df.filter(
        when(has_valid_header, ~is_first_line & (line != "")).otherwise(is_first_line)
    )
    raw_fields_df = records_df.withColumn(
        "fields", evaluate_once(split_csv_line(line))
    ).withColumns(
        {
            column.name: csv_unquote(get(fields, positions[index]))
            for index, column in enumerate(columns)
        }
    )

    has_missing_value = reduce(
        or_, (col(column.name) == "" for column in columns if column.dataType != TEXT)
    )
    reason = (
        when(~has_valid_header, "bad_header")
        .when(fields.isNull() | (size(fields) != col("width")), "bad_shape")
        .when(has_missing_value, "missing_value")
        .when(
            ~_case_by_dataset(
                {dataset: _has_valid_numbers(dataset) for dataset in datasets}
            ),
            "bad_number",
        )
    )
    is_accepted = col("reason").isNull()
    return raw_fields_df.withColumn("reason", evaluate_once(reason)).select(
        "dataset",
        "file_id",
        "line_no",
        "reason",
        when(~is_accepted & has_valid_header, line).alias("raw_line"),
        *(
            when(is_accepted, _cast_column(column)).alias(column.name)
            for column in columns
        ),
    )


def parse_file_contents(
    exports_df: DataFrame, datasets: Sequence[str] = tuple(DATASET_SCHEMAS)
) -> DataFrame:
    """Parse a DataFrame of exports, one file per row, in a single scan."""
    return parse_lines(explode_lines(exports_df, datasets), datasets)


def parse_folder(
    spark: SparkSession, folder: str, datasets: Sequence[str] = tuple(DATASET_SCHEMAS)
) -> DataFrame:
    """Parse the `<dataset>.csv` exports in a folder; each is a file or a folder of files."""
    readers = [
        partial(
            lines_of_files,
            spark,
            [resolve_csv_path(spark, folder, name)],
            name,
            datasets,
        )
        for name in datasets
    ]
    return parse_lines(
        reduce(DataFrame.unionByName, run_concurrently(spark, readers)), datasets
    )


def get_accepted_lines(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Return one dataset's accepted lines with `file_id`, `line_no` and its typed columns."""
    accepted_df = parsed_df.filter((col("dataset") == dataset) & col("reason").isNull())
    return accepted_df.select("file_id", "line_no", *DATASET_SCHEMAS[dataset].names)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reasons."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "dataset", "file_id", "line_no", "reason", "raw_line"
    )


def _get_dataset_fields(datasets: Sequence[str]) -> list[StructField]:
    return list(
        {
            column.name: column
            for dataset in datasets
            for column in DATASET_SCHEMAS[dataset]
        }.values()
    )


def _case_by_dataset(exprs_by_dataset: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("dataset") == dataset, expr)
            for dataset, expr in exprs_by_dataset.items()
        )
    )


def _add_header_positions(
    df: DataFrame, header: Column, datasets: Sequence[str]
) -> DataFrame:
    """Add the header's field count (`width`) and the data column indexes (`positions`, null for an invalid header)."""

    def appears_once(name: str) -> Column:
        return size("names") - size(array_remove("names", name)) == 1

    def get_position(name: str) -> Column:
        datasets_with_column = [
            dataset for dataset in datasets if name in DATASET_SCHEMAS[dataset].names
        ]
        return when(
            col("dataset").isin(datasets_with_column), array_position("names", name) - 1
        ).cast("int")

    legacy_name_map = create_map(
        *(lit(name) for pair in LEGACY_COLUMN_NAMES.items() for name in pair)
    )
    raw_names = transform(split_csv_line(header), csv_unquote)
    names = transform(
        raw_names, lambda name: coalesce(try_element_at(legacy_name_map, name), name)
    )
    is_valid = _case_by_dataset(
        {
            name: reduce(and_, map(appears_once, DATASET_SCHEMAS[name].names))
            for name in datasets
        }
    )
    positions = when(
        is_valid,
        array(*(get_position(column.name) for column in _get_dataset_fields(datasets))),
    )
    headers_df = df.withColumn("names", evaluate_once(names)).withColumn(
        "width", size("names")
    )
    return headers_df.withColumn("positions", evaluate_once(positions)).drop("names")


def _has_valid_numbers(dataset: str) -> Column:
    """Check that all numeric fields are well-formed and in range, using one regex match per line."""
    numeric_columns = [
        column for column in DATASET_SCHEMAS[dataset] if column.dataType != TEXT
    ]
    pattern = ",".join(
        AMOUNT_PATTERN if column.dataType == AMOUNT_TYPE else INTEGER_PATTERN
        for column in numeric_columns
    )
    is_well_formed = concat_ws(",", *(column.name for column in numeric_columns)).rlike(
        rf"^{pattern}\z"
    )
    bounded_columns = (
        column.name for column in numeric_columns if column.name in UPPER_LIMITS
    )
    return reduce(
        and_,
        (col(name).try_cast("long") <= UPPER_LIMITS[name] for name in bounded_columns),
        is_well_formed,
    )


def _cast_column(column: StructField) -> Column:
    raw_value = col(column.name)
    return (
        when(raw_value != "", raw_value)
        if column.dataType == TEXT
        else raw_value.try_cast(column.dataType)
    )
