"""Read and append benchmark run history, stored as JSON.

Legacy history files each contain one JSON array. This library appends JSON Lines files to a folder
instead, so adding a run does not rewrite existing data. Both formats use the same field names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, forall, posexplode

from tillhouse.functions.text import (
    parse_strict_json,
    evaluate_once,
    json_integer,
    json_number,
    json_text,
)
from tillhouse.schemas import DOUBLE, LONG, TEXT, schema_of
from tillhouse.sources import files
from tillhouse.sources.inputs import create_inline_table

# Maps column names to JSON field names where they differ.
JSON_FIELD_NAMES = {"layout": "schema", "score": "E"}

METRIC_COLUMNS = ("etl_sec", "throughput_gbh", "query_sec", "score")
HISTORY_SCHEMA = schema_of(
    run_id=LONG, scale_gb=DOUBLE, layout=TEXT, **dict.fromkeys(METRIC_COLUMNS, DOUBLE)
)

# Read fields as variants so that a type mismatch nulls only the affected field.
_RUNS_DDL = "array<struct<{}>>".format(
    ", ".join(
        f"`{JSON_FIELD_NAMES.get(name, name)}`: variant"
        for name in ("scale_gb", "layout", *METRIC_COLUMNS)
    )
)


def parse_histories(
    histories_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Parse files (`history_id`, `body`) containing a complete JSON array of objects into one typed row per run.

    Other files are skipped entirely, with no partial results. `observation` counts them as `unreadable`.
    """
    runs, run = col("runs"), col("run")
    parsed_df = histories_df.select(
        "history_id",
        evaluate_once(parse_strict_json(col("body"), _RUNS_DDL)).alias("runs"),
    )
    is_valid = runs.isNotNull() & forall(runs, lambda element: element.isNotNull())
    if observation is not None:
        parsed_df = parsed_df.observe(
            observation, count_if(~is_valid).alias("unreadable")
        )
    runs_df = parsed_df.filter(is_valid).select(
        "history_id", posexplode(runs).alias("offset", "run")
    )
    return runs_df.select(
        "history_id",
        (col("offset") + 1).alias("run_no"),
        json_integer(run["scale_gb"]).alias("scale_gb"),
        json_text(run[JSON_FIELD_NAMES["layout"]]).alias("layout"),
        *(
            json_number(run[JSON_FIELD_NAMES.get(name, name)]).alias(name)
            for name in METRIC_COLUMNS
        ),
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all runs from a history folder or a single JSON array file. A missing path yields an empty DataFrame.

    Array files that are copied into a history folder are read along with the appended runs.
    """
    if files.is_file(spark, path):
        jsonl_files, array_files = [], [path]
    else:
        names = files.glob_paths(spark, path, "*.json")
        jsonl_files = [f"{path}/{name}" for name in names if name.startswith("part-")]
        array_files = [
            f"{path}/{name}" for name in names if not name.startswith("part-")
        ]

    history_df = create_inline_table(spark, [], HISTORY_SCHEMA)
    if jsonl_files:
        json_schema = schema_of(
            **{
                JSON_FIELD_NAMES.get(column.name, column.name): column.dataType
                for column in HISTORY_SCHEMA
            }
        )
        history_df = (
            spark.read.schema(json_schema)
            .json(jsonl_files, mode="FAILFAST")
            .toDF(*HISTORY_SCHEMA.names)
        )
    if array_files:
        raw_df = spark.read.text(array_files, wholetext=True).select(
            col("_metadata.file_path").alias("history_id"), col("value").alias("body")
        )
        legacy_df = parse_histories(raw_df).drop("history_id", "run_no")
        history_df = history_df.unionByName(legacy_df, allowMissingColumns=True)
    return history_df


def append_history(runs_df: DataFrame, folder: str) -> None:
    """Append runs to a history folder, skipping any whose `run_id` is already recorded."""
    if "run_id" in runs_df.columns:
        runs_df = runs_df.join(
            read_history(runs_df.sparkSession, folder).select("run_id"),
            "run_id",
            "left_anti",
        )
    output_df = runs_df.select(
        [name for name in HISTORY_SCHEMA.names if name in runs_df.columns]
    )
    output_df.withColumnsRenamed(JSON_FIELD_NAMES).write.json(
        folder, mode="append", encoding="UTF-8"
    )
