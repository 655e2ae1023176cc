"""Read the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `documents` (`DOCUMENT_COLUMNS`), `pages` (page_id, url, html) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")
