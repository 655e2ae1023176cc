"""Turn raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last return exactly the `documents` columns. Empty input produces empty output, and a null id, language, source or
length does not determine whether a document is kept.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.packing import pack_best_fit
from tillhouse.llm.pii import mask_pii
from tillhouse.llm.quality import filter_by_quality
from tillhouse.llm.queries import SEQUENCE_TOKENS, training_pieces
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import DOCUMENT_COLUMNS, read_table
from tillhouse.session import build_session
from tillhouse.sources.scratch import create_scratch_folder, temporary_results
from tillhouse.sources.table import StorageSpec, Table

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from the rest. Null and empty texts pass through."""
    return _update_char_counts(
        decontaminate(_add_length_before(docs), read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind. Every row stays, and null and empty texts pass."""
    return _update_char_counts(mask_pii(_add_length_before(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each piece a sequence and offset. Null text is treated as empty."""
    packed_df = pack_best_fit(training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmarks),
    ("pii", mask_personal),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written as Parquet and read back by the next stage.

    The output tables are stored under `work_dir`, which defaults to a new scratch directory. Stages whose table
    already exists are skipped, so an interrupted run resumes where it stopped.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_dir or create_scratch_folder(spark)
    for name, stage in STAGES:
        table = Table(spark, f"{work_dir}/{name}", StorageSpec(codec="zstd"))
        if not table.exists():
            with temporary_results(spark):
                log.info(
                    "%s gave %d rows",
                    name,
                    table.recreate(stage(spark, docs, sf_dir)).notes["rows_written"],
                )
        docs = table.read()
    return docs


def _add_length_before(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, length("text").alias("length_before"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` for rows whose text length was changed by a stage."""
    n_chars = when(length("text") != col("length_before"), length("text")).otherwise(
        col("n_chars")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work", help="folder for the result of each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), args.folder, args.work)


if __name__ == "__main__":
    main()
