"""Corpus operators exposed as `(spark, folder) -> DataFrame` queries, with the parameters used in production.

Each query covers every row of its input table. Large values, such as token ids and payloads, are returned as digests.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    decontamination,
    language,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    tokens,
    warc,
)
from tillhouse.llm.tables import read_table
from tillhouse.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 8
NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with a checksum. `tokenizer_folder` defaults to the TOKENIZER_DIR env var."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokens.tokenize_into_pieces(
        docs, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document pieces into 4096-token sequences and return each piece's sequence and offset."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return packing.pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and read the records back. Duplicate payloads become revisit records."""
    archive = warc.WarcArchive(spark, create_scratch_folder(spark))
    archive.write(read_table(spark, folder, "pages"))
    records = archive.read_records(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    return quality.assess_quality(read_table(spark, folder, "documents")).drop(
        "n_lines", "n_capitals"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, with a count and digest of matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS rest
    FROM places
),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(start, start + n)) AS word
    FROM (SELECT *, rest[:n] AS phrase FROM ahead, (SELECT DISTINCT n FROM windows)) JOIN windows USING (phrase, n)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what the rules find, and all spans, learned ones too."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with profiles trained on three of four folds, holding out one for evaluation."""
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    profiles = language.learn_profiles(docs.filter(~col("held_out")))
    return language.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and whether its full text is a license."""
    scanned = licenses.scan_licenses(
        read_table(spark, folder, "documents"), licenses.known_licenses(spark)
    )
    return scanned.select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "is_license",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping duplicate texts in the same shard.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every boundary.
    """
    docs = sharding.add_size_and_digest(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    checksum = coalesce(crc32("text"), lit(0))
    sharded = sharding.shard_by_size(
        docs.withColumn("text_crc32", checksum).drop("text"), NUM_SHARDS
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
