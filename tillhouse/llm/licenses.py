"""Detect licenses by hashing their normalized text. Uses only built-in Spark functions.

Case, punctuation, whitespace, copyright lines and spelling variants do not change a license, so they are normalized
away. The normalized text is hashed and joined against the digests of known license texts. Each document is matched as
a whole, and also by paragraph and by line to find license notices. Only exact matches count: "not licensed under the
MIT License" does not match.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    nvl,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
)

from tillhouse.llm.expressions import let, row_key, text_or_empty
from tillhouse.llm.joins import wrap_rows_with_key, unwrap_rows
from tillhouse.llm.license_texts import iter_known_texts
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# Require a copyright symbol, year or placeholder, since a line of license text can start with "Copyright holders be liable".
COPYRIGHT_LINE = r"(?dm)^[^\p{L}\p{N}\n©(]*+(copyright[ \t:]*+(\(c\)|©|[\[<]|[0-9]{4})|©|\(c\)[ \t]*+[0-9]{4}).*$"

# Maps spelling variants to their canonical form. Applied after spaces and punctuation are removed.
SPELLING_REPLACEMENTS = {
    "&": "and",
    "https": "http",
    "licenc": "licens",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "favour": "favor",
    "labour": "labor",
    "programme": "program",
    "whilst": "while",
    "copyrightowner": "copyrightholder",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts as a DataFrame of `license_id` and `text`."""
    licenses_json = json.dumps(
        [
            {"license_id": license_id, "text": text}
            for license_id, text in iter_known_texts()
        ]
    )
    return spark.range(1).select(
        inline(
            from_json(
                lit(licenses_json), "array<struct<license_id: string, text: string>>"
            )
        )
    )


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `license_id` and `text` from `<identifier>.txt` files, the layout used by the SPDX License List."""
    texts = spark.read.text(
        files.literal(folder), wholetext=True, pathGlobFilter="*.txt"
    )
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts.select(license_id.alias("license_id"), col("value").alias("text"))


def scan_licenses(docs: DataFrame, license_texts: DataFrame) -> DataFrame:
    """Add `licenses` (sorted ids of all matching licenses) and `is_license` (whether the full text is a license).

    Null and empty texts never match. A license text listed under several ids yields all of them. License texts that
    have no id or are empty after normalization are ignored.
    """
    normalized = license_texts.select(
        "license_id",
        _remove_newlines(_normalize_license_text(text_or_empty())).alias("unit"),
    )
    license_digests = materialize(
        normalized.filter(col("license_id").isNotNull() & (col("unit") != ""))
        .select(sha2("unit", 256).alias("digest"), "license_id")
        .distinct()
    )
    # Explode the expression directly: for a named column, the optimizer adds a non-empty filter that repeats the normalization.
    candidates = posexplode(
        let(_normalize_license_text(text_or_empty()), _split_match_candidates)
    ).alias("place", "unit")
    hashed = (
        docs.select(row_key().alias("key"), "text")
        .select("key", candidates)
        .withColumn("digest", sha2("unit", 256))
    )
    matches = materialize(
        hashed.join(broadcast_if_small(license_digests), "digest")
        .groupBy("key")
        .agg(
            sort_array(collect_set("license_id")).alias("licenses"),
            (F.min("place") == 0).alias("is_license"),
        )
    )
    scanned = wrap_rows_with_key(docs, row_key()).join(matches, "key", "left")
    return unwrap_rows(
        scanned,
        licenses=nvl("licenses", array()),
        is_license=nvl("is_license", lit(False)),
    )


def _normalize_license_text(text: Column) -> Column:
    """Lowercase the text, blank out copyright lines, keep only letters, digits and newlines, and normalize spelling."""
    lines = regexp_replace(lower(text), COPYRIGHT_LINE, "")
    lines = regexp_replace(lines, r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return lines


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))


def _split_match_candidates(lines: Column) -> Column:
    """Return the full text followed by its paragraphs and lines, deduplicated."""
    paragraphs = transform(split(lines, "\n\n+"), _remove_newlines)
    return array_distinct(
        concat(array(_remove_newlines(lines)), paragraphs, split(lines, "\n"))
    )
