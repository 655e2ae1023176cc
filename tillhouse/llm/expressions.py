"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(array(value), lambda bound: body(bound))[0]


def shingles(
    words: Column,
    length: int,
    transform: Callable[[Column], Column] = lambda shingle: shingle,
) -> Column:
    """Apply `transform` to each space-joined shingle of `length` words. A shorter non-empty array gives one shingle."""

    def build_shingles(bound_words: Column) -> Column:
        def build_shingle(first_word: Column, index: Column) -> Column:
            # Inside a lambda, `slice` would copy the whole word array for every shingle.
            return transform(
                concat_ws(
                    " ",
                    first_word,
                    *(get(bound_words, index + offset) for offset in range(1, length)),
                )
            )

        return F.transform(
            F.slice(bound_words, 1, greatest(size(bound_words) - length + 1, lit(1))),
            build_shingle,
        )

    return let(words, build_shingles)


def row_key() -> Column:
    """Build a key for joining results back to their documents, even when `doc_id` is null or duplicated."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("content")
    )


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")
