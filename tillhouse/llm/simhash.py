"""Detect near-duplicate documents with SimHash (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.components import connected_components
from tillhouse.llm.expressions import (
    lower_ascii,
    row_key,
    shingles,
    text_or_empty,
    split_words,
)
from tillhouse.llm.joins import wrap_rows_with_key, salted_left_join
from tillhouse.llm.vantage import find_near_duplicate_edges
from tillhouse.sources.scratch import materialize

# Largest number of hashes whose bits can be summed without overflowing a uint16 counter.
HASH_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Two
    fingerprints are connected if their Hamming distance is at most `max_distance`. Texts with no words, including
    nulls, share fingerprint zero. Rows with a null id are matched like any other; a group containing only such rows
    has a null `component_id`.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per group: the one with the smallest id, even if that id is duplicated."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    leaders = materialize(
        groups.filter(col("key") == col("leader")).groupBy("key").count()
    )
    keyed_docs = wrap_rows_with_key(docs, row_key())
    duplicate_keys = leaders.filter(col("count") > 1)
    deduplicated = keyed_docs.join(
        leaders.filter(col("count") == 1).hint("shuffle_hash"), "key", "left_semi"
    )
    if not duplicate_keys.isEmpty():
        min_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            materialize(keyed_docs.join(duplicate_keys, "key", "left_semi"))
            .groupBy("key")
            .agg(min_row)
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the key of its group's representative row.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    min_sort_key = F.min(sort_key).alias("first")
    row_count = count("*").alias("uses")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_sort_key, row_count)
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root = coalesce("root", "fingerprint")
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    leaders = materialize(
        with_roots.groupBy("root").agg(F.min("first")["key"].alias("leader"), row_count)
    )
    with_leaders = materialize(
        salted_left_join(with_roots.drop("first"), leaders, "root").drop("root")
    )
    return salted_left_join(fingerprints, with_leaders, "fingerprint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
            )

    hashes = shingles(
        split_words(lower_ascii(text_or_empty())), shingle_words, xxhash64
    )
    hashed = docs.select(row_key().alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        fingerprint_batches, f"key {dict(hashed.dtypes)['key']}, fingerprint long"
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hash_bytes = hash_lists.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hash_lists.offsets.to_numpy()
    bit_counts = np.zeros((len(hash_lists), 64), np.int64)
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        for batch_start in range(start, stop, HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hash_bytes[batch_start : min(stop, batch_start + HASH_BATCH_SIZE)]
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )
