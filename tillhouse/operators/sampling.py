"""Deterministic, seeded sampling that does not depend on row order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count, lit, struct, substring

from tillhouse.functions.draws import draw_integer, sample_digest
from tillhouse.sources.scratch import materialize

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

_DIGITS_PER_PASS = 3
_DIGEST_DIGITS = 32
_ROWS_TO_LIST = 16**_DIGITS_PER_PASS
_LOTS = 1_000_000_000


class _Cutoff(NamedTuple):
    """The last sampled key in digest order, and how many of its duplicate rows are in the sample."""

    digest: str
    key: int
    copies_taken: int
    copies: int


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample each key, including all its duplicates, with probability `fraction`. This is a filter with no shuffle."""
    _check_fraction(fraction)
    return df.filter(
        draw_integer(col(key), seed, "sample", 1, _LOTS) <= round(fraction * _LOTS)
    )


def exact_sample(
    df: DataFrame,
    key: str = "sale_id",
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample exactly `fraction` of the rows (rounded half to even), taking those with the smallest key digests.

    Rows with the same key are assumed to be duplicates, and each one counts. Null keys are excluded.
    The rows are not sorted or shuffled. A filter on the digest slightly oversamples, and counting
    those candidates by digest prefix finds the cutoff key.
    """
    _check_fraction(fraction)
    keyed_df = df.filter(col(key).isNotNull())
    total_rows = keyed_df.count()
    sample_size = round(Fraction(str(fraction)) * total_rows)
    if sample_size == 0:
        return df.limit(0)

    candidates_df = _rows_with_smallest_digests(
        keyed_df.withColumn("_digest", sample_digest(col(key), seed)),
        sample_size,
        total_rows,
    )
    cutoff = _find_cutoff(candidates_df, key, sample_size)
    digest = col("_digest")
    is_cutoff_key = col(key) == cutoff.key
    is_before_cutoff = (digest < cutoff.digest) | (
        (digest == cutoff.digest) & (col(key) < cutoff.key)
    )
    if cutoff.copies_taken == cutoff.copies:
        return candidates_df.filter(is_before_cutoff | is_cutoff_key).drop("_digest")

    # The cutoff splits a key's duplicates. There may be too many for a `limit`, so replicate one row instead.
    cutoff_row = (
        candidates_df.filter(is_cutoff_key)
        .limit(1)
        .select(struct(*df.columns))
        .scalar()
    )
    duplicates_df = (
        df.sparkSession.range(cutoff.copies_taken)
        .select(cutoff_row.alias("copy"))
        .select("copy.*")
    )
    return candidates_df.filter(is_before_cutoff).drop("_digest").union(duplicates_df)


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, got {fraction}.")


def _rows_with_smallest_digests(
    df: DataFrame, min_rows: int, total_rows: int
) -> DataFrame:
    """Return all rows below a digest threshold that yields at least `min_rows`. Only heavy duplication forces a retry."""
    fraction = (1.01 * min_rows + 10 * math.sqrt(min_rows)) / total_rows
    while True:
        is_candidate = (
            col("_digest") < f"{int(fraction * 16**8):08x}"
            if fraction < 1
            else lit(True)
        )
        observation = Observation()
        candidates_df = materialize(
            df.filter(is_candidate).observe(observation, count("*").alias("rows"))
        )
        if observation.get["rows"] >= min_rows:
            return candidates_df
        fraction *= 2


def _find_cutoff(candidates_df: DataFrame, key: str, rank: int) -> _Cutoff:
    """Find the cutoff by extending its digest prefix three hex digits per pass, collecting at most 4096 counts each."""
    for prefix_len in range(_DIGITS_PER_PASS, _DIGEST_DIGITS, _DIGITS_PER_PASS):
        (prefix, row_count), rank = _find_group_at_rank(
            candidates_df.groupBy(substring("_digest", 1, prefix_len)).count(), rank
        )
        candidates_df = candidates_df.filter(col("_digest").startswith(prefix))
        if row_count <= _ROWS_TO_LIST:
            break
    (digest, cutoff_key, copies), copies_taken = _find_group_at_rank(
        candidates_df.groupBy("_digest", key).count(), rank
    )
    return _Cutoff(digest, cutoff_key, copies_taken, copies)


def _find_group_at_rank(counts: DataFrame, rank: int) -> tuple[Row, int]:
    """Return the group containing the row at the one-based `rank`, and that row's rank within the group."""
    for group in sorted(counts.collect()):
        if rank <= group["count"]:
            break
        rank -= group["count"]
    return group, rank
