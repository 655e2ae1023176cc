"""Exact id sets stored as bitmaps: each row holds a `word` index and the `bits` for its 64 consecutive ids.

Ids are assigned sequentially, so a task packs up to 64 of them into one row before the shuffle,
and a set can hold far more ids than a list while remaining small enough to broadcast. Sparse ids
give the same results at about the cost of a plain list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, when

from tillhouse.sizes import broadcast_if_small, can_broadcast
from tillhouse.sources.scratch import materialize

_IDS_PER_WORD = 64

# In memory, a word takes eight bytes each for its index, its bits and its null flags.
_WORD_BYTES = 24


def _word_index(key: str) -> Column:
    return expr(f"shiftright({key}, 6)")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int({key} & 63))")


def by_word(
    df: DataFrame, group_cols: Sequence[Column | str], key: str = "sale_id"
) -> GroupedData:
    """Group by `group_cols` and word index. Sum `count_distinct_ids` over the words for a group's distinct count."""
    return df.groupBy(*group_cols, _word_index(key))


def count_distinct_ids(key: str = "sale_id") -> Column:
    """Return an aggregate expression that counts the distinct ids within one bitmap word."""
    return bit_count(bit_or(_bit_mask(key)))


def build_id_bitmap(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Encode each row's id as a word index and bit mask, for use in an `IdSet`."""
    return df.select(_word_index(key).alias("word"), _bit_mask(key).alias("bits"))


def build_duplicate_bitmap(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Build a bitmap of all duplicate ids, possibly with false positives, for use in an `IdSet`.

    An id that occurs twice is set in a word's OR but not in its XOR. If such pairs do not account for the
    word's row count, some id occurs more than twice, and all ids present in that word are included.
    """
    words = build_id_bitmap(df, key).groupBy("word")
    present_bits = bit_or("bits")
    paired_bits = expr("bit_or(bits) ^ bit_xor(bits)")
    at_most_twice = count("*") == bit_count(present_bits) + bit_count(paired_bits)
    return words.agg(
        when(at_most_twice, paired_bits).otherwise(present_bits).alias("bits")
    ).filter("bits <> 0")


class IdSet:
    """A union of `build_id_bitmap` and `build_duplicate_bitmap` results, materialized once for reuse as a filter."""

    def __init__(self, *bitmaps: DataFrame) -> None:
        words = (
            reduce(DataFrame.union, bitmaps)
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        observation = Observation()
        bounds = (F.min("word").alias("low"), F.max("word").alias("high"))
        self.words = materialize(
            words.observe(observation, *bounds, count("*").alias("words"))
        )
        self._bytes = observation.get["words"] * _WORD_BYTES
        self._first = (observation.get["low"] or 0) * _IDS_PER_WORD
        self._last = ((observation.get["high"] or 0) + 1) * _IDS_PER_WORD - 1

    @property
    def is_broadcast(self) -> bool:
        """Whether the set is small enough to broadcast, so that filtering needs no shuffle."""
        return can_broadcast(self.words, memory_bytes=self._bytes)

    def keep(self, df: DataFrame, key: str = "sale_id") -> DataFrame:
        """Return the rows whose id is in the set. Row groups outside the set's id range are skipped."""
        return self._join(
            df.filter(col(key).between(self._first, self._last)), key, "left_semi"
        )

    def drop(self, df: DataFrame, key: str = "sale_id") -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        is_member = (col("word") == _word_index(key)) & (
            col("bits").bitwiseAND(_bit_mask(key)) != 0
        )
        return df.join(
            broadcast_if_small(self.words, memory_bytes=self._bytes), is_member, how
        )
