"""Tests for ID bitmaps against Python set semantics."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.comparison import assert_same_rows, collect_rows
from tillhouse import sizes
from tillhouse.operators.id_sets import (
    IdSet,
    by_word,
    count_distinct_ids,
    build_id_bitmap,
    build_duplicate_bitmap,
)
from tillhouse.operators.versions import distinct_sales
from tillhouse.schemas import LONG, schema_of
from tillhouse.sources.inputs import create_inline_table

EXTREMES = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


@pytest.fixture
def table(spark):
    return lambda ids: create_inline_table(
        spark, [(sale_id,) for sale_id in ids], schema_of(sale_id=LONG)
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def is_broadcast(spark, request):
    with shop.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield request.param != "-1"


@pytest.mark.parametrize("members", [[], [63], EXTREMES[::2], EXTREMES[1::2]])
def test_keep_and_drop_filter_rows_by_membership(table, is_broadcast, members):
    ids = [*EXTREMES, *EXTREMES, 1, None]
    id_set = IdSet(build_id_bitmap(table(members[:1])), build_id_bitmap(table(members)))
    assert id_set.is_broadcast == is_broadcast
    assert_same_rows(
        id_set.keep(table(ids)), table(sale_id for sale_id in ids if sale_id in members)
    )
    assert_same_rows(
        id_set.drop(table(ids)),
        table(sale_id for sale_id in ids if sale_id not in members),
    )


def test_duplicate_bitmap_is_exact_for_ids_occurring_twice(table):
    df = table([*range(-200, 200), -(2**63), 2**63 - 1, *EXTREMES])
    assert set(collect_rows(IdSet(build_duplicate_bitmap(df)).keep(df))) == {
        (sale_id,) for sale_id in EXTREMES
    }


def test_distinct_sales_removes_any_number_of_duplicates(table, is_broadcast):
    rng = random.Random(8)
    counts_by_id = {
        sale_id: rng.choice([1] * 60 + [0, 2, 2, 3, 4, 65])
        for sale_id in range(-1_000, 1_000)
    }
    df = table(Counter(counts_by_id).elements())
    assert_same_rows(
        distinct_sales(df),
        table(sale_id for sale_id in counts_by_id if counts_by_id[sale_id]),
    )


def test_distinct_ids_are_counted_per_group(table):
    df = table([*EXTREMES, *range(100), *range(50, 300)]).withColumn(
        "is_negative", col("sale_id") < 0
    )
    ids_per_word_df = by_word(df, ["is_negative"]).agg(
        count_distinct_ids().alias("ids")
    )
    assert_same_rows(
        ids_per_word_df.groupBy("is_negative").sum("ids"), [(True, 4), (False, 301)]
    )


@pytest.mark.parametrize(("words", "fits"), [(1_000, True), (1_001, False)])
def test_id_set_within_memory_limit_avoids_shuffle_regardless_of_file_size(
    spark, monkeypatch, words, fits
):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(sizes, "BROADCAST_MEMORY_BYTES", 24_000)
    df = spark.range(64 * words).toDF("sale_id")
    with shop.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        unmatched_df = IdSet(build_id_bitmap(df.filter("sale_id % 64 = 7"))).drop(df)
        assert (
            "hashpartitioning"
            not in unmatched_df._jdf.queryExecution().executedPlan().toString()
        ) == fits
        assert unmatched_df.count() == 63 * words
