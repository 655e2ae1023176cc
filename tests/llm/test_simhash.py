"""Tests for SimHash fingerprints, near-duplicate edges and groups against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count, spark_partition_id

from tests import shop
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillhouse.llm import queries, simhash, vantage
from tillhouse.llm.components import connected_components
from tillhouse.llm.joins import salted_left_join
from tillhouse.llm.tables import read_table
from tillhouse.schemas import LONG, schema_of
from tillhouse.sources.inputs import create_inline_table
from tillhouse.sources.scratch import materialize


def reference_fingerprint(text):
    words = corpus.words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ).tolist()


def reference_components(edges):
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


@pytest.mark.parametrize(
    "distance, task_rows", [(4, 2**21), (4, 300), (0, 2**21), (9, 2**21)]
)
def test_edges_yield_same_components_as_all_near_pairs(spark, distance, task_rows):
    rng = random.Random(distance)

    def flip_bits(centre, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(1_200)]
    fingerprints = list(
        {
            0,
            2**64 - 1,
            *centres,
            *(flip_bits(centre, 10) for centre in centres),
            *(flip_bits(0, 5) for _ in centres),
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        create_inline_table(spark, zip(signed), schema_of(fingerprint=LONG))
    )
    expected = [
        (signed[a], signed[b])
        for a, b in find_near_pairs(fingerprints, distance)
        if a < b
    ]
    assert reference_components(
        collect_rows(
            vantage.find_near_duplicate_edges(fingerprints_df, distance, task_rows)
        )
    ) == reference_components(expected)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7_000, 7_000),
        (900, 901),
        (901, 900),
    ]
    roots_df = connected_components(
        create_inline_table(spark, edges, schema_of(node=LONG, other=LONG))
    )
    assert_same_rows(
        roots_df,
        [
            (node, root)
            for node, root in reference_components(edges).items()
            if node != root
        ],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 9_000, 1, 16).selectExpr("if(id % 3 = 0, -1, id) AS key")
    lookup_df = materialize(
        skewed_df.groupBy("key")
        .agg(count("*").alias("uses"))
        .withColumn("twice", 2 * col("key"))
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with shop.settings(spark, shuffle_join_conf):
        joined_rows = collect_rows(
            salted_left_join(skewed_df, lookup_df, "key").withColumn(
                "task", spark_partition_id()
            )
        )
    assert len(joined_rows) == 9_000 and all(
        twice == 2 * key for key, twice, _ in joined_rows
    )
    assert len({partition_id for key, _, partition_id in joined_rows if key == -1}) > 1


@pytest.fixture(scope="module")
def odd_rows():
    long_text = generate_text(1, 3_000)
    return [
        *corpus.EDGE_CASE_ROWS,
        make_document(4, long_text),
        make_document(3, long_text.upper() + " end"),
        make_document(None, long_text),
    ]


def test_near_duplicate_groups_handle_edge_cases(spark, odd_rows):
    groups_df = simhash.find_near_duplicate_groups(corpus.table(spark, odd_rows))
    components = [-3, -3, -3, None, -3, -5, -5, -5, -7, -8, -9, -10, 3, 3, 3]
    expected = [
        (row[0], reference_fingerprint(row[1]), component)
        for row, component in zip(odd_rows, components, strict=True)
    ]
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in collect_rows(groups_df)
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    expected = [odd_rows[index] for index in (2, 3, 5, 7, 8, 9, 10, 11, 13)]
    assert_same_rows(
        simhash.drop_near_duplicates(corpus.table(spark, odd_rows)),
        corpus.table(spark, expected),
    )


def test_empty_input_yields_no_groups(spark):
    assert simhash.find_near_duplicate_groups(corpus.table(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, medium_folder):
    ids, texts = zip(
        *collect_rows(
            read_table(spark, medium_folder, "documents").select("doc_id", "text")
        )
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_components(
        (ids[a], ids[b]) for a, b in find_near_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert_same_rows(queries.near_duplicates(spark, medium_folder), expected)
