"""Test shard assignment against the optimum computed by dynamic programming."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document
from tillhouse.llm import queries, sharding
from tillhouse.llm.tables import read_table


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_optimal(assignments, n_shards):
    """Assert that the `(text, shard, slot)` assignments are in hash order and minimize the maximum shard size."""
    digests = []
    group_sizes = Counter()
    shard_sizes = Counter()
    row_counts = Counter()
    for text, shard, slot in sorted(assignments, key=lambda row: row[1:]):
        encoded = (text or "").encode()
        digests.append((hashlib.sha256(encoded).digest(), shard))
        group_sizes[digests[-1][0]] += len(encoded) + 1
        shard_sizes[shard] += len(encoded) + 1
        assert slot == row_counts[shard] and 0 <= shard < n_shards
        row_counts[shard] += 1
    assert digests == sorted(digests) and len(set(digests)) == len(group_sizes)
    assert max(shard_sizes.values(), default=0) == optimal_max_shard_size(
        list(group_sizes.values()), n_shards
    )


VARIED_LENGTH_DOCS = [
    make_document(n, str(n) * random.Random(n).randint(1, 60)) for n in range(300)
]


@pytest.mark.parametrize(
    "rows, n_shards, cells",
    [
        (VARIED_LENGTH_DOCS, 5, 4),
        (
            [
                *VARIED_LENGTH_DOCS,
                *(make_document(n, "") for n in range(150)),
                *corpus.EDGE_CASE_ROWS[:-2],
            ],
            8,
            256,
        ),
        (corpus.EDGE_CASE_ROWS, 20, 256),
        ([], 3, 256),
    ],
    ids=["coarse summary", "hot group", "one huge text", "none"],
)
def test_minimizes_max_shard_size(spark, rows, n_shards, cells):
    sharded_df = sharding.assign_shards(corpus.table(spark, rows), n_shards, cells)
    sharded_rows = collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert_same_rows([row[:2] for row in sharded_rows], [row[:2] for row in rows])
    assert_optimal([row[1:] for row in sharded_rows], n_shards)


def test_query_shards_are_balanced_and_written_in_slot_order(
    spark, small_folder, tmp_path
):
    texts = dict(
        collect_rows(
            read_table(spark, small_folder, "documents").select("doc_id", "text")
        )
    )
    sharded_df = queries.balanced_shards(spark, small_folder)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded.items()
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
    assert_optimal(
        [(texts[row.doc_id], row.shard, row.slot) for row in sharded_df.collect()], 8
    )

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    paths = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    slots = [
        slot
        for path in paths
        for slot in pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
    ]
    assert slots and slots == list(range(len(slots)))
