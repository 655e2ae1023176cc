"""Test token pieces against direct tokenizer output, and packing against sequential best-fit decreasing."""

from __future__ import annotations

import bisect
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tillhouse.llm import packing, queries, tokens
from tillhouse.llm.tables import read_table
from tillhouse.schemas import LONG, schema_of
from tillhouse.sources.inputs import create_inline_table

MIXED_LENGTHS = [
    min(256, int(random.Random(seed).lognormvariate(3.8, 1)) + 1) for seed in range(900)
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return len(sequences)


def make_pieces(spark, lengths):
    return create_inline_table(
        spark, [(length, 7) for length in lengths], schema_of(length=LONG, offset=LONG)
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        corpus.make_document(1, "It's 42,<|endoftext|>isn't\tit?"),
    ]
    pieces_df = tokens.tokenize_into_pieces(
        corpus.table(spark, rows), tokenizer_file(name), 1, 100, by_word
    )
    assert_same_rows(pieces_df, expected_pieces(rows, tokenizer_file(name), 100))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 3_000)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    word_encoder = tokens.WordEncoder(tokenizer)
    for texts in [*([corpus.generate_text(seed), ""] for seed in range(6)), [""]]:
        assert word_encoder.encode(pa.array(texts)) == tokens.TextEncoder(
            tokenizer
        ).encode(pa.array(texts))
    assert len(word_encoder.words) < 200


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        tokens.WordEncoder(Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")))


@pytest.mark.parametrize(
    "lengths",
    [[], [1] * 3_000, [129] * 40 + [1] * 5, MIXED_LENGTHS],
    ids=["none", "tiny", "just over half", "mixed"],
)
def test_packing_is_within_one_percent_of_best_fit_decreasing(spark, lengths):
    packed_df = packing.pack_best_fit(make_pieces(spark, lengths), 256)
    assert sorted(
        length for (length,) in collect_rows(packed_df.select("length"))
    ) == sorted(lengths)
    assert count_valid_sequences(packed_df, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_best_fit(make_pieces(spark, [3, length]), 10)


def test_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokens.tokenize_into_pieces(
        corpus.table(spark, corpus.EDGE_CASE_ROWS[:-2]),
        tokenizer_file(),
        1,
        64,
        by_word=True,
    )
    packed_df = packing.pack_best_fit(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_query_packs_all_corpus_pieces(spark, small_folder):
    expected = list(
        expected_pieces(
            collect_rows(read_table(spark, small_folder, "documents")),
            tokenizer_file(),
            4096,
        )
    )
    packed_df = queries.packed_pieces(spark, small_folder)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= best_fit_decreasing([piece[3] for piece in expected], 4096) + 1
    )
