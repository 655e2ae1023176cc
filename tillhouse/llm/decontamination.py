"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark windows are located
by backward search, and overlapping matches are merged into spans to remove. Words are compared exactly, never by
hash, and the corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, concat_ws, octet_length

from tillhouse.llm.arrays import group_into_lists, concat_ranges, chunk_texts
from tillhouse.llm.expressions import text_or_empty, row_struct
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.joins import unwrap_rows
from tillhouse.llm.sharing import broadcast_value
from tillhouse.sources.scratch import materialize

# Words consist of digits, letters and any non-ASCII characters. Other bytes map to 0, and A-Z is lowercased.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

ITEMS_PER_BLOCK = 16_384

SCAN_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>, clean_text string"


class ContaminationConfig(NamedTuple):
    """Contamination thresholds and memory limits for the search.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. A document is
    contaminated when matching windows cover at least `percent` percent of its words. A benchmark larger than
    `broadcast_bytes` is not broadcast; tasks read it in blocks from the shared checkpoint directory.
    """

    window_words: int = 13
    percent: int = 5
    shard_bytes: int = 2 * 2**20
    broadcast_bytes: int = 32 * 2**20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, each with its text index (`owners`) and byte offset in that text (`starts`)."""

    values: pa.Array
    owners: np.ndarray
    starts: np.ndarray


class BenchmarkWindows(NamedTuple):
    """The windows of a block of benchmark items, stored as slices of `codes`, which index into `vocabulary`.

    Every 13-word window contains a 7-word anchor that starts at a multiple of 7. Anchors are searched first as a
    prefilter: one missing anchor rules out seven windows. A short window is its own anchor.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.Array
    anchors: np.ndarray
    anchor_starts: np.ndarray
    anchor_lengths: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted matching `item_ids`, the merged `spans` in code points, and `contaminated`.

    Null and empty texts in either input have no words. Items that share an id are listed once. Matches from an item
    with a null id count towards `n_hit` but are omitted from `item_ids`.
    """
    scanned_df = docs.withColumn("spans", _build_scan_column(benchmark, config))
    columns = {
        name: col("spans")[name] for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return scanned_df.withColumns(
        columns | {"contaminated": _is_contaminated(col("spans"), config)}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the rest. Texts with no match are unchanged."""
    scanned_df = docs.select(
        row_struct(), _build_scan_column(benchmark, config).alias("found")
    )
    retained_df = scanned_df.filter(~_is_contaminated(col("found"), config))
    return unwrap_rows(retained_df, text=coalesce("found.clean_text", "row.text"))


def _is_contaminated(scan_result: Column, config: ContaminationConfig) -> Column:
    return (scan_result["n_hit"] > 0) & (
        100 * scan_result["n_hit"] >= config.percent * scan_result["n_words"]
    )


def _build_scan_column(benchmark: DataFrame, config: ContaminationConfig) -> Column:
    read_windows = _distribute_windows(benchmark, config)

    def scan(texts: pa.Array) -> pa.Array:
        shards = chunk_texts(texts, config.shard_bytes)
        return pa.concat_arrays(
            [_scan_shard(shard, read_windows()) for shard in shards]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return arrow_udf(scan, SCAN_RESULT_SCHEMA).asNondeterministic()(text_or_empty())


def _distribute_windows(
    benchmark: DataFrame, config: ContaminationConfig
) -> Callable[[], Iterable[BenchmarkWindows]]:
    """Broadcast or materialize the benchmark, and return a function that tasks call to read its windows in blocks."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    size_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")) + 8)).first()[0]
        or 0
    )
    build_windows = partial(_build_windows, window_words=config.window_words)
    if size_bytes <= config.broadcast_bytes:
        blocks = items.toArrow().combine_chunks().to_batches(ITEMS_PER_BLOCK)
        broadcast_windows = broadcast_value(
            benchmark.sparkSession, list(map(build_windows, blocks))
        )
        return lambda: broadcast_windows.value
    paths = materialize(items.distinct()).inputFiles()
    return lambda: (
        build_windows(block)
        for path in paths
        for block in pq.ParquetFile(path).iter_batches(ITEMS_PER_BLOCK)
    )


def _build_windows(items: pa.RecordBatch, window_words: int) -> BenchmarkWindows:
    words = _split_words(items["text"])
    encoded = words.values.dictionary_encode()
    n_words = np.bincount(words.owners, minlength=len(items))
    starts = concat_ranges(
        np.cumsum(n_words) - n_words,
        np.maximum(n_words - window_words + 1, n_words > 0),
    ).astype(np.int32)
    item_indices = words.owners[starts].astype(np.int32)
    anchor_words = (window_words + 1) // 2
    lengths = np.minimum(n_words, window_words).astype(np.int32)[item_indices]
    is_full = lengths == window_words
    window_anchor_starts = np.where(is_full, starts + -starts % anchor_words, starts)
    anchor_starts, first_indices, anchors = np.unique(
        window_anchor_starts, return_index=True, return_inverse=True
    )
    return BenchmarkWindows(
        vocabulary=encoded.dictionary,
        codes=encoded.indices.to_numpy(),
        starts=starts,
        lengths=lengths,
        item_ids=pa.DictionaryArray.from_arrays(item_indices, items["item_id"]),
        anchors=anchors.astype(np.int32),
        anchor_starts=anchor_starts,
        anchor_lengths=np.where(is_full, anchor_words, lengths)[first_indices],
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    encoded = texts.cast(pa.binary()).to_pylist()
    normalized = b"\0".join([b"", *encoded, b""]).translate(WORD_BYTE_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    text_indices = np.repeat(
        np.arange(len(encoded)), np.diff(np.searchsorted(starts, text_starts))
    )
    return TokenizedTexts(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        text_indices,
        starts - text_starts[text_indices],
    )


def _scan_shard(
    texts: pa.Array, benchmark: Iterable[BenchmarkWindows]
) -> pa.StructArray:
    words = _split_words(texts)
    encoded = words.values.dictionary_encode()
    n_words = np.bincount(words.owners, minlength=len(texts))
    # End each document with a unique sentinel so that matches cannot cross document boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(texts))
    index = FMIndex(
        np.insert(encoded.indices.to_numpy(), np.cumsum(n_words), sentinels)
    )
    doc_ends = np.cumsum(n_words + 1)

    is_hit = np.zeros(len(words.owners), bool)
    item_ids: list[set[str | None]] = [set() for _ in range(len(texts))]
    for windows in benchmark:
        matches = _find_matching_windows(index, encoded.dictionary, windows)
        first_rows, counts, lengths = np.array(list(matches), np.int64).reshape(-1, 3).T
        positions = index.locate(concat_ranges(first_rows, counts))
        match_indices = np.repeat(np.arange(len(matches)), counts)
        doc_indices = np.searchsorted(doc_ends, positions, side="right")
        for offset in range(lengths.max(initial=0)):
            is_hit[
                (positions - doc_indices)[lengths[match_indices] > offset] + offset
            ] = True
        match_item_ids = list(matches.values())
        for pair_key in np.unique(match_indices * len(texts) + doc_indices).tolist():
            item_ids[pair_key % len(texts)] |= match_item_ids[pair_key // len(texts)]

    spans, clean_texts = zip(
        *map(
            _remove_spans,
            texts,
            _compute_byte_spans(words, is_hit, len(texts)).to_pylist(),
        )
    )
    columns = {
        "n_words": pa.array(n_words),
        "n_hit": pa.array(np.bincount(words.owners[is_hit], minlength=len(texts))),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "clean_text": pa.array(clean_texts, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_matching_windows(
    index: FMIndex, vocabulary: pa.Array, windows: BenchmarkWindows
) -> dict[tuple, set[str | None]]:
    """Return the item ids of each distinct matching window, keyed by (first index row, occurrence count, length)."""
    symbols = (
        pc.index_in(windows.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.codes]
    )
    low, high = index.search(symbols, windows.anchor_starts, windows.anchor_lengths)
    candidates = np.flatnonzero((low < high)[windows.anchors])
    low, high = index.search(
        symbols, windows.starts[candidates], windows.lengths[candidates]
    )
    match_keys = np.column_stack([low, high - low, windows.lengths[candidates]])[
        low < high
    ]
    matches = {}
    for key, item_id in zip(
        match_keys.tolist(), windows.item_ids.take(candidates[low < high]).to_pylist()
    ):
        matches.setdefault(tuple(key), set()).add(item_id)
    return matches


def _compute_byte_spans(
    words: TokenizedTexts, is_hit: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return alternating start and end byte offsets for each text's runs of matched words."""
    merge_next = is_hit[1:] & is_hit[:-1] & (words.owners[1:] == words.owners[:-1])
    first = np.flatnonzero(is_hit & ~np.append(False, merge_next))
    last = np.flatnonzero(is_hit & ~np.append(merge_next, False))
    ends = words.starts[last] + pc.binary_length(words.values.take(last)).to_numpy()
    boundaries = np.column_stack([words.starts[first], ends]).ravel()
    return group_into_lists(
        pa.array(boundaries), np.repeat(words.owners[first], 2), n_texts
    )


def _remove_spans(
    text: pa.Scalar, edges: list[int]
) -> tuple[list[tuple[int, int]], str | None]:
    """Return the spans as code point offsets, and the text with them removed (None if there are no spans)."""
    if not edges:
        return [], None
    encoded = text.as_py().encode()
    parts = [
        encoded[start:end].decode() for start, end in zip([0, *edges], [*edges, None])
    ]
    offsets = np.cumsum([len(part) for part in parts]).tolist()
    return list(zip(offsets[::2], offsets[1::2])), "".join(parts[::2])
