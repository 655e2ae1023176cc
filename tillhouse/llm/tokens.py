"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.arrays import chunk_by_size, chunk_texts
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.sharing import broadcast_value

# Token ids are stored as packed little-endian uint32 values.
TOKEN_ID = np.dtype("<u4")

CHUNK_BYTES = 8 * 2**20
NEW_WORD_BYTES = 2**11
REMEMBERED_BYTES = 56 * 2**20


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


class WordEncoder:
    """Caches token ids per distinct word. The tokenizer must drop whitespace and encode words independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        extra_space_ids, single_space_ids = TextEncoder(tokenizer).encode(
            pa.array([" a \n b", "a b"])
        )
        if extra_space_ids != single_space_ids:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word."
            )
        self.tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets,
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding and caching any cache misses.

        The lookup's hash table is built on `distinct_words`, which is much smaller than the cache and faster to hash.
        """
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.ids = pa.concat_arrays(
            [self.ids, *map(self._encode_words, chunk_texts(new_words, NEW_WORD_BYTES))]
        )
        self.words = pa.concat_arrays([self.words, new_words])
        return self.ids.take(cache_indices)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one string, which is faster than one call each, and map tokens to words by offset."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(" ".join(word_list), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in word_list)])
        offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            * TOKEN_ID.itemsize
        )
        buffers = offsets.astype(np.int32), np.array(encoding.ids, TOKEN_ID)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces of `max_length` tokens plus any remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids` (bytes).
    A null or empty text produces one piece containing only `eos_id`, and duplicate rows are each encoded. `by_word`
    produces the same ids several times faster, but requires a tokenizer that drops whitespace.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = broadcast_value(
        docs.sparkSession, (WordEncoder if by_word else TextEncoder)(tokenizer)
    )
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()
    id_size = TOKEN_ID.itemsize

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, starts, ids = zip(
            *(
                (
                    row_index,
                    start,
                    encoded[start * id_size : (start + max_length) * id_size],
                )
                for row_index, encoded in enumerate(
                    text_ids + eos_bytes
                    for text_ids in encoder.value.encode(batch["text"])
                )
                for start in range(0, len(encoded) // id_size, max_length)
            )
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                "piece": pa.array(
                    [start // max_length for start in starts], pa.int32()
                ),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(
                    [len(piece_ids) // id_size for piece_ids in ids], pa.int64()
                ),
                "ids": pa.array(ids, pa.binary()),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                yield tokenize_batch(batch[chunk])

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
