"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts, and where the last one ends."""
    return np.append(
        np.flatnonzero(np.diff(values, prepend=values[:1] - 1)), len(values)
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into runs whose sizes add up to about `limit`. A larger item stays whole."""
    return [
        slice(start, stop)
        for start, stop in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // limit).tolist()
        )
    ]


def chunk_texts(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut texts, none of them null, into runs of about `limit` bytes."""
    return (
        texts[rows]
        for rows in chunk_by_size(pc.binary_length(texts).to_numpy() + 1, limit)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, ..., start + length - 1`, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def group_into_lists(
    values: pa.Array, owners: np.ndarray, n_owners: int
) -> pa.ListArray:
    """One list for each of `n_owners`, from values sorted by the number of their owner."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_owners + 1)).astype(np.int32), values
    )
