"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with vectorized queries."""

from __future__ import annotations

import numpy as np

# Store every Nth text position; the others are recovered by LF-mapping back to a sampled position.
SUFFIX_SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & np.uint64(1) != 0


class FMIndex:
    """Counts and locates phrases in a text of non-negative integer symbols that ends in a unique sentinel.

    The Burrows-Wheeler transform is stored as a wavelet matrix (a pointerless wavelet tree), least significant bit
    first. Traversing all levels stably sorts the symbols, so the rank queries compute the last-to-first (LF) mapping.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(text)
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.levels: list[tuple[RankBitVector, int]] = []
        symbols = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            zero_symbols = symbols.compress(~is_set)
            self.levels.append((RankBitVector(is_set), len(zero_symbols)))
            symbols = np.concatenate([zero_symbols, symbols.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that match each phrase, using backward search.

        A phrase is `symbols[start : start + length]`. A negative symbol matches nothing.
        """
        ranges = np.tile([[0], [self.size]], len(starts))
        active, n_consumed = np.arange(len(starts)), 0
        while len(active):
            n_consumed += 1
            symbol = symbols[starts[active] + lengths[active] - n_consumed]
            bounds = ranges[:, active]
            for level, (bits, n_zeros) in enumerate(self.levels):
                ranks = bits.rank(bounds)
                bounds = np.where(symbol >> level & 1, n_zeros + ranks, bounds - ranks)
            bounds[:, symbol < 0] = 0
            ranges[:, active] = bounds
            active = active[(bounds[0] < bounds[1]) & (lengths[active] > n_consumed)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position for each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled.get(rows)
            positions[active[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            for bits, n_zeros in self.levels:
                ranks = bits.rank(rows)
                rows = np.where(bits.get(rows), n_zeros + ranks, rows - ranks)
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    suffixes = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int32)
    while len(tied):
        order = np.argsort(keys)
        keys, starts = keys[order], suffixes[tied][order]
        suffixes[tied] = starts
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(tied * is_first[:-1])
        tied = tied[~(is_first[:-1] & is_first[1:])]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * size
            + rank[suffixes[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes
