"""An FM-index over integer symbols (Ferragina and Manzini), with vectorized multi-pattern search."""

import numpy as np

from marginloom.llm.columns import expand_ranges, lengths_to_offsets

PADDING = -1


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree stored by level, least significant bit first, as in the wavelet matrix of Claude and Navarro.

    Each level partitions zeros before ones, so the leaves hold the symbols in stable sorted order. Traversing from a
    position for symbol ``c`` therefore ends at the count of smaller symbols plus the rank of ``c`` at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal symbols before each position; defaults to the symbol stored there."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            goes_right = (
                bits.get(positions) if symbols is None else symbols >> level & 1
            )
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The text must end in a unique 0."""
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bit_width
        keys[: size - shift] |= symbols[shift:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    slots = tied = np.arange(size)
    while len(slots):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[slots] = tied
        ranks[tied] = np.maximum.accumulate(slots * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, tied = slots[unresolved], tied[unresolved]
        keys = ranks[tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix sampled every ``sample_rate`` text positions."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match. Patterns are rows left-padded with ``PADDING``."""
        pattern_indices, (low, high) = self._search_backward(patterns)
        return np.repeat(pattern_indices, high - low), self._locate(
            expand_ranges(low, high - low)
        )

    def _search_backward(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            ((patterns != 0) & (patterns <= self._largest)).all(axis=1)
        )
        bounds = np.repeat([[0], [self._size]], len(candidates), axis=1)
        for column in reversed(range(patterns.shape[1])):
            symbols = patterns[candidates, column]
            bounds = np.where(
                symbols == PADDING, bounds, self._transform.sorted_rank(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            candidates = candidates[has_match]
            bounds = bounds[:, has_match]
        return candidates, bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
