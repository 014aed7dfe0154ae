"""An FM-index over the symbols of one shard, with batched phrase search.

Based on Ferragina and Manzini (2000), with the wavelet tree stored level by level (a wavelet
matrix) as in Claude et al. (2015).
"""

import numpy as np

# Suffix array sampling interval, in text positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    bits = max(size, int(symbols.max())).bit_length()
    rank = symbols.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << bits | rank.take(suffixes + step, mode="clip")
        if (
            3 * bits < 64
        ):  # Sorting bit-packed values is several times faster than argsort.
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & ((1 << bits) - 1)
        else:
            key_order = np.argsort(keys)
            keys = keys[key_order]
            suffixes = suffixes[key_order]
        order[tied] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        step = 2 * step
    return order


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words)
        self._before = popcounts.cumsum(dtype=np.int64) - popcounts

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit of the symbol values."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping at each position: the count of smaller symbols plus the rank.

        ``symbols`` defaults to the symbols stored at ``positions``. Levels run from the least to
        the most significant bit, so the leaves are sorted and a traversal ends at exactly this sum.
        """
        for bit, (level, n_zeros) in enumerate(self._levels):
            go_right = level.at(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(go_right, n_zeros + n_ones, positions - n_ones)
        return positions


class FMIndex:
    """A phrase index over a sequence of positive symbols. The original sequence is not stored."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Backward-search phrases sliced from ``symbols`` and return their [start, end) row ranges."""
        ranges = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        active, n_read = np.flatnonzero(lengths), 0
        while len(active):
            n_read += 1
            symbol = symbols[starts[active] + lengths[active] - n_read]
            in_alphabet = (symbol > 0) & (symbol <= self._largest)
            ranges[:, active] = (
                self._transform.sorted_place(ranges[:, active], symbol) * in_alphabet
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > n_read)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by stepping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(rows):
            done = self._sampled.at(rows)
            positions[pending[done]] = (
                self._samples[self._sampled.rank(rows[done])] + n_steps
            )
            rows = self._transform.sorted_place(rows[~done])
            pending = pending[~done]
            n_steps += 1
        return positions
