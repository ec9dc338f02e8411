"""An FM-index over sequences of word IDs, with search vectorised across many query sequences.

The search follows Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on
compressed full-text indexes" (SPIRE 2010).
"""

import numpy as np

from starmart.llm.arrays import offsets


class BitVector:
    """A bit vector packed into 64-bit blocks, with a cumulative popcount before each block for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._longs = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._longs))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx = positions >> 6
        preceding_bits = self._longs[block_idx] << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._ones_before[block_idx] + np.bitwise_count(preceding_bits)


class WaveletTree:
    """A wavelet tree whose nodes are concatenated into one bit vector per level (a wavelet matrix).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus each symbol's occurrences before its position."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.zeros + ones - zeros)
        return positions * (symbols >> len(self._levels) == 0)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the longest common prefix (LCP) array.

    The text must end with a 0. Each 0 is a unique sentinel, so common prefixes never cross sequence boundaries.
    """
    ranks = [
        np.where(text > 0, text + len(text), np.arange(len(text))).astype(np.int32)
    ]
    while True:
        width = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-width] += ranks[-1][width:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array]) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = offsets(is_new_rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each interior element's previous smaller value. The two end values must be the smallest."""
    previous = np.arange(len(values), dtype=np.int32) - 1
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FMIndex:
    """Stores the Burrows-Wheeler transform of multiple sequences in a wavelet tree, without the text or suffix array.

    Args:
        symbols: The concatenated sequences, as positive integers.
        lengths: The length of each sequence. At least one sequence is required.
        doubled: Boolean mask of the sequences whose occurrences count twice.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doubled: np.ndarray):
        text = np.insert(symbols.astype(np.int32), np.cumsum(lengths), 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._doubled = BitVector(np.repeat(doubled, lengths + 1)[suffix_array])
        self._shared = np.pad(lcp, 1, constant_values=-1).astype(
            np.min_scalar_type(-1 - int(lengths.max()))
        )
        self._opens = _previous_smaller(self._shared)
        self._closes = self._size - _previous_smaller(self._shared[::-1])[::-1]

    def _occurrences(self, intervals: np.ndarray) -> np.ndarray:
        starts, ends = intervals + self._doubled.rank(intervals)
        return ends - starts

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP intervals and lengths, trimming each match on the right until it occurs more often."""
        boundary = np.where(
            self._shared[intervals[0]] > self._shared[intervals[1]], *intervals
        )
        return (
            np.stack([self._opens[boundary], self._closes[boundary]]),
            self._shared[boundary],
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each query position that occurs at least ``occurrences`` times.

        Uses backward search. A match that cannot be extended to the left is trimmed on the right, so each
        sequence takes at most twice as many steps as it has symbols.
        """
        statistics = np.zeros(len(symbols), np.int64)
        bounds = offsets(lengths)
        starts = bounds[:-1]
        positions = bounds[1:] - 1
        match_lengths = np.zeros(len(lengths), np.int64)
        intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, 1)
            extended = self._transform.sorted_position(symbols[positions], intervals)
            can_extend = self._occurrences(extended) >= occurrences
            needs_trim = ~can_extend & (match_lengths > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_lengths += can_extend
            intervals[:, needs_trim], match_lengths[needs_trim] = self._parents(
                intervals[:, needs_trim]
            )
            statistics[positions] = match_lengths
            positions -= ~needs_trim
        return statistics
