"""Vectorised word tokenisation and hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np

from starmart.llm.arrays import offsets, concat_ranges, segment_sums

WHITESPACE = b" \t\n\v\f\r"

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash uint64 values uniformly over all 64 bits with the SplitMix64 finaliser."""
    values = values + np.array(salt, np.uint64, ndmin=1) * _GOLDEN_GAMMA
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated texts, each followed by a space.
        text_starts: The byte offset of each text in ``data``.
        starts, ends: The byte offsets of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.data = b" ".join([*texts, b" " * 8])
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths), lengths << 32)
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, num_tail_blocks)
        block_starts = 8 * concat_ranges(1, num_tail_blocks)
        tail_hashes = mix64(
            self.read(
                self.starts[word_ids] + block_starts, lengths[word_ids] - block_starts
            ),
            block_starts,
        )
        hashes[long_words] = mix64(
            hashes[long_words] + segment_sums(tail_hashes, offsets(num_tail_blocks))
        )
        return hashes


class RunHasher:
    """A polynomial rolling hash that uses prefix sums to hash any word n-gram in constant time."""

    def __init__(self, words: Words):
        powers = np.cumprod(np.full(len(words), _GOLDEN_GAMMA, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(words), pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words.hashes() * powers)]
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit hash of each n-gram, given the index of its first word and its length in words."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)
