"""Helpers for ragged arrays (flat values plus segment offsets), used for vectorised text processing in tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split flat values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def list_lengths(values: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(values).fill_null(0).to_numpy()


def iter_chunk_slices(
    sizes: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total roughly ``chunk_size``. Rows are never split."""
    chunk_starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes. Texts must be non-null."""
    return pc.binary_length(texts).to_numpy()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``chunk_size`` bytes of ``text`` to keep intermediate arrays small."""
    for batch in batches:
        for row_slice in iter_chunk_slices(byte_lengths(batch["text"]), chunk_size):
            yield batch[row_slice]
