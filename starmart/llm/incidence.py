"""Shingle sets and block multiplication for the document-by-shingle incidence matrix."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import offsets, segment_ids, concat_ranges, segment_sums
from starmart.llm.words import RunHasher, Words, mix64

# One pair in a sparse product costs about as much as this many cells in a dense product.
DENSE_SPEEDUP_FACTOR = 1024


class ShingleSets:
    """Distinct shingle hashes per text, concatenated in ``shingles``, with the size of each set in ``sizes``."""

    def __init__(self, texts: Sequence[bytes], words_per_shingle: int):
        words = Words([text.lower() for text in texts])
        widths = np.clip(words.counts, 1, words_per_shingle)
        counts = words.counts - widths + 1
        shingles = RunHasher(words)(
            concat_ranges(words.bounds[:-1], counts), widths.repeat(counts)
        )
        bounds = offsets(counts)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.diff(shingles, prepend=0) != 0
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        self.shingles = shingles[is_first_occurrence]
        self.sizes = segment_sums(is_first_occurrence, bounds)

    def digests(self, salt: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle set."""
        return segment_sums(
            mix64(self.shingles.view(np.uint64), salt), offsets(self.sizes)
        ).view(np.int64)


class SparseBlock:
    """A row block in coordinate (COO) format: entry i is a 1 in row ``rows[i]`` and column ``shingles[i]``."""

    def __init__(self, rows: pa.StructArray):
        *numeric_columns, shingles = rows.flatten()
        self.nodes, self.copies, self.sizes = (
            column.to_numpy() for column in numeric_columns
        )
        self.rows = segment_ids(np.diff(shingles.offsets.to_numpy()))
        self.shingles = shingles.flatten().to_numpy()

    def __len__(self) -> int:
        return len(self.nodes)


def _to_dense(
    block: SparseBlock, columns: np.ndarray, column_mask: np.ndarray
) -> np.ndarray:
    """Return the block's columns selected by ``column_mask`` as a dense matrix."""
    matrix = np.zeros((len(block), column_mask.sum()))
    entry_mask = column_mask[columns]
    matrix[
        block.rows[entry_mask], (np.cumsum(column_mask) - 1)[columns[entry_mask]]
    ] = 1
    return matrix


def count_shared_shingles(left: SparseBlock, right: SparseBlock) -> np.ndarray:
    """Count the shingles that each left row shares with each right row.

    Each shingle adds 1 for every pair of rows containing it. Frequent shingles use a dense matrix product.
    """
    distinct, columns = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.shingles)])
    left_freq, right_freq = (
        np.bincount(side, minlength=len(distinct))
        for side in (left_columns, right_columns)
    )
    is_dense = left_freq * right_freq * DENSE_SPEEDUP_FACTOR > len(left) * len(right)
    counts = (
        _to_dense(left, left_columns, is_dense)
        @ _to_dense(right, right_columns, is_dense).T
    ).astype(np.int64)
    is_sparse_entry = (~is_dense & (right_freq > 0))[left_columns]
    postings = right.rows[np.argsort(right_columns)]
    match_counts = right_freq[left_columns[is_sparse_entry]]
    right_rows = postings[
        concat_ranges(offsets(right_freq)[left_columns[is_sparse_entry]], match_counts)
    ]
    flat_indices = (
        left.rows[is_sparse_entry].repeat(match_counts) * len(right) + right_rows
    )
    return counts + np.bincount(flat_indices, minlength=counts.size).reshape(
        counts.shape
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_spanning_forest(
    left: SparseBlock, right: SparseBlock, percent: int
) -> np.ndarray:
    """Return a tile's matched nodes, each with its component root and number of matching documents."""
    intersection = count_shared_shingles(left, right)
    is_match = 100 * intersection >= percent * (
        left.sizes[:, None] + right.sizes - intersection
    )
    i, j = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
    nodes, node_indices = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    src = node_indices[i]
    dst = node_indices[len(left) + j]
    degrees = np.bincount(src, right.copies[j], len(nodes)) + np.bincount(
        dst, left.copies[i], len(nodes)
    )
    return np.stack(
        [
            nodes,
            nodes[_find_component_roots(src, dst, len(nodes))],
            degrees.astype(np.int64),
        ]
    )[:, degrees > 0]


def multiply_blocks(
    tiles: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Multiply each ``left`` block by its ``right`` block, or by itself if that is null, and yield spanning forests."""
    for batch in tiles:
        forests = [np.zeros((3, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            block = SparseBlock(left.values)
            forests.append(
                _build_spanning_forest(
                    block,
                    SparseBlock(right.values) if right.is_valid else block,
                    percent,
                )
            )
        yield pa.record_batch(list(np.hstack(forests)), ["node", "root", "partners"])
