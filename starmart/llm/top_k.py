"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, PODS 2001)."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import list_lengths

BLOCK_ROWS = 4096
QUERY_BATCH_SIZE = 64

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "query_hash", "vec_id"], pa.int64())
    | {"score": pa.decimal128(38, 0)}
)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x) as a long. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, quantize_component)


class SortedLists:
    """One list per dimension, holding all rows of a block sorted by that component's magnitude, descending."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0).astype(
            np.float64
        )

    def contenders(
        self, queries: np.ndarray, is_eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan the lists in order, pruning rows until no other row can enter any query's top ``k``.

        A row's true score is within ``error_bound`` of its partial score, because no unread entry in a list has a
        larger magnitude than the next one. Bounds are checked each time half of the remaining entries have been
        read. Returns the query and row indices of the remaining candidates, and the scan depth.
        """
        size, dim = self._values.shape
        queries = queries.astype(np.float64)
        active = np.arange(size)
        unread = np.ones((size, dim), bool)
        rounding_error = (
            (np.abs(queries) @ np.abs(self._values[0]) + 1)[:, None]
            * (dim + 64)
            * 2.0**-52
        )
        # Scores are integers, so a fractional penalty that grows with the row index breaks ties toward earlier rows.
        scores = np.where(is_eligible, -active / size, -np.inf)
        for start, stop in pairwise(
            size - (size >> shift) for shift in range(size.bit_length() + 1)
        ):
            indices = self._rows[start:stop], np.arange(dim)
            scanned_values = np.zeros((size, dim))
            scanned_values[indices], unread[indices] = self._values[start:stop], False
            scores += queries @ scanned_values[active].T
            frontier = np.abs(self._values[min(stop, size - 1)])
            error_bound = (np.abs(queries) * frontier) @ unread[active].T.astype(
                np.float64
            ) + rounding_error
            kth_idx = max(len(active) - k, 0)
            kth_lower_bound = np.partition(scores - error_bound, kth_idx, axis=1)[
                :, [kth_idx]
            ]
            is_candidate = scores + error_bound > kth_lower_bound
            row_mask = is_candidate.any(axis=0)
            active = active[row_mask]
            scores = scores.compress(row_mask, 1)
            is_candidate = is_candidate.compress(row_mask, 1)
            if is_candidate.sum(axis=1).max() <= k:
                break
        query_idx, row_idx = np.nonzero(is_candidate)
        return query_idx, active[row_idx], stop


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Return each table's vectors as a matrix, zero-padded to a common width."""
    vectors = pa.concat_arrays(
        [
            table["vector"].combine_chunks().cast(pa.list_(pa.int64()))
            for table in tables
        ]
    )
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.split(matrix, np.cumsum([len(table) for table in tables[:-1]]))


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of a row block for each query in a query block, with exact scores."""
    result_batches = []
    if len(queries) and len(rows):
        rows = rows.sort_by("vec_id")
        query_ids, query_hashes, row_ids = map(
            np.asarray, (queries["vec_id"], queries["hash"], rows["vec_id"])
        )
        query_vectors, row_vectors = _to_padded_matrices(queries, rows)
        sorted_lists = SortedLists(row_vectors)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            query_idx, row_idx, _ = sorted_lists.contenders(
                query_vectors[batch], query_ids[batch, None] != row_ids, k
            )
            query_idx += start
            # Use Python integers to avoid overflow.
            scores = (
                (query_vectors[query_idx].astype(object) * row_vectors[row_idx])
                .sum(axis=1)
                .tolist()
            )
            result_batches.append(
                pa.record_batch(
                    [
                        query_ids[query_idx],
                        query_hashes[query_idx],
                        row_ids[row_idx],
                        scores,
                    ],
                    _MATCH_SCHEMA,
                )
            )
    return pa.Table.from_batches(result_batches, _MATCH_SCHEMA)


def _assign_blocks(df: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows, each assigned to a ``block`` by hash, and the number of blocks."""
    num_blocks = max(1, math.ceil(df.count() / block_rows))
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_rows = df.filter(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < 1e37"
    )
    hashed_rows = valid_rows.distinct().withColumn(
        "hash", F.xxhash64("vec_id", "vector")
    )
    return (
        hashed_rows.withColumn("block", F.pmod("hash", F.lit(num_blocks))),
        num_blocks,
    )


def top_k(
    queries: DataFrame, rows: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the ``k`` rows with the highest inner product for each query, excluding rows with the query's own id.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, a one-based ``rank``, ``vec_id``
    and the exact ``score``, with ties broken by the smaller id. A query with fewer than ``k`` candidates returns
    them all, so empty input returns no rows. Rows are deduplicated, and shorter vectors are zero-padded. A row is
    skipped if its id, vector or any component is null, or if its squared norm is at least 1e37, as happens when
    ``quantize`` saturates the long range. A score that overflows a long is ranked exactly but returned as null.

    Every query block is searched against every row block, and each block emits at most ``k`` rows per query.
    Nothing is broadcast, and the block hash includes the id, so a frequent vector does not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, query_blocks = _assign_blocks(queries, block_rows)
    rows, row_blocks = _assign_blocks(rows, block_rows)
    tiled_queries = queries.selectExpr(
        "*",
        f"explode(sequence(block * {row_blocks}, (block + 1) * {row_blocks} - 1)) AS tile",
    )
    tiled_rows = rows.selectExpr(
        "*",
        f"explode(sequence(block, {query_blocks * row_blocks - 1}, {row_blocks})) AS tile",
    )
    tiles = tiled_queries.groupBy("tile").cogroup(tiled_rows.groupBy("tile"))
    schema = "query_id long, query_hash long, vec_id long, score decimal(38, 0)"
    matches = tiles.applyInArrow(
        lambda query_block, row_block: _search_block(query_block, row_block, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    top_matches = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
    return top_matches.withColumn("score", F.col("score").try_cast("long"))
