"""Tests for exact top-k search."""

import math

import numpy as np
import pytest

from starmart.llm.top_k import SortedLists, quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, table

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("limit", "block_rows"), [(2, 16), (300, 4096), (200_000_000, 50)]
)
def test_matches_brute_force(spark, limit, block_rows):
    vectors = np.random.default_rng(limit).integers(-limit, limit, (150, 6)).tolist()
    near_ties = [[limit] * 5 + [delta] for delta in (1, 0, -1, 2)]
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 70, *near_ties, [0] * 6, [], [limit], [1] * 9]
        )
    )
    invalid_rows = [
        (None, [9] * 6),
        (900, None),
        (901, [1, None]),
        (902, [(1 << 63) - 1]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, *rows[:5], *invalid_rows])
    )
    assert to_multiset(top_k(vectors_df, vectors_df, 5, block_rows)) == to_multiset(
        brute_force_top_k(rows, rows, 5)
    )


def test_large_magnitude_vectors_are_included_and_ranked_exactly(spark):
    large_vectors = [[1 << 60, delta] for delta in (1, 3, 2)] + [
        [-(1 << 40), 7],
        [1 << 40, 1 << 40],
    ]
    rows = list(
        enumerate(
            [
                *large_vectors,
                *np.random.default_rng(0).integers(-5, 5, (30, 2)).tolist(),
            ]
        )
    )
    vectors_df = table(spark, SCHEMA, rows)
    int64_range = range(-(1 << 63), 1 << 63)
    expected = [
        (*match, score if score in int64_range else None)
        for *match, score in brute_force_top_k(rows, rows, 5)
    ]
    assert to_multiset(top_k(vectors_df, vectors_df, 5, block_rows=16)) == to_multiset(
        expected
    )


def test_few_or_no_candidates(spark):
    two_row_df = table(spark, SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = table(spark, SCHEMA, [])
    assert to_multiset(top_k(two_row_df, two_row_df)) == to_multiset(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_k(two_row_df, empty_df).collect()
        == top_k(empty_df, two_row_df).collect()
        == top_k(two_row_df.limit(1), two_row_df.limit(1)).collect()
        == []
    )


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 5, (1000, 8))
    vectors[[3, 500]] = 100
    _, candidate_indices, depth = SortedLists(vectors).contenders(
        np.ones((1, 8), int), np.ones((1, 1000), bool), k=2
    )
    assert list(candidate_indices) == [3, 500] and depth <= 500


def test_quantize(spark):
    embeddings_df = table(
        spark, "embedding array<float>", [([0.5, -0.001, None, math.nan, -math.inf],)]
    )
    assert embeddings_df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
