"""Tests for the FM-index and substring deduplication."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.fm_index import FMIndex
from starmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text, split_words
from tests.support import to_multiset

sequences = st.lists(
    st.lists(st.sampled_from([1, 1, 2, 2, 3, 9]), max_size=40), min_size=1, max_size=5
)


def flatten_with_lengths(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(rows, []), int), np.array([len(row) for row in rows])


@settings(deadline=None)
@given(sequences, sequences, st.integers(1, 3), st.booleans())
def test_matching_statistics(indexed, unindexed, min_occurrences, first_is_duplicated):
    corpus = indexed + indexed[:first_is_duplicated]
    counts = Counter(
        tuple(row[start:end])
        for row in corpus
        for end in range(len(row) + 1)
        for start in range(end)
    )
    queries = indexed + unindexed
    expected = [
        sum(
            counts[tuple(row[start : last + 1])] >= min_occurrences
            for last in range(start, len(row))
        )
        for row in queries
        for start in range(len(row))
    ]
    index = FMIndex(
        *flatten_with_lengths(indexed),
        doubled=np.arange(len(indexed)) < first_is_duplicated,
    )
    assert (
        list(index.matching_statistics(*flatten_with_lengths(queries), min_occurrences))
        == expected
    )


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = {
            i + offset
            for i in range(len(words))
            if counts[words[i : i + window]] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                frozenset(removed_positions),
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 200_000), (35, 700), (6, 300)]
)
def test_matches_brute_force(spark, window, shard_words):
    passage = generate_text(1, window)
    boilerplate = generate_text(2, 3 * window)
    texts = [
        f"{generate_text(3, 100_000)} {passage}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
        f"{generate_text(4, window - 1)} a {generate_text(4, window - 1)} b",
        f"{generate_text(5, window + 2)} itself {generate_text(5, window + 2)}",
        "la " * (window + 1),
        "lo " * window,
        *(
            f"{generate_text(seed, seed % 50, 3)} {boilerplate} {generate_text(-seed, seed % 40, 2)}"
            for seed in range(10, 90)
        ),
        *(generate_text(seed, 200, 3) for seed in range(100, 110)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (None, generate_text(6, 60)),
        (None, generate_text(7, 60)),
        *[(500, generate_text(8, 60))] * 3,
    ]
    actual = remove_repeated_passages(
        make_corpus(spark, rows), window, shard_words
    ).collect()
    assert to_multiset(
        (
            doc_id,
            tuple(split_words(text)),
            n_words,
            n_removed,
            frozenset(i for span in spans for i in range(*span)),
        )
        for doc_id, text, n_words, n_removed, spans in actual
    ) == to_multiset(brute_force_substring_dedup(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_repeated_passages(
        make_corpus(spark, [(1, " é\n\nx y z  f\tg\n"), (2, "h x y z\n")]), window=3
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, " é\n\nf\tg\n"), (2, "h ")]
    )


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
