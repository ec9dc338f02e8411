"""Tests for word splitting and hashing."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.arrays import iter_chunk_slices
from starmart.llm.words import RunHasher, Words


@given(st.lists(st.text("ab \n\0é", max_size=40).map(str.encode), max_size=6))
def test_words_are_split_and_hashed_without_collisions(texts):
    words = Words(texts)
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == [word for text in texts for word in text.split()]
    assert list(words.counts) == [len(text.split()) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_long_words_are_hashed_without_truncation():
    a, b = b"a" * 8, b"b" * 8
    variants = [
        a + a + b,
        a + b + a,
        b + a + a,
        a + a,
        a + a + b"\0",
        a * 500 + b"x",
        a * 500 + b"y",
    ]
    assert len(set(Words(variants).hashes())) == len(variants)


def test_ngram_hash_depends_on_word_order_but_not_position():
    first_hash, second_hash, reversed_hash = RunHasher(
        Words([b"x a b c", b"a\n b  c b a"])
    )(np.array([1, 4, 6]), 3)
    assert first_hash == second_hash != reversed_hash


@given(st.lists(st.integers(0, 30)))
def test_chunks_cover_all_rows(sizes):
    assert [
        size
        for chunk_slice in iter_chunk_slices(np.array(sizes, int), 20)
        for size in sizes[chunk_slice]
    ] == sizes
