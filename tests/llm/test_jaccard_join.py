"""Tests for the Jaccard similarity join on word shingles."""

import random

import pytest

from starmart.llm import jaccard_join
from starmart.llm.incidence import multiply_blocks
from starmart.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    split_lowercase_words,
    generate_text,
)
from tests.support import to_multiset


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


LONG = generate_text(0, 50_000)
STRETCH = generate_text(1, 400).split()
TEXTS = [
    LONG,
    apply_random_edits(LONG, 0, 100),
    # These have 100, 80 and 79 shingles, so the similarity of the first two is exactly the threshold.
    *(
        " ".join(generate_text(2, 104).split()[word_slice])
        for word_slice in (slice(None), slice(84), slice(-83, None))
    ),
    *(" ".join(STRETCH[start : start + 100]) for start in range(0, 300, 8)),
    *(apply_random_edits(generate_text(3, 120), seed, seed % 5) for seed in range(150)),
    *(
        f"{generate_text(4, 60)} {generate_text(100 + seed, seed)}"
        for seed in range(40)
    ),
    # Three sets of templated documents: those that match each other, only their template, or nothing.
    *(f"{generate_text(5, 60)} serial{i % 20}" for i in range(30)),
    generate_text(6, 60),
    *(
        f"{generate_text(template_seed, 60)} {generate_text(10 * template_seed + 200 + i, 10)}"
        for template_seed in (6, 7)
        for i in range(5)
    ),
    *("Few Words", "few\nwords", "few words more", "É", "é"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *zip(random.Random(0).sample(range(1000), len(TEXTS)), TEXTS),
    (None, apply_random_edits(LONG, 1, 5)),
]


def brute_force_jaccard_join(
    rows: list[tuple], words: int, percent: int
) -> list[tuple]:
    tokenized_docs = [tuple(split_lowercase_words(text)) for _, text in rows]
    shingle_sets = [
        {
            tokens[i : i + words]
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized_docs
    ]

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))

    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        component_id = min({rows[node][0] for node in component} - {None}, default=None)
        results.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return results


@pytest.mark.parametrize(
    ("words", "percent", "block_shingles"), [(5, 80, 1 << 17), (3, 65, 2000)]
)
def test_matches_brute_force(spark, words, percent, block_shingles):
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, ROWS), words, percent, block_shingles
    )
    assert to_multiset(groups_df.drop("key", "kept")) == to_multiset(
        brute_force_jaccard_join(ROWS, words, percent)
    )


def test_groups_are_unchanged_when_link_counting_is_disabled(spark):
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, ROWS), block_shingles=1500, count_links=False
    )
    assert to_multiset(groups_df.drop("key", "kept")) == to_multiset(
        row[:-1] for row in brute_force_jaccard_join(ROWS, 5, 80)
    )


def test_tile_count_scales_linearly_with_group_size(spark, monkeypatch):
    tile_count = spark.sparkContext.accumulator(0)

    def multiply_and_count_tiles(batches, percent):
        for batch in batches:
            tile_count.add(len(batch))
            yield from multiply_blocks([batch], percent)

    monkeypatch.setattr(jaccard_join, "multiply_blocks", multiply_and_count_tiles)
    docs_df = make_corpus(
        spark,
        (
            (seed, apply_random_edits(generate_text(0, 250), seed, 2))
            for seed in range(1000)
        ),
    )
    num_blocks = 100
    groups_df = find_near_duplicate_groups(
        docs_df, block_shingles=1000 * 256 // num_blocks, count_links=False
    )
    assert to_multiset(groups_df.select("component_id")) == {(0,): 1000}
    assert num_blocks < tile_count.value <= 3 * num_blocks


def test_keeps_one_document_per_group(spark):
    text = generate_text(0, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (None, apply_random_edits(text, 2, 1)),
    ]
    assert to_multiset(drop_near_duplicates(make_corpus(spark, rows))) == to_multiset(
        make_corpus(spark, {*EDGE_CASE_ROWS, (2, apply_random_edits(text, 1, 1))})
    )


def test_empty_corpus(spark):
    assert (
        find_near_duplicate_groups(make_corpus(spark, [])).collect()
        == drop_near_duplicates(make_corpus(spark, [])).collect()
        == []
    )
