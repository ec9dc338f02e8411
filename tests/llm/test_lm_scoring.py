"""Tests for the GRU language model and document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.gru import EOS_ID, GRUNetwork
from starmart.llm.lm_scoring import LanguageModel, ModelSize
from starmart.llm.queries import document_likelihoods
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    split_lowercase_words,
    generate_text,
)

VOCAB_SIZE = 12


@pytest.fixture
def network() -> tuple[GRUNetwork, np.ndarray]:
    gru = GRUNetwork(np.arange(VOCAB_SIZE, 0, -1) ** 3, hidden=4, embedded=3, classes=5)
    return gru, np.random.default_rng(0).normal(0, 0.7, len(gru.initial_weights()))


def test_gradient_matches_finite_differences(network):
    gru, weights = network
    rng = np.random.default_rng(1)
    window = (
        rng.integers(0, VOCAB_SIZE, (6, 5)),
        rng.integers(-1, VOCAB_SIZE, (6, 5)),
        rng.normal(size=(4, 5)),
    )
    perturbations = 1e-6 * np.eye(len(weights))
    differences = [
        gru.gradient(weights + delta, *window)[0]
        - gru.gradient(weights - delta, *window)[0]
        for delta in perturbations
    ]
    assert gru.gradient(weights, *window)[1] == pytest.approx(
        np.array(differences) / 2e-6, abs=1e-6
    )


def test_next_token_probabilities_sum_to_one(network):
    gru, weights = network
    log_probs = [
        gru.log_probabilities(weights, np.array([3, 7, token_id, EOS_ID]))[2]
        for token_id in range(VOCAB_SIZE)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_carries_across_windows_and_resets_between_documents(network):
    gru, weights = network
    rng = np.random.default_rng(2)
    documents = [
        np.append(rng.integers(1, VOCAB_SIZE, length), EOS_ID)
        for length in (900, 0, 1, 2, 40, 3, 3, 77)
    ]
    expected = np.concatenate(
        [gru.log_probabilities(weights, document, steps=1000) for document in documents]
    )
    assert gru.log_probabilities(
        weights, np.concatenate(documents), steps=7
    ) == pytest.approx(expected)


def generate_sequential_words(seed: int) -> list[str]:
    """Generate a cyclic sequence in which each word is determined by the previous one."""
    return [f"N{(seed + step) % 30}" for step in range(60)]


def test_counts_are_exact_and_word_order_is_learned(spark):
    train_rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                seed,
                " ".join(
                    [*generate_sequential_words(seed), generate_text(seed, 5, 400)]
                ),
            )
            for seed in range(300)
        ),
    ]
    ordered = " ".join(generate_sequential_words(7))
    shuffled = " ".join(random.Random(0).sample(generate_sequential_words(7), 60))
    eval_rows = [
        *EDGE_CASE_ROWS,
        (1, ordered),
        (2, shuffled),
        (3, ordered),
        (4, generate_text(0, 30_000, 800)),
    ]
    model = LanguageModel(
        make_corpus(spark, train_rows), ModelSize(words=40, broadcast_words=100)
    )
    rows = model.score(make_corpus(spark, eval_rows)).collect()

    counts = Counter(
        token
        for _, text in train_rows
        for token in (*split_lowercase_words(text), None)
    )
    expected = []
    for doc_id, text in eval_rows:
        frequencies = [counts[token] for token in (*split_lowercase_words(text), None)]
        baseline_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                np.count_nonzero(frequencies),
                counts.total(),
                round(baseline_score, 4),
            )
        )
    assert Counter((*row[:4], round(row.base_score, 4)) for row in rows) == Counter(
        expected
    )
    scores = {row.doc_id: row.score for row in rows}
    assert all(-math.inf < score < 0 for score in scores.values())
    assert (
        scores[1] == pytest.approx(scores[3], rel=1e-4) and scores[1] > scores[2] + 30
    )


def test_empty_corpus(spark):
    model = LanguageModel(make_corpus(spark, []))
    assert model.score(make_corpus(spark, [])).collect() == []
    assert model.score(make_corpus(spark, [(1, "a b")])).first()[:5] == (
        1,
        3,
        0,
        0,
        0.0,
    )


def test_model_beats_baseline_on_held_out_documents(spark, data_root):
    rows = document_likelihoods(spark, f"{data_root}/sf0.01").collect()
    held_out = [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
