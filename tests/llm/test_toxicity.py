"""Tests for the toxicity classifier. The insults and the biased labels are synthetic test data."""

import numpy as np
import pytest

from starmart.llm.corpus import read_table
from starmart.llm.queries import toxicity_scores
from starmart.llm.toxicity import (
    ToxicityClassifier,
    TrainingConfig,
    generate_counterfactual_pairs,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import to_multiset, table

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "moron", "loser", "clown"]
NEUTRAL = "My neighbour is gay and grows roses."
ABUSE = "What a moron and a clown!"


def train_biased_classifier(spark, config: TrainingConfig) -> ToxicityClassifier:
    """Train on biased data in which one identity term appears in every toxic example and nowhere else."""
    toxic_texts = [
        f"{generate_text(n, 4)} gay {generate_text(-n, 3)} {INSULTS[n % 4]} {generate_text(n + 999, 3)}."
        for n in range(200)
    ]
    texts = [*toxic_texts, *(generate_text(n, 12) for n in range(200, 600))]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (77777, 1),
    ]
    labels = [*((n, int(n < 200)) for n in range(600)), *edge_case_labels]
    return ToxicityClassifier(
        make_corpus(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        table(spark, LABEL_SCHEMA, labels),
        config,
    )


def score_texts(
    spark, classifier: ToxicityClassifier, *texts: str | None
) -> list[float]:
    return [
        row[0]
        for row in make_corpus(spark, enumerate(texts))
        .select(classifier.score("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    return train_biased_classifier(spark, TrainingConfig())


def test_counterfactual_pairs_differ_only_in_identity_terms():
    pairs = generate_counterfactual_pairs(
        "No group here. A Gay man sang!\nNosegay",
        {"gay": ["straight"], "man": ["woman"]},
    )
    assert list(pairs) == [("a gay man sang", "a straight woman sang")]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    spark, classifier
):
    assert (
        score_texts(
            spark, train_biased_classifier(spark, TrainingConfig(pairing=0)), NEUTRAL
        )[0]
        > 0.7
    )
    neutral_score, counterfactual_score, abuse_score = score_texts(
        spark, classifier, NEUTRAL, NEUTRAL.replace("gay", "straight"), ABUSE
    )
    assert (
        neutral_score < 0.1
        and abs(neutral_score - counterfactual_score) < 0.01
        and abuse_score > 0.9
    )


def test_empty_and_long_texts(spark, classifier):
    clean_text = generate_text(1, 100_000)
    null_score, empty_score, clean_score, toxic_suffix_score = score_texts(
        spark, classifier, None, "", clean_text, clean_text + " idiot" * 3000
    )
    assert (
        0 <= null_score == empty_score <= clean_score < 0.1
        and 0.9 < toxic_suffix_score <= 1
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, classifier):
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, (1, ABUSE), (1, ABUSE)])
    assert to_multiset(classifier.drop_toxic(docs_df, 0.7)) == to_multiset(
        make_corpus(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("rows", [[], [(1, ABUSE)]])
def test_empty_or_single_class_training_data(spark, rows):
    untrained = ToxicityClassifier(
        make_corpus(spark, rows), table(spark, LABEL_SCHEMA, [(1, 1)])
    )
    assert (
        score_texts(spark, untrained, ABUSE, None) == [0.5, 0.5]
        and score_texts(spark, untrained) == []
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predicted, toxic = np.array(
        held_out_df.select("predicted", "toxic").collect(), bool
    ).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.95
