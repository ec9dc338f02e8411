"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a logistic regression on unigrams, word prefixes and bigrams. Each labelled sentence that contains an
identity term is paired with a counterfactual that swaps the term, and the squared difference of their logits is
added to the loss. This keeps identity terms from predicting toxicity, even if they occur mostly in toxic examples.
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    byte_lengths,
    iter_chunk_slices,
    list_lengths,
    to_list_array,
    segment_ids,
    iter_text_chunks,
)
from starmart.llm.corpus import document_id, text_bytes, workspace
from starmart.llm.words import Words, mix64

# Neutral identity terms. Terms on the same line are interchangeable within a sentence.
IDENTITY_TERMS = (
    "asexual bisexual gay heterosexual homosexual lesbian queer straight",
    "cisgender female male nonbinary trans transgender",
    "boy girl man woman",
    "boys girls men women",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "african american arab asian black chinese european hispanic indian indigenous latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "autistic blind deaf disabled elderly young",
)
STEM_BYTES = range(4, 9)
# Feature rates are per this many words. It is also added to each word count, so one word cannot dominate a short text.
RATE_WORDS = 100
# A feature is sparse in a text if it occurs less than once per this many words.
SPARSE_WORDS = 500
# Minimum G statistic for a feature's association with toxic labels to be significant (p < 0.001).
MIN_EVIDENCE = 10.83
# How many times more likely a feature must be to occur in a toxic text than in a clean one.
MIN_EXCESS = 3
TRAINING_STEPS = 1500

_SEPARATORS = (string.whitespace + string.punctuation).encode()
_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W_]+")
_SLOT_BITS = 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled rows to train on, half per class, sampled by hash.
        max_features: Maximum vocabulary size. With ``max_examples`` it bounds the data collected to the driver.
        pairing: Weight of the counterfactual logit pairing penalty; 0 disables it.
        shrinkage: Regularisation strength, relative to the summed loss.
        identity_terms: Groups of interchangeable terms, each a string of space-separated lowercase words.
    """

    max_examples: int = 16_000
    max_features: int = 4_000
    pairing: float = 10.0
    shrinkage: float = 0.02
    identity_terms: Sequence[str] = IDENTITY_TERMS


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words(
        [text.decode(errors="replace").lower().encode() for text in texts.to_pylist()],
        _SEPARATORS,
    )


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and feature hashes of all unigrams, bigrams and word prefixes."""
    text_ids = segment_ids(words.counts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    yield text_ids, hashes
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    yield text_ids[bigram_starts], mix64(
        hashes[bigram_starts], hashes[bigram_starts + 1]
    )
    for prefix_length in STEM_BYTES:
        long_words = np.flatnonzero(lengths >= prefix_length)
        yield text_ids[long_words], mix64(
            words.read(words.starts[long_words], prefix_length), prefix_length
        )


class _Matrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per vocabulary feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of_lists(cls, entries: pa.ChunkedArray) -> "_Matrix":
        columns, values = entries.combine_chunks().flatten().flatten()
        return cls(
            segment_ids(list_lengths(entries)),
            columns.to_numpy().astype(np.intp),
            values.to_numpy(),
            len(entries),
        )

    def to_lists(self) -> pa.ListArray:
        """Sum duplicate entries and return the non-zero entries of each row."""
        coords, inverse = np.unique(self.rows << 32 | self.columns, return_inverse=True)
        values = np.bincount(inverse, self.values, len(coords)).astype(np.float32)
        coords = coords[np.abs(values) > 1e-9]
        values = values[np.abs(values) > 1e-9]
        entries = pa.StructArray.from_arrays(
            [coords.astype(np.int32), values], ["column", "value"]
        )
        return to_list_array(entries, np.bincount(coords >> 32, minlength=self.height))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)


class _Vocabulary:
    """The feature hashes selected for the model."""

    def __init__(self, features: np.ndarray):
        self._features = np.sort(features)

    def __len__(self) -> int:
        return len(self._features)

    def rates(self, texts: pa.Array) -> _Matrix:
        """Return the frequency of each feature in each text, per ``RATE_WORDS`` words."""
        words = _tokenize_lowercase(texts)
        rows = []
        columns = []
        occupied = np.zeros(1 << _SLOT_BITS, bool)
        occupied[self._features >> (64 - _SLOT_BITS)] = True
        for text_ids, hashes in _features(words):
            candidates = np.flatnonzero(
                occupied[(hashes >> (64 - _SLOT_BITS)).view(np.int64)]
            )
            feature_ids = np.searchsorted(self._features[:-1], hashes[candidates])
            in_vocabulary = self._features[feature_ids] == hashes[candidates]
            rows.append(text_ids[candidates[in_vocabulary]])
            columns.append(feature_ids[in_vocabulary])
        rows = np.concatenate(rows)
        return _Matrix(
            rows,
            np.concatenate(columns),
            RATE_WORDS / (RATE_WORDS + words.counts[rows]),
            len(texts),
        )


def generate_counterfactual_pairs(
    text: str, swaps: dict[str, list[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lowercase (original, counterfactual) pair for each sentence that contains an identity term.

    Args:
        swaps: The possible replacements for each term. The choice among them depends only on the sentence.
    """
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _WORD.findall(sentence)
        if not swaps.keys().isdisjoint(words):
            seed = zlib.crc32(sentence.encode())
            yield " ".join(words), " ".join(
                swaps[w][seed % len(swaps[w])] if w in swaps else w for w in words
            )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts. At most ``max_examples`` labels are broadcast for the join."""
    labels = (
        labels.select(document_id(), "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    by_hash = labels.withColumn("toxic", F.col("toxic").cast("boolean")).orderBy(
        F.xxhash64("doc_id")
    )
    sample = (
        by_hash.filter("toxic")
        .limit(max_examples // 2)
        .union(by_hash.filter("NOT toxic").limit(max_examples // 2))
    )
    texts = docs.select(document_id(), text_bytes()).join(F.broadcast(sample), "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield each feature's document frequency in toxic and in clean texts.

    Texts in which the feature is sparse are down-weighted, so near-duplicates of one long text cannot dominate
    feature selection.
    """
    for chunk in iter_text_chunks(batches, 2 << 20):
        words = _tokenize_lowercase(chunk["text"])
        toxic = np.asarray(chunk["toxic"])
        for text_ids, hashes in _features(words):
            features, feature_ids = np.unique(
                hashes.view(np.int64), return_inverse=True
            )
            pairs, term_counts = np.unique(
                feature_ids << 32 | text_ids, return_counts=True
            )
            pair_feature_ids = pairs >> 32
            pair_text_ids = pairs & 0xFFFFFFFF
            weights = np.minimum(
                term_counts * SPARSE_WORDS / words.counts[pair_text_ids], 1
            )
            counts = np.bincount(
                2 * pair_feature_ids + toxic[pair_text_ids], weights, 2 * len(features)
            ).astype(float)
            yield pa.record_batch(
                {"feature": features, "clean": counts[::2], "toxic": counts[1::2]}
            )


def _select_features(examples: DataFrame, max_features: int) -> _Vocabulary:
    """Select the top features by G statistic among those over-represented in toxic texts."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return _Vocabulary(np.zeros(0, np.uint64))

    def loglik(hits: Column, misses: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (hits + misses))).otherwise(0.0)
            for n in (hits, misses)
        )

    by_feature = examples.mapInArrow(
        _count_document_frequencies, "feature long, clean double, toxic double"
    ).groupBy("feature")
    counts = by_feature.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    in_toxic = F.col("toxic")
    in_clean = F.col("clean")
    g_stat = 2 * (
        loglik(in_toxic, in_clean)
        + loglik(n_toxic - in_toxic, n_clean - in_clean)
        - loglik(F.lit(n_toxic), F.lit(n_clean))
    )
    significant = counts.filter(
        in_toxic * n_clean > MIN_EXCESS * in_clean * n_toxic
    ).filter(g_stat >= MIN_EVIDENCE)
    selected = (
        significant.orderBy(g_stat.desc(), "feature").limit(max_features).toArrow()
    )
    return _Vocabulary(selected["feature"].to_numpy().view(np.uint64))


def _extract_features(
    examples: DataFrame, vocabulary: _Vocabulary, config: TrainingConfig
) -> tuple[pa.Table, pa.Table]:
    """Return the feature rates of the labelled texts and the rate differences of their counterfactual pairs."""
    groups = [line.split() for line in config.identity_terms]
    swaps = {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }

    def compute_rates(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"],
                    "entries": vocabulary.rates(chunk["text"]).to_lists(),
                }
            )

    def compute_pair_diffs(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches):
            texts = (
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            )
            sentences = [
                sentence
                for text in texts
                for pair in generate_counterfactual_pairs(text, swaps)
                for sentence in pair
            ]
            pair_rates = vocabulary.rates(pa.array(sentences, pa.binary()))
            signed = np.where(
                pair_rates.rows % 2, -pair_rates.values, pair_rates.values
            )
            differences = _Matrix(
                pair_rates.rows // 2, pair_rates.columns, signed, pair_rates.height // 2
            )
            yield pa.record_batch({"entries": differences.to_lists()})

    def collect_sample(df: DataFrame) -> pa.Table:
        return df.orderBy(F.xxhash64(*df.columns)).limit(config.max_examples).toArrow()

    entries_schema = "entries array<struct<column: int, value: float>>"
    return (
        collect_sample(
            examples.mapInArrow(compute_rates, f"toxic boolean, {entries_schema}")
        ),
        collect_sample(
            examples.mapInArrow(compute_pair_diffs, entries_schema).filter(
                "size(entries) > 0"
            )
        ),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_weights(
    features: _Matrix,
    labels: np.ndarray,
    pair_diffs: _Matrix,
    num_features: int,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the regularised logistic loss by accelerated projected gradient descent; return weights and bias.

    Weights are constrained to be non-negative, so adding harmless words cannot cancel out abusive ones. The bias
    is constrained to be non-positive, so a text with no matching features is not classified as toxic.
    """
    pairing_weight = config.pairing * features.height / max(pair_diffs.height, 1)
    ones = np.ones(num_features)
    abs_diffs = pair_diffs._replace(values=np.abs(pair_diffs.values))
    # Row sums of an upper bound on the Hessian. Dividing the gradient by them keeps steps from overshooting.
    curvature = (
        features.transposed_times(features.times(ones) + 1, num_features) / 4
        + config.shrinkage
    )
    curvature += (
        2
        * pairing_weight
        * abs_diffs.transposed_times(abs_diffs.times(ones), num_features)
    )
    curvature = np.append(curvature, (features.values.sum() + features.height) / 4) + 1

    def gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:-1]
        errors = _sigmoid(features.times(weights) + params[-1]) - labels
        pairing_grad = (
            2
            * pairing_weight
            * pair_diffs.transposed_times(pair_diffs.times(weights), num_features)
        )
        shrinkage_grad = config.shrinkage * (1 + weights / 10)
        return np.append(
            features.transposed_times(errors, num_features)
            + pairing_grad
            + shrinkage_grad,
            errors.sum(),
        )

    params = lookahead = np.zeros(num_features + 1)
    for step in range(TRAINING_STEPS):
        updated = lookahead - gradient(lookahead) / curvature
        updated = np.append(np.maximum(updated[:-1], 0), min(updated[-1], 0))
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], params[-1]


class ToxicityClassifier:
    """A classifier trained on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or clean (0).

    Label rows containing nulls are ignored. Conflicting labels for the same id or text resolve to toxic, and
    texts are deduplicated. If either class has no examples, all texts get the same score of at most 0.5.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ):
        with workspace(docs.sparkSession) as scratch:
            examples = scratch.keep(_sample_examples(docs, labels, config.max_examples))
            self._vocabulary = _select_features(examples, config.max_features)
            features, pair_diffs = _extract_features(examples, self._vocabulary, config)
        self._weights, self._bias = _fit_weights(
            _Matrix.of_lists(features["entries"]),
            features["toxic"].to_numpy(),
            _Matrix.of_lists(pair_diffs["entries"]),
            len(self._vocabulary),
            config,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, from 0 to 1. Null and empty texts get the lowest score.

        Each text is scored as a whole, independently of other rows and columns, with no shuffle.
        """
        vocabulary = self._vocabulary
        weights = self._weights
        bias = self._bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                vocabulary.rates(texts[chunk]).times(weights)
                for chunk in iter_chunk_slices(byte_lengths(texts))
            ]
            return pa.array(_sigmoid(np.concatenate(logits) + bias))

        return toxicity(text_bytes(text))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
        return docs.filter(self.score("text") < threshold)
