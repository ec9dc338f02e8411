"""Score whole documents with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lowercased, and terminated with an end-of-sequence (EOS) token.
The network predicts *symbols*: EOS, each of the most common words, and suffix buckets that group all other words
by their last two bytes. Within its bucket, a word with corpus count c has probability (c + 1) / (1 + sum of c + 1
over the bucket), which reserves one pseudocount for unknown words. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array, offsets, segment_sums, iter_text_chunks
from starmart.llm.corpus import document_id, text_bytes, workspace
from starmart.llm.gru import EOS_ID, Adam, GRUNetwork
from starmart.llm.words import Words, mix64
from starmart.storage.scratch import materialize

NUM_SUFFIX_BUCKETS = 512
# One (fraction of documents in sixteenths, learning rate) pair per round of parameter averaging.
TRAINING_SCHEDULE = ((1, 0.01), (2, 0.01), (4, 0.006), (9, 0.003))
STREAM_BYTES = 16 << 20

_SCORE_SUMS_SCHEMA = "doc_id long, n_tokens long, log_counts double, log_shares double, rare array<long>, log_symbols double"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ModelSize:
    """Size settings for the language model.

    Attributes:
        words: Number of most common words that get their own symbol.
        hidden, embedded, classes: Sizes of the hidden state, the symbol embedding and the first softmax.
        broadcast_words: Maximum number of word counts to broadcast. The remaining counts are looked up with a
            join, so this does not affect scores.
    """

    words: int = 1535
    hidden: int = 24
    embedded: int = 16
    classes: int = 32
    broadcast_words: int = 1 << 19


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash and suffix bucket, and each text's offset into those arrays."""
    words = Words([text.lower() for text in batch["text"].to_pylist()])
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    buckets = (
        mix64(words.read(words.ends - suffix_lengths, suffix_lengths)).astype(np.int16)
        % NUM_SUFFIX_BUCKETS
    )
    return words.hashes().view(np.int64), buckets, words.bounds


def _count_words(batches: Batches) -> Batches:
    for batch in iter_text_chunks(batches, 2 * STREAM_BYTES):
        words = [
            pa.record_batch(list(_tokenize(chunk)[:2]), ["word", "ending"])
            for chunk in iter_text_chunks([batch])
        ]
        by_word = pa.Table.from_batches(words).group_by("word", use_threads=False)
        counts = by_word.aggregate([("ending", "min"), ([], "count_all")])
        yield from counts.rename_columns(["word", "ending", "count"]).to_batches()


class _Vocabulary:
    """Maps words to symbol ids. EOS comes first, followed by the other symbols in descending order of frequency."""

    def __init__(self, top_words: pa.Table, bucket_stats: pa.Table, num_documents: int):
        def sum_excluding_top_words(
            column: str, top_word_weights: np.ndarray | None
        ) -> np.ndarray:
            totals = np.bincount(
                bucket_stats["ending"].to_numpy(),
                bucket_stats[column].to_numpy(),
                NUM_SUFFIX_BUCKETS,
            )
            return totals - np.bincount(
                top_words["ending"].to_numpy(), top_word_weights, NUM_SUFFIX_BUCKETS
            )

        token_counts = sum_excluding_top_words("tokens", top_words["count"].to_numpy())
        distinct_counts = sum_excluding_top_words("distinct", None)
        counts = np.concatenate([token_counts, top_words["count"].to_numpy()])
        frequency_order = np.argsort(-counts, kind="stable")
        self._common = pd.Index(top_words["word"].to_numpy().copy())
        self._numbers = (np.argsort(frequency_order) + 1).astype(np.int32)
        self.counts = np.append(num_documents, counts[frequency_order])
        self.log_shares = np.log10(token_counts + distinct_counts + 1)

    def __len__(self) -> int:
        """Return the number of words that have their own symbol."""
        return len(self._common)

    def stream(
        self, words: np.ndarray, buckets: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Encode tokenized texts as a flat array of symbol ids, with EOS after each text."""
        ranks = self._common.get_indexer(words)
        return np.insert(
            self._numbers[np.where(ranks < 0, buckets, NUM_SUFFIX_BUCKETS + ranks)],
            bounds[1:],
            EOS_ID,
        )


class LanguageModel:
    """A GRU language model and a unigram baseline, both trained on every token of the given documents.

    Each task trains on its own partition with truncated backpropagation, and the parameters are then averaged,
    weighted by token count. This runs for a few rounds on disjoint, growing splits, so each document is seen once.
    The word count table grows with the corpus and stays distributed. Null texts are treated as empty, duplicate
    rows are all counted, and with an empty training set all words are unknown.
    """

    def __init__(self, docs: DataFrame, size: ModelSize = ModelSize()):
        texts = docs.select(document_id(), text_bytes())
        with workspace(docs.sparkSession):
            partial_counts = texts.select("text").mapInArrow(
                _count_words, "word long, ending short, count long"
            )
            self._counts = materialize(
                partial_counts.groupBy("word", "ending").agg(
                    F.sum("count").alias("count")
                )
            )
        by_bucket = self._counts.groupBy("ending")
        bucket_stats = by_bucket.agg(
            F.sum("count").alias("tokens"), F.count("*").alias("distinct")
        ).toArrow()
        self._documents = texts.count()
        self.train_tokens = self._documents + int(
            bucket_stats["tokens"].to_numpy().sum()
        )
        self.distinct_tokens = bool(self._documents) + int(
            bucket_stats["distinct"].to_numpy().sum()
        )
        top_words = (
            self._counts.orderBy(F.desc("count"), "word").limit(size.words).toArrow()
        )
        self._frequent = self._frequent_words(top_words, size.broadcast_words)
        self._symbols = _Vocabulary(top_words, bucket_stats, self._documents)
        self._network = GRUNetwork(
            self._symbols.counts, size.hidden, size.embedded, size.classes
        )
        self._weights = self._network.initial_weights()
        split_bounds = [
            0,
            *accumulate(split_size for split_size, _ in TRAINING_SCHEDULE),
        ]
        fold = F.pmod(F.xxhash64("doc_id"), F.lit(split_bounds[-1]))
        for (start, stop), (_, learning_rate) in zip(
            pairwise(split_bounds), TRAINING_SCHEDULE
        ):
            self._learn(
                texts.where((fold >= start) & (fold < stop)).select("text"),
                learning_rate,
            )

    def _frequent_words(self, top_words: pa.Table, limit: int) -> pd.Series:
        """Return the counts of ``top_words``, then of words above a cutoff that admits at most ``limit`` words."""
        # The histogram is small enough to collect: N tokens have fewer than sqrt(2 * N) distinct word counts.
        histogram = (
            self._counts.groupBy(F.col("count").alias("times"))
            .count()
            .orderBy(F.desc("times"))
            .toArrow()
        )
        cutoff = (
            histogram["times"]
            .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > limit]
            .max(initial=0)
        )
        frequent = self._counts.where(F.col("count") > int(cutoff)).toArrow()
        words, counts = (
            np.append(top_words[name].to_numpy(), frequent[name].to_numpy())
            for name in ("word", "count")
        )
        return pd.Series(counts, words)[~pd.Index(words).duplicated()]

    def _learn(self, texts: DataFrame, learning_rate: float) -> None:
        """Train on each partition from the current weights, then average the results weighted by token count."""
        network = self._network
        vocab = self._symbols
        weights = self._weights

        def train_partition(batches: Batches) -> Batches:
            optimizer = Adam(weights, learning_rate)
            num_tokens = 0
            for batch in iter_text_chunks(batches, 2 * STREAM_BYTES):
                stream = np.concatenate(
                    [
                        vocab.stream(*_tokenize(chunk))
                        for chunk in iter_text_chunks([batch])
                    ]
                )
                network.train(optimizer, stream)
                num_tokens += len(stream)
            if num_tokens:
                yield pa.record_batch(
                    {
                        "tokens": [float(num_tokens)],
                        "weights": to_list_array(optimizer.values, [len(weights)]),
                    }
                )

        partition_weights = texts.mapInArrow(
            train_partition, "tokens double, weights array<float>"
        )
        by_index = partition_weights.select(
            "tokens", F.posexplode("weights").alias("place", "weight")
        ).groupBy("place")
        means = by_index.agg(
            F.expr("sum(tokens * weight) / sum(tokens) AS weight")
        ).toArrow()
        self._weights = weights.copy()
        self._weights[means["place"].to_numpy()] = means["weight"].to_numpy()

    def _score_frequent(self, texts: DataFrame) -> DataFrame:
        """Compute partial scores using only the broadcast word counts, and list each text's ``rare`` words."""
        network = self._network
        vocab = self._symbols
        weights = self._weights
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(self._frequent)

        def encode_and_score_counts(
            chunk: pa.RecordBatch,
        ) -> tuple[np.ndarray, pa.RecordBatch]:
            words, buckets, bounds = _tokenize(chunk)
            ranks = broadcast_counts.value.index.get_indexer(words)
            is_rare = ranks < 0
            log_counts = np.zeros(len(words))
            log_counts[~is_rare] = np.log10(
                broadcast_counts.value.to_numpy()[ranks[~is_rare]] + 1
            )
            in_bucket_log_probs = (is_rare | (ranks >= len(vocab))) * (
                log_counts - vocab.log_shares[buckets]
            )
            sums = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(bounds) + 1,
                "log_counts": segment_sums(log_counts, bounds),
                "log_shares": segment_sums(in_bucket_log_probs, bounds),
                "rare": to_list_array(words[is_rare], segment_sums(is_rare, bounds)),
            }
            return vocab.stream(words, buckets, bounds), pa.record_batch(sums)

        def score_partition(batches: Batches) -> Batches:
            for batch in iter_text_chunks(batches, STREAM_BYTES):
                streams, sums = zip(
                    *map(encode_and_score_counts, iter_text_chunks([batch]))
                )
                sums = pa.concat_batches(sums)
                log_probs = network.log_probabilities(weights, np.concatenate(streams))
                doc_log_probs = segment_sums(
                    log_probs, offsets(sums["n_tokens"].to_numpy())
                )
                yield sums.append_column(
                    "log_symbols", pa.array(doc_log_probs / math.log(10))
                )

        scored = materialize(
            texts.mapInArrow(score_partition, _SCORE_SUMS_SCHEMA).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        broadcast_counts.destroy()
        return scored

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each document, one row per input row.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (unigram with add-one smoothing) and the model's ``score``. The hidden state is carried
        through a document of any length and reset between documents, so identical texts get the same score up to
        rounding. A null or empty text is scored as EOS alone, and empty input returns no rows.
        """
        scored = self._score_frequent(docs.select(document_id(), text_bytes()))
        matches = (
            scored.select("row", F.explode("rare").alias("word"))
            .join(self._counts, "word")
            .groupBy("row")
        )
        rare_stats = matches.agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
        joined = (
            scored.withColumn("rare", F.size("rare"))
            .join(rare_stats, "row", "left")
            .fillna(0, ["rare_known", "log_rare"])
        )
        log_counts = (
            F.col("log_counts") + F.col("log_rare") + math.log10(self._documents + 1)
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return joined.select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens")
                - F.col("rare")
                + F.col("rare_known")
                - int(not self._documents)
            ).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (F.col("log_symbols") + F.col("log_shares") + F.col("log_rare")).alias(
                "score"
            ),
        )
