"""Removing passages that occur more than once, with one FM-index per shard.

Streaming every document past every shard would be quadratic, so shards are made by content. The *anchor* of a
window of words is the short phrase in it with the lowest hash, and a *segment* is the text of consecutive windows
with one anchor. Equal windows have equal anchors, so a segment needs to be searched in its anchor's shard alone.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    list_lengths,
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_sums,
    iter_text_chunks,
)
from starmart.llm.corpus import KEY_TYPE, document_key, text_bytes, workspace
from starmart.llm.fm_index import FMIndex
from starmart.llm.words import RunHasher, Words
from starmart.operators.joins import cannot_match, may_match
from starmart.storage.scratch import Scratch, materialize

SHARD_WORDS = 200_000

Batches = Iterator[pa.RecordBatch]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    minima = values >> 32 << 32 | np.arange(len(values))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & 0xFFFFFFFF


def _split_into_segments(batches: Batches, window: int) -> Batches:
    """Yield the location, anchor hash and content hash of each segment."""
    ngram_size = max(1, window // 4)
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"].to_pylist())
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        hasher = RunHasher(words)
        ngram_hashes = hasher(np.arange(len(words) - ngram_size + 1), ngram_size)
        anchor_idx = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
            window_starts
        ]
        boundaries = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
        starts = window_starts[boundaries]
        lengths = np.diff(boundaries, append=len(window_starts)) + window - 1
        doc_idx = segment_ids(window_counts)[boundaries]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(doc_idx),
                "start": starts - words.bounds[doc_idx],
                "length": lengths,
                "anchor": ngram_hashes[anchor_idx[boundaries]],
                "content": hasher(starts, lengths),
            }
        )


def _extract_pieces(batches: Batches, window: int) -> Batches:
    """Yield the text of each requested segment as one piece, or one piece per window if its anchor is a hot key."""
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"].to_pylist())
        segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        is_hot = np.asarray(segments["crowded"])
        lengths = np.asarray(segments["length"])
        segment_starts = np.repeat(
            words.bounds[:-1], list_lengths(chunk["wanted"])
        ) + np.asarray(segments["start"])
        piece_counts = np.where(is_hot, lengths - window + 1, 1)
        segment_idx, piece_starts = segment_ids(piece_counts), concat_ranges(
            segment_starts, piece_counts
        )
        piece_lengths = np.where(is_hot, window, lengths)[segment_idx]
        piece_hashes = RunHasher(words)(piece_starts, piece_lengths)
        byte_ranges = zip(
            words.starts[piece_starts].tolist(),
            words.ends[piece_starts + piece_lengths - 1].tolist(),
        )
        yield pa.record_batch(
            {
                **{
                    name: segments[name].take(segment_idx)
                    for name in ("anchor", "content", "copies", "crowded")
                },
                "offset": piece_starts - segment_starts[segment_idx],
                "length": piece_lengths,
                "route": np.where(
                    is_hot[segment_idx],
                    piece_hashes,
                    np.asarray(segments["anchor"])[segment_idx],
                ),
                "piece": piece_hashes,
                "text": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _search_shard(pieces: pa.Table, window: int) -> pa.Table:
    """Build an FM-index over a shard's pieces and return their maximal repeats of at least ``window`` words."""
    words = Words(pieces["text"].to_pylist())
    symbols = pa.array(words.hashes()).dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, words.counts, doubled=pieces["copies"].to_numpy() > 1)
    # Every piece matches itself in the index, so a repeat requires two occurrences.
    match_lengths = index.matching_statistics(symbols, words.counts, occurrences=2)
    positions = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    piece_idx = np.searchsorted(words.bounds, positions, "right") - 1
    match_starts = positions - words.bounds[piece_idx]
    join_keys = {name: pieces[name].take(piece_idx) for name in ("route", "piece")}
    return pa.table(
        {
            **join_keys,
            "match_start": match_starts,
            "match_end": match_starts + match_lengths[positions],
        }
    )


def _find_shared_segments(
    texts: DataFrame, window: int, shard_words: int, scratch: Scratch
) -> DataFrame:
    """Return segments whose anchor occurs more than once. ``crowded`` flags hot anchors that could overflow a shard."""
    with Scratch(texts.sparkSession) as temp:
        schema = f"key {KEY_TYPE}, start long, length long, anchor long, content long"
        segments = temp.keep(
            texts.mapInArrow(partial(_split_into_segments, window=window), schema)
        )
        repeated = segments.groupBy("anchor").count().filter("count > 1")
        anchors = temp.keep(
            repeated.select(
                "anchor", (F.col("count") * 2 * window > shard_words).alias("crowded")
            )
        )
        return scratch.keep(
            may_match(segments, anchors, "anchor").join(anchors, "anchor")
        )


def _load_distinct_pieces(
    texts: DataFrame, segments: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate segments and return the text of each, read from one representative occurrence."""
    location = F.min(F.struct("key", "start", "length")).alias("place")
    unique_segments = segments.groupBy("anchor", "content", "crowded").agg(
        location, F.count("*").alias("copies")
    )
    segment = F.struct(
        "place.start", "place.length", "anchor", "content", "copies", "crowded"
    )
    by_doc = scratch.keep(
        unique_segments.groupBy("place.key").agg(
            F.collect_list(segment).alias("wanted")
        )
    )
    source_docs = (
        may_match(texts, by_doc, "key")
        .dropDuplicates(["key"])
        .join(by_doc, "key")
        .select("text", "wanted")
    )
    schema = (
        "anchor long, content long, copies long, crowded boolean, offset long, length long, route long, piece long, "
        "text binary"
    )
    return scratch.keep(
        source_docs.mapInArrow(partial(_extract_pieces, window=window), schema)
    )


def _repeats(pieces: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Partition the pieces into shards by ``route`` and search each shard for repeats."""
    windows = pieces.filter("crowded").groupBy("route", "piece")
    windows = windows.agg(
        F.sum("copies").alias("copies"), F.first("text").alias("text")
    ).filter("copies > 1")
    pieces_to_index = (
        pieces.filter("NOT crowded").select(windows.columns).union(windows)
    )
    num_shards = math.ceil((pieces.agg(F.sum("length")).first()[0] or 1) / shard_words)
    by_shard = pieces_to_index.withColumn(
        "shard", F.pmod("route", F.lit(num_shards))
    ).groupBy("shard")
    schema = "route long, piece long, match_start long, match_end long"
    return by_shard.applyInArrow(lambda shard: _search_shard(shard, window), schema)


def _find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the ``key`` and repeated word ``spans`` of each document that has repeats. Spans may overlap."""
    with workspace(texts.sparkSession) as scratch:
        segments = _find_shared_segments(texts, window, shard_words, scratch)
        pieces = _load_distinct_pieces(texts, segments, window, scratch)
        piece_to_segment = pieces.select(
            "route", "piece", "anchor", "content", "offset"
        )
        repeats = _repeats(pieces, window, shard_words).join(
            piece_to_segment, ["route", "piece"]
        )
        span = F.expr(
            "struct(start + offset + match_start AS start, start + offset + match_end AS end)"
        )
        occurrences = segments.join(repeats, ["anchor", "content"])
        return materialize(
            occurrences.groupBy("key").agg(F.collect_set(span).alias("spans"))
        )


def _remove_spans(batches: Batches) -> Batches:
    """Merge each document's spans and yield its text with those spans removed."""
    for chunk in iter_text_chunks(batches):
        words, spans = Words(chunk["text"].to_pylist()), chunk["spans"].flatten()
        # Pad each document with one extra position so spans never merge across document boundaries.
        bounds = words.bounds + np.arange(len(words.bounds))
        base = np.repeat(bounds[:-1], list_lengths(chunk["spans"]))
        num_starts, num_ends = (
            np.bincount(base + np.asarray(edge), minlength=bounds[-1])
            for edge in spans.flatten()
        )
        is_removed = np.cumsum(num_starts - num_ends) > 0
        edges = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
        doc_idx = np.searchsorted(bounds, edges[0], "right") - 1
        start_word, end_word = edges - doc_idx
        start_byte = words.starts[start_word]
        end_byte = np.minimum(
            np.append(words.starts, len(words.data))[end_word],
            words.text_starts[doc_idx + 1] - 1,
        )
        mask = np.ones(words.text_starts[-1], bool)
        mask[words.text_starts[1:] - 1] = mask[
            concat_ranges(start_byte, end_byte - start_byte)
        ] = False
        text = to_list_array(
            np.frombuffer(words.data, np.uint8, len(mask))[mask],
            segment_sums(mask, words.text_starts),
        )
        merged_spans = pa.StructArray.from_arrays(
            list(edges - bounds[doc_idx]), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["key"].field("doc_id"),
                "text": pa.StringArray.from_buffers(
                    len(text), text.offsets.buffers()[1], text.values.buffers()[1]
                ),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, bounds),
                "spans": to_list_array(
                    merged_spans, np.bincount(doc_idx, minlength=len(chunk))
                ),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original whitespace, the input's
    ``n_words``, ``n_removed``, and the removed ``spans`` as zero-based, end-exclusive word offsets. All occurrences
    are removed, so no tie-breaking is needed and duplicate rows are all emptied. Null and empty texts have no words,
    texts shorter than a window are unchanged, and long texts are searched in full. Empty input returns no rows.

    Only segment hashes are shuffled until an anchor is known to repeat. Identical segments are indexed once with
    their count, and segments with a hot anchor are partitioned by window, so boilerplate does not skew shard
    sizes. Words are identified by a 64-bit hash, and segments by two such hashes.

    Args:
        window: Minimum length of a repeat, in words split on ASCII whitespace.
        shard_words: Approximate number of words per index. Bounds memory use and does not affect the result.
    """
    texts = docs.select(document_key(), text_bytes())
    spans = _find_repeated_spans(texts, window, shard_words)
    candidates = may_match(texts, spans, "key").join(spans, "key", "left")
    texts_with_spans = candidates.unionByName(
        cannot_match(texts, spans, "key"), allowMissingColumns=True
    )
    schema = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
    return texts_with_spans.mapInArrow(_remove_spans, schema)
