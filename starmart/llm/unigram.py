"""SentencePiece encoding and decoding with the unigram model (Kudo, ACL 2018).

A text is segmented into the pieces with the highest total log score. A double-array trie finds the pieces that
start at each position, and the Viterbi algorithm picks the best path through them.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import (
    iter_chunk_slices,
    list_lengths,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from starmart.llm.double_array import NO_LABEL, DoubleArrayTrie
from starmart.llm.tokenization import encode_by_word, flat_bytes

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0


class VocabularyPiece(NamedTuple):
    """A vocabulary entry. Its ``kind`` is text, byte (written as ``<0x41>``), unknown or control."""

    text: str
    score: float = 0.0
    kind: str = "text"


def read_vocabulary(model_path: str) -> list[VocabularyPiece]:
    """Read the vocabulary of a SentencePiece model file, ordered by piece id."""
    model = SentencePieceProcessor(model_file=model_path)

    def get_kind(piece_id: int) -> str:
        if model.is_control(piece_id) or model.is_unused(piece_id):
            return "control"
        return (
            "byte"
            if model.is_byte(piece_id)
            else "unknown" if model.is_unknown(piece_id) else "text"
        )

    return [
        VocabularyPiece(model.id_to_piece(i), model.get_score(i), get_kind(i))
        for i in range(len(model))
    ]


def _surface(piece: VocabularyPiece) -> bytes:
    if piece.kind == "byte":
        return bytes.fromhex(piece.text[3:-1])
    by_kind = {
        "text": piece.text.replace(SPACE_MARKER, " "),
        "unknown": UNKNOWN_SURFACE,
        "control": "",
    }
    return by_kind[piece.kind].encode()


def _find_boundary_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs that are always a token boundary because no piece or character contains them."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


def _add_prefix_space(text: Column | str) -> Column:
    """Prepend a space to the text, unless it is null or empty."""
    return F.make_valid_utf8(
        F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    )


class UnigramCodec:
    """Column functions that encode text to piece ids and decode it back, without shuffling.

    Each text is prefixed with a space, and ``SPACE_MARKER`` in a piece matches a space. Nothing else is normalised.
    Out-of-vocabulary characters and literal markers fall back to their UTF-8 bytes, so the round trip is lossless.
    If the vocabulary lacks any of the 256 byte pieces, such characters map to the unknown piece instead.

    Args:
        pieces: The vocabulary, ordered by piece id. It must include an unknown piece.
    """

    def __init__(self, pieces: Sequence[VocabularyPiece]):
        surfaces = [_surface(piece) for piece in pieces]
        text_to_id = {
            surfaces[i].decode(): i
            for i, piece in enumerate(pieces)
            if piece.kind == "text"
        }
        byte_ids = {
            surfaces[i][0]: i for i, piece in enumerate(pieces) if piece.kind == "byte"
        }
        self._surfaces = pa.array(surfaces, pa.binary())
        self._trie = DoubleArrayTrie(text_to_id)
        self._longest = max(map(len, text_to_id), default=1)
        self._unknown = [piece.kind for piece in pieces].index("unknown")
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if len(byte_ids) == 256
            else None
        )
        self._parting = _find_boundary_pairs(text_to_id)
        # The trailing score belongs to the sentinel id -1, which means no piece.
        self._scores = np.array([*(piece.score for piece in pieces), -np.inf])
        self._scores[self._unknown] = (
            self._scores[list(text_to_id.values())].min(initial=0) - UNKNOWN_PENALTY
        )

    def _lattice(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids indexed by length and end position, and the positions that no piece spans."""
        lattice = np.full((self._longest + 1, len(labels) + 1), -1, np.int32)
        lattice[1] = self._unknown
        max_end = np.arange(1, len(labels) + 1)
        for length, starts, pieces in self._trie.matches(labels):
            lattice[length, starts + length], max_end[starts] = pieces, starts + length
        return lattice, np.append(
            0,
            np.flatnonzero(
                np.maximum.accumulate(max_end) == np.arange(1, len(labels) + 1)
            )
            + 1,
        )

    def _best_path(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and end positions of the Viterbi path, vectorised across independent segments."""
        lattice, bounds = self._lattice(labels)
        best_score = np.zeros(len(labels) + 1)
        last_length = np.zeros(len(labels) + 1, np.int64)
        positions = bounds[:-1] + 1
        stops = bounds[1:]
        step = 1
        while len(positions):
            lengths = np.arange(min(step, self._longest), 0, -1)[:, None]
            path_scores = self._scores[lattice[lengths, positions]] + best_score[
                positions - lengths
            ] * (lengths < step)
            best_score[positions], last_length[positions] = (
                path_scores.max(axis=0),
                lengths[path_scores.argmax(axis=0), 0],
            )
            positions, stops, step = (
                positions[positions < stops] + 1,
                stops[positions < stops],
                step + 1,
            )
        on_path = np.zeros(len(labels) + 1, bool)
        starts = bounds[:-1]
        positions = bounds[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - last_length[positions]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        ends = np.flatnonzero(on_path)
        return lattice[last_length[ends], ends], ends

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, byte_bounds = flat_bytes(pc.binary_join_element_wise(words, "", " "))
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        labels = self._trie.labels(data.tobytes().decode())
        bounds = np.searchsorted(char_offsets, byte_bounds)
        labels[bounds[1:] - 1] = NO_LABEL
        pieces, ends = self._best_path(labels)
        word_bounds = np.searchsorted(ends, bounds, "right")
        counts = np.ones(len(pieces), np.int64)
        # Drop the last piece of each word, which is the separator appended above.
        counts[word_bounds[1:] - 1] = 0
        if self._byte_ids is None:
            return pieces.repeat(counts), segment_sums(counts, word_bounds)
        is_unknown = (pieces == self._unknown) & (counts > 0)
        byte_starts = char_offsets[ends[is_unknown] - 1]
        counts[is_unknown] = char_offsets[ends[is_unknown]] - byte_starts
        ids = pieces.repeat(counts)
        ids[ids == self._unknown] = self._byte_ids[
            data[concat_ranges(byte_starts, counts[is_unknown])]
        ]
        return ids, segment_sums(counts, word_bounds)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark every boundary that no piece can span, so text without spaces does not need a full-length lattice."""
        return self._parting.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def _encode(self, prefixed_texts: pa.StringArray) -> Iterator[pa.ListArray]:
        return encode_by_word(prefixed_texts, self._word_starts, self._encode_words)

    def _surface_bytes(self, ids: pa.ListArray) -> pa.BinaryArray:
        pieces = ids.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._surfaces)), pieces, self._unknown
        )
        return pc.binary_join(
            to_list_array(self._surfaces.take(pieces), list_lengths(ids)), b""
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a whole text as piece ids. Null or empty text returns an empty array.

        Ties between segmentations are broken in favour of the longer last piece.
        """

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(self._encode(texts)))

        return encode_pieces(_add_prefix_space(text))

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of a text's ``ids`` and a ``round_trip`` flag, true if they decode to the same bytes."""

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            chunks = []
            for ids in self._encode(texts):
                round_trip = pc.equal(
                    self._surface_bytes(ids), texts[: len(ids)].cast(pa.binary())
                )
                chunks.append(
                    pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
                )
                texts = texts[len(ids) :]
            return pa.concat_arrays(chunks)

        return encode_and_decode(_add_prefix_space(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of piece ids to text. A null or empty array returns an empty string.

        Control pieces are dropped, null and out-of-range ids become ``UNKNOWN_SURFACE``, and invalid UTF-8
        becomes U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_pieces(arrays: pa.Array) -> pa.Array:
            chunks = (
                self._surface_bytes(arrays[chunk]).to_pylist()
                for chunk in iter_chunk_slices(list_lengths(arrays))
            )
            return pa.array(
                [
                    text.decode(errors="replace").removeprefix(" ")
                    for chunk in chunks
                    for text in chunk
                ]
            )

        return decode_pieces(ids)
