"""Convert texts to token ids, encoding each distinct word only once per batch."""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    byte_lengths,
    iter_chunk_slices,
    to_list_array,
    offsets,
    concat_ranges,
)

SPACE, LINE_FEED = b" \n"
_ENCODE_BATCH_SIZE = 1 << 17


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], filename))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the offsets of the texts."""
    # The Spark session may send strings with 64-bit offsets (Arrow large_string).
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    bounds = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def encode_by_word(
    texts: pa.StringArray,
    mark_word_starts: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.ListArray]:
    """Split texts into words, encode the distinct words, and yield the token ids for each chunk of texts.

    Args:
        mark_word_starts: Returns a mask of the bytes before which a text can be split without changing its token ids.
        encode: Returns the flattened 32-bit token ids of a batch of words, and the token count of each word.
    """
    words, word_bounds = [], []
    for chunk in iter_chunk_slices(byte_lengths(texts)):
        data, bounds = flat_bytes(texts[chunk])
        is_word_start = np.append(mark_word_starts(data), True)
        # Lookahead from the last byte of a text reads into the next text, so it must not trigger a split.
        is_word_start[bounds[1:] - 1] = False
        is_word_start[bounds] = True
        split_offsets = np.flatnonzero(is_word_start)
        words.append(_split_at_offsets(data, split_offsets))
        word_bounds.append(np.searchsorted(split_offsets, bounds))
    dict_array = (
        pa.chunked_array(words, pa.string()).dictionary_encode().combine_chunks()
    )
    distinct = dict_array.dictionary
    word_ids = dict_array.indices.to_numpy()
    # Free the hash table and split offsets: they are the largest allocations here, and workers outlive their tasks.
    del words
    pa.default_memory_pool().release_unused()
    encoded = (
        encode(distinct[chunk])
        for chunk in iter_chunk_slices(byte_lengths(distinct), _ENCODE_BATCH_SIZE)
    )
    token_ids, token_counts = map(
        np.concatenate, zip(np.zeros((2, 0), np.int32), *encoded)
    )
    starts = offsets(token_counts)
    for bounds in word_bounds:
        word_idx, word_ids = np.split(word_ids, bounds[-1:])
        lengths = token_counts.take(word_idx)
        yield to_list_array(
            token_ids[concat_ranges(starts.take(word_idx), lengths)],
            np.diff(offsets(lengths)[bounds]),
        )


class JsonTokenizer:
    """A Hugging Face ``tokenizers`` tokenizer loaded from a JSON string. Special tokens are not added.

    Plain byte-level tokenizers encode each distinct word once. All others fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_bytes = "".join(token.content for token in added_tokens).encode()
        self._is_byte_level = (
            self._tokenizer.normalizer is None
            and (
                isinstance(pre_tokenizer, ByteLevel)
                and pre_tokenizer.use_regex
                and not pre_tokenizer.add_prefix_space
            )
            and vocabulary.keys() >= {*ByteLevel.alphabet()}
            and all(SPACE < byte < 0x7F for byte in added_bytes)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        # Leading bytes of all non-ASCII whitespace characters and of the added tokens.
        ambiguous_bytes = {
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(ord(token.content[0]) for token in added_tokens),
        }
        self._is_visible = _build_byte_table({*range(SPACE + 1, 256)} - ambiguous_bytes)
        self._is_letter = _build_byte_table({*string.ascii_letters.encode()})
        self._is_mark = _build_byte_table(
            {*string.punctuation.encode()} - {*added_bytes}
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where the byte-level pre-tokenizer always splits.

        These are a space before a visible character, punctuation after a letter, and both sides of a line feed
        between punctuation and a visible character.
        """
        padded = b"\0\0" + data.tobytes() + b"\0"
        is_visible, is_letter, is_punct = (
            np.frombuffer(padded.translate(table), bool)
            for table in (self._is_visible, self._is_letter, self._is_mark)
        )
        line_feeds = (
            is_punct[:-2]
            & (np.frombuffer(padded, np.uint8)[1:-1] == LINE_FEED)
            & is_visible[2:]
        )
        return (
            (data == SPACE) & is_visible[3:]
            | is_letter[1:-2] & is_punct[2:-1]
            | line_feeds[1:]
            | line_feeds[:-1]
        )

    def _encode_whole(self, texts: pa.StringArray) -> list[list[int]]:
        return [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those the pre-tokenizer will split again to avoid most per-call overhead."""
        data, bounds = flat_bytes(words)
        can_merge = self._word_starts(data)[bounds[:-1]] & (np.diff(bounds) > 1)
        can_merge[0] = False
        encoded_runs = self._encode_whole(
            _split_at_offsets(data, bounds[np.append(~can_merge, True)])
        )
        token_ids = np.fromiter(chain.from_iterable(encoded_runs), np.int32)
        return token_ids, np.diff(
            np.searchsorted(offsets(self._token_bytes[token_ids]), bounds)
        )

    def encode(self, texts: pa.StringArray) -> Iterator[pa.ListArray]:
        """Yield the token ids of non-null texts in input order, one chunk of texts at a time."""
        if self._is_byte_level:
            return encode_by_word(texts, self._word_starts, self._encode_words)
        return (
            pa.array(self._encode_whole(texts[chunk]), pa.list_(pa.int32()))
            for chunk in iter_chunk_slices(byte_lengths(texts))
        )


def _build_byte_table(members: set[int]) -> bytes:
    return bytes(byte in members for byte in range(256))
