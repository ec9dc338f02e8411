"""Tests for tokenization and sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.corpus import read_table
from starmart.llm.packing import SequencePacker, TournamentTree
from starmart.llm.queries import PACKING_TOKENIZER, packed_pieces
from starmart.llm.tokenization import JsonTokenizer, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text

TOKENIZER_PATH = resolve_tokenizer_path(PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000aé1.'漢",
    "  ",
    " ",
    "\n\n",
    "'s",
    "word",
    ".\n",
    "<|endoftext|>",
]


def encode_with_eos(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    per_word_tokenizer = JsonTokenizer(reference_tokenizer.to_str())

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
        st.sampled_from([pa.string(), pa.large_string()]),
    )
    def assert_encodings_match(texts, arrow_type):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            pa.chunked_array(
                per_word_tokenizer.encode(pa.array(["skipped", *texts], arrow_type)[1:])
            ).to_pylist()
            == expected
        )

    assert_encodings_match()


@given(st.lists(st.integers(1, 20), min_size=1))
def test_tournament_tree_selects_first_fit_bin(sizes):
    tree = TournamentTree(len(sizes), 20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.put(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_every_token_is_packed_once(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, None)] * 200,
        (0, generate_text(0, 20_000)),
        *((n, generate_text(n, n % 70)) for n in range(1, 300)),
    ]
    packer = SequencePacker(TOKENIZER_PATH, capacity=64, group_bytes=60_000)
    packed_df = packer.place(packer.cut(make_corpus(spark, rows)))
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ) == Counter(
        (doc_id, start, len(ids), serialize_token_ids(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, encode_with_eos(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None}) > 3
    )
    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 64
    padded = {
        sequence_id: ids if len(ids).bit_count() == 1 else ids.ljust(4 * 64, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in packer.sequences(packed_df).collect()
    } == padded


def test_empty_corpus(spark):
    packer = SequencePacker(TOKENIZER_PATH)
    assert (
        packer.sequences(packer.place(packer.cut(make_corpus(spark, [])))).collect()
        == []
    )


def test_generated_documents_need_little_padding(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    token_ids_by_doc = {
        row.doc_id: encode_with_eos(row.text)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(
            serialize_token_ids(
                token_ids_by_doc[p.doc_id][p.start : p.start + p.length]
            )
        )
        for p in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )
