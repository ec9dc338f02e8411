"""Tests for the double-array trie and for unigram encoding and decoding."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm.double_array import DoubleArrayTrie
from starmart.llm.queries import SENTENCEPIECE_MODEL, piece_encodings
from starmart.llm.tokenization import resolve_tokenizer_path
from starmart.llm.unigram import (
    SPACE_MARKER,
    UNKNOWN_SURFACE,
    VocabularyPiece,
    UnigramCodec,
    read_vocabulary,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import settings, table


@pytest.fixture(scope="module")
def codec() -> UnigramCodec:
    return UnigramCodec(read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL)))


def encode_and_decode(spark, codec: UnigramCodec, texts: list) -> list:
    encoded_df = make_corpus(spark, enumerate(texts)).select(
        "text", codec.encode("text").alias("ids")
    )
    return encoded_df.withColumn("decoded", codec.decode("ids")).collect()


@given(
    st.lists(st.text("abc漢", min_size=1, max_size=5), unique=True),
    st.text("abcd漢\U0001f600"),
)
def test_trie_finds_all_key_occurrences(keys, text):
    trie = DoubleArrayTrie({key: key_index for key_index, key in enumerate(keys)})
    matches = trie.matches(trie.labels(text))
    actual = {
        (start, keys[key_index])
        for _, starts, values in matches
        for start, key_index in zip(starts, values)
    }
    assert actual == {
        (start, key)
        for start in range(len(text))
        for key in keys
        if text.startswith(key, start)
    }


@pytest.mark.parametrize("across_words", [[], ["a b", "b "]])
def test_selects_highest_scoring_segmentation(spark, across_words):
    rng = random.Random(0)
    vocab = [
        "a",
        "b",
        " ",
        "  ",
        " a",
        " ab",
        "ab",
        "ba",
        "aa",
        "bab",
        "abba",
        *across_words,
    ]
    scores = {text: -float(rng.randint(1, 6)) for text in vocab}

    @cache
    def find_best_segmentation(text: str) -> tuple[float, tuple]:
        suffixes = sorted(filter(text.endswith, vocab), key=len, reverse=True)
        candidates = [
            (find_best_segmentation(text[: -len(suffix)]), suffix)
            for suffix in suffixes
        ]
        segmentations = [
            (score + scores[suffix], (*ids, vocab.index(suffix)))
            for (score, ids), suffix in candidates
        ]
        return max(
            segmentations, key=lambda segmentation: segmentation[0], default=(0.0, ())
        )

    pieces = [
        *(
            VocabularyPiece(text.replace(" ", SPACE_MARKER), scores[text])
            for text in vocab
        ),
        VocabularyPiece("<unk>", kind="unknown"),
    ]
    texts = ["".join(rng.choices("aabb ", k=rng.randint(1, 40))) for _ in range(300)]
    *rows, out_of_vocab_row = encode_and_decode(
        spark, UnigramCodec(pieces), [*texts, "aéb"]
    )
    assert [(tuple(row.ids), row.decoded) for row in rows] == [
        (find_best_segmentation(f" {text}")[1], text) for text in texts
    ]
    assert out_of_vocab_row.decoded == f"a{UNKNOWN_SURFACE}b"


def test_per_word_encoding_matches_full_text_encoding(codec):
    rng = random.Random(0)
    fragments = [
        *" \n.,-=1aZéя漢か\U0001f600",
        SPACE_MARKER,
        "  ",
        "the",
        "ing",
        "при",
        "...",
        "://",
    ]
    texts = pa.array(
        ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    )
    full_text_ids, token_counts = codec._encode_words(texts)
    per_word_ids = pa.concat_arrays(list(codec._encode(texts)))
    assert (
        per_word_ids.flatten().to_pylist(),
        per_word_ids.value_lengths().to_pylist(),
    ) == (full_text_ids.tolist(), token_counts.tolist())


def test_edge_case_texts_round_trip(spark, codec):
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        "  two  spaces ",
        "<s><0x41>\U0010ffff",
        generate_text(0, 100_000),
        "a" * 20_000,
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    for text, ids, decoded in encode_and_decode(spark, codec, texts):
        assert decoded == reference_tokenizer.decode(ids) == (text or "") and bool(
            ids
        ) == bool(text)


def test_texts_round_trip_with_arrow_large_var_types(spark, codec):
    with settings(spark, {"spark.sql.execution.arrow.useLargeVarTypes": "true"}):
        assert [
            row.decoded
            for row in encode_and_decode(spark, codec, ["one text", None, "漢"])
        ] == ["one text", "", "漢"]


def test_decodes_null_special_and_invalid_ids(spark, codec):
    id_arrays = [None, [], [1, 2], [3 + 0xFF], [3 + ord("a"), None, -1, 99999]]
    decoded = (
        table(spark, "ids array<int>", zip(id_arrays))
        .select(codec.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "",
        "",
        "",
        "\N{REPLACEMENT CHARACTER}",
        "a" + 3 * UNKNOWN_SURFACE,
    ]


def test_empty_corpus(spark, codec):
    assert encode_and_decode(spark, codec, []) == []


def test_generated_documents_round_trip(spark, data_root):
    assert piece_encodings(spark, f"{data_root}/sf0.01").groupBy(
        "round_trip"
    ).count().collect() == [(True, 1000)]
