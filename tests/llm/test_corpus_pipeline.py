"""Tests for the corpus pipeline. The insults and the password are synthetic test data."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.queries import PACKING_TOKENIZER
from starmart.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import to_multiset, table


def run(spark, folder, rows: list[tuple], labels: list[tuple]) -> list:
    make_corpus(spark, rows).write.parquet(str(folder / "documents.parquet"))
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [
        *((n, generate_text(n, 100)) for n in range(100)),
        (100, generate_text(100, 30_000)),
    ]
    toxic = [
        (n, f"{generate_text(n, 40)} idiot {generate_text(-n - 1, 40)} moron")
        for n in range(200, 260)
    ]
    duplicates = [
        (300, generate_text(1, 100).replace(" ", "")),
        (301, f"{generate_text(2, 100)} more"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *clean,
        *toxic,
        *duplicates,
        (302, "log in with password=made.up.for.tests now"),
    ]
    labels = [
        *((n, 0) for n in range(80)),
        *((n, 1) for n in range(200, 250)),
        (None, None),
    ]

    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for piece in sorted(
        run(spark, tmp_path, rows, labels), key=lambda piece: piece.start
    ):
        token_ids_by_doc[piece.doc_id, piece.doc_tokens] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    edge_cases = {(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text}
    assert to_multiset(
        (doc_id, tokenizer.decode(ids[:-1]))
        for (doc_id, _), ids in token_ids_by_doc.items()
    ) == to_multiset(
        [*edge_cases, *clean, (302, "log in with password=[REDACTED] now")]
    )


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
