"""Tests for streaming exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from starmart.llm.exact_dedup import (
    StreamingDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text, split_words
from tests.support import to_multiset, stop

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "same text",
            "same text",
            "sametext",
            "Same text",
            "tie  one",
            "tie\none ",
            LONG_TEXT,
            LONG_TEXT,
            f"{LONG_TEXT}!",
        ]
    ),
    (None, "same text"),
    *((100 + i, f"text {i % 300}") for i in range(450)),
]


def decisions(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(text))].append((doc_id, text))
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
            text,
        )
        for normalized_text, group in groups.items()
        for rank, (doc_id, text) in enumerate(group)
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    source_dir = str(tmp_path / "a folder")
    make_corpus(spark, ROWS).write.parquet(source_dir)
    assert to_multiset(
        find_exact_duplicates(spark, source_dir, digest_bytes=1)
    ) == to_multiset(row[:-1] for row in decisions(ROWS))


def test_state_survives_restart_and_later_rows_can_supersede_earlier_ones(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "source")
    state_dir = str(tmp_path / "state")
    initial_rows = [(5, "a b"), (6, "a b"), (7, "c")]
    appended_rows = [(8, "a  b"), (1, "c"), (2, "d")]
    make_corpus(spark, initial_rows).write.parquet(source_dir)
    interrupted = StreamingDeduplicator(spark, source_dir, state_dir)
    record_hits = interrupted._record_hits
    monkeypatch.setattr(
        interrupted,
        "_record_hits",
        lambda batch, batch_id: stop(record_hits(batch, batch_id)),
    )
    with pytest.raises(StreamingQueryException):
        interrupted.catch_up()
    make_corpus(spark, appended_rows).write.parquet(source_dir, mode="append")
    resumed = StreamingDeduplicator(spark, source_dir, state_dir)
    resumed.catch_up()
    assert to_multiset(resumed.decisions()) == to_multiset(
        row[:-1] for row in decisions(initial_rows + appended_rows)
    )


def test_deduplication_preserves_all_columns(spark):
    expected_rows = [
        (doc_id, text) for doc_id, _, _, is_kept, _, text in decisions(ROWS) if is_kept
    ]
    assert to_multiset(drop_exact_duplicates(make_corpus(spark, ROWS))) == to_multiset(
        make_corpus(spark, expected_rows)
    )


def test_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "source"))
    assert find_exact_duplicates(spark, str(tmp_path / "source")).collect() == []
