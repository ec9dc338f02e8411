"""Tests for secret detection and masking. All keys and passwords are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm.corpus import read_table
from starmart.llm.queries import secret_findings
from starmart.llm.secret_scan import (
    mask_secrets,
    mask_spans,
    max_window_entropy,
    find_secret_spans,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import to_multiset, get_final_plan, table

RANDOM_KEY = "q7Zk2VbX9rTn4LpW8sYd1MfC6hJg"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def brute_force_secret_scan(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    serialized_spans = ",".join(span for *_, span in findings)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_regex_findings_match_brute_force(spark, data_root, tmp_path):
    fragments = [
        "token",
        "API_key",
        "to\N{KELVIN SIGN}en",
        "secret=",
        ": ",
        '"',
        "AKIA",
        "0a1b2c3d",
        "7777777",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    generated = (
        read_table(spark, f"{data_root}/sf0.01", "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = [
        *EDGE_CASE_ROWS,
        *generated,
        *enumerate([*texts, generate_text(0, 100_000) + " é 00112233aabbccdd" * 1000]),
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = secret_findings(spark, str(tmp_path))
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("entropy")
            ),
        )
        for row in findings_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_secret_scan(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(findings_df))


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    strings = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(8, 40)))
        for _ in range(200)
    ]

    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    actual = (
        table(spark, "value string", zip(strings))
        .select(max_window_entropy(F.col("value"), "abcdef", 8))
        .collect()
    )
    expected = [
        max(entropy(value[i : i + 8]) for i in range(len(value) - 7))
        for value in strings
    ]
    assert [row[0] for row in actual] == pytest.approx(expected)


def test_entropy_scan_flags_random_strings_and_skips_allowlisted_values(spark):
    secrets = [
        RANDOM_KEY,
        "A" * 200 + RANDOM_KEY + "A" * 200,
        "9F3A7C1E5B8D2046A1C9E7F3",
    ]
    non_secrets = [
        "3f9a7c1e-5b8d-4204-a1c9-e7f3b6d80245",
        "AbstractSingletonProxyFactoryBuilder",
        "docs/v2/how-to-quickly-fix-jumbled_text-2024",
        "uncopyrightablesdemwz",
        "QUICK_BROWN_FOX_JUMPS_OVER",
        f"{RANDOM_KEY}EXAMPLE",
        "aB1" * 20,
    ]
    docs_df = make_corpus(
        spark, enumerate(f"é {value}." for value in (*secrets, *non_secrets))
    )
    actual = [row[0] for row in docs_df.select(find_secret_spans("text")).collect()]
    assert actual == [[(2, 2 + len(secret), "entropy")] for secret in secrets] + [
        []
    ] * len(non_secrets)
    assert (
        docs_df.filter(F.size(find_secret_spans("text", allow_list=[])) > 0).count()
        == len(secrets) + len(non_secrets) - 1
    )


def test_very_long_candidates(spark):
    texts = ["word-" * 100_000, "Word" * 5000 + RANDOM_KEY]
    actual = (
        make_corpus(spark, enumerate(texts)).select(find_secret_spans("text")).collect()
    )
    assert [row[0] for row in actual] == [[], [(0, len(texts[1]), "entropy")]]


def test_masking_changes_only_secrets_and_length_column(spark):
    text = f'\U0001f600 token = "00112233aabbccdd99" and {RANDOM_KEY}'
    masked = '\U0001f600 token = "[REDACTED]" and [REDACTED]'
    docs_df = make_corpus(spark, [*EDGE_CASE_ROWS, (1, text)]).withColumn(
        "n_chars", F.lit(-1)
    )
    expected_length = F.expr(f"if(doc_id = 1, {len(masked)}, -1)")
    expected_df = make_corpus(spark, [*EDGE_CASE_ROWS, (1, masked)]).withColumn(
        "n_chars", expected_length
    )
    assert to_multiset(mask_secrets(docs_df, length_column="n_chars")) == to_multiset(
        expected_df
    )


def test_span_covers_full_assignment_unless_values_only(spark):
    docs_df = make_corpus(spark, [(1, "my Password: made-up-words, token=short")])
    actual = docs_df.select(
        find_secret_spans("text"), find_secret_spans("text", values_only=True)
    ).first()
    assert tuple(actual) == ([(3, 26, "assign")], [(13, 26, "assign")])


def test_masking_random_spans_matches_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for length, num_spans in [
        (1, 1),
        (256, 0),
        (256, 9),
        (512, 1),
        (700, 60),
        (9000, 256),
        (9000, 700),
    ]:
        text = "".join(rng.choices("ab é\n\U0001f600", k=length))
        starts = sorted(rng.choices(range(length), k=num_spans))
        spans = [
            {"start": start, "end": min(start + rng.choice([1, 2, 3, 40]), length)}
            for start in starts
        ]
        masked, cursor = "", 0
        for span in spans:
            masked += (
                f"{text[cursor : span['start']]}#" if span["start"] >= cursor else ""
            )
            cursor = max(cursor, span["end"])
        rows.append((text, spans))
        expected.append(masked + text[cursor:])
    input_df = table(
        spark, "text string, spans array<struct<start: int, end: int>>", rows
    )
    assert [
        row[0]
        for row in input_df.select(
            mask_spans(F.col("text"), F.col("spans"), "#")
        ).collect()
    ] == expected


def test_masks_many_secrets_in_one_document(spark):
    docs_df = make_corpus(spark, [(1, "é 00112233aabbccdd\n" * 100_000)])
    assert mask_secrets(docs_df).first().text == "é [REDACTED]\n" * 100_000


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    # Deliberately truncated UTF-8: the lead byte of a four-byte character with no continuation bytes.
    docs_df = table(
        spark, "text binary", [(b"\xf0 token=made-up-words end",)]
    ).selectExpr("string(text) AS text")
    assert (
        mask_secrets(docs_df).first().text
        == "\N{REPLACEMENT CHARACTER} token=[REDACTED] end"
    )


def test_empty_corpus(spark):
    assert mask_secrets(make_corpus(spark, [])).collect() == []
