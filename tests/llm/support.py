"""Shared helpers and sample corpora for the corpus operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row score count digest locator spans ids group size node kept toxic new _metadata".split()
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, "a text without an id"),
    (None, None),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (
        -7,
        "Ünï\0code \U0001f600 no\N{NO-BREAK SPACE}break \N{LOWER ONE EIGHTH BLOCK} 漢字",
    ),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).coalesce(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))
