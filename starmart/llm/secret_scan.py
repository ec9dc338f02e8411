"""Detect and mask secrets with regex rules and sliding-window entropy, using only native column expressions.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import null_to_empty


class PatternRule(NamedTuple):
    """A regex rule that detects secrets in the leftmost, non-overlapping matches of a pattern.

    A match is reported if its *value*, the trailing capture ``group``, has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags runs of ``alphabet`` in which any ``window`` reaches ``min_bits`` per character."""

    alphabet: str
    window: int
    min_bits: float


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    PatternRule("access", r"AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", r"[0-9a-f]{16,}"),
)
# Hexadecimal and Base64 (including URL-safe). Random windows have about 3.35 and 4.05 bits per character, respectively.
CHARACTER_CLASSES = (
    CharacterClass("0123456789ABCDEFabcdef", window=20, min_bits=3.0),
    CharacterClass(
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-",
        window=20,
        min_bits=3.8,
    ),
)
# High-entropy false positives: UUIDs, plain numbers, word-based identifiers and paths, and placeholders.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^[0-9/_+-]+$",
    r"^[A-Z/_+-]+$",
    r"^(?:[A-Z]?[a-z]{3,}+|[0-9]*+(?:[/_+-]|$)|(?<![A-Za-z0-9])[A-Za-z]{1,2}+[0-9]?(?![A-Za-z0-9]))++$",
    r"(?i)example|placeholder|abcdefgh|01234567|12345678",
)
MASK = "[REDACTED]"

# Appending copies the whole value and string indexing scans from the start, so long inputs are split into blocks.
_BLOCK_SIZE = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, even if ``body`` references it in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan (running sum or max) of a non-empty array, with an initial value of 0."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        seeds = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 2, _BLOCK_SIZE),
            )
        )

    return _let(_let(values, split_into_blocks), scan_blocks)


def _matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column], group: int = 0
) -> Column:
    """Return the ``start`` and ``end`` of each match that satisfies ``predicate``, or of its trailing ``group``.

    Offsets are derived from the cumulative lengths of all matches and the gaps between them.
    """

    def to_span(end: Column, match: Column) -> Column:
        start = end - F.length(_extract_group(match, pattern, group))
        return F.when(
            predicate(match), F.struct(start.alias("start"), end.alias("end"))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = _prefix_scan(strides, lambda acc, stride: acc + stride)
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(ends, matches, to_span))
        ).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _extract_group(match: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(match, pattern, group) if group else match


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    The candidate must be at least ``window`` long and contain only characters from ``alphabet``. A window's entropy
    is log2(window) - weight / window, where ``weight`` is the sum of c * log2(c) over its character counts.
    Each step changes only two counts, so the weight is updated incrementally.
    """

    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        weight_added = weight(counts[entering] + 1) - weight(counts[entering])
        weight_removed = F.coalesce(
            weight(counts[leaving]) - weight(counts[leaving] - 1), F.lit(0.0)
        )
        new_counts = F.transform(
            counts,
            lambda count, i: count
            + (i == entering).cast("int")
            - i.eqNullSafe(leaving).cast("int"),
        )
        return _let(
            state["weight"]
            + F.when(entering == leaving, 0.0).otherwise(weight_added - weight_removed),
            lambda new_weight: F.struct(
                new_counts.alias("counts"),
                new_weight.alias("weight"),
                # Until a character leaves, the first window is still filling, so ignore the previous minimum.
                F.when(leaving.isNull(), new_weight)
                .otherwise(F.least(new_weight, state["lowest"]))
                .alias("lowest"),
            ),
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("entering"), F.get(symbols, i - window).alias("leaving")
            ),
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    initial = F.expr(
        f"named_struct('counts', array_repeat(0, {len(alphabet)}), 'weight', 0D, 'lowest', 0D)"
    )
    return (
        F.log2(F.lit(window))
        - F.aggregate(_let(symbols, build_steps), initial, slide_window)["lowest"]
        / window
    )


def _find_pattern_spans(text: Column, rule: PatternRule, values_only: bool) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(_extract_group(match, rule.pattern, rule.group)) >= rule.min_length
        )

    return _matches(
        text, rule.pattern, meets_min_length, rule.group if values_only else 0
    )


def _find_entropy_spans(
    text: Column, charset: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(candidate: Column) -> Column:
        is_allowed = candidate.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        return ~is_allowed & (
            max_window_entropy(candidate, charset.alphabet, charset.window)
            >= charset.min_bits
        )

    escaped_alphabet = "".join(rf"\x{{{ord(char):x}}}" for char in charset.alphabet)
    return _matches(text, f"[{escaped_alphabet}]{{{charset.window},}}", is_secret)


def find_secret_spans(
    text: Column | str,
    rules: Sequence[PatternRule] = PATTERN_RULES,
    charsets: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    values_only: bool = False,
) -> Column:
    """Return the spans of all secrets in a text, sorted by start and then by rule order, with entropy last.

    Spans of different kinds may overlap. An ``entropy`` span covers an entire run of one character class and is
    suppressed if the run matches the allow list. The allow list does not apply to pattern rules. Null or empty
    text has no spans, and long text is scanned in full. There is no shuffle, so duplicate rows are preserved.

    Args:
        values_only: Narrow each rule's span from the full match, such as ``password = ...``, to just the value.
    """
    text = null_to_empty(text)
    kinds = F.lit([*(rule.kind for rule in rules), "entropy"])
    entropy_spans = F.flatten(
        F.array(
            F.array(), *(_find_entropy_spans(text, c, allow_list) for c in charsets)
        )
    )
    spans_by_kind = F.array(
        *(_find_pattern_spans(text, rule, values_only) for rule in rules), entropy_spans
    )
    ranked_spans = F.transform(
        spans_by_kind,
        lambda spans, rank: F.transform(
            spans, lambda span: F.array(span["start"], rank, span["end"])
        ),
    )
    unique_spans = _let(
        F.sort_array(F.flatten(ranked_spans)),
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
        ),
    )
    return F.transform(
        unique_spans,
        lambda span: F.struct(
            span[0].alias("start"), span[2].alias("end"), kinds[span[1]].alias("kind")
        ),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return a substring of text that has been split into blocks, at a cost independent of its offset."""
    first, last = (F.floor(offset / _BLOCK_SIZE).cast("int") for offset in (start, end))
    return F.substr(
        F.array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % _BLOCK_SIZE + 1,
        end - start,
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each span with ``mask``. Spans must be sorted by start, and overlapping spans are merged."""

    def rewrite(blocks: Column, spans: Column, max_ends: Column) -> Column:
        def concat_gap_and_mask(span: Column, i: Column) -> Column:
            cursor = F.zeroifnull(F.get(max_ends, i - 1))
            return F.when(
                span["start"] >= cursor,
                F.concat(
                    _substring_from_blocks(blocks, cursor, span["start"]), F.lit(mask)
                ),
            )

        suffix = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.size(blocks) * _BLOCK_SIZE
        )
        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_mask), ""), suffix
        )

    def apply_mask(spans: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
        max_ends = _prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))
        masked_text = _let(
            blocks,
            lambda blocks: _let(
                max_ends, lambda max_ends: rewrite(blocks, spans, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return _let(spans, apply_mask)


def mask_secrets(
    docs: DataFrame, mask: str = MASK, length_column: str | None = None
) -> DataFrame:
    """Mask secrets in the ``text`` column. Rows with no secrets or null text are unchanged, and none are dropped.

    In assignments, only the value is masked. Long text is processed in full, with no limit on the number of secrets.

    Args:
        length_column: Column to update with the new length of each masked text. Ignored if not in ``docs``.
    """
    masked_text = mask_spans(
        F.col("text"), find_secret_spans("text", values_only=True), mask
    )
    masked_docs = docs.select(F.struct("*").alias("row"), masked_text.alias("new"))
    row = F.col("row").withField("text", F.col("new"))
    if length_column in docs.columns:
        length = F.when(F.col("new") != F.col("row.text"), F.length("new")).otherwise(
            F.col("row")[length_column]
        )
        row = row.withField(length_column, length)
    return masked_docs.select(row.alias("row")).select("row.*")
