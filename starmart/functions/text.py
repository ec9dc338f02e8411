"""String expressions for formatting labels and normalising place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "N/A"

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_GAP = f"[{_CASED}]+|[^{_CASED}]+"
# Matches a sigma that ends a token but not its word, which must not be lowercased to the word-final form.
_INNER_SIGMA = rf"Σ(?=['.:·‘’\p{{Mn}}\p{{Me}}\p{{Cf}}\p{{Lm}}\p{{Sk}}]++[{_CASED}])"


def underscores_to_spaces(text: Column | str) -> Column:
    """Replace underscores with spaces."""
    return F.translate(text, "_", " ")


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of cased letters, so that ``3d hi-fi`` becomes ``3D Hi-Fi``.

    ``initcap`` treats only spaces as word boundaries, so it is applied to each token separately.
    """
    tokens = F.regexp_extract_all(
        F.regexp_replace(text, _INNER_SIGMA, "σ"), F.lit(_WORD_OR_GAP), 0
    )
    return F.array_join(F.transform(tokens, F.initcap), "")


def default_if_empty(text: Column | str, default: str = MISSING_LABEL) -> Column:
    """Replace null and empty strings with ``default``; whitespace-only strings are unchanged."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def humanize_label(text: Column | str) -> Column:
    """Turn a code such as ``bed_bath_table`` into ``Bed Bath Table``, and no code into ``N/A``."""
    return title_case(underscores_to_spaces(default_if_empty(text)))


def strip_accents(text: Column | str) -> Column:
    """Remove accents by applying NFD normalisation and dropping combining marks.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values to limit the overhead.
    """

    def strip_marks(value: str) -> str:
        if value.isascii():
            return value
        return "".join(
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        )

    @F.pandas_udf("string")
    def strip_accents_udf(values: pd.Series) -> pd.Series:
        return values.map(strip_marks, na_action="ignore")

    return strip_accents_udf(text)


def plain_place_name(text: Column | str) -> Column:
    """Normalise a place name: strip accents, lowercase, and collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(strip_accents(text)), r"\s+", " "))
