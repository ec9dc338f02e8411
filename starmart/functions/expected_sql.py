"""DuckDB SQL equivalents of this package's column expressions, used to cross-check query results."""


def sum_money(amount: str, where: str = "true") -> str:
    """Return a SQL aggregate that sums an amount exactly, as a decimal."""
    return f"coalesce(sum({amount}::DECIMAL(18, 2)) FILTER (WHERE {where}), 0)"


def title_case(text: str) -> str:
    """Return a SQL expression that capitalises each sequence of cased letters."""
    tokens = rf"regexp_extract_all({text}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def label(text: str) -> str:
    """Return a SQL expression that converts a category code to a human-readable label."""
    return title_case(f"replace(coalesce(nullif({text}, ''), 'N/A'), '_', ' ')")


def distance_km(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between the ``latitude`` and ``longitude`` of two relations."""
    return f"""2 * 6371 * asin(sqrt(abs(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""
