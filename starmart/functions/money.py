"""Exact aggregation of monetary amounts stored as doubles.

Floating-point sums depend on the order of addition. Integer cents sum exactly in any order, and a
64-bit integer is much cheaper to aggregate than a high-precision decimal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, treating null and non-finite values as 0."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.rint(amount * 100).try_cast("long"), F.lit(0))


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount, treating null as 0."""
    return F.coalesce(cents, F.lit(0)) / 100


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning 0 for an empty or all-null group."""
    return from_cents(F.sum(to_cents(amount)))
