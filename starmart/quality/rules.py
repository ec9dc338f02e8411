"""Data quality rules. Each rule targets a table and column and defines how violations are counted."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import count_orphans
from starmart.table_sets import Tables


@dataclass(frozen=True)
class Rule(ABC):
    """Base class for a constraint on a table column."""

    table: str
    column: str
    kind: ClassVar[str]


class TableRule(Rule):
    """A rule evaluated as an aggregate over a single table. All such rules on a table share one scan."""

    @abstractmethod
    def violations(self) -> Column:
        """Return the aggregate expression that counts violations."""


class RowRule(TableRule):
    """A rule evaluated independently for each row."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""

    def violations(self) -> Column:
        return F.count_if(self.broken())


class CrossTableRule(Rule):
    """A rule that compares its table with another."""

    @abstractmethod
    def count(self, tables: Tables, within: Sequence[str] = ()) -> DataFrame:
        """Return the ``violations`` count, evaluated independently for each group of the ``within`` columns."""


class NotNull(RowRule):
    """Values must not be null."""

    kind = "not_null"

    def broken(self) -> Column:
        return F.isnull(self.column)


class NonNegative(RowRule):
    """Values must not be negative. Zero, null and NaN pass."""

    kind = "non_negative"

    def broken(self) -> Column:
        return F.col(self.column) < 0


@dataclass(frozen=True)
class InRange(RowRule):
    """Values must be between ``low`` and ``high``, inclusive. Nulls pass."""

    low: float
    high: float
    kind = "in_range"

    def broken(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """Values must exactly match one of ``values``. Nulls pass."""

    values: Sequence[str | int]
    kind = "accepted_values"

    def __post_init__(self):
        if isinstance(self.values, str):
            raise ValueError(
                f"The accepted values of {self.column} must be a list, not one text."
            )
        if None in self.values:
            raise ValueError(
                f"A null among the accepted values of {self.column} would let every value pass."
            )

    def broken(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(*self.values)


class Unique(TableRule):
    """Values must be unique, treating nulls as equal. Specify a composite key as ``"order_id,order_item_id"``."""

    kind = "unique"

    def violations(self) -> Column:
        return F.count("*") - F.count_distinct(F.struct(*self.column.split(",")))


@dataclass(frozen=True)
class ForeignKey(CrossTableRule):
    """Every key must exist in ``parent``; null keys are violations. ``parent_key`` defaults to ``column``."""

    parent: str
    parent_key: str | None = None
    kind = "foreign_key"

    def orphans(self, tables: Tables, within: Sequence[str] = ()) -> DataFrame:
        """Return each ``missing_value`` with its number of ``orphan_rows``."""
        parent_key = self.parent_key or self.column
        return count_orphans(
            tables[self.table], self.column, tables[self.parent], parent_key, within
        )

    def count(self, tables: Tables, within: Sequence[str] = ()) -> DataFrame:
        return (
            self.orphans(tables, within)
            .groupBy(*within)
            .agg(F.expr("coalesce(sum(orphan_rows), 0) AS violations"))
        )


class OptionalForeignKey(ForeignKey):
    """Every non-null key must exist in ``parent``."""

    kind = "optional_foreign_key"

    def orphans(self, tables: Tables, within: Sequence[str] = ()) -> DataFrame:
        return super().orphans(tables, within).filter("missing_value IS NOT NULL")


@dataclass(frozen=True)
class SameRowCount(CrossTableRule):
    """The table must have the same row count as ``source``. The violation count is the absolute difference."""

    source: str
    kind = "row_count"

    def count(self, tables: Tables, within: Sequence[str] = ()) -> DataFrame:
        target_df = tables[self.table]
        source_df = tables[self.source]
        signed_df = target_df.selectExpr(*within, "1 AS sign").union(
            source_df.selectExpr(*within, "-1")
        )
        return signed_df.groupBy(*within).agg(
            F.expr("abs(coalesce(sum(sign), 0)) AS violations")
        )
