"""Declarative definition of a star schema: its sources, dimensions, facts and data quality rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.quality.gate import NamedRules
from starmart.quality.rules import NotNull, Rule, Unique
from starmart.storage.scratch import materialize
from starmart.table_sets import Tables


@dataclass(frozen=True)
class Dimension:
    """A dimension table.

    Attributes:
        key: The surrogate key column, which the quality gate requires to be non-null and unique.
        build: Builds the table from the sources and the dimensions listed in ``points_at``.
        points_at: Dimensions that this one references by foreign key. They must be declared before it.
    """

    name: str
    key: str
    build: Callable[[Tables], DataFrame]
    points_at: Sequence[str] = ()


@dataclass(frozen=True)
class Fact:
    """A fact table.

    Attributes:
        build: Builds the table from the sources and the dimensions.
        measures: The numeric columns to profile.
        reject: Rules keyed by rejection reason. Rows that violate them are quarantined if quarantine is enabled.
    """

    name: str
    build: Callable[[Tables], DataFrame]
    measures: Sequence[str] = ()
    reject: NamedRules = field(default_factory=dict)


@dataclass(frozen=True)
class Model:
    """The complete star schema definition used by the build job.

    Attributes:
        sources: The declared schema of each source.
        rules: Quality gate rules to apply in addition to the dimension key checks.
    """

    sources: Mapping[str, StructType]
    dimensions: Sequence[Dimension]
    facts: Sequence[Fact]
    rules: Sequence[Rule] = ()

    def __post_init__(self):
        names = [*self.sources, *self.table_names]
        if not self.dimensions:
            raise ValueError("A star needs at least one dimension.")
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(
                f"Tables are declared more than once: {sorted(duplicates)}"
            )
        if unknown_tables := {rule.table for rule in self.rules} - set(names):
            raise ValueError(
                f"Rules name tables that are not declared: {sorted(unknown_tables)}"
            )
        for position, dimension in enumerate(self.dimensions):
            if unresolved := set(dimension.points_at) - set(
                self.table_names[:position]
            ):
                raise ValueError(
                    f"{dimension.name} points at dimensions not declared before it: {sorted(unresolved)}"
                )

    @property
    def table_names(self) -> list[str]:
        """The dimension table names, followed by the fact table names."""
        return [table.name for table in (*self.dimensions, *self.facts)]

    @property
    def gate_rules(self) -> list[Rule]:
        """Not-null and uniqueness rules for each dimension key, followed by the declared rules."""
        key_rules = [
            rule(dimension.name, dimension.key)
            for dimension in self.dimensions
            for rule in (NotNull, Unique)
        ]
        return [*key_rules, *self.rules]

    def build_dimensions(
        self, sources: Tables, store: Callable[[Tables], Tables] | None = None
    ) -> Tables:
        """Build the dimensions in dependency order. By default, only those referenced by others are materialized.

        Args:
            store: Writes a batch of independent dimensions and returns them read back from storage. Dependent
                dimensions are built from the stored copies, for which Spark has size statistics.
        """
        built, store = {}, store or self._store_shared
        while ready := [
            dim
            for dim in self.dimensions
            if dim.name not in built and built.keys() >= {*dim.points_at}
        ]:
            built |= store(
                {
                    dimension.name: dimension.build({**sources, **built})
                    for dimension in ready
                }
            )
        return {dimension.name: built[dimension.name] for dimension in self.dimensions}

    def _store_shared(self, tables: Tables) -> Tables:
        referenced = {
            name for dimension in self.dimensions for name in dimension.points_at
        }
        return {
            name: materialize(table) if name in referenced else table
            for name, table in tables.items()
        }

    def build_facts(self, sources: Tables, dimensions: Tables) -> dict[str, DataFrame]:
        """Build the fact DataFrames without writing them."""
        return {fact.name: fact.build({**sources, **dimensions}) for fact in self.facts}

    def build(self, sources: Tables) -> dict[str, DataFrame]:
        """Build all dimension and fact DataFrames without publishing them."""
        dimensions = self.build_dimensions(sources)
        return dimensions | self.build_facts(sources, dimensions)
