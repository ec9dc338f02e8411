"""Row and violation counts collected during table writes, to avoid an extra scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.quality.rules import RowRule, Rule


class WriteMetrics:
    """Per-table row counts and row rule violation counts, collected by the write tasks."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = {
            rule_no: rule
            for rule_no, rule in enumerate(rules, 1)
            if isinstance(rule, RowRule)
        }
        self._observations: dict[str, Observation] = {}

    def watch(
        self, table_name: str, df: DataFrame, kept: Column | None = None
    ) -> DataFrame:
        """Return ``df`` with an observation attached that collects metrics when it is written.

        Write the result before reading the metrics, as those calls block until the write completes. Do not
        transform it further: another shuffle would move the observation out of the job's final stage, the only
        stage in which Spark counts a retried task exactly once.

        Args:
            kept: Optional predicate selecting the rows that belong to the table. Defaults to all rows.
        """
        row_count = F.count("*") if kept is None else F.count_if(kept)
        violation_counts = (
            (
                rule.violations() if kept is None else F.count_if(kept & rule.broken())
            ).alias(f"rule_{rule_no}")
            for rule_no, rule in self._rules.items()
            if rule.table == table_name
        )
        self._observations[table_name] = Observation()
        return df.observe(
            self._observations[table_name], row_count.alias("rows"), *violation_counts
        )

    def rows(self, table_name: str) -> int:
        """Return the row count of a written table."""
        return self._observations[table_name].get["rows"]

    def violations(self) -> dict[int, int]:
        """Return row rule violation counts for the written tables, keyed by 1-based index in the full rule list."""
        return {
            rule_no: self._observations[rule.table].get[f"rule_{rule_no}"]
            for rule_no, rule in self._rules.items()
            if rule.table in self._observations
        }
