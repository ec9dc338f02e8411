"""Rule evaluation: build a quality report, enforce it as a gate and flag individual rows for quarantine."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.operators.joins import flag_orphans, union_all
from starmart.quality.rules import ForeignKey, RowRule, Rule, TableRule
from starmart.storage.scratch import Scratch
from starmart.table_sets import Tables

NamedRules = Mapping[str, RowRule | ForeignKey]


class QualityGateError(ValueError):
    """Raised when quality rules are violated. ``failures`` holds the failed report rows, in rule order."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        details = (
            f"{row.rule} on {row.table_name}.{row.column_name}: {row.violations}"
            for row in failures
        )
        super().__init__(f"Quality gate failed with violations of {'; '.join(details)}")


def _build_result_struct(rule_no: int, rule: Rule, violations: Column) -> Column:
    return F.struct(
        F.lit(rule_no).alias("rule_no"),
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.kind).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        violations.alias("violations"),
    )


def quality_report(
    tables: Tables,
    rules: Sequence[Rule],
    within: Sequence[str] = (),
    counted: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return one row per rule, numbered from 1, with its ``violations`` and whether it ``passed``.

    Args:
        within: Non-null grouping columns present in every table, such as a delivery ID. Each group is
            validated independently. The report may omit rows for rules that a group passes.
        counted: Precomputed table-level violation counts, keyed by rule number. These rules require no
            table scan, and their counts cannot be split into groups.
    """
    results_by_table = defaultdict(list)
    result_dfs, precomputed_results = [], []
    for rule_no, rule in enumerate(rules, 1):
        if counted and rule_no in counted:
            precomputed_results.append(
                _build_result_struct(
                    rule_no, rule, F.lit(counted[rule_no]).cast("long")
                )
            )
        elif isinstance(rule, TableRule):
            results_by_table[rule.table].append(
                _build_result_struct(rule_no, rule, rule.violations())
            )
        else:
            result = _build_result_struct(rule_no, rule, F.col("violations"))
            result_dfs.append(
                rule.count(tables, within).select(*within, F.array(result).alias("all"))
            )
    result_dfs += [
        tables[name].groupBy(*within).agg(F.array(*results).alias("all"))
        for name, results in results_by_table.items()
    ]
    if precomputed_results:
        spark = next(iter(tables.values())).sparkSession
        result_dfs.append(
            spark.range(1, numPartitions=1).select(
                F.array(*precomputed_results).alias("all")
            )
        )
    return (
        union_all(result_dfs)
        .select(*within, F.inline("all"))
        .withColumn("passed", F.col("violations") == 0)
    )


def enforce(report_df: DataFrame) -> None:
    """Raise a ``QualityGateError`` listing the report's failed rules, if there are any."""
    failures = sorted(row for row in report_df.collect() if not row.passed)
    if failures:
        raise QualityGateError(failures)


def with_rule_violations(
    df: DataFrame, parent_tables: Tables, rules: NamedRules, scratch: Scratch
) -> DataFrame:
    """Add a ``broken_rules`` column with the names of the rules each row violates, in rule order.

    Each foreign key requires an initial scan of its column; its orphan values are materialized in ``scratch``.
    """
    foreign_keys = {
        name: rule for name, rule in rules.items() if isinstance(rule, ForeignKey)
    }
    orphans = scratch.keep_all(
        {
            name: fk.orphans({**parent_tables, fk.table: df})
            for name, fk in foreign_keys.items()
        }
    )
    flagged_df = df.withColumns(
        {
            f"_breaks_{name}": rules[name].broken()
            for name in rules
            if name not in foreign_keys
        }
    )
    for name, fk in foreign_keys.items():
        flagged_df = flag_orphans(
            flagged_df, fk.column, orphans[name], f"_breaks_{name}"
        )
    violated_rules = F.array(
        *(F.when(F.col(f"_breaks_{name}"), name).otherwise("") for name in rules)
    )
    return flagged_df.select(
        *df.columns, F.array_remove(violated_rules, "").alias("broken_rules")
    )
