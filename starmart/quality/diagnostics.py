"""Diagnostic reports that describe data quality issues in source tables in enough detail to fix them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_null_safe, union_all
from starmart.quality.rules import ForeignKey, RowRule
from starmart.storage.scratch import materialize
from starmart.table_sets import Tables, for_each_table


def _get_duplicate_key_versions(
    tables: Tables, keys: Mapping[str, Sequence[str]]
) -> Tables:
    """Return the distinct rows for each table's duplicate keys, with their occurrence count in ``copies``.

    Key comparison is null-safe. For rows with a unique key, only the key columns are shuffled.
    """

    def get_versions(table_name: str, df: DataFrame) -> DataFrame:
        duplicate_keys_df = materialize(
            df.groupBy(*keys[table_name]).count().filter("count > 1")
        )
        duplicates_df = join_null_safe(
            df, duplicate_keys_df, keys[table_name], "left_semi"
        )
        return duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    return for_each_table(
        {table_name: tables[table_name] for table_name in keys}, get_versions
    )


def profile_key_health(tables: Tables, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the null-key, duplicate-key and exact duplicate rows in each table."""
    versions = _get_duplicate_key_versions(tables, keys)

    def profile_table(name: str, key_cols: Sequence[str]) -> DataFrame:
        has_null_key = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
        stats_df = tables[name].agg(
            F.count("*").alias("row_count"),
            F.count_if(has_null_key).alias("null_key_rows"),
        )
        duplicate_aggs = F.expr("sum(copies) - 1 AS duplicate_key_rows"), F.expr(
            "sum(copies - 1) AS copied_rows"
        )
        counts_df = stats_df.unionByName(
            versions[name].groupBy(*key_cols).agg(*duplicate_aggs).drop(*key_cols),
            allowMissingColumns=True,
        )
        total_aggs = (
            F.zeroifnull(F.sum(column)).alias(column) for column in counts_df.columns
        )
        return counts_df.select(F.lit(name).alias("table_name"), *total_aggs)

    report_df = union_all(
        profile_table(name, key_cols) for name, key_cols in keys.items()
    )
    return report_df.withColumn(
        "passed", F.expr("null_key_rows = 0 AND duplicate_key_rows = 0")
    )


def repeated_keys(tables: Tables, keys: Mapping[str, str]) -> DataFrame:
    """List each non-null duplicate key, with the columns that vary across its rows in ``differing_columns``."""
    versions = _get_duplicate_key_versions(
        tables, {name: [key] for name, key in keys.items()}
    )

    def summarize_duplicates(name: str, key: str) -> DataFrame:
        value_cols = [column for column in tables[name].columns if column != key]
        # Wrap values in a struct so that min and max do not ignore nulls.
        diff_exprs = (
            F.when(F.min(F.struct(column)) != F.max(F.struct(column)), column)
            for column in value_cols
        )
        non_null_df = versions[name].filter(F.isnotnull(key))
        return non_null_df.groupBy(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
        ).agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *diff_exprs).alias("differing_columns"),
        )

    return union_all(summarize_duplicates(name, key) for name, key in keys.items())


def find_orphan_values(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """List the foreign key values, including null, that have no match in the parent table."""
    return union_all(
        fk.orphans(tables).select(
            F.lit(fk.table).alias("child_table"),
            F.lit(fk.column).alias("child_column"),
            F.col("missing_value").cast("string"),
            "orphan_rows",
        )
        for fk in foreign_keys
    )


def find_violating_values(
    df: DataFrame, rule: RowRule, id_col: str, timestamp_col: str
) -> DataFrame:
    """List the values that violate a rule, with their ``violations``, distinct ``identifiers`` and time range."""
    grouped_violations = df.filter(rule.broken()).groupBy(rule.column)
    return grouped_violations.agg(
        F.count("*").alias("violations"),
        F.count_distinct(id_col).alias("identifiers"),
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    )


def count_range_violations(tables: Tables, rules: Sequence[RowRule]) -> DataFrame:
    """Return the count, minimum and maximum of each rule's out-of-range values, in one scan per table."""

    def check_table(table_name: str) -> DataFrame:
        result_structs = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(rule.column).alias("column_name"),
                F.count(rule.column).alias("checked_rows"),
                rule.violations().alias("violations"),
                F.min(F.when(rule.broken(), F.col(rule.column)))
                .cast("double")
                .alias("lowest_violation"),
                F.max(F.when(rule.broken(), F.col(rule.column)))
                .cast("double")
                .alias("highest_violation"),
            )
            for rule in rules
            if rule.table == table_name
        ]
        return (
            tables[table_name]
            .agg(F.array(*result_structs).alias("results"))
            .select(F.inline("results"))
        )

    report_df = union_all(
        check_table(table_name)
        for table_name in dict.fromkeys(rule.table for rule in rules)
    )
    return report_df.withColumn("passed", F.col("violations") == 0)


def count_violations_by_group(
    df: DataFrame, rules: Mapping[str, RowRule], group_col: Column
) -> DataFrame:
    """Compute the ``violations`` and violation rate of each named ``rule`` per group, in one scan."""
    results = (
        F.struct(
            F.lit(name).alias("rule"), rules[name].violations().alias("violations")
        )
        for name in rules
    )
    counts_df = df.groupBy(group_col).agg(
        F.count("*").alias("checked_rows"), F.array(*results).alias("results")
    )
    per_rule_df = counts_df.select("*", F.inline("results")).drop("results")
    return per_rule_df.withColumn(
        "violation_share", F.col("violations") / F.col("checked_rows")
    )
