"""The build job for any model: load, build, validate, profile and write.

Each table is written once, to the shared scratch directory, and row counts and row-level rule violations
are collected during the write. The remaining rules and the profile read individual columns from those
files. Only the files of tables that pass validation are moved to the output, so the published data is
exactly what was validated.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.model import Dimension, Fact, Model
from starmart.profiling.measures import measure_profile
from starmart.quality.gate import (
    QualityGateError,
    enforce,
    quality_report,
    with_rule_violations,
)
from starmart.quality.tally import WriteMetrics
from starmart.session import defaults
from starmart.sources.locations import SourceLocation
from starmart.storage import files
from starmart.storage.scratch import CONCURRENT_WRITER_CONF, Scratch, materialize
from starmart.storage.sinks import (
    move_table,
    get_parquet_codec,
    write_json,
    write_table,
    write_tables,
)
from starmart.table_sets import Tables, run_concurrently, for_each_table

STATUS_FILE = "_status"
_WRITING = "writing"
_CLEARING = "clearing"
_MOVING = "moving"
_COMPLETE = "complete"
# Staging directory that holds new table versions until all of them are fully written.
_PENDING_DIR = "_next"

_log = logging.getLogger(__name__)


class Stage(StrEnum):
    """The stages of a run, in order. Nothing is written to the destination before ``WRITE_DIMENSIONS``."""

    BUILD = "Building dimensions and facts"
    GATE = "Checking the rules"
    WRITE_DIMENSIONS = "Writing the dimensions"
    WRITE_FACTS = "Writing the facts, their profiles and their quarantines"


@dataclass(frozen=True)
class Destination:
    """The directories that a run overwrites, each with one subdirectory per table.

    Attributes:
        quarantine: If set, rejected fact rows are written here instead of failing the quality gate.
    """

    output: str
    profile: str
    quarantine: str | None = None

    @classmethod
    def below(cls, folder: str, quarantine: bool = False) -> "Destination":
        """Create a destination with all paths under ``folder``."""
        return cls(
            f"{folder}/star",
            f"{folder}/profile",
            f"{folder}/quarantine" if quarantine else None,
        )


@dataclass(frozen=True)
class PublishResult:
    """The outputs of a run, read back from storage and keyed by table name.

    Attributes:
        written_rows: The row count of each published table.
    """

    star: Tables
    profiles: Tables
    quarantined: Tables
    written_rows: Mapping[str, int]


class StarRejectedError(QualityGateError):
    """The star schema failed the quality gate, and nothing was published.

    Attributes:
        built_rows: The row count of each table.
        unreadable_archives: For archived sources, all archives that could not be extracted.
    """

    def __init__(self, cause: QualityGateError, built_rows: Mapping[str, int]):
        super().__init__(cause.failures)
        self.built_rows = built_rows
        self.unreadable_archives: DataFrame | None = None


class IncompleteStarError(RuntimeError):
    """The latest run has not finished, so the stored star schema may contain tables from two runs."""


def _write_valid_rows(
    fact: Fact,
    rows: DataFrame,
    parents: Tables,
    scratch: Scratch,
    path: str,
    metrics: WriteMetrics,
) -> tuple[DataFrame, DataFrame]:
    """Write valid fact rows to ``path``. Return the valid rows and the rejected rows with their ``reason``."""
    spark = rows.sparkSession
    split_path = scratch.new_path()
    checked_df = with_rule_violations(rows, parents, fact.reject, scratch)
    flagged_df = checked_df.selectExpr(
        "*", "size(broken_rules) > 0 AS rejected", "get(broken_rules, 0) AS reason"
    )
    flagged_df = metrics.watch(
        fact.name, flagged_df.drop("broken_rules"), kept=~F.col("rejected")
    )
    with defaults(spark, CONCURRENT_WRITER_CONF):
        flagged_df.write.parquet(
            split_path,
            partitionBy=["rejected", "reason"],
            compression=get_parquet_codec(spark),
        )
    files.ensure_directory(spark, path)
    for valid_partition in files.list_matching_names(
        spark, f"{split_path}/rejected=false/*"
    ):
        files.move_data_files(
            spark, f"{split_path}/rejected=false/{valid_partition}", path
        )
    rejected_df = spark.read.schema(flagged_df.schema).parquet(split_path)
    return spark.read.schema(rows.schema).parquet(path), rejected_df.drop("rejected")


def _stage_tables(
    model: Model,
    sources: Tables,
    scratch: Scratch,
    folder: str,
    metrics: WriteMetrics,
    reject: bool,
) -> tuple[Tables, Tables]:
    """Stage the model's tables under ``folder``. Return them and, if ``reject`` is set, the rejected rows."""

    def write_dimensions(tables: Tables) -> Tables:
        return write_tables(
            {name: metrics.watch(name, rows) for name, rows in tables.items()}, folder
        )

    dimensions = model.build_dimensions(sources, write_dimensions)
    facts_by_name = {fact.name: fact for fact in model.facts}
    rejected = {}

    def write_fact(name: str, rows: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        if not (reject and facts_by_name[name].reject):
            return write_table(metrics.watch(name, rows), path)
        valid_df, rejected[name] = _write_valid_rows(
            facts_by_name[name], rows, {**sources, **dimensions}, scratch, path, metrics
        )
        return valid_df

    return (
        dimensions | for_each_table(model.build_facts(sources, dimensions), write_fact),
        rejected,
    )


def _status(spark: SparkSession, output: str) -> list[str]:
    """Return the write status of a stored star schema, followed by the names of the affected tables."""
    path = f"{output}/{STATUS_FILE}"
    return (
        files.read_text(spark, path).split("\n")
        if files.exists(spark, path)
        else [_COMPLETE]
    )


def _set_status(spark: SparkSession, output: str, *lines: str) -> None:
    files.write_text(spark, f"{output}/{STATUS_FILE}", "\n".join(lines))


def publish(
    model: Model,
    sources: Tables,
    destination: Destination,
    on_stage: Callable[[Stage], None] = _log.info,
) -> PublishResult:
    """Build a star schema from loaded sources, validate it, and write its profiles and tables.

    Keys are deterministic and every write overwrites a whole directory, so a run interrupted at any
    point can be recovered by rerunning it.

    Args:
        on_stage: Progress callback, invoked at the start of each stage.

    Raises:
        StarRejectedError: If any rule is violated. Existing output is left unchanged.
    """
    spark = next(iter(sources.values())).sparkSession
    with Scratch(spark) as scratch:
        on_stage(Stage.BUILD)
        staging_dir = scratch.new_path()
        metrics = WriteMetrics(model.gate_rules)
        star, rejected = _stage_tables(
            model,
            sources,
            scratch,
            staging_dir,
            metrics,
            reject=destination.quarantine is not None,
        )

        def move_to_output(tables: Sequence[Dimension | Fact]) -> dict[str, DataFrame]:
            staged = {table.name: star[table.name] for table in tables}
            return for_each_table(
                staged,
                lambda name, rows: move_table(
                    rows, f"{staging_dir}/{name}", f"{destination.output}/{name}"
                ),
            )

        on_stage(Stage.GATE)
        _run_quality_gate(model, sources, star, metrics)
        _set_status(spark, destination.output, _WRITING)
        on_stage(Stage.WRITE_DIMENSIONS)
        dimensions = move_to_output(model.dimensions)
        on_stage(Stage.WRITE_FACTS)
        facts = move_to_output(model.facts)
        profiles, quarantined = run_concurrently(
            spark,
            lambda: _write_profiles(model, facts, destination.profile),
            lambda: write_tables(rejected, destination.quarantine),
        )
        _set_status(spark, destination.output, _COMPLETE)
    return PublishResult(
        dimensions | facts,
        profiles,
        quarantined,
        {name: metrics.rows(name) for name in star},
    )


def _run_quality_gate(
    model: Model, sources: Tables, star: Tables, metrics: WriteMetrics
) -> None:
    try:
        enforce(
            quality_report(
                {**sources, **star}, model.gate_rules, counted=metrics.violations()
            )
        )
    except QualityGateError as error:
        raise StarRejectedError(
            error, {name: metrics.rows(name) for name in star}
        ) from None


def _write_profiles(model: Model, star: Tables, folder: str) -> Tables:
    profiles = {
        fact.name: measure_profile(star[fact.name], fact.measures)
        for fact in model.facts
        if fact.measures
    }
    return for_each_table(
        profiles, lambda name, profile: write_json(profile, f"{folder}/{name}")
    )


def run(
    spark: SparkSession, model: Model, source: SourceLocation, destination: Destination
) -> PublishResult:
    """Run the job end to end: load the files at ``source``, then build and publish the star schema.

    Archives skipped because they could not be extracted are reported in the profile directory, or
    attached to the ``StarRejectedError`` if validation fails.
    """
    with Scratch(spark) as scratch:
        sources, unreadable_archives = source.load(spark, model.sources, scratch)
        if unreadable_archives is None:
            return publish(model, sources, destination)
        try:
            result = publish(model, sources, destination)
        except StarRejectedError as error:
            error.unreadable_archives = materialize(unreadable_archives)
            raise
        write_json(unreadable_archives, f"{destination.profile}/unreadable_archives")
    return result


def write_star_unchecked(
    model: Model, sources: Tables, output: str
) -> dict[str, DataFrame]:
    """Write a star schema without validation or profiling, and return the tables read back from storage."""
    dimensions = model.build_dimensions(sources, partial(write_tables, folder=output))
    return dimensions | write_tables(model.build_facts(sources, dimensions), output)


def read_star(spark: SparkSession, model: Model, output: str) -> dict[str, DataFrame]:
    """Read a published star schema.

    Raises:
        IncompleteStarError: If a write is in progress or was interrupted.
    """
    if _status(spark, output) != [_COMPLETE]:
        raise IncompleteStarError(
            f"The last run into {output} has not finished; wait for it or run it again."
        )
    return {name: spark.read.parquet(f"{output}/{name}") for name in model.table_names}


def _commit_pending_tables(spark: SparkSession, output: str) -> None:
    """Replace tables with their fully written pending versions. Each step is safe to retry after an interruption."""
    status, *table_names = _status(spark, output)
    if status == _CLEARING:
        write_tables(
            {
                name: spark.read.parquet(f"{output}/{_PENDING_DIR}/{name}").limit(0)
                for name in table_names
            },
            output,
        )
        _set_status(spark, output, _MOVING, *table_names)
    if status in (_CLEARING, _MOVING):
        for name in table_names:
            files.move_data_files(
                spark, f"{output}/{_PENDING_DIR}/{name}", f"{output}/{name}"
            )
        _set_status(spark, output, _COMPLETE)


def alter_star(
    spark: SparkSession,
    model: Model,
    output: str,
    transform: Callable[[Tables], Tables],
) -> Tables:
    """Add or replace the tables that ``transform`` derives from a stored star schema, and read them back.

    The tables are staged first, so the existing ones stay readable and consistent until all writes finish. If the
    subsequent commit is interrupted, the next call completes it, so no table is lost.
    """
    _commit_pending_tables(spark, output)
    pending = write_tables(
        transform(read_star(spark, model, output)), f"{output}/{_PENDING_DIR}"
    )
    _set_status(spark, output, _CLEARING, *pending)
    _commit_pending_tables(spark, output)
    return {
        name: spark.read.schema(table.schema).parquet(f"{output}/{name}")
        for name, table in pending.items()
    }
