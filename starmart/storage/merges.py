"""Stored tables that support upserts by key, writing only the rows that a batch changes."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import cannot_match, join_null_safe, may_match
from starmart.storage import files
from starmart.storage.scratch import Scratch
from starmart.storage.tables import AppendTable, BatchTable

# Number of merges after which an unattended table, such as a streaming sink, is compacted automatically.
AUTO_COMPACTION_THRESHOLD = 50
NO_BATCH = -1


class _Commit(NamedTuple):
    snapshot_no: int
    change_sets: int
    batch_id: int


class MergeTable:
    """A merge-on-read table: a Parquet snapshot plus subsequent change sets, which ``read`` applies.

    Late-arriving changes can affect any period, so rewriting the partitions that a batch touches would
    rewrite nearly the whole table. A merge therefore writes only its own rows and commits atomically
    with an empty marker file; a merge that fails before committing has no effect. ``compact`` applies
    the change sets to produce a new snapshot. Snapshots alternate between two directories, so the
    current one is never overwritten. Concurrent writers are not supported.

    Args:
        key: Merge key columns. Keys may contain duplicates or nulls.
        compact_every: Compact after this many merges. By default, compaction is left to the caller.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._compact_every = compact_every

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._commits())

    def last_batch(self) -> int:
        """Return the ``batch_id`` of the last write that changed the table."""
        return self._current().batch_id

    def create(self, rows: DataFrame, batch_id: int = NO_BATCH) -> None:
        """Create or overwrite the table with ``rows``."""
        commit = _Commit(
            self._current().snapshot_no + 1 if self.exists() else 0, 0, batch_id
        )
        self._snapshot(commit).create(rows)
        self._mark(commit)

    def upsert(
        self,
        rows: DataFrame,
        delete_condition: str = "false",
        batch_id: int = NO_BATCH,
        beforehand: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys.

        Args:
            delete_condition: SQL predicate identifying tombstones, which delete their key and are not inserted.
            beforehand: Pre-commit hook, called with the rows once they are written. Skipped if there are none.
        """
        self._merge(
            rows.withColumn("deletes", F.expr(delete_condition)), batch_id, beforehand
        )

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` and insert ``rows``, whose keys must all be in ``keys_df``."""
        tombstones = keys_df.select(*self.key, F.lit(True).alias("deletes"))
        self._merge(
            rows.withColumn("deletes", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    def compact(self) -> str:
        """Compact the change sets into a new snapshot and return its path, which any Parquet reader can use."""
        if self._current().change_sets:
            self.create(self.read(), self.last_batch())
        return self._snapshot(self._current()).path

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows are shuffled only if a change may have replaced them."""
        commit = self._current()
        base = self._snapshot(commit).read()
        if not commit.change_sets:
            return base
        changes = self._committed_changes(commit)
        latest_versions = changes.groupBy(*self.key).agg(
            F.max("change_set").alias("change_set")
        )
        upserts = join_null_safe(
            changes.filter("NOT deletes"),
            latest_versions,
            latest_versions.columns,
            "left_semi",
        )
        keys = changes.select(
            *(
                F.col(name).try_cast(base.schema[name].dataType).alias(name)
                for name in self.key
            )
        )
        key_count = keys.count()
        unaffected, candidates = (
            fn(base, keys, *self.key, key_count=key_count)
            for fn in (cannot_match, may_match)
        )
        unmatched = join_null_safe(candidates, latest_versions, self.key, "left_anti")
        return unaffected.union(unmatched).union(upserts.select(*base.columns))

    def read_unmerged(self) -> DataFrame:
        """Return the current rows and some superseded ones, versioned by an increasing ``change_set``.

        This needs no join, so it is cheaper than ``read`` when superseded rows are acceptable.
        """
        commit = self._current()
        base = self._snapshot(commit).read().withColumn("change_set", F.lit(0))
        return (
            base.union(self._committed_changes(commit).select(*base.columns))
            if commit.change_sets
            else base
        )

    def _merge(
        self,
        changes: DataFrame,
        batch_id: int = NO_BATCH,
        beforehand: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if not self.exists():
            self.create(changes.drop("deletes").limit(0))
        snapshot_no, change_sets, _ = self._current()
        commit = _Commit(snapshot_no, change_sets + 1, batch_id)
        staged_df = self._changes(commit).write(changes, commit.change_sets)
        if staged_df.isEmpty():
            return
        if beforehand:
            beforehand(staged_df.drop("deletes"))
        self._mark(commit)
        if self._compact_every and commit.change_sets >= self._compact_every:
            self.compact()

    def _commits(self) -> list[_Commit]:
        markers = files.list_matching_names(
            self.spark, f"{self.path}/snapshot_[01]/_commits/*"
        )
        return [_Commit(*map(int, name.split("_"))) for name in markers]

    def _current(self) -> _Commit:
        if commits := self._commits():
            return max(commits)
        raise FileNotFoundError(f"No table has been stored at {self.path} yet.")

    def _mark(self, commit: _Commit) -> None:
        files.write_text(
            self.spark,
            f"{self._snapshot(commit).path}/_commits/{'_'.join(map(str, commit))}",
        )

    def _snapshot(self, commit: _Commit) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshot_{commit.snapshot_no % 2}")

    def _changes(self, commit: _Commit) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/changes_{commit.snapshot_no % 2}", "change_set"
        )

    def _committed_changes(self, commit: _Commit) -> DataFrame:
        return (
            self._changes(commit).read().filter(f"change_set <= {commit.change_sets}")
        )


class TotalsTable:
    """Running integer totals per group, with each batch applied exactly once.

    Args:
        empty_if: SQL predicate identifying empty groups, whose totals are 0 and which are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group: Sequence[str],
        empty_if: str = "false",
    ):
        self._table = MergeTable(spark, path, group, AUTO_COMPACTION_THRESHOLD)
        self._empty_if = empty_if

    def create(self, totals: DataFrame) -> None:
        """Create or overwrite the table with ``totals``."""
        self._table.create(totals)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` (one row per group) to the totals, writing only the affected groups.

        Batch ids must be increasing. A batch that has already been applied is skipped.
        """
        if not self._table.exists():
            self._table.create(deltas, batch_id)
        elif batch_id > self._table.last_batch():
            with Scratch(self._table.spark) as scratch:
                self._table.upsert(
                    self._new_totals(scratch.keep(deltas)), self._empty_if, batch_id
                )

    def last_batch(self) -> int:
        """Return the id of the last batch that changed the totals."""
        return self._table.last_batch()

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _new_totals(self, deltas: DataFrame) -> DataFrame:
        keys = self._table.key
        existing = join_null_safe(
            may_match(self._table.read_unmerged(), deltas, *keys),
            deltas,
            keys,
            "left_semi",
        )
        agg_exprs = (
            f"coalesce(max_by({name}, change_set), 0) + sum({name}) FILTER (WHERE change_set IS NULL) AS {name}"
            for name in deltas.columns
            if name not in keys
        )
        return (
            existing.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*map(F.expr, agg_exprs))
        )
