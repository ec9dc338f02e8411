"""Test table storage, scratch space and exports."""

import json
from unittest.mock import Mock

import pytest

from starmart.storage import scratch
from starmart.storage.merges import MergeTable, TotalsTable
from starmart.storage.sinks import export_json_lines
from starmart.storage.tables import BatchTable, PartitionedTable
from tests.support import Stop, to_multiset, get_data_file_mtimes, settings, stop, table


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(spark, "key string, n long", pairs)


class TestMergeTable:
    @pytest.fixture
    def stored(self, spark, rows, tmp_path) -> MergeTable:
        merge_table = MergeTable(spark, f"{tmp_path}/table", ["key"])
        merge_table.create(rows(("a", 1), ("a", 1), ("b", 2), (None, 3)))
        return merge_table

    def test_merge_replaces_all_rows_for_key_without_rewriting_files(
        self, stored, rows
    ):
        original_mtimes = get_data_file_mtimes(stored.path)
        stored.upsert(rows(("a", 4), (None, 5), ("c", 6)))
        stored.replace(rows(("b", 0), ("c", 0)), rows(("c", 7), ("c", 7)))
        assert to_multiset(stored.read()) == to_multiset(
            [("a", 4), (None, 5), ("c", 7), ("c", 7)]
        )
        assert original_mtimes.items() <= get_data_file_mtimes(stored.path).items()

    def test_interrupted_upsert_leaves_table_unchanged(self, stored, rows):
        stored.upsert(rows(("a", 4)))
        with pytest.raises(Stop):
            stored.upsert(rows(("a", 5)), beforehand=stop)
        assert to_multiset(stored.read()) == to_multiset(
            [("a", 4), ("b", 2), (None, 3)]
        )
        stored.upsert(rows(("b", 6)))
        assert to_multiset(stored.read()) == to_multiset(
            [("a", 4), ("b", 6), (None, 3)]
        )

    def test_repeated_compaction_preserves_rows(self, spark, stored, rows):
        stored = MergeTable(spark, stored.path, ["key"], compact_every=2)
        for n, key in enumerate("abcba", 10):
            stored.upsert(rows((key, n)))
        expected = to_multiset([("a", 14), ("b", 13), ("c", 12), (None, 3)])
        assert to_multiset(stored.read()) == expected
        assert to_multiset(spark.read.parquet(stored.compact())) == expected


def test_totals_table_applies_each_batch_exactly_once(spark, rows, tmp_path):
    totals = TotalsTable(spark, str(tmp_path), ["key"], empty_if="n = 0")
    batches = [
        rows(("a", 1), (None, 2)),
        rows(("a", -1), (None, 2), ("b", 5)),
        rows(("a", 7), ("b", -5)),
    ]
    for batch_id in (0, 0, 1, 1, 2, 1):
        totals.add(batches[batch_id], batch_id)
    assert to_multiset(totals.read()) == to_multiset([("a", 7), (None, 4)])


def test_replayed_batch_overwrites_previous_output(spark, rows, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    for batch_id, batch in [
        (0, rows()),
        (1, rows(("a", 1))),
        (1, rows(("a", 2), ("a", 2))),
    ]:
        batch_table.write(batch, batch_id)
    assert to_multiset(batch_table.read()) == {("a", 2, 1): 2}


def test_replace_partitions_clears_partition_with_no_new_rows(spark, rows, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), "n")
    partitioned_table.create(rows(("a", 1), ("b", 2), ("c", 3)))
    original_mtimes = get_data_file_mtimes(tmp_path / "n=1")
    partitioned_table.replace_partitions([2, 3, 4], rows(("d", 3)))
    assert to_multiset(partitioned_table.read()) == to_multiset([("a", 1), ("d", 3)])
    assert get_data_file_mtimes(tmp_path / "n=1") == original_mtimes


def test_json_lines_export_is_compact_and_preserves_special_characters(rows, tmp_path):
    values = [
        ('q"\\/\n\t\b\x01', 1),
        ("é😀\N{LINE SEPARATOR}\x7f", None),
        ("", -2),
        (None, None),
    ]
    non_null_fields = (
        {name: value for name, value in zip(("key", "n"), row) if value is not None}
        for row in values
    )
    lines = (
        json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
        for fields in non_null_fields
    )
    assert to_multiset(export_json_lines(rows(*values), str(tmp_path))) == to_multiset(
        (*row, line) for row, line in zip(values, lines)
    )


class TestScratch:
    def test_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
        self, spark, rows, tmp_path
    ):
        (tmp_path / "other").write_text("kept")
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(
                spark, {"spark.checkpoint.dir": str(tmp_path)}
            ), scratch.Scratch(spark) as scratch_space:
                assert to_multiset(scratch_space.keep(rows(("a", 1)))) == to_multiset(
                    [("a", 1)]
                )
                assert get_data_file_mtimes(tmp_path)
        assert [path.name for path in tmp_path.iterdir()] == ["other"]

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,2,1024]"])
    def test_requires_checkpoint_dir_on_cluster(self, master):
        mock_spark = Mock(
            **{
                "conf.get.return_value": None,
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(mock_spark)
