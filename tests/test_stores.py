"""Tests for table storage: round trips, idempotent writes, and recovery from interrupted writes."""

import json
from itertools import count, pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakescope.jobs import chain
from stakescope.operators.staging import filter_by_time_range
from stakescope.scratch import get_scratch_dir
from stakescope.sources.landed import LandingReader
from stakescope.sources.markers import UnmanagedDirectoryError, MarkerFile
from stakescope.sources.merged import AppendOnlyTable, MergedTable
from stakescope.sources.stores import IncompleteTableError
from tests.comparison import assert_same_rows
from tests.faults import Stopped, get_file_mtimes, stop_at_marker
from tests.rows import at, frame, make_reward

SCHEMA = "key string, amount bigint, epoch bigint"
SAMPLE_ROWS = [("a", 1, 1), ("", None, 1), ('北\n"', -(2**63), 2), (None, 5, None)]


def add_up(rows):
    return rows.groupBy("key", "epoch").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("form", ["parquet", "json"])
def test_partition_overwrite_and_full_overwrite(spark, workspace, form):
    store = workspace.lake
    update_df = frame(spark, [("b", 9, 1)], SCHEMA)
    assert store.replace(
        "table", frame(spark, SAMPLE_ROWS, SCHEMA), "epoch", form
    ) == len(SAMPLE_ROWS)
    assert_same_rows(store.read("table").collect(), SAMPLE_ROWS)
    store.replace_partitions("table", update_df, "epoch", form)
    assert_same_rows(store.read("table").collect(), [("b", 9, 1), *SAMPLE_ROWS[2:]])
    store.replace("table", update_df, "epoch", form)
    assert_same_rows(store.read("table").collect(), [("b", 9, 1)])


def test_json_array_export_writes_single_valid_file(spark, workspace):
    workspace.lake.replace_json_array("table", frame(spark, SAMPLE_ROWS, SCHEMA))
    (export_file,) = Path(workspace.lake.path("table")).glob("part-*")
    assert_same_rows(
        [record.values() for record in json.loads(export_file.read_text())], SAMPLE_ROWS
    )
    assert_same_rows(workspace.lake.read("table", SCHEMA).collect(), SAMPLE_ROWS)


def test_reading_partially_written_table_raises(spark, workspace):
    workspace.lake.replace("table", frame(spark, SAMPLE_ROWS, SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        workspace.lake.replace("table", failing_df)
    with pytest.raises(IncompleteTableError):
        workspace.lake.read("table")


def test_unmanaged_directory_is_not_overwritten(spark, workspace):
    table_dir = Path(workspace.lake.path("table"))
    df = frame(spark, SAMPLE_ROWS, SCHEMA)
    table_dir.mkdir(parents=True)
    (table_dir / "notes.txt").write_text("keep me")
    with pytest.raises(UnmanagedDirectoryError):
        workspace.lake.replace("table", df)
    with pytest.raises(UnmanagedDirectoryError):
        MergedTable(spark, str(table_dir), SCHEMA).merge(df, add_up)
    assert [path.name for path in table_dir.iterdir()] == ["notes.txt"]


def test_truncated_marker_is_not_set(spark, tmp_path):
    # The truncated content is synthetic.
    (tmp_path / "marker").write_text('{"finished_by": "20')
    assert not MarkerFile(spark, str(tmp_path / "marker")).is_set()


@pytest.mark.parametrize("partition_by", [None, "epoch"])
def test_registered_table_reflects_later_writes(spark, workspace, partition_by):
    table_name = f"by_{partition_by}".lower()
    for rows in (SAMPLE_ROWS[:1], SAMPLE_ROWS, SAMPLE_ROWS[2:3]):
        workspace.warehouse.replace(
            table_name, frame(spark, rows, SCHEMA), partition_by
        )
        workspace.warehouse.register(table_name, "analytics")
        assert_same_rows(spark.table(f"analytics.{table_name}").collect(), rows)


def test_register_replaces_only_its_own_catalog_entries(spark, workspace):
    for store, rows in (
        (workspace.lake, SAMPLE_ROWS),
        (workspace.warehouse, SAMPLE_ROWS[:1]),
    ):
        store.replace("moved", frame(spark, rows, SCHEMA))
        store.register("moved", "analytics")
        assert_same_rows(spark.table("analytics.moved").collect(), rows)
    assert_same_rows(workspace.lake.read("moved").collect(), SAMPLE_ROWS)

    spark.range(3).write.saveAsTable("analytics.theirs")
    workspace.warehouse.replace("theirs", frame(spark, SAMPLE_ROWS, SCHEMA))
    with pytest.raises(RuntimeError, match="another table"):
        workspace.warehouse.register("theirs", "analytics")
    assert spark.table("analytics.theirs").count() == 3


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path / "table"), SCHEMA, "epoch")
    table.merge(frame(spark, SAMPLE_ROWS, SCHEMA), add_up, "first")
    mtimes_before = get_file_mtimes(tmp_path / "table" / "epoch=2")
    late_df = frame(spark, [("a", 2, 1), (None, 1, None)], SCHEMA)
    for _ in range(2):
        table.merge(late_df, add_up, "04/09 12:00")
    assert_same_rows(
        table.read().collect(), [("a", 3, 1), *SAMPLE_ROWS[1:3], (None, 6, None)]
    )
    assert get_file_mtimes(tmp_path / "table" / "epoch=2") == mtimes_before


@pytest.mark.parametrize("partition_by", [(), ("epoch",), ("epoch", "key")])
def test_merge_interrupted_at_any_step_applies_exactly_once(
    spark, tmp_path, partition_by
):
    def open_table():
        return MergedTable(spark, str(tmp_path / "table"), SCHEMA, *partition_by)

    def assert_amount_in(*allowed_amounts):
        amount_by_key = {row.key: row.amount for row in open_table().read().collect()}
        assert amount_by_key["a"] in allowed_amounts and amount_by_key["b"] == 5

    open_table().merge(
        frame(spark, [("a", 0, 1), ("b", 5, None)], SCHEMA), add_up, "start"
    )
    increment_df = frame(spark, [("a", 1, 1)], SCHEMA)
    for step in count():
        try:
            with stop_at_marker(step):
                open_table().merge(increment_df, add_up, step)
            break
        except Stopped:
            assert_amount_in(step, step + 1)
            open_table().merge(increment_df, add_up, step)
            assert_amount_in(step + 1)
    assert step >= 3


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "log"), SCHEMA, "epoch")
    assert table.read().collect() == []
    for batch_id in (0, 1, 1):
        table.append(frame(spark, SAMPLE_ROWS, SCHEMA), batch_id)
    assert_same_rows(table.read().collect(), SAMPLE_ROWS * 2)
    assert_same_rows(table.read(before=1).collect(), SAMPLE_ROWS)


def test_append_only_table_reads_only_requested_partitions(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "log"), SCHEMA, "epoch")
    table.append(frame(spark, SAMPLE_ROWS, SCHEMA), 0)
    pruned_df = table.read(around=frame(spark, [(2,), (None,), (9,)], "epoch bigint"))
    assert_same_rows(pruned_df.collect(), SAMPLE_ROWS[2:])
    assert not any("epoch=1" in path for path in pruned_df.inputFiles())


@pytest.mark.usefixtures("many_partitions")
def test_monthly_files_are_sorted_non_overlapping_and_split_hot_key(land, workspace):
    rows = [
        make_reward(
            "hot" if slot % 2 else f"key{slot % 97}",
            "2026-01-31T23:00",
            1,
            block_slot=slot,
        )
        for slot in range(1200)
    ]
    chain.store_by_month(
        land(block_rewards=[make_reward("old", None, 1)]), workspace, chain.REWARDS
    )
    stored_df = chain.store_by_month(land(block_rewards=rows), workspace, chain.REWARDS)

    assert all("block_month=2026-01" in path for path in stored_df.inputFiles())
    keys_per_file = sorted(
        pq.read_table(path)["pubkey"].to_pylist() for path in stored_df.inputFiles()
    )
    assert (
        sum(map(len, keys_per_file)) == len(rows)
        and max(map(len, keys_per_file)) < len(rows) / 4
    )
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(keys_per_file))


def test_time_range_filter_prunes_month_partitions(spark, awkward_dir, workspace):
    landing = LandingReader(spark, awkward_dir)
    stored_df = chain.store_by_month(landing, workspace, chain.BLOCKS)
    # Corrupt the other months so that the test fails if any of their files is read.
    for path in Path(workspace.warehouse.folder).glob(
        "*/block_month=2026-0[24]/*.parquet"
    ):
        path.write_text("spoiled")
    march_filter = "block_timestamp BETWEEN '2026-03-01 00:00:00Z' AND '2026-03-31 23:59:59.999999Z'"
    march_df = filter_by_time_range(stored_df, at("2026-03-01"), at("2026-04-01"))
    assert_same_rows(march_df.collect(), landing.blocks.filter(march_filter).collect())


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_scratch_dir(mock_spark) == "hdfs:///shared"
