"""Tests for weekly warehouse loads: month-partitioned tables, the catalog, and the ledger."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from stakescope.jobs import chain, database, ledger, models, prices, snapshots, weekly
from stakescope.operators.blocks import dedupe_blocks
from stakescope.operators.staging import (
    filter_by_time_range,
    stage_blocks,
    filter_by_extract_window,
)
from stakescope.settings import ExtractWindow
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import IncompleteTableError
from tests.comparison import assert_same_rows
from tests.faults import Stopped, get_file_mtimes, stop_at_marker
from tests.rows import at, block, make_price, make_reward, make_snapshot
from tests.test_execution_plans import get_executed_plan


def load(landing, workspace, window=ExtractWindow()):
    for table in (chain.REWARDS, chain.BLOCKS):
        chain.extract(landing, workspace, table, window)
    workspace.lake.replace_json_array(prices.RAW_PRICES, landing.prices)
    weekly.load_exports(workspace)


def test_second_load_replaces_first_and_views_reflect_it(spark, land, workspace):
    days = ["2026-02-25", "2026-03-04", "2026-03-04", "2026-04-01T23:59", "2026-04-02"]
    landing = land(
        block_rewards=[make_reward("a", day, 2) for day in [*days, None]],
        chain_blocks=[block(1, day, "n") for day in days[:2]],
        sol_prices=[make_price("2026-01-01", 5)] * 2,
    )
    load(landing, workspace, ExtractWindow(date(2026, 3, 26), 29))
    database.publish(workspace.warehouse, "weeks")
    assert spark.newSession().table("weeks.stg_blocks").count() == 2

    load(landing, workspace, ExtractWindow(date(2026, 4, 2), 29))
    database.sync_catalog_partitions(workspace.warehouse, "weeks")
    assert_same_rows(
        weekly.daily_load_report(workspace.warehouse).collect(),
        [
            ("raw_block_rewards", date(2026, 3, 4), 2, 4.0),
            ("raw_block_rewards", date(2026, 4, 1), 1, 2.0),
            ("raw_blocks", date(2026, 3, 4), 1, None),
            ("raw_sol_price", date(2026, 1, 1), 2, 10.0),
        ],
    )
    stats = database.get_catalog_stats(spark, "weeks")
    assert (stats["raw_blocks"], stats["stg_blocks"]) == (
        ("table", 1, 1),
        ("view", 1, None),
    )
    assert stats["raw_block_rewards"] == ("table", 3, 2)


def test_load_rewrites_only_changed_month_partitions(land, workspace):
    def load_and_get_february_mtimes(rows, run_date):
        landing = land(block_rewards=rows)
        window = ExtractWindow(run_date)
        chain.extract(landing, workspace, chain.REWARDS, window)
        expected = filter_by_extract_window(landing.rewards, window).collect()
        assert chain.load(workspace, chain.REWARDS) == len(expected)
        stored_df = workspace.warehouse.read(chain.REWARDS.raw, chain.REWARDS.schema)
        assert_same_rows(stored_df.collect(), expected)
        return get_file_mtimes(
            f"{workspace.warehouse.path(chain.REWARDS.raw)}/block_month=2026-02"
        )

    days = [
        "2026-01-05",
        "2026-01-20",
        "2026-02-10",
        "2026-03-10",
        "2026-04-01",
        "2026-04-05",
    ]
    rows = [make_reward("a", day, 2) for day in days]
    mtimes_before = load_and_get_february_mtimes(rows, date(2026, 4, 2))
    late_row = make_reward("b", "2026-03-11", None, commission=5)
    swapped_column_row = make_reward("b", "2026-03-11", None, post_balance=5)
    for extra_rows in (
        [],
        [],
        [late_row],
        [swapped_column_row],
        [swapped_column_row] * 2,
        [late_row] * 2,
    ):
        assert (
            load_and_get_february_mtimes(rows + extra_rows, date(2026, 4, 9))
            == mtimes_before
        )
    load_and_get_february_mtimes(rows, date(2026, 5, 7))


def test_load_recovers_from_interruption_and_corrupt_partition(land, workspace):
    rows = [
        make_reward("a", day, 2) for day in ("2026-02-10", "2026-03-10", "2026-03-11")
    ]
    load(land(block_rewards=rows[:2]), workspace)
    chain.extract(land(block_rewards=rows), workspace, chain.REWARDS, ExtractWindow())
    with pytest.raises(Stopped), stop_at_marker(1):
        chain.load(workspace, chain.REWARDS)
    with pytest.raises(IncompleteTableError):
        workspace.warehouse.read(chain.REWARDS.raw)
    assert chain.load(workspace, chain.REWARDS) == 3

    # Simulate a corrupt data file.
    min(get_file_mtimes(workspace.warehouse.path(chain.REWARDS.raw))).write_text(
        "spoiled"
    )
    assert chain.load(workspace, chain.REWARDS) == 3
    assert len(workspace.warehouse.read(chain.REWARDS.raw).collect()) == 3


def test_load_uses_zstd_compression_in_every_store(land, workspace):
    load(land(block_rewards=[make_reward("a", "2026-03-10", 2)]), workspace)
    for store in (workspace.staging, workspace.lake, workspace.warehouse):
        (path,) = get_file_mtimes(store.path(chain.REWARDS.raw))
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_snapshot_history_import_writes_one_file_per_input_partition(land, workspace):
    snapshots_df = land(validator_snapshots=[make_snapshot("a")]).snapshots
    snapshots.adopt_history(snapshots_df.union(snapshots_df), workspace)
    assert_same_rows(
        snapshots.read_history(workspace).collect(), snapshots_df.collect() * 2
    )
    assert len(get_file_mtimes(workspace.warehouse.path(snapshots.HISTORY))) == 2


def test_catalog_views_match_dataframe_models(spark, awkward_dir, workspace):
    load(LandingReader(spark, awkward_dir), workspace)
    database.publish(workspace.warehouse, "lasting")
    raw_tables = models.RawTables(
        *map(workspace.warehouse.read, database.LOADED_TABLES), None
    )
    for name, model_df in models.publish_views(raw_tables).items():
        view_df = spark.table(f"lasting.{name}")
        assert view_df.dtypes == model_df.dtypes
        assert_same_rows(view_df.collect(), model_df.collect())


def test_month_partitions_are_pruned_and_partition_column_is_dropped(
    spark, awkward_dir, workspace
):
    load(LandingReader(spark, awkward_dir), workspace)
    blocks_df = workspace.warehouse.read(chain.BLOCKS.raw)
    plan = get_executed_plan(filter_by_time_range(blocks_df, at("2026-03-01")))
    assert re.search(r"PartitionFilters: \[[^]]*block_month#\d+ >= 2026-03", plan)
    results = (
        stage_blocks(blocks_df),
        dedupe_blocks(blocks_df),
        filter_by_extract_window(blocks_df, ExtractWindow()),
    )
    assert not any("block_month" in df.columns for df in results)


def test_ledger_attributes_fees_to_vote_accounts_as_of_block_date(land, workspace):
    landing = land(
        validator_snapshots=[
            make_snapshot("a", "n", "2026-01-10"),
            make_snapshot(None, "n", "2026-01-20"),
            *[
                make_snapshot(key, "n", "2026-02-05", status="delinquent")
                for key in "bbc"
            ],
        ],
        chain_blocks=[
            block(1, "2026-01-09T23:59", "n", 1),
            block(2, "2026-01-10", "n", 2),
            block(3, "2026-02-04", "n", 4),
            *[block(4, "2026-02-05", "n", 1.5)] * 2,
            block(5, "2026-02-05", None, 16),
            block(6, None, "n", 32),
        ],
        block_rewards=[
            make_reward("a", "2026-01-31T23:59", 5),
            make_reward(None, "2026-02-01", 7),
            make_reward("d", "2026-02-01", None),
            make_reward("e", "2026-02-01", 9, reward_type="Fee"),
        ],
    )
    assert_same_rows(
        ledger.rebuild_ledger(landing, workspace.warehouse).collect(),
        [
            ("2026-01", None, 0.0, 1.0, 1.0),
            ("2026-01", "a", 5.0, 2.0, 7.0),
            ("2026-02", None, 7.0, 16.0, 23.0),
            ("2026-02", "a", 0.0, 4.0, 4.0),
            ("2026-02", "b", 0.0, 1.5, 1.5),
            ("2026-02", "c", 0.0, 1.5, 1.5),
            ("2026-02", "d", 0.0, 0.0, 0.0),
        ],
    )


def test_rebuilding_one_ledger_month_overwrites_only_that_partition(land, workspace):
    def rebuild(reward_sol, source_months, target_month=None):
        landing = land(
            block_rewards=[
                make_reward("a", f"2026-0{month}-15", reward_sol)
                for month in source_months
            ]
        )
        ledger_df = ledger.rebuild_ledger(landing, workspace.warehouse, target_month)
        return sorted(
            (row.ledger_month, row.revenue_sol) for row in ledger_df.collect()
        )

    rebuild(1, (1, 2, 3))
    january_dir = f"{workspace.warehouse.path(ledger.LEDGER)}/ledger_month=2026-01"
    mtimes_before = get_file_mtimes(january_dir)
    assert rebuild(2, (1, 2), date(2026, 2, 20)) == [
        ("2026-01", 1),
        ("2026-02", 2),
        ("2026-03", 1),
    ]
    assert rebuild(2, (1, 2), date(2026, 3, 1)) == [("2026-01", 1), ("2026-02", 2)]
    assert get_file_mtimes(january_dir) == mtimes_before
