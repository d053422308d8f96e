"""Tests for the weekly run: task ordering, retries, and resuming after a failure."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from stakescope.jobs import models, weekly
from stakescope.jobs.progress import TaskProgress
from stakescope.plans.refresh_sql import WEEKLY_REFRESH
from stakescope.settings import OperatingCosts, ExtractWindow
from stakescope.sources.landed import LandingReader
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.faults import Stopped, get_file_mtimes
from tests.rows import (
    response,
    make_reward,
    make_snapshot,
    vote_account,
    make_vote_accounts_body,
)


def test_failed_task_is_retried_once(spark, tmp_path):
    progress = TaskProgress(spark, str(tmp_path), "run")
    progress.finish("flaky", Mock(side_effect=[Stopped, 7]))
    assert progress.result("flaky") == 7

    failing_task = Mock(side_effect=Stopped)
    with pytest.raises(Stopped):
        progress.finish("broken", failing_task)
    assert failing_task.call_count == 2 and not progress.is_finished("broken")


def test_task_completion_is_invalidated_when_another_run_starts_it(spark, tmp_path):
    first_run = TaskProgress(spark, str(tmp_path), "first")
    second_run = TaskProgress(spark, str(tmp_path), "next")
    first_run.finish("task", lambda: None)
    assert first_run.is_finished("task") and not second_run.is_finished("task")
    with pytest.raises(Stopped):
        second_run.finish("task", Mock(side_effect=Stopped))
    assert not first_run.is_finished("task")


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir, workspace):
    def make_run(failing_task_name=None):
        run = weekly.WeeklyRun(LandingReader(spark, awkward_dir), workspace)
        if failing_task_name:
            original_task = run.tasks[failing_task_name]

            def run_task_then_fail():
                original_task()
                raise Stopped

            run.tasks[failing_task_name] = run_task_then_fail
        return run

    with pytest.raises(Stopped):
        make_run("extract_blocks").run()
    assert not any(workspace.warehouse.has(name) for name in weekly.CONTROL_COLUMNS)
    with pytest.raises(RuntimeError, match="extract_blocks"):
        make_run().load()

    with pytest.raises(Stopped):
        make_run("load_snapshots").run()
    with pytest.raises(RuntimeError, match="load_snapshots"):
        make_run().build_models()
    assert not any(workspace.warehouse.has(name) for name in models.MART_KEYS)
    lake_mtimes = get_file_mtimes(workspace.lake.folder)

    published_models = make_run().run()
    assert get_file_mtimes(workspace.lake.folder) == lake_mtimes
    report = weekly.table_report(workspace.warehouse).collect()
    assert_same_rows(report, fetch_sql_rows(WEEKLY_REFRESH, awkward_dir))
    assert len(published_models) == 10 and all(
        map(spark.catalog.tableExists, published_models)
    )

    workspace_mtimes = get_file_mtimes(workspace.location)
    make_run().run()
    assert get_file_mtimes(workspace.location) == workspace_mtimes


def test_next_run_replaces_extract_window_and_keeps_snapshot_history(land, workspace):
    for run_date in ("2026-04-02", "2026-04-09"):
        landing = land(
            block_rewards=[
                make_reward("early", "2026-03-30", 1),
                make_reward("late", "2026-04-05", 1),
            ],
            validator_snapshots=[make_snapshot("a", day="2026-03-26")],
            vote_account_responses=[
                response(1, make_vote_accounts_body([vote_account("a")]), run_date)
            ],
        )
        run = weekly.WeeklyRun(
            landing, workspace, ExtractWindow(date.fromisoformat(run_date), 7)
        )
        run.extract()
        run.load()

    rewards = workspace.warehouse.read("raw_block_rewards").collect()
    assert [row.pubkey for row in rewards] == ["late"]
    assert run.progress.result("load_rewards") == 1
    history = (
        workspace.warehouse.read("raw_validator_snapshots")
        .orderBy("snapshot_date")
        .collect()
    )
    assert [row.snapshot_date for row in history] == [
        "2026-03-26",
        "2026-04-02",
        "2026-04-09",
    ]


def test_cost_change_rebuilds_marts_and_reset_reloads_sources(land, workspace):
    def run_and_get_profitability(run):
        row = run.run()["fct_validator_profitability"].first()
        return row.total_earned_sol, row.daily_vote_cost_sol

    initial_landing, updated_landing = (
        land(block_rewards=[make_reward("a", "2026-04-05", 1)] * n) for n in (1, 2)
    )
    assert run_and_get_profitability(weekly.WeeklyRun(initial_landing, workspace)) == (
        1,
        1.1,
    )
    low_cost_run = weekly.WeeklyRun(
        updated_landing, workspace, costs=OperatingCosts(vote_sol=Decimal("0.3"))
    )
    assert run_and_get_profitability(low_cost_run) == (1, 0.3)
    low_cost_run.start_over()
    assert run_and_get_profitability(low_cost_run) == (2, 0.3)
