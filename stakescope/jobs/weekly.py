"""Weekly refresh: run four extracts to the lake, then four loads, then build the models."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stakescope.functions.amounts import exact_sum, to_sol
from stakescope.functions.dates import utc_date
from stakescope.jobs import chain, models, prices, report, snapshots
from stakescope.jobs.progress import TaskProgress
from stakescope.operators.quality import compute_control_totals, union_with_label
from stakescope.operators.staging import stage_prices
from stakescope.session import run_concurrently
from stakescope.settings import OperatingCosts, ExtractWindow
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import TableStore, Workspace

EXTRACTS = ("extract_rewards", "extract_blocks", "extract_prices", "extract_snapshots")
LOADS = ("load_rewards", "load_blocks", "load_prices", "load_snapshots")

# Maps each stored table to the column summed as its control total in the run report.
CONTROL_COLUMNS = {
    chain.REWARDS.raw: chain.REWARDS.amount,
    chain.BLOCKS.raw: chain.BLOCKS.amount,
    prices.RAW_PRICES: "sol_price_usd",
    snapshots.HISTORY: "activated_stake_sol",
    "fct_validator_profitability": "total_earned_sol",
    "fct_validator_economics": "net_daily_usd",
    "fct_network_risk": "validators_fully_profitable",
    "fct_reward_concentration": "nakamoto_coefficient",
}


class WeeklyRun:
    """A resumable refresh of a workspace. Rerunning it executes only the unfinished tasks.

    Every task overwrites its output, so an interrupted task is safe to retry. Tasks within a
    step run concurrently, and a step raises an error if its upstream tasks have not finished.
    """

    def __init__(
        self,
        landed: LandingReader,
        workspace: Workspace,
        window: ExtractWindow = ExtractWindow(),
        retry_seconds: float = 0,
        costs: OperatingCosts = OperatingCosts(),
    ):
        self.landed = landed
        self.workspace = workspace
        self.costs = costs
        self.progress = TaskProgress(
            workspace.spark,
            f"{workspace.location}/progress",
            f"{window.run_date}/{window.days}",
            retry_seconds,
        )
        self.tasks: dict[str, Callable[[], Any]] = {
            "extract_rewards": partial(
                chain.extract, landed, workspace, chain.REWARDS, window
            ),
            "extract_blocks": partial(
                chain.extract, landed, workspace, chain.BLOCKS, window
            ),
            "extract_prices": self._extract_prices,
            "extract_snapshots": self._extract_snapshots,
            "load_rewards": partial(chain.load, workspace, chain.REWARDS),
            "load_blocks": partial(chain.load, workspace, chain.BLOCKS),
            "load_prices": partial(prices.load, workspace),
            "load_snapshots": self._load_snapshots,
            "build_marts": self._build_marts,
            "build_summaries": partial(
                report.store_summaries, landed.rewards, workspace.warehouse
            ),
        }

    def run(self) -> models.Models:
        """Run the extract, load and model steps, and return the ten published models."""
        self.extract()
        self.load()
        return self.build_models()

    def extract(self, tasks: Iterable[str] = EXTRACTS) -> None:
        self._finish(tasks, after=())

    def load(self, tasks: Iterable[str] = LOADS) -> None:
        self._finish(tasks, after=EXTRACTS)

    def build_models(self) -> models.Models:
        self._finish(["build_marts"], after=LOADS, settings=repr(self.costs))
        views = models.publish_views(read_raw_tables(self.workspace))
        return views | models.register_marts(self.workspace.warehouse)

    def build_summaries(self) -> None:
        """Write the summary tables that the report needs in addition to the marts."""
        self._finish(["build_summaries"], after=LOADS)

    def start_over(self) -> None:
        """Reset all task progress so that the next run picks up newly landed data."""
        for task in reversed(self.tasks):
            self.progress.forget(task)

    def _finish(
        self, tasks: Iterable[str], after: Iterable[str], settings: str | None = None
    ) -> None:
        if unfinished := [
            task for task in after if not self.progress.is_finished(task)
        ]:
            raise RuntimeError(
                f"These tasks have to finish first: {', '.join(unfinished)}"
            )
        calls = [
            partial(self.progress.finish, task, self.tasks[task], settings)
            for task in tasks
        ]
        run_concurrently(self.workspace.spark, *calls)

    def _extract_prices(self) -> None:
        prices.extract(self.landed.table("price_responses"), self.workspace)

    def _extract_snapshots(self) -> dict[str, int]:
        responses = self.landed.pages("vote_account_responses")
        return snapshots.extract(responses, self.workspace).rows_per_date

    def _load_snapshots(self) -> int:
        snapshots.adopt_history(self.landed.snapshots, self.workspace)
        return snapshots.overwrite_dates(
            self.progress.result("extract_snapshots"), self.workspace
        )

    def _build_marts(self) -> dict[str, int]:
        raw_tables = read_raw_tables(self.workspace)
        return models.rebuild_marts(raw_tables, self.workspace.warehouse, self.costs)


def read_raw_tables(workspace: Workspace) -> models.RawTables:
    """Return the warehouse's four raw tables."""
    warehouse = workspace.warehouse
    return models.RawTables(
        rewards=warehouse.read(chain.REWARDS.raw),
        blocks=warehouse.read(chain.BLOCKS.raw),
        prices=warehouse.read(prices.RAW_PRICES),
        snapshots=snapshots.read_history(workspace),
    )


def load_exports(workspace: Workspace) -> None:
    """Overwrite the raw reward, block and price tables from the lake, outside of a weekly run."""
    run_concurrently(
        workspace.spark,
        partial(chain.load, workspace, chain.REWARDS),
        partial(chain.load, workspace, chain.BLOCKS),
        partial(prices.load, workspace),
    )


def table_report(warehouse: TableStore) -> DataFrame:
    """Return the row count and control total of each stored raw table and mart."""
    tables = {
        name: (warehouse.read(name), column) for name, column in CONTROL_COLUMNS.items()
    }
    return compute_control_totals(tables, "table_name")


def daily_load_report(warehouse: TableStore) -> DataFrame:
    """Return daily row counts and total amounts for the raw reward, block and price tables."""
    row_count = expr("count(*) AS row_count")
    daily_totals = {
        table.raw: warehouse.read(table.raw)
        .groupBy(utc_date("block_timestamp").alias("data_date"))
        .agg(row_count, to_sol(exact_sum(table.amount)).alias("amount"))
        for table in (chain.REWARDS, chain.BLOCKS)
    }
    daily_totals[prices.RAW_PRICES] = (
        stage_prices(warehouse.read(prices.RAW_PRICES))
        .groupBy(expr("price_date AS data_date"))
        .agg(row_count, expr("sum(sol_price_usd) AS amount"))
    )
    return union_with_label(daily_totals, "table_name")
