"""Materialize the report page's datasets so that rendering it does not scan raw tables."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from stakescope.jobs import chain, fees, mev, prices, snapshots
from stakescope.operators import concentration, revenue, rewards, staging, trends
from stakescope.operators.fees import compute_fee_mix, measured_split
from stakescope.operators.quality import compute_column_totals, compute_control_totals
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.settings import (
    VALIDATOR_COUNT_SANITY_LIMIT,
    OperatingCosts,
    FeeSplit,
    ReportScope,
)
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import TableStore

VOTING_RATES = "validator_daily_voting_rewards"
BLOCK_FEE_RATES = "validator_daily_block_fees"
VALIDATOR_COUNTS = "historical_validator_count"

# Maps each report dataset to the column summed as its control total after a refresh.
DATA_SETS = {
    "headline_metrics": "profitable",
    "net_revenue_curve": "positive",
    "vote_cost_sweep": "profitable",
    "validator_count_history": "validators",
    "nakamoto_series": "nakamoto_coefficient",
    "revenue_mix": "total",
    "block_share_bands": "total_blocks",
    "mev_share_bands": "total_mev_sol",
    "reward_flow": "pct",
    "mev_adoption_series": "jito_validator_count",
}


@dataclass(frozen=True)
class Sources:
    """Source tables for the report datasets. Only ``blocks`` has one row per event."""

    voting_rates: DataFrame
    fee_rates: DataFrame
    validator_counts: DataFrame
    concentration: DataFrame
    mev_history: DataFrame
    blocks: DataFrame
    snapshots: DataFrame
    mev: DataFrame
    prices: DataFrame

    @classmethod
    def in_warehouse(cls, warehouse: TableStore) -> "Sources":
        """Read the tables written by the weekly run and both MEV loads; raise if any is missing."""
        return cls(
            voting_rates=warehouse.read(VOTING_RATES),
            fee_rates=warehouse.read(BLOCK_FEE_RATES),
            validator_counts=warehouse.read(VALIDATOR_COUNTS),
            concentration=warehouse.read("fct_reward_concentration"),
            mev_history=warehouse.read(mev.MEV_HISTORY),
            blocks=warehouse.read(chain.BLOCKS.raw),
            snapshots=warehouse.read(snapshots.HISTORY),
            mev=warehouse.read(mev.RECENT_MEV),
            prices=warehouse.read(prices.RAW_PRICES),
        )

    @classmethod
    def from_landed(cls, landed: LandingReader, warehouse: TableStore) -> "Sources":
        """Build the sources from full input tables, scanning rewards once and writing the rates."""
        totals = rewards.daily_totals(staging.stage_rewards(landed.rewards))
        totals = checkpoint(totals.select("pubkey", "reward_date", "lamports"))
        _, daily_concentration, mev_history = run_concurrently(
            warehouse.spark,
            lambda: store_rates(
                rewards.aggregate_lifetime_totals(totals), landed.blocks, warehouse
            ),
            lambda: checkpoint(concentration.reward_concentration(totals)),
            lambda: mev.read_history(landed).rows,
        )
        return cls(
            voting_rates=warehouse.read(VOTING_RATES),
            fee_rates=warehouse.read(BLOCK_FEE_RATES),
            validator_counts=rewards.validator_count_history(totals),
            concentration=daily_concentration,
            mev_history=mev_history,
            blocks=landed.blocks,
            snapshots=landed.snapshots,
            mev=landed.mev,
            prices=landed.prices,
        )


def store_rates(
    lifetime_totals: DataFrame, blocks: DataFrame, warehouse: TableStore
) -> None:
    """Overwrite the per-validator daily voting reward and block fee rate tables."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, VOTING_RATES, revenue.voting_rates(lifetime_totals)),
        partial(
            warehouse.replace, BLOCK_FEE_RATES, revenue.compute_block_fee_rates(blocks)
        ),
    )


def store_loaded_rates(warehouse: TableStore) -> None:
    """Rebuild both rate tables from the rewards and blocks loaded in the warehouse."""
    staged_rewards = staging.stage_rewards(warehouse.read(chain.REWARDS.raw))
    lifetime_totals = rewards.aggregate_lifetime_totals_from_events(staged_rewards)
    store_rates(lifetime_totals, warehouse.read(chain.BLOCKS.raw), warehouse)


def store_summaries(all_rewards: DataFrame, warehouse: TableStore) -> None:
    """Write the rates for the loaded window and the validator counts for the full history."""
    totals = rewards.daily_totals(staging.stage_rewards(all_rewards))
    run_concurrently(
        warehouse.spark,
        partial(store_loaded_rates, warehouse),
        partial(
            warehouse.replace, VALIDATOR_COUNTS, rewards.validator_count_history(totals)
        ),
    )


def resolve_report_scope(
    warehouse: TableStore,
    snapshot_date: date | None = None,
    current_epoch: int | None = None,
    first_block_date: date = ReportScope.first_block_date,
) -> ReportScope:
    """Default to the latest loaded snapshot date and epoch. An explicit date must have rows."""
    dates = warehouse.read(snapshots.HISTORY).select("snapshot_date")
    if snapshot_date is None:
        snapshot_date = (
            dates.agg(to_date(F.max("snapshot_date"))).first()[0] or date.max
        )
    elif dates.filter(col("snapshot_date") == snapshot_date.isoformat()).isEmpty():
        raise ValueError(f"The warehouse has no validator snapshot of {snapshot_date}")
    if current_epoch is None:
        current_epoch = mev.get_loaded_epoch(warehouse) or 0
    return ReportScope(snapshot_date, current_epoch, first_block_date)


def compute_fee_split(warehouse: TableStore) -> FeeSplit:
    """Compute the block fee split from the loaded fee export."""
    return measured_split(compute_fee_mix(warehouse.read(fees.FEE_SERIES)))


def refresh(
    sources: Sources,
    warehouse: TableStore,
    scope: ReportScope = ReportScope(),
    costs: OperatingCosts = OperatingCosts(),
    split: FeeSplit = FeeSplit(),
    validator_limit: int = VALIDATOR_COUNT_SANITY_LIMIT,
) -> None:
    """Overwrite every report dataset. Revenue is computed once to keep them consistent."""
    earnings = checkpoint(
        revenue.compute_validator_revenue(
            staging.active_validators(sources.snapshots, scope.snapshot_date),
            sources.voting_rates,
            sources.fee_rates,
            revenue.compute_mev_rates(sources.mev, scope),
        )
    )
    sol_prices = staging.stage_prices(sources.prices)
    daily_concentration = sources.concentration
    datasets = {
        "headline_metrics": revenue.headline_metrics(earnings, sol_prices, costs),
        "net_revenue_curve": revenue.net_revenue_curve(earnings, costs),
        "vote_cost_sweep": revenue.vote_cost_sweep(earnings, sol_prices),
        "validator_count_history": sources.validator_counts,
        "nakamoto_series": concentration.nakamoto_series(
            daily_concentration, validator_limit
        ),
        "revenue_mix": revenue.revenue_mix(
            revenue.revenue_by_tier(earnings, costs, split)
        ),
        "block_share_bands": concentration.block_share_bands(sources.blocks, scope),
        "mev_share_bands": concentration.mev_share_bands(sources.mev, scope),
        "reward_flow": concentration.reward_flow(
            daily_concentration, validator_limit=validator_limit
        ),
        "mev_adoption_series": trends.mev_adoption_series(sources.mev_history),
    }
    writes = [partial(warehouse.replace, *item) for item in datasets.items()]
    run_concurrently(warehouse.spark, *writes)


def data_set_report(warehouse: TableStore) -> DataFrame:
    """Return the row count and control total of each stored dataset."""
    datasets = {
        name: (warehouse.read(name), column) for name, column in DATA_SETS.items()
    }
    return compute_control_totals(datasets, "dataset")


def column_report(warehouse: TableStore) -> DataFrame:
    """Return the row count and the sum of each numeric column for every stored dataset."""
    return compute_column_totals(
        {name: warehouse.read(name) for name in DATA_SETS}, "dataset"
    )
