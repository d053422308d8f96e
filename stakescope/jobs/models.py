"""Build six views and four materialized marts from the raw tables."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stakescope.operators import concentration, economics, rewards, staging
from stakescope.operators.quality import count_rows_and_keys, run_not_null_checks
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.settings import OperatingCosts
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import TableStore

# Model name -> entity key column, in dependency order.
VIEW_KEYS = {
    "stg_block_rewards": "pubkey",
    "stg_blocks": "slot",
    "stg_sol_price": "price_date",
    "int_validator_daily_rewards": "pubkey",
    "int_validator_summary": "pubkey",
    "int_daily_network_stats": "reward_date",
}
MART_KEYS = {
    "fct_validator_profitability": "pubkey",
    "fct_validator_economics": "vote_pubkey",
    "fct_network_risk": "reward_date",
    "fct_reward_concentration": "reward_date",
}

Models = dict[str, DataFrame]


@dataclass(frozen=True)
class RawTables:
    """The four source tables for the models."""

    rewards: DataFrame
    blocks: DataFrame
    prices: DataFrame
    snapshots: DataFrame

    @classmethod
    def of(cls, landed: LandingReader) -> "RawTables":
        return cls(landed.rewards, landed.blocks, landed.prices, landed.snapshots)


def publish_views(raw: RawTables) -> Models:
    """Register the staging and intermediate models as temp views without materializing them."""
    staged_df = staging.stage_rewards(raw.rewards)
    totals_df = rewards.daily_totals(staged_df)
    return _register_temp_views(
        {
            "stg_block_rewards": staged_df,
            "stg_blocks": staging.stage_blocks(raw.blocks),
            "stg_sol_price": staging.stage_prices(raw.prices),
            "int_validator_daily_rewards": rewards.daily_rewards(totals_df),
            "int_validator_summary": rewards.summarize_validators(totals_df),
            "int_daily_network_stats": rewards.compute_daily_network_stats(totals_df),
        }
    )


def compute_shared_totals(raw_rewards: DataFrame) -> DataFrame:
    """Checkpoint the daily totals so that all marts share a single scan of the reward events."""
    totals_df = rewards.daily_totals(staging.stage_rewards(raw_rewards))
    return checkpoint(totals_df.select("pubkey", "reward_date", "lamports"))


def build_reward_marts(
    totals_df: DataFrame,
    raw_prices: DataFrame,
    costs: OperatingCosts = OperatingCosts(),
) -> Models:
    """Return the three marts that depend only on rewards and prices."""
    lifetime_df = rewards.aggregate_lifetime_totals(totals_df)
    prices_df = staging.stage_prices(raw_prices)
    return {
        "fct_validator_profitability": economics.compute_validator_profitability(
            lifetime_df, costs
        ),
        "fct_network_risk": economics.network_risk(totals_df, prices_df, costs),
        "fct_reward_concentration": concentration.reward_concentration(totals_df),
    }


def rebuild_marts(
    raw: RawTables, warehouse: TableStore, costs: OperatingCosts = OperatingCosts()
) -> dict[str, int]:
    """Overwrite the four mart tables and return their row counts."""
    totals_df = compute_shared_totals(raw.rewards)
    marts = build_reward_marts(totals_df, raw.prices, costs)
    marts["fct_validator_economics"] = economics.validator_economics(
        staging.get_latest_snapshot(raw.snapshots),
        rewards.aggregate_lifetime_totals(totals_df),
        staging.stage_prices(raw.prices),
        costs,
    )
    write_tasks = [partial(warehouse.replace, name, df) for name, df in marts.items()]
    return dict(zip(marts, run_concurrently(warehouse.spark, *write_tasks)))


def register_marts(warehouse: TableStore) -> Models:
    """Register the mart tables as temp views with the same names."""
    return _register_temp_views({name: warehouse.read(name) for name in MART_KEYS})


def build(
    raw: RawTables, warehouse: TableStore, costs: OperatingCosts = OperatingCosts()
) -> Models:
    """Publish all ten models and return the published DataFrames by name."""
    views = publish_views(raw)
    rebuild_marts(raw, warehouse, costs)
    return views | register_marts(warehouse)


def summarize_models(models: Models) -> DataFrame:
    """Return the materialization type, row count and distinct key count of each model."""
    key_cols = VIEW_KEYS | MART_KEYS
    materialization = when(col("model").isin(*VIEW_KEYS), "view").otherwise("table")
    counts_df = count_rows_and_keys(
        {name: (df, key_cols[name]) for name, df in models.items()}
    )
    return counts_df.select(
        "model", materialization.alias("kind"), "row_count", "distinct_keys"
    )


def check_keys(marts: Models) -> DataFrame:
    """Run a not-null check on the key column of each given mart."""
    return run_not_null_checks(
        {name: (df, MART_KEYS[name]) for name, df in marts.items()}
    )


def _register_temp_views(models: Models) -> Models:
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models
