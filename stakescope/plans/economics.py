"""Queries on whether voting rewards cover a validator's costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from stakescope.operators import economics, staging
from stakescope.plans.shared import (
    load_complete_daily_totals,
    load_lifetime_totals,
    prices,
    totals,
)
from stakescope.sources.landed import LandingReader


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw SOL prices with date strings parsed into dates."""
    return prices(LandingReader(spark, data_dir))


def validator_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validator's profit after vote costs and its breakeven SOL price for hardware."""
    return economics.compute_validator_profitability(
        load_lifetime_totals(LandingReader(spark, data_dir))
    )


def validator_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net income, return on stake and USD value for the latest snapshot.

    Rows are sorted by stake in descending order.
    """
    reader = LandingReader(spark, data_dir)
    snapshot = staging.get_latest_snapshot(reader.snapshots)
    mart = economics.validator_economics(
        snapshot, load_lifetime_totals(reader), prices(reader)
    )
    # Break ties by partition ID so that a skewed sort key is spread across several tasks.
    return mart.orderBy(
        desc("activated_stake_sol"), "vote_pubkey", spark_partition_id()
    )


def daily_reward_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each validator's daily rewards at that day's price and flag vote cost coverage."""
    reader = LandingReader(spark, data_dir)
    priced_totals = economics.with_daily_value(
        load_complete_daily_totals(reader), prices(reader)
    )
    return priced_totals.drop("paid_events", "lamports")


def network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily network risk by the share of validators covering vote and hardware costs."""
    reader = LandingReader(spark, data_dir)
    return economics.network_risk(totals(reader), prices(reader)).orderBy("reward_date")


def network_risk_carried_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily network risk using forward-filled prices."""
    reader = LandingReader(spark, data_dir)
    return economics.compute_network_risk_forward_filled(
        load_complete_daily_totals(reader), prices(reader)
    )


def calendar_day_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validator's net income in SOL and USD, charging vote costs per calendar day."""
    reader = LandingReader(spark, data_dir)
    return economics.calendar_day_profitability(
        load_complete_daily_totals(reader), prices(reader)
    )


def breakeven_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stake needed to cover the vote cost, per commission rate."""
    reader = LandingReader(spark, data_dir)
    snapshot = staging.get_latest_snapshot(reader.snapshots)
    return economics.estimate_breakeven_stake(snapshot, load_lifetime_totals(reader))
