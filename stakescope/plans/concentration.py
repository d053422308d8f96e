"""Queries on the concentration of rewards, stake, block production and MEV."""

from pyspark.sql import DataFrame, SparkSession

from stakescope.operators import concentration, ownership, rewards, staging
from stakescope.plans.shared import load_complete_daily_totals, totals
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader


def reward_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily top 10, 50 and 100 reward shares and the Nakamoto coefficient."""
    mart = concentration.reward_concentration(totals(LandingReader(spark, data_dir)))
    return mart.orderBy("reward_date")


def nakamoto_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Nakamoto coefficient, excluding days with implausibly many validators."""
    mart = concentration.reward_concentration(
        totals(LandingReader(spark, data_dir)), top_counts=()
    )
    return concentration.nakamoto_series(mart).orderBy("reward_date")


def reward_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the last month's rewards by rank band: top 10, 11-50, 51-100 and the rest."""
    recent_rewards = staging.stage_recent_rewards(
        LandingReader(spark, data_dir).rewards, concentration.FLOW_DAYS
    )
    mart = concentration.reward_concentration(
        rewards.daily_totals(recent_rewards), share=None
    )
    return concentration.reward_flow(mart)


def rank_daily_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank validators by reward within each day, with the cumulative share of daily rewards."""
    return concentration.rank_daily_rewards(totals(LandingReader(spark, data_dir)))


def reward_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact reward quartiles and the Gini coefficient per day."""
    return concentration.reward_inequality(
        load_complete_daily_totals(LandingReader(spark, data_dir))
    )


def operator_reward_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Nakamoto coefficient both by operator and by vote key."""
    reader = LandingReader(spark, data_dir)
    return ownership.compute_operator_reward_concentration(
        load_complete_daily_totals(reader), reader.snapshots
    )


def stake_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-N stake shares and the Nakamoto coefficient per snapshot date."""
    return concentration.stake_concentration(LandingReader(spark, data_dir).snapshots)


def superminority_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the largest validators that together hold 33% of the stake, per snapshot date."""
    return concentration.superminority_members(LandingReader(spark, data_dir).snapshots)


def weekly_leader_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block production concentration per week."""
    return concentration.weekly_leader_concentration(
        LandingReader(spark, data_dir).blocks
    )


def block_share_bands(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute the share of recent blocks produced by each leader rank band."""
    bands = concentration.block_share_bands(
        LandingReader(spark, data_dir).blocks, scope
    )
    return bands.orderBy("band_order")


def mev_share_bands(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute the share of MEV earned by each validator rank band."""
    return concentration.mev_share_bands(
        LandingReader(spark, data_dir).mev, scope
    ).orderBy("band_order")


def block_vs_mev_share(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compare the top leaders' share of blocks with the top validators' share of MEV."""
    reader = LandingReader(spark, data_dir)
    return concentration.block_vs_mev_share(reader.blocks, reader.mev, scope)
