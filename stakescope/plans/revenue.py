"""Queries on active validators' revenue from voting rewards, block fees and MEV."""

from pyspark.sql import DataFrame, SparkSession

from stakescope.jobs.report import BLOCK_FEE_RATES, VOTING_RATES
from stakescope.operators import revenue
from stakescope.plans.shared import load_validator_revenue, load_lifetime_totals, prices
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import Workspace


def daily_block_fees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return each leader's mean daily block fees over the days it produced blocks."""
    rates_df = revenue.compute_block_fee_rates(LandingReader(spark, data_dir).blocks)
    published_df = Workspace(spark, output).warehouse.publish(BLOCK_FEE_RATES, rates_df)
    return published_df.select("pubkey", "daily_block_fees")


def daily_voting_rewards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return each validator's mean daily voting reward over days with rewards."""
    rates_df = revenue.voting_rates(
        load_lifetime_totals(LandingReader(spark, data_dir))
    )
    published_df = Workspace(spark, output).warehouse.publish(VOTING_RATES, rates_df)
    return published_df.select("pubkey", "daily_voting_rewards")


def daily_mev(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return each account's MEV over completed epochs, in SOL per day."""
    return revenue.compute_mev_rates(LandingReader(spark, data_dir).mev, scope)


def validator_revenue(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return each active validator's daily revenue from voting rewards, block fees and MEV."""
    return revenue.select_sol_columns(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    )


def headline_metrics(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return the number of active validators covering the vote cost, and the latest SOL price."""
    reader = LandingReader(spark, data_dir)
    return revenue.headline_metrics(
        load_validator_revenue(reader, scope), prices(reader)
    )


def net_revenue_curve(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Rank all active validators by daily revenue net of the vote cost."""
    return revenue.net_revenue_curve(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    ).orderBy("rank")


def vote_cost_sweep(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count the profitable validators at each daily vote cost from 0 to 1.1 SOL."""
    reader = LandingReader(spark, data_dir)
    return revenue.vote_cost_sweep(
        load_validator_revenue(reader, scope), prices(reader)
    )


def full_cost_profitability(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return each active validator's monthly profit and break-even price, using all revenue."""
    reader = LandingReader(spark, data_dir)
    return revenue.compute_full_cost_profitability(
        load_validator_revenue(reader, scope), prices(reader)
    )


def revenue_by_tier(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return the mean of each of the four revenue streams per stake tier."""
    return revenue.revenue_by_tier(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    ).orderBy("tier")


def revenue_mix(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return each stream's share of revenue per tier, ordered by ascending total revenue."""
    tier_revenue_df = revenue.revenue_by_tier(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    )
    return revenue.revenue_mix(tier_revenue_df).orderBy("total")


def earnings_gap(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return the revenue gap between the top earners and all other validators."""
    return revenue.earnings_gap(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    )
