"""Approximate and ML queries, whose results are checked against bounds, not exact values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakescope.learning import (
    block_fees,
    exit_risk,
    forecast,
    hidden_operators,
    segments,
)
from stakescope.operators import estimates, staging
from stakescope.plans.shared import load_complete_daily_totals, load_validator_revenue
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import Workspace

DAILY_SKETCHES = "daily_validator_sketches"


def approx_rolling_active_validators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct rewarded validators over 1, 7 and 30 days from stored daily sketches."""
    staged_df = staging.stage_rewards(LandingReader(spark, data_dir).rewards)
    sketches_df = estimates.daily_validator_sketches(staged_df)
    return estimates.estimate_rolling_active_validators(
        Workspace(spark, output).warehouse.publish(DAILY_SKETCHES, sketches_df)
    )


def approx_block_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of fees per block, daily and overall."""
    return estimates.estimate_block_fee_quantiles(LandingReader(spark, data_dir).blocks)


def approx_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the validators that earn at least 0.1% of all voting rewards."""
    return estimates.find_top_earners(
        staging.stage_rewards(LandingReader(spark, data_dir).rewards)
    )


def approx_nakamoto_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily Nakamoto coefficient from a histogram, for high-cardinality days."""
    return estimates.estimate_nakamoto_coefficient(
        load_complete_daily_totals(LandingReader(spark, data_dir))
    )


def exit_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 3, 5)
) -> DataFrame:
    """Return each active validator's four-week exit probability and the actual outcome."""
    return exit_risk.score_exit_risk(LandingReader(spark, data_dir).snapshots, as_of)


def validator_segments(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Cluster active validators into four segments by stake and revenue sources."""
    return segments.segment_validators(
        load_validator_revenue(LandingReader(spark, data_dir), scope)
    )


def block_fee_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 3, 1)
) -> DataFrame:
    """Train on blocks before ``train_before``; return actual and predicted fees for the rest."""
    return block_fees.score_block_fees(
        LandingReader(spark, data_dir).blocks, train_before
    )


def validator_reward_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2026, 3, 1)
) -> DataFrame:
    """Return each validator's forecast and actual voting rewards for a month."""
    staged_df = staging.stage_complete_rewards(LandingReader(spark, data_dir).rewards)
    return forecast.forecast_month(staged_df, month)


def hidden_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group validators that share no node key but whose activity is correlated beyond chance."""
    reader = LandingReader(spark, data_dir)
    return hidden_operators.find_hidden_operator_groups(
        reader.snapshots, reader.rewards, reader.mev, reader.table("validator_polls")
    )
