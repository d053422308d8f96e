"""Voting reward queries: staging, daily totals, summaries and cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakescope.functions.dates import day_start, next_month
from stakescope.jobs.report import VALIDATOR_COUNTS
from stakescope.operators import cohorts, rewards, staging
from stakescope.plans.shared import load_complete_daily_totals, totals
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import Workspace


def stage_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voting rewards with a non-null pubkey, adding SOL amounts and the reward date."""
    return staging.stage_rewards(LandingReader(spark, data_dir).rewards)


def validator_daily_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voting rewards by validator and day."""
    return rewards.daily_rewards(totals(LandingReader(spark, data_dir)))


def validator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each validator's active days, earnings, daily min/max and first/last dates."""
    return rewards.summarize_validators(totals(LandingReader(spark, data_dir)))


def daily_network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rewarded validator counts, total and mean reward, and approximate quartiles."""
    return rewards.compute_daily_network_stats(totals(LandingReader(spark, data_dir)))


def validator_count_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full history of daily rewarded validator counts and return the stored table."""
    counts_df = rewards.validator_count_history(totals(LandingReader(spark, data_dir)))
    return (
        Workspace(spark, output)
        .warehouse.publish(VALIDATOR_COUNTS, counts_df)
        .orderBy("day")
    )


def rolling_validator_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day rewards per validator, plus 30-day net of vote costs."""
    return rewards.compute_rolling_rewards(
        load_complete_daily_totals(LandingReader(spark, data_dir))
    )


def underwater_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each validator's streaks of consecutive rewarded days earning below the vote cost."""
    return rewards.find_unprofitable_streaks(
        load_complete_daily_totals(LandingReader(spark, data_dir))
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month validator transitions between earnings tiers."""
    return cohorts.tier_transitions(
        load_complete_daily_totals(LandingReader(spark, data_dir))
    )


def survival_by_earnings_tier(
    spark: SparkSession, data_dir: str, month: date = date(2026, 1, 1)
) -> DataFrame:
    """Count the validators in a monthly cohort still voting at each later snapshot, by tier."""
    reader = LandingReader(spark, data_dir)
    next_month_start = next_month(month)
    month_rewards_df = staging.filter_by_time_range(
        reader.rewards, day_start(month), day_start(next_month_start)
    )
    cohort_df = rewards.daily_totals(staging.stage_complete_rewards(month_rewards_df))
    return cohorts.survival_by_tier(cohort_df, reader.snapshots, since=next_month_start)
