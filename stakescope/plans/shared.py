"""Common loading and staging steps shared across queries."""

from pyspark.sql import DataFrame

from stakescope.operators import revenue, rewards, staging
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader


def totals(reader: LandingReader) -> DataFrame:
    """Load daily totals of all voting rewards; null dates form one extra group per validator."""
    return rewards.daily_totals(staging.stage_rewards(reader.rewards))


def load_complete_daily_totals(reader: LandingReader) -> DataFrame:
    """Load daily totals of voting rewards with a non-null timestamp and amount."""
    return rewards.daily_totals(staging.stage_complete_rewards(reader.rewards))


def load_lifetime_totals(reader: LandingReader) -> DataFrame:
    """Load lifetime voting reward totals, one row per validator."""
    return rewards.aggregate_lifetime_totals_from_events(
        staging.stage_rewards(reader.rewards)
    )


def prices(reader: LandingReader) -> DataFrame:
    """Load the raw prices and parse their dates."""
    return staging.stage_prices(reader.prices)


def load_validator_revenue(reader: LandingReader, scope: ReportScope) -> DataFrame:
    """Load exact daily revenue per active validator from voting rewards, block fees and MEV."""
    return revenue.compute_validator_revenue(
        staging.active_validators(reader.snapshots, scope.snapshot_date),
        revenue.voting_rates(load_lifetime_totals(reader)),
        revenue.compute_block_fee_rates(reader.blocks),
        revenue.compute_mev_rates(reader.mev, scope),
    )
