"""Classify numeric values by the highest threshold they meet."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from stakescope.settings import LAMPORTS_PER_SOL, OperatingCosts

# Earnings tiers from highest to lowest, and the minimum mean daily SOL for the first two.
# The minimum for the third tier is the vote cost.
EARNINGS_TIERS = ("whale", "medium", "small_profitable", "underwater")
WHALE_SOL = 10
MEDIUM_SOL = 2

# Minimum percentage of fully profitable validators for each risk level.
RISK_LEVELS = ((80, "low_risk"), (50, "moderate_risk"), (30, "high_risk"))

# Minimum Nakamoto coefficient for each decentralization status.
DECENTRALIZATION_LEVELS = ((30, "healthy"), (20, "moderate"), (10, "concerning"))


def label_by_threshold(
    value: Column, levels: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first threshold ``value`` meets; nulls also get ``default``."""
    label = lit(default)
    for threshold, name in reversed(levels):
        label = when(value >= threshold, name).otherwise(label)
    return label


def earnings_tier(mean_lamports: Column, costs: OperatingCosts) -> Column:
    """Classify a validator by its mean voting reward per day with rewards."""
    thresholds = (
        WHALE_SOL * LAMPORTS_PER_SOL,
        MEDIUM_SOL * LAMPORTS_PER_SOL,
        costs.vote_lamports,
    )
    return label_by_threshold(
        mean_lamports, list(zip(thresholds, EARNINGS_TIERS)), EARNINGS_TIERS[-1]
    )


def risk_level(percent_profitable: Column) -> Column:
    """Classify a day by the percentage of validators that cover all their costs."""
    return label_by_threshold(percent_profitable, RISK_LEVELS, "critical_risk")


def decentralization_status(nakamoto_coefficient: Column) -> Column:
    """Classify a day by its Nakamoto coefficient."""
    return label_by_threshold(nakamoto_coefficient, DECENTRALIZATION_LEVELS, "critical")
