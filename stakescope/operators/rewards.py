"""Daily voting reward aggregates per validator, and the summaries derived from them.

Reward events are partially aggregated before the shuffle, so even a skewed key with a third of all
events reduces to one row per day. Most operators take these daily rows, named ``totals``
throughout, in which a validator's row count is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lead,
    percentile_approx,
    unix_date,
    zeroifnull,
)

from stakescope.functions.amounts import exact_sum, ratio, to_sol
from stakescope.settings import DAYS_PER_MONTH, OperatingCosts


def daily_totals(staged_rewards: DataFrame) -> DataFrame:
    """Aggregate staged rewards by ``pubkey`` and ``reward_date`` into an exact ``lamports`` sum.

    ``reward_events`` counts all rows; ``paid_events`` counts rows with a non-null amount.
    """
    return staged_rewards.groupBy("pubkey", "reward_date").agg(
        expr("count(*) AS reward_events"),
        expr("count(lamports) AS paid_events"),
        exact_sum("lamports").alias("lamports"),
    )


def mean_sol(lamports_col: str, count_col: str) -> Column:
    """Divide a lamport total by a count and convert the result to SOL."""
    return to_sol(ratio(col(lamports_col), col(count_col)))


def daily_rewards(totals: DataFrame) -> DataFrame:
    """Return the reward count, and the total and mean reward in SOL, per validator and day."""
    return totals.select(
        "pubkey",
        "reward_date",
        "reward_events",
        to_sol("lamports").alias("total_reward_sol"),
        mean_sol("lamports", "paid_events").alias("avg_reward_sol"),
    )


def _lifetime_aggregates() -> list[Column]:
    return [
        expr("count(reward_date) AS active_days"),
        expr("count(lamports) AS paid_days"),
        expr("sum(lamports) AS lamports"),
    ]


def aggregate_lifetime_totals(totals: DataFrame) -> DataFrame:
    """Aggregate daily totals into ``active_days``, ``paid_days`` and ``lamports`` per validator.

    ``paid_days`` counts rows with a non-null amount, including one with a null date. It is the
    denominator of every "daily" mean, so those means are per rewarded day and overstate the income
    of validators that are rarely paid; see ``economics.calendar_day_profitability``.
    """
    return totals.groupBy("pubkey").agg(*_lifetime_aggregates())


def aggregate_lifetime_totals_from_events(events: DataFrame) -> DataFrame:
    """Compute lifetime totals directly from ``pubkey``, ``reward_date`` and ``lamports`` rows.

    The result matches ``aggregate_lifetime_totals``. Days are encoded as a bitmap in a long, so up
    to 64 days are shuffled as one row. Use this when nothing else needs the daily totals.
    """
    return (
        events.withColumn(
            "day", expr("shiftleft(1L, coalesce(unix_date(reward_date), 0) & 63)")
        )
        .groupBy("pubkey", expr("shiftright(unix_date(reward_date), 6) AS stretch"))
        .agg(
            expr("bit_count(bit_or(if(reward_date IS NULL, 0, day))) AS active_days"),
            expr("bit_count(bit_or(if(lamports IS NULL, 0, day))) AS paid_days"),
            exact_sum("lamports").alias("lamports"),
        )
        .groupBy("pubkey")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("active_days", "paid_days", "lamports")
            ]
        )
    )


def summarize_validators(totals: DataFrame) -> DataFrame:
    """Summarize each validator's active days, earnings, daily min/max, and first and last date."""
    lifetime_stats = totals.groupBy("pubkey").agg(
        *_lifetime_aggregates(),
        to_sol(F.min("lamports")).alias("min_daily_reward_sol"),
        to_sol(F.max("lamports")).alias("max_daily_reward_sol"),
        expr("min(reward_date) AS first_seen"),
        expr("max(reward_date) AS last_seen"),
    )
    return lifetime_stats.select(
        "pubkey",
        "active_days",
        to_sol("lamports").alias("total_earned_sol"),
        mean_sol("lamports", "paid_days").alias("avg_daily_reward_sol"),
        "min_daily_reward_sol",
        "max_daily_reward_sol",
        "first_seen",
        "last_seen",
    )


def compute_daily_network_stats(totals: DataFrame) -> DataFrame:
    """Compute the validator count, total and mean reward, and approximate quartiles per day.

    ``concentration.reward_inequality`` computes exact quartiles but requires a second pass.
    """
    daily_stats = totals.groupBy("reward_date").agg(
        expr("count(*) AS active_validators"),
        expr("count(lamports) AS paid_validators"),
        expr("sum(lamports) AS lamports"),
        percentile_approx(to_sol("lamports"), [0.25, 0.5, 0.75]).alias("quartiles"),
    )
    return daily_stats.select(
        "reward_date",
        "active_validators",
        to_sol("lamports").alias("total_network_rewards_sol"),
        mean_sol("lamports", "paid_validators").alias("avg_validator_reward_sol"),
        expr("quartiles[1] AS median_validator_reward_sol"),
        expr("quartiles[0] AS p25_validator_reward_sol"),
        expr("quartiles[2] AS p75_validator_reward_sol"),
    )


def validator_count_history(totals: DataFrame) -> DataFrame:
    """Count rewarded validators per day."""
    return (
        totals.filter("reward_date IS NOT NULL")
        .groupBy("reward_date")
        .count()
        .toDF("day", "validators")
    )


def compute_rolling_rewards(
    totals: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Compute rolling reward sums over 7 and 30 calendar days for each validator and date."""
    validator_window = Window.partitionBy("pubkey").orderBy("day_number")

    def rolling_total(aggregate: Column, days: int) -> Column:
        # Subtracting two running totals is O(1) per row; a sliding frame re-aggregates every row in it.
        running_total = aggregate.over(
            validator_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        prior_total = aggregate.over(
            validator_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return running_total - zeroifnull(prior_total)

    rolling_totals = totals.withColumn(
        "day_number", unix_date("reward_date")
    ).withColumns(
        {
            "week": rolling_total(F.sum("lamports"), 7),
            "month": rolling_total(F.sum("lamports"), DAYS_PER_MONTH),
            "rewarded_days_30d": rolling_total(count("lamports"), DAYS_PER_MONTH),
        }
    )
    return rolling_totals.select(
        "pubkey",
        "reward_date",
        to_sol("lamports").alias("total_reward_sol"),
        to_sol("week").alias("sum_7d_sol"),
        to_sol("month").alias("sum_30d_sol"),
        "rewarded_days_30d",
        to_sol(col("month") - DAYS_PER_MONTH * costs.vote_lamports).alias(
            "net_30d_sol"
        ),
    )


def find_unprofitable_streaks(
    totals: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Find each validator's streaks of consecutive rewarded days that earn less than the vote cost.

    Only a day that covers the cost ends a streak; days without rewards are ignored.
    """
    validator_window = Window.partitionBy("pubkey").orderBy("reward_date")
    return (
        totals.withColumn("shortfall", costs.vote_lamports - col("lamports"))
        .withColumns(
            {
                "covering_days_so_far": expr("count_if(shortfall <= 0)").over(
                    validator_window
                ),
                "is_last_day": isnull(lead("reward_date").over(validator_window)),
            }
        )
        .filter("shortfall > 0")
        .groupBy("pubkey", "covering_days_so_far")
        .agg(
            expr("min(reward_date) AS start_date"),
            expr("max(reward_date) AS end_date"),
            expr("count(*) AS rewarded_days"),
            to_sol(F.sum("shortfall")).alias("shortfall_sol"),
            expr("bool_or(is_last_day) AS ongoing"),
        )
        .drop("covering_days_so_far")
    )
