"""Profitability of voting rewards against operating costs, per validator and per day.

Earning exactly the vote cost *covers* it but is not a *profit*. Both comparisons are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from stakescope.functions.amounts import (
    PRICE_TYPE,
    exact_mean,
    ratio,
    rounded_percent,
    rounded_ratio,
    to_sol,
)
from stakescope.functions.labels import earnings_tier, risk_level
from stakescope.operators.joins import lookup
from stakescope.operators.periods import join_as_of, broadcast_calendar, calendar_window
from stakescope.operators.prices import aggregate_daily_prices, get_latest_price
from stakescope.operators.rewards import mean_sol
from stakescope.settings import (
    DAYS_PER_MONTH,
    DAYS_PER_YEAR,
    LAMPORTS_PER_SOL,
    OperatingCosts,
)


def _with_surplus(lifetime_totals: DataFrame, costs: OperatingCosts) -> DataFrame:
    """Add ``surplus`` (lamports net of the vote cost for each paid day) and earnings in SOL."""
    surplus = col("lamports") - col("paid_days") * costs.vote_lamports
    return lifetime_totals.withColumn("surplus", surplus).withColumns(
        {
            "total_earned_sol": to_sol("lamports"),
            "avg_daily_reward_sol": mean_sol("lamports", "paid_days"),
            "net_daily_sol": mean_sol("surplus", "paid_days"),
        }
    )


def _join_lifetime_earnings(
    snapshot: DataFrame, lifetime_totals: DataFrame, costs: OperatingCosts
) -> DataFrame:
    """Left-join lifetime totals to the snapshot, defaulting to 0 lamports over one paid day."""
    earnings = lifetime_totals.selectExpr(
        "pubkey AS vote_pubkey", "active_days", "paid_days", "lamports"
    )
    joined_df = lookup(snapshot, earnings, "vote_pubkey").withColumns(
        {
            "active_days": zeroifnull("active_days"),
            "paid_days": greatest("paid_days", lit(1)),
            "lamports": zeroifnull("lamports"),
        }
    )
    return _with_surplus(joined_df, costs)


def compute_validator_profitability(
    lifetime_totals: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Compute each validator's income net of vote costs and break-even SOL prices for hardware."""

    def breakeven_price(hardware_usd: int) -> Column:
        scaled_hardware_cost = col("paid_days") * (hardware_usd * LAMPORTS_PER_SOL)
        price = rounded_ratio(scaled_hardware_cost, col("surplus") * DAYS_PER_MONTH, 2)
        return when(expr("surplus > 0"), price)

    return _with_surplus(lifetime_totals, costs).select(
        "pubkey",
        "active_days",
        "total_earned_sol",
        "avg_daily_reward_sol",
        lit(float(costs.vote_sol)).alias("daily_vote_cost_sol"),
        expr("net_daily_sol AS net_daily_sol_after_votes"),
        expr(f"net_daily_sol * {DAYS_PER_MONTH} AS net_monthly_sol"),
        breakeven_price(costs.low_hardware_usd).alias("breakeven_sol_price_low_cost"),
        breakeven_price(costs.mid_hardware_usd).alias("breakeven_sol_price_mid_cost"),
        breakeven_price(costs.high_hardware_usd).alias("breakeven_sol_price_high_cost"),
        expr("if(surplus > 0, 'profitable_in_sol', 'unprofitable_in_sol')").alias(
            "sol_profitability_status"
        ),
        earnings_tier(exact_mean(col("lamports"), col("paid_days")), costs).alias(
            "validator_tier"
        ),
    )


def validator_economics(
    snapshot: DataFrame,
    lifetime_totals: DataFrame,
    prices: DataFrame,
    costs: OperatingCosts = OperatingCosts(),
) -> DataFrame:
    """Compute net voting income, return on stake and daily USD value for each snapshot row.

    Includes voting rewards only; ``revenue.compute_validator_revenue`` adds block fees and MEV.
    """
    stake_days = (
        col("activated_stake_sol").cast(PRICE_TYPE)
        * col("paid_days")
        * LAMPORTS_PER_SOL
    )
    annual_return = rounded_ratio(col("surplus") * (100 * DAYS_PER_YEAR), stake_days, 4)
    return _join_lifetime_earnings(snapshot, lifetime_totals, costs).select(
        "vote_pubkey",
        "activated_stake_sol",
        "commission",
        "status",
        "active_days",
        "total_earned_sol",
        "avg_daily_reward_sol",
        "net_daily_sol",
        expr(f"net_daily_sol * {DAYS_PER_MONTH} AS net_monthly_sol"),
        expr(f"net_daily_sol * {DAYS_PER_YEAR} AS net_annual_sol"),
        when(expr("activated_stake_sol > 0"), annual_return).alias("annual_return_pct"),
        (col("net_daily_sol") * get_latest_price(prices)).alias("net_daily_usd"),
        expr("if(surplus > 0, 'profitable', 'unprofitable') AS profitability_status"),
    )


def estimate_breakeven_stake(
    snapshot: DataFrame,
    lifetime_totals: DataFrame,
    costs: OperatingCosts = OperatingCosts(),
) -> DataFrame:
    """Estimate the stake at which voting rewards cover the vote cost, per commission rate."""
    staked_validators = snapshot.filter(
        "status = 'current' AND activated_stake_sol > 0"
        " AND vote_pubkey IS NOT NULL AND commission IS NOT NULL"
    )
    commission_stats = (
        _join_lifetime_earnings(staked_validators, lifetime_totals, costs)
        .groupBy("commission")
        .agg(
            expr("count(*) AS validators"),
            expr("sum(avg_daily_reward_sol) / sum(activated_stake_sol) AS daily_yield"),
            expr("count_if(surplus < 0) AS underwater"),
        )
    )
    breakeven_stake = ratio(lit(costs.vote_sol), col("daily_yield"))
    return commission_stats.select(
        "commission",
        "validators",
        "daily_yield",
        when(expr("daily_yield > 0"), breakeven_stake).alias("breakeven_stake_sol"),
        "underwater",
    )


def _count_cost_coverage(
    priced_totals: DataFrame, costs: OperatingCosts, *group_keys: str
) -> DataFrame:
    """Count validators per group: all, those covering vote costs, and those covering hardware too."""
    surplus = col("lamports") - costs.vote_lamports
    monthly_value = surplus * DAYS_PER_MONTH * col("exact_price")
    covers_hardware = monthly_value >= costs.mid_hardware_usd * LAMPORTS_PER_SOL
    return priced_totals.groupBy(*group_keys).agg(
        expr("count(*) AS total_validators"),
        count_if(surplus >= 0).alias("validators_covering_votes"),
        count_if(covers_hardware).alias("validators_fully_profitable"),
    )


def _with_exact_price(prices: DataFrame) -> DataFrame:
    return prices.withColumn("exact_price", col("sol_price_usd").cast(PRICE_TYPE))


def _with_risk_level(counts: DataFrame) -> DataFrame:
    profitable_pct = rounded_percent(
        col("validators_fully_profitable"), col("total_validators")
    )
    level = when(
        isnotnull("pct_fully_profitable"), risk_level(col("pct_fully_profitable"))
    )
    return counts.withColumn("pct_fully_profitable", profitable_pct).withColumn(
        "network_risk_level", level
    )


def network_risk(
    daily_totals: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Classify daily risk by the share of validators whose rewards cover vote and hardware costs.

    Prices are not deduplicated or filled. A day with no price is rated critical, a day with two
    distinct prices yields two rows, and duplicate price rows multiply both cost coverage counts.
    ``compute_network_risk_forward_filled`` avoids these effects.
    """
    price_counts = prices.groupBy("price_date", "sol_price_usd").count()
    price_counts = _with_exact_price(
        price_counts.toDF("reward_date", "sol_price_usd", "copies")
    )
    priced_totals = daily_totals.join(price_counts, "reward_date", "left")
    counts = _count_cost_coverage(
        priced_totals, costs, "reward_date", "sol_price_usd", "copies"
    )
    covering_count = expr("validators_covering_votes * coalesce(copies, 1)")
    underwater_count = col("total_validators") - covering_count
    return _with_risk_level(
        counts.select(
            "reward_date",
            "sol_price_usd",
            "total_validators",
            covering_count.alias("validators_covering_votes"),
            underwater_count.alias("validators_underwater_votes"),
            rounded_percent(underwater_count, col("total_validators")).alias(
                "pct_underwater_votes"
            ),
            expr("validators_fully_profitable * coalesce(copies, 1)").alias(
                "validators_fully_profitable"
            ),
        )
    )


def compute_network_risk_forward_filled(
    daily_totals: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Classify daily risk using forward-filled prices; the level is null before the first price."""
    daily_prices = _with_exact_price(aggregate_daily_prices(prices))
    priced_totals = join_as_of(daily_totals, "reward_date", daily_prices, "price_date")
    counts = _count_cost_coverage(
        priced_totals, costs, "reward_date", "price_date", "sol_price_usd"
    )
    profitable_count = when(isnotnull("price_date"), col("validators_fully_profitable"))
    return _with_risk_level(
        counts.withColumn("validators_fully_profitable", profitable_count)
    )


def with_daily_value(
    daily_totals: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Add the reward in SOL, a vote cost coverage flag, and the USD value at that day's price."""
    daily_prices = aggregate_daily_prices(prices).withColumnRenamed(
        "price_date", "reward_date"
    )
    return daily_totals.join(
        broadcast_calendar(daily_prices), "reward_date", "left"
    ).select(
        *daily_totals.columns,
        to_sol("lamports").alias("total_reward_sol"),
        (col("lamports") >= costs.vote_lamports).alias("covers_vote_cost"),
        (to_sol("lamports") * col("sol_price_usd")).alias("reward_usd"),
    )


def calendar_day_profitability(
    daily_totals: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Compute net income, charging the vote cost daily from a validator's first to last reward.

    Prices are forward-filled. A prefix sum of daily prices gives the cost of any date range from
    its endpoints, which avoids generating rows for days without rewards.
    """
    date_window = calendar_window("price_date")
    daily_prices = (
        _with_exact_price(aggregate_daily_prices(prices))
        .withColumn(
            "days_in_force",
            datediff(lead("price_date").over(date_window), "price_date"),
        )
        .withColumn(
            "earlier_prices",
            expr("sum(exact_price * days_in_force)").over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    price_prefix_sum = expr(
        "coalesce(earlier_prices, 0) + exact_price * datediff(reward_date, price_date)"
    )
    validator_totals = (
        join_as_of(daily_totals, "reward_date", daily_prices, "price_date")
        .withColumn("prices_before_day", price_prefix_sum)
        .groupBy("pubkey")
        .agg(
            expr("count(*) AS rewarded_days"),
            expr(
                "bigint(datediff(max(reward_date), min(reward_date)) + 1) AS calendar_days"
            ),
            expr("sum(lamports) AS lamports"),
            expr("sum(lamports * exact_price) AS valued_lamports"),
            expr(
                "max_by(prices_before_day + exact_price, reward_date)"
                " - coalesce(min_by(prices_before_day, reward_date), 0) AS summed_prices"
            ),
        )
    )
    vote_cost = costs.vote_lamports
    return validator_totals.select(
        "pubkey",
        "rewarded_days",
        "calendar_days",
        to_sol("lamports").alias("earned_sol"),
        to_sol(expr(f"lamports - {vote_cost} * calendar_days")).alias("net_sol"),
        to_sol(expr(f"valued_lamports - {vote_cost} * summed_prices")).alias("net_usd"),
        expr(
            f"lamports > {vote_cost} * rewarded_days AND lamports <= {vote_cost} * calendar_days"
        ).alias("overstated"),
    )
