"""Daily revenue of active validators from voting, block fees and MEV, and derived reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_if,
    desc,
    expr,
    greatest,
    inline_outer,
    lit,
    substring_index,
    when,
    zeroifnull,
)

from stakescope.functions.amounts import (
    PRICE_TYPE,
    LAMPORTS_TYPE,
    exact_mean,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    rounded_sol,
    to_sol,
)
from stakescope.functions.labels import label_by_threshold
from stakescope.operators.joins import lookup
from stakescope.operators.mev import sum_completed_mev_per_account
from stakescope.operators.prices import get_latest_price
from stakescope.operators.ranking import rank_rows
from stakescope.operators.rewards import aggregate_lifetime_totals_from_events, mean_sol
from stakescope.operators.staging import stage_complete_blocks
from stakescope.settings import (
    DAYS_PER_EPOCH,
    DAYS_PER_MONTH,
    LAMPORTS_PER_SOL,
    OperatingCosts,
    FeeSplit,
    ReportScope,
)

# Revenue tier labels, numbered for sorting, and the minimum stake in SOL for the first two tiers.
TOP_TIER = "1. Top tier (1M+ SOL)"
MID_TIER = "2. Mid tier (100k-1M)"
SMALL_TIER = "3. Small profitable"
UNPROFITABLE_TIER = "4. Underwater"
STAKE_TIER_THRESHOLDS = ((1_000_000, TOP_TIER), (100_000, MID_TIER))

# Daily vote cost scenarios: 0, 0.1, ... 1.1 SOL.
VOTE_COST_SCENARIOS = tuple(Decimal(step) / 10 for step in range(12))

# Minimum denominator, in SOL, when computing shares of a tier's revenue.
MIN_TIER_REVENUE = Decimal("0.001")


def voting_rates(lifetime_totals: DataFrame) -> DataFrame:
    """Return each vote key's mean reward per paid day, with its numerator and denominator."""
    return lifetime_totals.select(
        "pubkey",
        mean_sol("lamports", "paid_days").alias("daily_voting_rewards"),
        expr("lamports AS voting_lamports"),
        expr("paid_days AS voting_days"),
    )


def compute_block_fee_rates(blocks: DataFrame) -> DataFrame:
    """Return each node key's mean fees per day with a block, with its numerator and denominator."""
    fees = stage_complete_blocks(blocks).selectExpr(
        "leader AS pubkey", "block_date AS reward_date", "leader_reward AS lamports"
    )
    return aggregate_lifetime_totals_from_events(fees).select(
        "pubkey",
        mean_sol("lamports", "active_days").alias("daily_block_fees"),
        expr("lamports AS fee_lamports"),
        expr("active_days AS fee_days"),
    )


def compute_mev_rates(mev: DataFrame, scope: ReportScope = ReportScope()) -> DataFrame:
    """Compute each account's mean daily MEV over all completed epochs, including any it missed."""
    num_days = lit(scope.finished_epochs * DAYS_PER_EPOCH)
    return sum_completed_mev_per_account(mev, scope).select(
        "vote_account", rounded_ratio(col("mev_sol"), num_days, 4).alias("daily_mev")
    )


def compute_validator_revenue(
    active_snapshot: DataFrame,
    vote_rates: DataFrame,
    fee_rates: DataFrame,
    mev_rates: DataFrame,
) -> DataFrame:
    """Sum the daily voting, fee and MEV rates per active snapshot row; missing rates default to 0.

    Voting rewards and MEV join on the vote key and fees on the node key, so validators that share
    a node are each credited with its full fees. ``revenue``, ``voting`` and ``fees`` are exact
    lamports per day, used for comparison and ranking; the ``_sol`` columns are for display.
    """
    by_vote_key = vote_rates.selectExpr(
        "pubkey AS vote_pubkey", "voting_lamports", "voting_days"
    ).join(mev_rates.toDF("vote_pubkey", "mev_sol"), "vote_pubkey", "full")
    by_node_key = fee_rates.selectExpr(
        "pubkey AS node_pubkey", "fee_lamports", "fee_days"
    )
    validators = active_snapshot.select(
        "vote_pubkey", "node_pubkey", "activated_stake_sol"
    )
    validators = lookup(
        lookup(validators, by_vote_key, "vote_pubkey"), by_node_key, "node_pubkey"
    )

    amounts = {
        name: zeroifnull(name)
        for name in ("voting_lamports", "fee_lamports", "mev_sol")
    }
    divisors = {name: greatest(name, lit(1)) for name in ("voting_days", "fee_days")}
    validators = validators.withColumns(amounts | divisors).withColumn(
        "tips", (col("mev_sol").cast(PRICE_TYPE) * LAMPORTS_PER_SOL).cast(LAMPORTS_TYPE)
    )
    # Divide once by a common denominator so that rounding cannot make equal revenues differ.
    numerator = expr(
        "voting_lamports * fee_days + fee_lamports * voting_days + tips * voting_days * fee_days"
    )
    revenue = exact_mean(numerator, expr("voting_days * fee_days"))
    return validators.withColumn("revenue", revenue).select(
        "vote_pubkey",
        "node_pubkey",
        "activated_stake_sol",
        mean_sol("voting_lamports", "voting_days").alias("voting_sol"),
        mean_sol("fee_lamports", "fee_days").alias("block_fees_sol"),
        "mev_sol",
        to_sol("revenue").alias("revenue_sol"),
        exact_mean(col("voting_lamports"), col("voting_days")).alias("voting"),
        exact_mean(col("fee_lamports"), col("fee_days")).alias("fees"),
        "tips",
        "revenue",
    )


def select_sol_columns(revenue: DataFrame) -> DataFrame:
    """Keep only the key, stake and SOL columns from ``compute_validator_revenue``."""
    return revenue.drop("voting", "fees", "tips", "revenue")


def headline_metrics(
    revenue: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Count the validators that do and do not cover the vote cost, and add the latest SOL price."""
    return (
        revenue.agg(
            expr("count(*) AS total"),
            expr(f"sum(int(revenue >= {costs.vote_lamports})) AS profitable"),
            expr(f"sum(int(revenue < {costs.vote_lamports})) AS underwater"),
        )
        .withColumn("sol_price_usd", get_latest_price(prices))
        .withColumn("vote_cost_usd", col("sol_price_usd") * float(costs.vote_sol))
    )


def net_revenue_curve(
    revenue: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Rank all validators by revenue net of the vote cost."""
    order_by = [desc("revenue"), asc_nulls_last("vote_pubkey")]
    net_sol = to_sol(col("revenue") - costs.vote_lamports)
    return (
        rank_rows(revenue.select("vote_pubkey", "revenue"), order_by)
        .select("rank", "vote_pubkey", net_sol.alias("net_daily_sol"))
        .withColumn("positive", greatest("net_daily_sol", lit(0.0)))
    )


def vote_cost_sweep(
    revenue: DataFrame,
    prices: DataFrame,
    scenarios: Sequence[Decimal] = VOTE_COST_SCENARIOS,
) -> DataFrame:
    """Count the profitable validators under each daily vote cost scenario, in one pass."""
    scenario_aggs = [
        expr(
            f"struct({step}L AS cost_step, double({cost}) AS vote_cost_sol,"
            f" count_if(revenue > {round(cost * LAMPORTS_PER_SOL)}) AS profitable,"
            " count(*) AS validators)"
        )
        for step, cost in enumerate(scenarios)
    ]
    profitable_pct = rounded_percent(
        col("profitable"), col("validators"), half_even=True
    )
    return (
        revenue.agg(array(*scenario_aggs).alias("outcomes"))
        .select(inline_outer("outcomes"))
        .select(
            "cost_step",
            "vote_cost_sol",
            "profitable",
            expr("validators - profitable AS underwater"),
            profitable_pct.alias("profitable_pct"),
            (col("vote_cost_sol") * get_latest_price(prices)).alias("vote_cost_usd"),
        )
    )


def compute_full_cost_profitability(
    revenue: DataFrame, prices: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Compute each validator's monthly USD profit after vote and mid-range hardware costs.

    Unlike in ``economics.compute_validator_profitability``, the break-even price also includes
    fees and MEV.
    """
    monthly_sol = to_sol(col("revenue") - costs.vote_lamports) * DAYS_PER_MONTH
    net_sol = col("net_monthly_sol")
    hardware_usd = costs.mid_hardware_usd
    return revenue.select(
        "vote_pubkey", "activated_stake_sol", monthly_sol.alias("net_monthly_sol")
    ).withColumns(
        {
            "net_monthly_usd": net_sol * get_latest_price(prices) - hardware_usd,
            "breakeven_sol_price": when(net_sol > 0, hardware_usd / net_sol),
        }
    )


def _aggregate_by_tier(
    revenue: DataFrame, costs: OperatingCosts, split: FeeSplit, *extra_aggs: Column
) -> DataFrame:
    def avg_sol(lamports_col: str, weight: Decimal = Decimal(1)) -> Column:
        # Daily rates are limited to 12 decimal places. ``rounded_sol`` first drops the last three,
        # so repeating decimals (e.g. thirds) that sum to an exact half are rounded as a tie.
        return rounded_sol(avg(col(lamports_col).cast("decimal(38,12)")) * weight, 4)

    tier = when(col("revenue") < costs.vote_lamports, UNPROFITABLE_TIER).otherwise(
        label_by_threshold(
            col("activated_stake_sol"), STAKE_TIER_THRESHOLDS, SMALL_TIER
        )
    )
    return revenue.groupBy(tier.alias("tier")).agg(
        expr("count(*) AS validators"),
        avg_sol("voting").alias("avg_voting"),
        avg_sol("fees", split.base).alias("avg_base_fees"),
        avg_sol("fees", split.priority).alias("avg_priority_fees"),
        avg_sol("tips").alias("avg_jito_tips"),
        *extra_aggs,
    )


def revenue_by_tier(
    revenue: DataFrame,
    costs: OperatingCosts = OperatingCosts(),
    split: FeeSplit = FeeSplit(),
) -> DataFrame:
    """Average the four revenue streams per tier.

    Validators earning less than the vote cost are in the unprofitable tier regardless of stake.
    """
    return _aggregate_by_tier(revenue, costs, split)


def _with_tier_total(tiers: DataFrame) -> DataFrame:
    """Cast the four rounded averages back to decimal and add their sum as ``total``."""
    avg_cols = ("avg_voting", "avg_base_fees", "avg_priority_fees", "avg_jito_tips")
    decimal_tiers = tiers.withColumns(
        {name: col(name).cast(PRICE_TYPE) for name in avg_cols}
    )
    return decimal_tiers.withColumn("total", expr(" + ".join(avg_cols)))


def revenue_mix(tiers: DataFrame) -> DataFrame:
    """Convert ``revenue_by_tier`` to percentages. Priority fees and tips count as MEV-related."""
    denominator = greatest("total", lit(MIN_TIER_REVENUE))
    numerator_cols = {
        "mev_pct": "mev_related",
        "pct_voting": "avg_voting",
        "pct_base": "avg_base_fees",
        "pct_priority": "avg_priority_fees",
        "pct_tips": "avg_jito_tips",
    }
    return (
        _with_tier_total(tiers)
        .withColumn("mev_related", expr("avg_priority_fees + avg_jito_tips"))
        .select(
            substring_index("tier", ". ", -1).alias("tier_name"),
            "validators",
            expr("double(total) AS total"),
            expr("double(mev_related) AS mev_related"),
            *[
                rounded_percent(col(column), denominator, half_even=True).alias(name)
                for name, column in numerator_cols.items()
            ],
        )
    )


def earnings_gap(
    revenue: DataFrame,
    threshold_sol: int = 500,
    costs: OperatingCosts = OperatingCosts(),
    split: FeeSplit = FeeSplit(),
) -> DataFrame:
    """Compare high earners with the rest, and the top tier with the unprofitable tier.

    High earners are validators with daily revenue above ``threshold_sol``.
    """
    is_high_earner = col("revenue") > threshold_sol * LAMPORTS_PER_SOL
    tiers = _aggregate_by_tier(
        revenue,
        costs,
        split,
        count_if(is_high_earner).alias("high_earners"),
        F.sum(when(~is_high_earner, col("revenue"))).alias("rest_revenue"),
    )
    totals = _with_tier_total(tiers).agg(
        expr("coalesce(sum(validators), 0) AS validators"),
        expr("coalesce(sum(high_earners), 0) AS high_earners"),
        expr("sum(validators - high_earners) AS rest"),
        expr("sum(rest_revenue) AS rest_revenue"),
        expr(f"double(max(total) FILTER (WHERE tier = '{TOP_TIER}')) AS top_tier_sol"),
        expr(
            f"double(max(total) FILTER (WHERE tier = '{UNPROFITABLE_TIER}')) AS underwater_sol"
        ),
    )
    return totals.select(
        "validators",
        "high_earners",
        percent(col("high_earners"), col("validators")).alias("high_earner_pct"),
        mean_sol("rest_revenue", "rest").alias("rest_avg_sol"),
        "top_tier_sol",
        "underwater_sol",
        ratio(col("top_tier_sol"), col("underwater_sol")).alias("gap_ratio"),
    )
