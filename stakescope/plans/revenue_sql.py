"""DuckDB SQL equivalents of the ``revenue`` queries."""

from stakescope.plans.shared_sql import (
    ACTIVE_SNAPSHOT,
    BLOCK_DATE,
    COMPLETED_EPOCH_MEV,
    LATEST_PRICE,
    LIFETIME_TOTALS,
    VOTE_COST_LAMPORTS,
    round_half_even_sql,
    round_half_up_sql,
)

_FEES_BY_LEADER = f"""(
    SELECT leader, sum(leader_reward) AS fees, count(DISTINCT {BLOCK_DATE}) AS fee_days
    FROM chain_blocks WHERE leader IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY leader
)"""

DAILY_BLOCK_FEES = f"""
SELECT leader AS pubkey, fees / 1e9 / fee_days AS daily_block_fees FROM {_FEES_BY_LEADER}
"""

DAILY_VOTING_REWARDS = (
    f"SELECT pubkey, earned / days / 1e9 AS daily_voting_rewards FROM {LIFETIME_TOTALS}"
)

DAILY_MEV = f"""
SELECT vote_account, {round_half_up_sql("micro_sol", "10000000", 4)} AS daily_mev FROM {COMPLETED_EPOCH_MEV}
"""

# Daily revenue in lamports is represented as the exact fraction ``numerator / denominator``.
_REVENUE = f"""(
    SELECT vote_pubkey, node_pubkey, activated_stake_sol,
           coalesce(earned, 0) AS voted, coalesce(days, 1) AS voted_days,
           coalesce(fees, 0) AS led, coalesce(fee_days, 1) AS led_days,
           coalesce(round(daily_mev * 1e4)::HUGEINT * 100000, 0) AS tips,
           voted_days * led_days AS denominator,
           voted * led_days + led * voted_days + tips * denominator AS numerator
    FROM {ACTIVE_SNAPSHOT}
    LEFT JOIN {LIFETIME_TOTALS} ON pubkey = vote_pubkey
    LEFT JOIN {_FEES_BY_LEADER} ON leader = node_pubkey
    LEFT JOIN ({DAILY_MEV}) ON vote_account = vote_pubkey
)"""

VALIDATOR_REVENUE = f"""
SELECT vote_pubkey, node_pubkey, activated_stake_sol, voted / voted_days / 1e9 AS voting_sol,
       led / led_days / 1e9 AS block_fees_sol, tips / 1e9 AS mev_sol,
       numerator / denominator / 1e9 AS revenue_sol
FROM {_REVENUE}
"""

HEADLINE_METRICS = f"""
SELECT count(*) AS total,
       sum((numerator >= {VOTE_COST_LAMPORTS} * denominator)::INTEGER)::BIGINT AS profitable,
       total - profitable AS underwater, {LATEST_PRICE} AS sol_price_usd,
       1.1 * {LATEST_PRICE} AS vote_cost_usd
FROM {_REVENUE}
"""

NET_REVENUE_CURVE = f"""
SELECT row_number() OVER (
           ORDER BY numerator * 1000000000000 // denominator DESC, vote_pubkey NULLS LAST) AS rank,
       vote_pubkey, (numerator - {VOTE_COST_LAMPORTS} * denominator) / denominator / 1e9 AS net_daily_sol,
       greatest(net_daily_sol, 0) AS positive
FROM {_REVENUE}
"""

VOTE_COST_SWEEP = f"""
WITH revenue AS {_REVENUE},
counts AS (
    SELECT step AS cost_step, step / 10 AS vote_cost_sol,
           (SELECT count(*) FROM revenue WHERE numerator > step * 100000000 * denominator)
               AS profitable,
           (SELECT count(*) FROM revenue WHERE numerator <= step * 100000000 * denominator)
               AS underwater
    FROM range(12) steps(step)
)
SELECT *, {round_half_even_sql("100 * profitable", "profitable + underwater", 1)} AS profitable_pct,
       vote_cost_sol * {LATEST_PRICE} AS vote_cost_usd
FROM counts
"""

FULL_COST_PROFITABILITY = f"""
SELECT vote_pubkey, activated_stake_sol,
       (numerator - {VOTE_COST_LAMPORTS} * denominator) / denominator / 1e9 * 30 AS net_monthly_sol,
       net_monthly_sol * {LATEST_PRICE} - 2000 AS net_monthly_usd,
       if(net_monthly_sol > 0, 2000 / net_monthly_sol, NULL) AS breakeven_sol_price
FROM {_REVENUE}
"""


def _mean_daily_rate_sql(lamports: str, days: str, per_mille: int = 1000) -> str:
    """Return SQL for the mean daily rate, using ceiling division so exact ties still round up."""
    rate_sum = f"sum(({lamports} * 1000000000 + {days} - 1) // {days})"
    return round_half_up_sql(
        f"{rate_sum} * {per_mille}", f"count(*)::HUGEINT * {10**21}", 4
    )


def revenue_by_tier_sql(avg_base_fees: str, avg_priority_fees: str) -> str:
    """Return SQL for revenue by tier, given two fee aggregates over ``led`` and ``led_days``."""
    return f"""
    SELECT CASE WHEN numerator < {VOTE_COST_LAMPORTS} * denominator THEN '4. Underwater'
                WHEN activated_stake_sol >= 1000000 THEN '1. Top tier (1M+ SOL)'
                WHEN activated_stake_sol >= 100000 THEN '2. Mid tier (100k-1M)'
                ELSE '3. Small profitable' END AS tier,
           count(*) AS validators, {_mean_daily_rate_sql("voted", "voted_days")} AS avg_voting,
           {avg_base_fees} AS avg_base_fees, {avg_priority_fees} AS avg_priority_fees,
           {_mean_daily_rate_sql("tips", "1")} AS avg_jito_tips
    FROM {_REVENUE} GROUP BY 1
    """


REVENUE_BY_TIER = revenue_by_tier_sql(
    _mean_daily_rate_sql("led", "led_days", 218),
    _mean_daily_rate_sql("led", "led_days", 782),
)


def _revenue_share_sql(amount: str) -> str:
    return round_half_even_sql(
        f"100 * ({amount})", "greatest(voting + base + priority + tips, 10)", 1
    )


def revenue_mix_sql(tier_query: str) -> str:
    """Return SQL for each revenue stream's percentage share per tier of ``tier_query``."""
    return f"""
    WITH units AS (
        SELECT tier, validators, round(avg_voting * 1e4)::HUGEINT AS voting,
               round(avg_base_fees * 1e4)::HUGEINT AS base,
               round(avg_priority_fees * 1e4)::HUGEINT AS priority,
               round(avg_jito_tips * 1e4)::HUGEINT AS tips
        FROM ({tier_query})
    )
    SELECT substr(tier, 4) AS tier_name, validators,
           (voting + base + priority + tips) / 1e4 AS total,
           (priority + tips) / 1e4 AS mev_related, {_revenue_share_sql("priority + tips")} AS mev_pct,
           {_revenue_share_sql("voting")} AS pct_voting, {_revenue_share_sql("base")} AS pct_base,
           {_revenue_share_sql("priority")} AS pct_priority, {_revenue_share_sql("tips")} AS pct_tips
    FROM units
    """


REVENUE_MIX = revenue_mix_sql(REVENUE_BY_TIER)

EARNINGS_GAP = f"""
WITH mix AS ({REVENUE_MIX}),
overall AS (
    SELECT count(*) AS validators, count(*) FILTER (WHERE is_high) AS high_earners,
           100 * high_earners / nullif(validators, 0) AS high_earner_pct,
           avg(numerator / denominator / 1e9) FILTER (WHERE NOT is_high) AS rest_avg_sol,
           (SELECT total FROM mix WHERE tier_name = 'Top tier (1M+ SOL)') AS top_tier_sol,
           (SELECT total FROM mix WHERE tier_name = 'Underwater') AS underwater_sol
    FROM (SELECT *, numerator > 500000000000 * denominator AS is_high FROM {_REVENUE})
)
SELECT *, top_tier_sol / nullif(underwater_sol, 0) AS gap_ratio FROM overall
"""
