"""DuckDB reference SQL for ``economics``."""

from stakescope.plans.shared_sql import (
    COMPLETE_DAILY_TOTALS,
    COMPLETE_VOTING_REWARDS,
    DAILY_PRICES,
    LATEST_PRICE,
    LATEST_SNAPSHOT,
    LIFETIME_TOTALS,
    DAILY_TOTALS,
    VOTE_COST_LAMPORTS,
    earnings_tier_sql,
    round_half_up_sql,
)

STAGE_PRICES = "SELECT date::DATE AS price_date, sol_price_usd FROM sol_prices"


def _breakeven_price_sql(monthly_cost_usd: int) -> str:
    return f"if(surplus > 0, {round_half_up_sql(f'days * {monthly_cost_usd * 10**9}', '30 * surplus', 2)}, NULL)"


VALIDATOR_PROFITABILITY = f"""
SELECT pubkey, active_days, earned / 1e9 AS total_earned_sol,
       earned / days / 1e9 AS avg_daily_reward_sol, 1.1::DOUBLE AS daily_vote_cost_sol,
       surplus / days / 1e9 AS net_daily_sol_after_votes,
       30 * surplus / days / 1e9 AS net_monthly_sol,
       {_breakeven_price_sql(1000)} AS breakeven_sol_price_low_cost,
       {_breakeven_price_sql(2000)} AS breakeven_sol_price_mid_cost,
       {_breakeven_price_sql(3000)} AS breakeven_sol_price_high_cost,
       if(surplus > 0, 'profitable_in_sol', 'unprofitable_in_sol') AS sol_profitability_status,
       {earnings_tier_sql("earned", "days")} AS validator_tier
FROM (SELECT *, earned - {VOTE_COST_LAMPORTS} * days AS surplus FROM {LIFETIME_TOTALS})
"""

VALIDATOR_ECONOMICS = f"""
WITH matched AS (
    SELECT *, coalesce(earned - {VOTE_COST_LAMPORTS} * days, -{VOTE_COST_LAMPORTS}) AS surplus,
           coalesce(days, 1) AS divisor, round(activated_stake_sol * 100)::HUGEINT AS stake_cents
    FROM {LATEST_SNAPSHOT} LEFT JOIN {LIFETIME_TOTALS} ON pubkey = vote_pubkey
)
SELECT vote_pubkey, activated_stake_sol, commission, status,
       coalesce(active_days, 0) AS active_days, coalesce(earned, 0) / 1e9 AS total_earned_sol,
       coalesce(earned, 0) / divisor / 1e9 AS avg_daily_reward_sol,
       surplus / divisor / 1e9 AS net_daily_sol, 30 * net_daily_sol AS net_monthly_sol,
       365 * net_daily_sol AS net_annual_sol,
       {round_half_up_sql("36500 * surplus", "greatest(stake_cents, 0) * divisor * 10000000", 4)}
           AS annual_return_pct,
       net_daily_sol * {LATEST_PRICE} AS net_daily_usd,
       if(surplus > 0, 'profitable', 'unprofitable') AS profitability_status
FROM matched
"""

DAILY_REWARD_VALUE = f"""
SELECT pubkey, reward_date, count(*) AS reward_events, sum(lamports) / 1e9 AS total_reward_sol,
       sum(lamports) >= {VOTE_COST_LAMPORTS} AS covers_vote_cost,
       total_reward_sol * max(sol_price_usd) AS reward_usd
FROM {COMPLETE_VOTING_REWARDS} LEFT JOIN {DAILY_PRICES} ON price_date = reward_date
GROUP BY 1, 2
"""

_COST_COVERAGE_COLUMNS = f"""
    count(DISTINCT pubkey) AS total_validators,
    count(*) FILTER (WHERE lamports >= {VOTE_COST_LAMPORTS}) AS validators_covering_votes,
    count(*) FILTER (
        WHERE (lamports - {VOTE_COST_LAMPORTS}) * 30 * round(sol_price_usd * 100)::HUGEINT >= 200000000000000
    ) AS profitable
"""

_RISK_LEVEL = """
    CASE WHEN pct_fully_profitable >= 80 THEN 'low_risk'
         WHEN pct_fully_profitable >= 50 THEN 'moderate_risk'
         WHEN pct_fully_profitable >= 30 THEN 'high_risk'
         WHEN pct_fully_profitable < 30 THEN 'critical_risk' END
"""

NETWORK_RISK = f"""
WITH days AS (
    SELECT reward_date, sol_price_usd, {_COST_COVERAGE_COLUMNS}
    FROM {DAILY_TOTALS} LEFT JOIN sol_prices ON date::DATE = reward_date GROUP BY 1, 2
)
SELECT * EXCLUDE (profitable),
       total_validators - validators_covering_votes AS validators_underwater_votes,
       {round_half_up_sql("100 * validators_underwater_votes", "total_validators", 1)}
           AS pct_underwater_votes,
       profitable AS validators_fully_profitable,
       {round_half_up_sql("100 * profitable", "total_validators", 1)} AS pct_fully_profitable,
       {_RISK_LEVEL} AS network_risk_level
FROM days
"""

NETWORK_RISK_CARRIED_PRICE = f"""
WITH days AS (
    SELECT reward_date, price_date, sol_price_usd, {_COST_COVERAGE_COLUMNS}
    FROM {COMPLETE_DAILY_TOTALS} ASOF LEFT JOIN {DAILY_PRICES} ON reward_date >= price_date
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (profitable),
       if(price_date IS NULL, NULL, profitable) AS validators_fully_profitable,
       {round_half_up_sql("100 * validators_fully_profitable", "total_validators", 1)}
           AS pct_fully_profitable,
       {_RISK_LEVEL} AS network_risk_level
FROM days
"""

CALENDAR_DAY_PROFITABILITY = f"""
WITH totals AS {COMPLETE_DAILY_TOTALS},
calendar AS (
    SELECT pubkey,
           unnest(generate_series(min(reward_date), max(reward_date), INTERVAL 1 DAY))::DATE AS day
    FROM totals GROUP BY pubkey
),
days AS (
    SELECT calendar.pubkey, day, lamports, coalesce(lamports, 0) - {VOTE_COST_LAMPORTS} AS net
    FROM calendar LEFT JOIN totals ON totals.pubkey = calendar.pubkey AND reward_date = day
)
SELECT pubkey, count(lamports) AS rewarded_days, count(*) AS calendar_days,
       sum(lamports) / 1e9 AS earned_sol, sum(net) / 1e9 AS net_sol,
       sum(net * round(sol_price_usd * 100)::HUGEINT) / 1e11 AS net_usd,
       sum(lamports) > {VOTE_COST_LAMPORTS} * count(lamports) AND sum(net) <= 0 AS overstated
FROM days ASOF LEFT JOIN {DAILY_PRICES} ON day >= price_date
GROUP BY pubkey
"""

BREAKEVEN_STAKE = f"""
SELECT commission, count(*) AS validators,
       sum(coalesce(earned / days / 1e9, 0)) / sum(activated_stake_sol) AS daily_yield,
       if(daily_yield > 0, 1.1 / daily_yield, NULL) AS breakeven_stake_sol,
       count(*) FILTER (WHERE coalesce(earned < {VOTE_COST_LAMPORTS} * days, true)) AS underwater
FROM {LATEST_SNAPSHOT} LEFT JOIN {LIFETIME_TOTALS} ON pubkey = vote_pubkey
WHERE status = 'current' AND vote_pubkey IS NOT NULL AND commission IS NOT NULL
  AND activated_stake_sol > 0
GROUP BY commission
"""
