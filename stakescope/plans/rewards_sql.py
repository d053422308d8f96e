"""DuckDB SQL equivalents of the ``rewards`` queries."""

from stakescope.plans.shared_sql import (
    COMPLETE_DAILY_TOTALS,
    DAILY_TOTALS,
    VOTE_COST_LAMPORTS,
    VOTING_REWARDS,
    earnings_tier_sql,
)

STAGE_REWARDS = f"""
SELECT block_slot, block_hash, block_timestamp, pubkey, reward_type, lamports,
       lamports / 1e9 AS reward_sol, post_balance / 1e9 AS post_balance_sol, commission, reward_date
FROM {VOTING_REWARDS}
"""

VALIDATOR_DAILY_REWARDS = f"""
SELECT pubkey, reward_date, count(*) AS reward_events, sum(lamports) / 1e9 AS total_reward_sol,
       avg(lamports) / 1e9 AS avg_reward_sol
FROM {VOTING_REWARDS} GROUP BY ALL
"""

VALIDATOR_SUMMARY = f"""
SELECT pubkey, count(DISTINCT reward_date) AS active_days, sum(lamports) / 1e9 AS total_earned_sol,
       avg(lamports) / 1e9 AS avg_daily_reward_sol, min(lamports) / 1e9 AS min_daily_reward_sol,
       max(lamports) / 1e9 AS max_daily_reward_sol, min(reward_date) AS first_seen,
       max(reward_date) AS last_seen
FROM {DAILY_TOTALS} GROUP BY pubkey
"""

VALIDATOR_COUNT_HISTORY = f"""
SELECT reward_date AS day, count(DISTINCT pubkey) AS validators
FROM {VOTING_REWARDS} WHERE reward_date IS NOT NULL GROUP BY 1
"""

ROLLING_VALIDATOR_REWARDS = f"""
SELECT pubkey, reward_date, lamports / 1e9 AS total_reward_sol,
       sum(lamports) OVER last_7 / 1e9 AS sum_7d_sol,
       sum(lamports) OVER last_30 / 1e9 AS sum_30d_sol,
       count(*) OVER last_30 AS rewarded_days_30d,
       (sum(lamports) OVER last_30 - 33000000000) / 1e9 AS net_30d_sol
FROM {COMPLETE_DAILY_TOTALS}
WINDOW last_7 AS (PARTITION BY pubkey ORDER BY reward_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY pubkey ORDER BY reward_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

UNDERWATER_STREAKS = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY pubkey ORDER BY reward_date)
            - row_number() OVER (PARTITION BY pubkey, lamports < {VOTE_COST_LAMPORTS} ORDER BY reward_date)
              AS streak,
           max(reward_date) OVER (PARTITION BY pubkey) AS last_date
    FROM {COMPLETE_DAILY_TOTALS}
)
SELECT pubkey, min(reward_date) AS start_date, max(reward_date) AS end_date,
       count(*) AS rewarded_days, sum({VOTE_COST_LAMPORTS} - lamports) / 1e9 AS shortfall_sol,
       max(reward_date) = last_date AS ongoing
FROM days WHERE lamports < {VOTE_COST_LAMPORTS} GROUP BY pubkey, streak, last_date
"""

_MONTHLY_TIERS = f"""(
    SELECT pubkey, date_trunc('month', reward_date)::DATE AS month,
           {earnings_tier_sql("sum(lamports)", "count(*)")} AS tier
    FROM {COMPLETE_DAILY_TOTALS} GROUP BY 1, 2
)"""

TIER_TRANSITIONS = f"""
WITH tiers AS {_MONTHLY_TIERS},
moves AS (
    SELECT month AS month_start, coalesce(old.tier, 'absent') AS from_tier,
           coalesce(tiers.tier, 'absent') AS to_tier, count(*) AS validators
    FROM (SELECT pubkey, (month + INTERVAL 1 MONTH)::DATE AS month, tier FROM tiers) old
    FULL JOIN tiers USING (pubkey, month)
    GROUP BY ALL
)
SELECT *, 100 * validators / sum(validators) OVER (PARTITION BY month_start, from_tier)
          AS pct_of_from_tier
FROM moves
WHERE month_start > (SELECT min(month) FROM tiers) AND month_start <= (SELECT max(month) FROM tiers)
"""

SURVIVAL_BY_EARNINGS_TIER = f"""
WITH cohort AS (SELECT * FROM {_MONTHLY_TIERS} WHERE month = DATE '2026-01-01'),
later AS (
    SELECT snapshot_date::DATE AS snapshot_date,
           list(vote_pubkey) FILTER (WHERE status = 'current') AS voting
    FROM validator_snapshots GROUP BY 1
)
SELECT tier AS validator_tier, snapshot_date, count(*) AS cohort_size,
       count(*) FILTER (WHERE list_contains(voting, pubkey)) AS still_active,
       100 * still_active / cohort_size AS survival_pct
FROM cohort JOIN later ON snapshot_date >= month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""
