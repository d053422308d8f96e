"""DuckDB reference SQL for ``concentration``."""

from stakescope.plans.shared_sql import (
    BLOCK_DATE,
    COMPLETE_DAILY_TOTALS,
    COMPLETED_EPOCH_MEV,
    DAILY_TOTALS,
    round_half_up_sql,
    rank_rows_sql,
)
from stakescope.plans.validators_sql import OPERATOR_CLUSTERS

_NAKAMOTO_COEFFICIENT = (
    "min(place) FILTER (WHERE total > 0 AND 100 * running >= 33 * total)"
)


def _top_n_sum_sql(amount_col: str, top_n: int) -> str:
    return f"sum({amount_col}) FILTER (WHERE place <= {top_n})"


def _top_share_sql(top_n: int) -> str:
    return f"{round_half_up_sql('100 * ' + _top_n_sum_sql('lamports', top_n), 'total', 1)} AS pct_rewards_top_{top_n}"


def daily_concentration_sql(totals_sql: str) -> str:
    """Build the SQL query for the concentration mart over the given daily totals."""
    return f"""
    SELECT reward_date, count(DISTINCT pubkey) AS total_validators,
           {round_half_up_sql("total", "1000000000", 2)} AS total_rewards_sol,
           {_top_share_sql(10)}, {_top_share_sql(50)}, {_top_share_sql(100)},
           min(place) FILTER (WHERE total <> 0 AND sign(total) * (100 * running - 33 * total) >= 0)
               AS nakamoto_coefficient,
           CASE WHEN nakamoto_coefficient >= 30 THEN 'healthy'
                WHEN nakamoto_coefficient >= 20 THEN 'moderate'
                WHEN nakamoto_coefficient >= 10 THEN 'concerning'
                ELSE 'critical' END AS decentralization_status
    FROM {rank_rows_sql(totals_sql, "reward_date", "lamports")} GROUP BY reward_date, total
    """


REWARD_CONCENTRATION = daily_concentration_sql(DAILY_TOTALS)

NAKAMOTO_SERIES = f"""
SELECT reward_date, nakamoto_coefficient, total_validators
FROM ({REWARD_CONCENTRATION}) WHERE total_validators < 10000
"""


def _mean_share_sql(top_n: int) -> str:
    share_col = f"pct_rewards_top_{top_n}"
    return round_half_up_sql(
        f"sum(round({share_col} * 10)::HUGEINT)", f"10 * count({share_col})", 1
    )


REWARD_FLOW = f"""
WITH days AS ({REWARD_CONCENTRATION}),
means AS (
    SELECT {_mean_share_sql(10)} AS t10, {_mean_share_sql(50)} AS t50, {_mean_share_sql(100)} AS t100
    FROM days
    WHERE total_validators < 10000 AND reward_date >= (SELECT max(reward_date) - 30 FROM days)
)
SELECT 'Total Network Rewards' AS source,
       unnest(['Top 10', 'Top 11-50', 'Top 51-100', 'Remaining']) AS target,
       round(unnest([t10, t50 - t10, t100 - t50, 100 - t100]), 1) AS pct,
       unnest([t10, t50, t100, 100 + 0 * t100]) AS cumulative_pct
FROM means
"""

RANK_DAILY_REWARDS = f"""
SELECT reward_date, pubkey, lamports / 1e9 AS total_reward_sol,
       row_number() OVER descending AS reward_rank,
       sum(lamports) OVER whole / 1e9 AS daily_total_rewards,
       100 * sum(lamports) OVER descending / nullif(sum(lamports) OVER whole, 0) AS cumulative_pct
FROM {DAILY_TOTALS}
WINDOW whole AS (PARTITION BY reward_date),
       descending AS (
           PARTITION BY reward_date ORDER BY lamports DESC NULLS LAST, pubkey
           ROWS UNBOUNDED PRECEDING)
"""

REWARD_INEQUALITY = f"""
WITH positions AS (
    SELECT *, row_number() OVER (PARTITION BY reward_date ORDER BY lamports) AS i,
           count(*) OVER (PARTITION BY reward_date) AS n
    FROM {COMPLETE_DAILY_TOTALS}
)
SELECT reward_date, n AS validators,
       max(lamports) FILTER (WHERE i = ceil(0.25 * n)) / 1e9 AS p25_sol,
       max(lamports) FILTER (WHERE i = ceil(0.5 * n)) / 1e9 AS median_sol,
       max(lamports) FILTER (WHERE i = ceil(0.75 * n)) / 1e9 AS p75_sol,
       if(sum(lamports) > 0, sum((2 * i - n - 1) * lamports) / (n * sum(lamports)), NULL) AS gini
FROM positions GROUP BY reward_date, n
"""

_OPERATOR_TOTALS = f"""(
    SELECT reward_date, coalesce(operator_id, pubkey) AS operator, sum(lamports) AS lamports
    FROM {COMPLETE_DAILY_TOTALS} LEFT JOIN ({OPERATOR_CLUSTERS}) ON vote_pubkey = pubkey GROUP BY 1, 2
)"""

OPERATOR_REWARD_CONCENTRATION = f"""
SELECT reward_date, validators, operators, validator_nakamoto, operator_nakamoto, top_operator_pct
FROM (
    SELECT reward_date, count(*) AS validators, {_NAKAMOTO_COEFFICIENT} AS validator_nakamoto
    FROM {rank_rows_sql(COMPLETE_DAILY_TOTALS, "reward_date", "lamports")} GROUP BY reward_date
) JOIN (
    SELECT reward_date, count(*) AS operators, {_NAKAMOTO_COEFFICIENT} AS operator_nakamoto,
           if(total > 0, 100 * max(lamports) / total, NULL) AS top_operator_pct
    FROM {rank_rows_sql(_OPERATOR_TOTALS, "reward_date", "lamports")} GROUP BY reward_date, total
) USING (reward_date)
"""

_STAKES = """(
    SELECT snapshot_date::DATE AS day, vote_pubkey, max(activated_stake_lamports) AS stake
    FROM validator_snapshots WHERE status = 'current' AND vote_pubkey IS NOT NULL GROUP BY 1, 2
)"""

STAKE_CONCENTRATION = f"""
SELECT day AS snapshot_date, count(*) AS validators, total / 1e9 AS total_stake_sol,
       if(total > 0, 100 * {_top_n_sum_sql("stake", 10)} / total, NULL) AS top_10_pct,
       if(total > 0, 100 * {_top_n_sum_sql("stake", 100)} / total, NULL) AS top_100_pct,
       {_NAKAMOTO_COEFFICIENT} AS nakamoto_coefficient
FROM {rank_rows_sql(_STAKES, "day", "stake")} GROUP BY day, total
"""

SUPERMINORITY_MEMBERS = f"""
SELECT snapshot_date, row_number() OVER descending AS stake_rank, vote_pubkey,
       stake / 1e9 AS stake_sol,
       100 * sum(stake) OVER descending / sum(stake) OVER (PARTITION BY day) AS cumulative_pct
FROM {_STAKES} JOIN ({STAKE_CONCENTRATION}) ON snapshot_date = day
WINDOW descending AS (PARTITION BY day ORDER BY stake DESC, vote_pubkey)
QUALIFY stake_rank <= nakamoto_coefficient
"""

_WEEKLY_BLOCKS = f"""(
    SELECT date_trunc('week', {BLOCK_DATE})::DATE AS week_start, leader,
           count(DISTINCT slot) AS blocks
    FROM chain_blocks WHERE leader IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1, 2
)"""

WEEKLY_LEADER_CONCENTRATION = f"""
SELECT week_start, count(*) AS leaders, total::BIGINT AS total_blocks,
       100 * {_top_n_sum_sql("blocks", 10)} / total AS top_10_pct, sum(pow(blocks / total, 2)) AS hhi,
       {_NAKAMOTO_COEFFICIENT} AS nakamoto_coefficient
FROM {rank_rows_sql(_WEEKLY_BLOCKS, "week_start", "blocks")} GROUP BY week_start, total
"""

_RANKED_LEADERS = f"""(
    SELECT count(*) AS amount, row_number() OVER (ORDER BY count(*) DESC) AS place,
           sum(count(*)) OVER () AS total
    FROM chain_blocks WHERE {BLOCK_DATE} >= DATE '2026-03-01' GROUP BY leader
)"""

_RANKED_ACCOUNTS = f"""(
    SELECT micro_sol AS amount, row_number() OVER (ORDER BY micro_sol DESC) AS place,
           sum(micro_sol) OVER () AS total
    FROM {COMPLETED_EPOCH_MEV}
)"""

_RANK_BAND_COLUMNS = """
    1 + len([edge FOR edge IN [10, 20, 50, 100] IF place > edge]) AS band_order,
    ['Top 10', 'Top 11-20', 'Top 21-50', 'Top 51-100', 'Remaining'][band_order] AS group_name
"""

BLOCK_SHARE_BANDS = f"""
SELECT band_order, group_name, sum(amount)::BIGINT AS total_blocks,
       {round_half_up_sql("100 * sum(amount)", "total", 1)} AS pct_of_blocks
FROM (SELECT *, {_RANK_BAND_COLUMNS} FROM {_RANKED_LEADERS}) GROUP BY band_order, group_name, total
"""

MEV_SHARE_BANDS = f"""
SELECT band_order, group_name, {round_half_up_sql("sum(amount)", "1000000", 2)} AS total_mev_sol,
       {round_half_up_sql("100 * sum(amount)", "total", 1)} AS pct_of_mev
FROM (SELECT *, {_RANK_BAND_COLUMNS} FROM {_RANKED_ACCOUNTS}) GROUP BY band_order, group_name, total
"""

_TOP_N_SHARE = round_half_up_sql("100 * sum(amount)", "max(total)", 1)

BLOCK_VS_MEV_SHARE = f"""
SELECT *, round(mev_pct - block_pct, 1) AS gap_points
FROM (
    SELECT top_n,
           (SELECT {_TOP_N_SHARE} FROM {_RANKED_LEADERS} WHERE place <= top_n) AS block_pct,
           (SELECT {_TOP_N_SHARE} FROM {_RANKED_ACCOUNTS} WHERE place <= top_n) AS mev_pct
    FROM (SELECT unnest([10, 20, 50, 100])::BIGINT AS top_n)
)
"""
