"""DuckDB SQL equivalents of the ``mev`` queries."""

from stakescope.plans.ingest_sql import (
    INGEST_FEE_SERIES,
    INGEST_MEV_HISTORY,
    boolean,
    documents,
    text,
)
from stakescope.plans.rewards_sql import VALIDATOR_COUNT_HISTORY
from stakescope.plans.shared_sql import ACTIVE_SNAPSHOT, BLOCK_DATE, round_half_up_sql

CLIENT_DOMINANCE = f"""
WITH active AS (SELECT * FROM {ACTIVE_SNAPSHOT} WHERE vote_pubkey IS NOT NULL),
users AS (
    SELECT * FROM active WHERE vote_pubkey IN (
        SELECT vote_account FROM validator_mev WHERE epoch = 950 AND running_jito)
),
counts AS (
    SELECT (SELECT count(DISTINCT vote_pubkey) FROM active) AS active_validators,
           (SELECT count(DISTINCT vote_pubkey) FROM users) AS client_validators,
           count(*) AS total_blocks,
           count(*) FILTER (WHERE leader IN (SELECT node_pubkey FROM users)) AS client_blocks
    FROM chain_blocks
)
SELECT active_validators, client_validators,
       {round_half_up_sql("100 * client_validators", "active_validators", 1)} AS validator_pct,
       total_blocks, client_blocks, {round_half_up_sql("100 * client_blocks", "total_blocks", 1)} AS block_pct
FROM counts
"""

CLIENT_ADOPTION_FLOWS = f"""
WITH pages AS (
    SELECT epoch, coalesce(json_type(document, '$.validators') = 'ARRAY', false) AS is_usable,
           [{text("entry", "$.vote_account")}
            FOR entry IN json_extract(document, '$.validators[*]')
            IF {boolean("entry", "$.running_jito")}] AS accounts
    FROM {documents("mev_validator_responses")}
),
epochs AS (
    SELECT epoch, list_distinct(flatten(list(accounts))) AS accounts
    FROM pages GROUP BY epoch HAVING bool_and(is_usable)
),
compared AS (
    SELECT *, lag(epoch) OVER (ORDER BY epoch) AS previous_epoch,
           lag(accounts, 1, []) OVER (ORDER BY epoch) AS previous,
           coalesce(flatten(list(accounts) OVER (
               ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM epochs
)
SELECT epoch, previous_epoch, len(accounts) AS users,
       len(accounts) - len(list_intersect(accounts, previous)) AS adopted,
       len(accounts) - len(list_intersect(accounts, earlier)) AS first_time,
       len(previous) - len(list_intersect(accounts, previous)) AS dropped
FROM compared
"""

MEV_ADOPTION_SERIES = f"""
SELECT epoch, total_mev_sol, jito_validator_count,
       DATE '2026-04-02' - floor((950 - epoch) * 2.5)::INTEGER AS approx_date
FROM ({INGEST_MEV_HISTORY}) WHERE jito_validator_count > 0
"""

PEAK_TO_LATEST = f"""
WITH points AS (
    SELECT 'validators' AS series, day, validators::DOUBLE AS value, NULL::BIGINT AS adoption
    FROM ({VALIDATOR_COUNT_HISTORY})
    UNION ALL
    SELECT 'mev', approx_date, total_mev_sol, jito_validator_count FROM ({MEV_ADOPTION_SERIES})
)
SELECT series, peak.day AS peak_date, peak.value AS peak_value, latest.day AS latest_date,
       latest.value AS latest_value,
       100 * (latest.value - peak.value) / nullif(peak.value, 0) AS change_pct,
       peak.adoption AS adoption_at_peak, latest.adoption AS adoption_latest
FROM (SELECT DISTINCT ON (series) * FROM points ORDER BY value DESC, day) peak
JOIN (SELECT DISTINCT ON (series) * FROM points ORDER BY day DESC) latest USING (series)
"""

MEV_PER_BLOCK_BY_STAKE = f"""
WITH validators AS (
    SELECT vote_pubkey, min(node_pubkey) AS node,
           (row_number() OVER (ORDER BY max(activated_stake_lamports) DESC, vote_pubkey) - 1) * 10
               // count(*) OVER () + 1 AS stake_decile
    FROM {ACTIVE_SNAPSHOT} WHERE vote_pubkey IS NOT NULL GROUP BY vote_pubkey
),
made AS (
    SELECT leader, count(DISTINCT slot) AS blocks FROM chain_blocks
    WHERE {BLOCK_DATE} BETWEEN DATE '2026-03-23' AND DATE '2026-04-01' GROUP BY leader
),
tips AS (
    SELECT vote_account, sum(sol) AS sol FROM (
        SELECT vote_account, epoch, max(mev_rewards_sol) AS sol FROM validator_mev
        WHERE epoch BETWEEN 946 AND 949 GROUP BY ALL
    ) GROUP BY vote_account
)
SELECT stake_decile, count(*) AS validators, coalesce(sum(blocks), 0)::BIGINT AS total_blocks,
       coalesce(sum(sol), 0) AS mev_sol, mev_sol / nullif(total_blocks, 0) AS mev_per_block_sol
FROM validators LEFT JOIN made ON leader = node LEFT JOIN tips ON vote_account = vote_pubkey
GROUP BY stake_decile
"""

MEV_COMMISSION_SPLIT = """
WITH accounts AS (
    SELECT epoch, max(mev_rewards_lamports)::HUGEINT AS amount,
           if(max(mev_commission_bps) BETWEEN 0 AND 10000, max(mev_commission_bps), NULL) AS bps
    FROM validator_mev WHERE vote_account IS NOT NULL GROUP BY epoch, vote_account
)
SELECT epoch, count(*) AS validators, coalesce(sum(amount * bps), 0) / 1e13 AS kept_sol,
       coalesce(sum(amount * (10000 - bps)), 0) / 1e13 AS passed_on_sol,
       coalesce(sum(amount) FILTER (WHERE bps IS NULL), 0) / 1e9 AS unknown_sol,
       sum(amount * bps) / 100 / nullif(sum(amount) FILTER (WHERE bps IS NOT NULL), 0) AS kept_pct
FROM accounts GROUP BY epoch
"""

MEV_STAKE_ELASTICITY = """
WITH points AS (
    SELECT epoch, ln(max(active_stake_sol)) AS x, ln(max(mev_rewards_lamports) / 1e9) AS y
    FROM validator_mev
    WHERE vote_account IS NOT NULL AND mev_rewards_lamports > 0 AND active_stake_sol > 0
    GROUP BY epoch, vote_account
)
SELECT epoch, count(*) AS validators,
       if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, pow(corr(x, y), 2), NULL) AS r_squared
FROM points GROUP BY epoch
"""

FEE_MIX = f"""
WITH days AS (
    SELECT series, sum(value_sol::DECIMAL(28,9)) AS sol,
           100 * sol / nullif(sum(sol) OVER (PARTITION BY fee_date), 0) AS share
    FROM ({INGEST_FEE_SERIES}) GROUP BY series, fee_date
),
means AS (
    SELECT series, count(*) AS days, avg(sol) AS avg_daily_sol, avg(share) AS avg_share_pct
    FROM days GROUP BY series
)
SELECT *, if(series IN ('Base & Vote Fees', 'Priority Fees'), avg_share_pct, NULL) / nullif(
           (SELECT avg_share_pct FROM means WHERE series = 'Base & Vote Fees')
           + (SELECT avg_share_pct FROM means WHERE series = 'Priority Fees'), 0
       ) AS block_fee_weight
FROM means
"""
