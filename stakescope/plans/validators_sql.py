"""DuckDB SQL equivalents of the ``validators`` queries."""

from stakescope.plans import shared_sql

LATEST_SNAPSHOT = f"SELECT * FROM {shared_sql.LATEST_SNAPSHOT}"

ACTIVE_VALIDATORS = f"SELECT * FROM {shared_sql.ACTIVE_SNAPSHOT}"

VALIDATOR_CHURN = """
WITH listed AS (
    SELECT snapshot_date::DATE AS day, vote_pubkey, max(activated_stake_sol) AS stake,
           min(day) OVER (PARTITION BY vote_pubkey) AS first_day
    FROM validator_snapshots WHERE vote_pubkey IS NOT NULL GROUP BY 1, 2
),
dates AS (
    SELECT day AS snapshot_date, lag(day) OVER (ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT snapshot_date::DATE AS day FROM validator_snapshots)
),
sides AS (
    SELECT *
    FROM (SELECT day AS snapshot_date, vote_pubkey, first_day FROM listed)
    FULL JOIN (
        SELECT snapshot_date, vote_pubkey, stake FROM dates JOIN listed ON day = previous_date
    ) USING (snapshot_date, vote_pubkey)
)
SELECT snapshot_date, previous_date, count(first_day) AS listed,
       count(*) FILTER (WHERE first_day = snapshot_date) AS joined,
       count(*) FILTER (WHERE first_day < snapshot_date AND stake IS NULL) AS returned,
       count(stake) FILTER (WHERE first_day IS NULL) AS departed,
       coalesce(sum(stake) FILTER (WHERE first_day IS NULL), 0) AS departed_stake_sol
FROM dates LEFT JOIN sides USING (snapshot_date)
WHERE previous_date IS NOT NULL GROUP BY 1, 2
"""

VALIDATOR_ATTRIBUTE_HISTORY = """
WITH days AS (
    SELECT DISTINCT ON (vote_pubkey, snapshot_date)
           vote_pubkey, snapshot_date::DATE AS day, status, node_pubkey, commission
    FROM validator_snapshots WHERE vote_pubkey IS NOT NULL
    ORDER BY snapshot_timestamp DESC, status, node_pubkey NULLS LAST, commission NULLS LAST
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY vote_pubkey ORDER BY day) - row_number() OVER (
               PARTITION BY vote_pubkey, status, node_pubkey, commission ORDER BY day) AS island
    FROM days
)
SELECT vote_pubkey, row_number() OVER versions AS version, status, node_pubkey, commission,
       min(day) AS valid_from, lead(min(day)) OVER versions AS valid_to, max(day) AS last_seen
FROM islands GROUP BY vote_pubkey, status, node_pubkey, commission, island
WINDOW versions AS (PARTITION BY vote_pubkey ORDER BY min(day))
"""

VOTE_CREDIT_PERFORMANCE = r"""
WITH lists AS (
    SELECT vote_pubkey, json_extract(try_cast(epoch_credits AS JSON), '$[*]') AS triples
    FROM validator_snapshots WHERE vote_pubkey IS NOT NULL
),
triples AS (
    SELECT vote_pubkey, try_cast(unnest(triples) AS BIGINT[]) AS triple FROM lists
    WHERE list_bool_and([regexp_full_match(it, '\[-?\d+,-?\d+,-?\d+\]') FOR it IN triples])
),
earned AS (
    SELECT vote_pubkey, triple[1] AS epoch, max(triple[2] - triple[3]) AS credits_earned
    FROM triples GROUP BY 1, 2
)
SELECT *, max(credits_earned) OVER (PARTITION BY epoch) AS best_credits,
       if(best_credits > 0, 100 * credits_earned / best_credits, NULL) AS pct_of_best
FROM earned
"""

OPERATOR_CLUSTERS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT vote_pubkey, nullif(node_pubkey, '') AS node
    FROM validator_snapshots WHERE vote_pubkey IS NOT NULL
),
reach(origin, vote_pubkey) AS (
    SELECT vote_pubkey, vote_pubkey FROM uses
    UNION
    SELECT origin, other.vote_pubkey
    FROM reach JOIN uses own USING (vote_pubkey) JOIN uses other ON other.node = own.node
)
SELECT origin AS vote_pubkey, min(reach.vote_pubkey) AS operator_id,
       count(DISTINCT reach.vote_pubkey) AS vote_keys, count(DISTINCT node) AS node_keys
FROM reach JOIN uses USING (vote_pubkey) GROUP BY origin
"""
