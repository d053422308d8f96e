"""DuckDB reference SQL for ``blocks``. ``chain_segments`` is tested by graph search instead."""

from stakescope.plans.shared_sql import BLOCK_DATE

STAGE_BLOCKS = f"SELECT *, {BLOCK_DATE} AS block_date FROM chain_blocks"

_BLOCK_COLUMNS = (
    "leader_reward",
    "block_hash",
    "block_timestamp",
    "height",
    "previous_block_hash",
    "transaction_count",
    "leader",
)

DEDUPE_BLOCKS = f"""
SELECT * EXCLUDE (repeats), (sum(repeats) OVER (PARTITION BY slot))::BIGINT AS copies,
       count(*) OVER (PARTITION BY slot) AS versions
FROM (SELECT *, count(*) AS repeats FROM chain_blocks GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY slot
    ORDER BY {" + ".join(f"({name} IS NULL)::INTEGER" for name in _BLOCK_COLUMNS)},
             {", ".join(f"{name} DESC NULLS LAST" for name in _BLOCK_COLUMNS)})
"""

MISSING_BLOCK_RANGES = """
SELECT height + 1 AS first_missing, lead(height) OVER ascending - 1 AS last_missing,
       lead(height) OVER ascending - height - 1 AS missing_blocks, max(slot) AS slot_before,
       lead(min(slot)) OVER ascending AS slot_after
FROM chain_blocks WHERE height IS NOT NULL GROUP BY height
WINDOW ascending AS (ORDER BY height)
QUALIFY missing_blocks > 0
"""

FEE_REWARD_RECONCILIATION = """
WITH blocks AS (SELECT slot, max(leader_reward) AS amount FROM chain_blocks GROUP BY slot),
fees AS (
    SELECT block_slot AS slot, sum(lamports) AS amount
    FROM (SELECT DISTINCT * FROM block_rewards WHERE reward_type = 'Fee') GROUP BY 1
)
SELECT coalesce(blocks.slot, fees.slot) AS slot, blocks.amount AS block_lamports,
       try_cast(fees.amount AS BIGINT) AS fee_lamports,
       CASE WHEN blocks.slot IS NULL THEN 'no_block' WHEN fees.slot IS NULL THEN 'no_fee_reward'
            WHEN blocks.amount <> fees.amount THEN 'amount_differs'
            ELSE 'unknown_amount' END AS issue
FROM blocks FULL JOIN fees ON blocks.slot = fees.slot
WHERE (blocks.amount = fees.amount) IS NOT TRUE
"""

BLOCK_FEE_SPIKES = f"""
WITH fees AS (
    SELECT {BLOCK_DATE} AS block_date, slot, max(leader_reward)::DOUBLE AS fee FROM chain_blocks
    WHERE block_timestamp IS NOT NULL AND leader_reward IS NOT NULL GROUP BY 1, 2
),
centred AS (SELECT *, median(fee) OVER (PARTITION BY block_date) AS middle FROM fees),
spread AS (SELECT *, median(abs(fee - middle)) OVER (PARTITION BY block_date) AS mad FROM centred)
SELECT block_date, slot, fee / 1e9 AS fee_sol, middle / 1e9 AS median_sol, mad / 1e9 AS mad_sol,
       (fee - middle) / mad AS score
FROM spread WHERE mad > 0 AND fee > middle + 10 * mad
"""

BLOCKS_VS_STAKE = f"""
WITH dates AS (SELECT DISTINCT snapshot_date::DATE AS snapshot_date FROM validator_snapshots),
made AS (
    SELECT snapshot_date, leader AS node_pubkey, count(DISTINCT slot) AS blocks
    FROM ({STAGE_BLOCKS}) ASOF JOIN dates ON block_date >= snapshot_date
    WHERE leader IS NOT NULL GROUP BY 1, 2
),
staked AS (
    SELECT snapshot_date::DATE AS snapshot_date, node_pubkey, sum(stake) AS stake
    FROM (
        SELECT snapshot_date, node_pubkey, vote_pubkey, max(activated_stake_sol) AS stake
        FROM validator_snapshots WHERE node_pubkey IS NOT NULL AND vote_pubkey IS NOT NULL
        GROUP BY ALL
    ) GROUP BY 1, 2
),
nodes AS (
    SELECT snapshot_date, node_pubkey, coalesce(stake, 0) AS stake_sol,
           coalesce(blocks, 0) AS blocks_made
    FROM staked FULL JOIN made USING (snapshot_date, node_pubkey)
)
SELECT *, sum(blocks_made) OVER whole * stake_sol / nullif(sum(stake_sol) OVER whole, 0)
              AS expected_blocks,
       blocks_made / nullif(expected_blocks, 0) AS production_ratio
FROM nodes WINDOW whole AS (PARTITION BY snapshot_date)
"""


def _audit_sql(table: str, batch: str, category: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {batch}::VARCHAR AS batch, {category} AS category,
           count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
           count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys
    FROM {table} whole_row GROUP BY 2, 3
    """


LOAD_AUDIT = " UNION ALL ".join(
    [
        _audit_sql("block_rewards", BLOCK_DATE, "reward_type", "pubkey"),
        _audit_sql("chain_blocks", BLOCK_DATE, "'all'", "leader"),
        _audit_sql("validator_snapshots", "snapshot_date", "status", "vote_pubkey"),
        _audit_sql("validator_mev", "epoch", "'all'", "vote_account"),
        _audit_sql("sol_prices", "date", "'all'", "date"),
    ]
)
