"""Explicit schemas for the landing and raw tables. All columns are nullable."""

REWARDS_SCHEMA = """
    block_slot bigint, block_hash string, block_timestamp timestamp, commission bigint,
    lamports bigint, post_balance bigint, pubkey string, reward_type string
"""

BLOCKS_SCHEMA = """
    slot bigint, block_hash string, block_timestamp timestamp, height bigint,
    previous_block_hash string, transaction_count bigint, leader_reward bigint, leader string
"""

SNAPSHOTS_SCHEMA = """
    snapshot_date string, snapshot_timestamp string, vote_pubkey string, node_pubkey string,
    activated_stake_lamports bigint, activated_stake_sol double, commission bigint,
    last_vote bigint, root_slot bigint, epoch_vote_account boolean, status string,
    epoch_credits string
"""

MEV_SCHEMA = """
    epoch bigint, vote_account string, identity_account string, mev_rewards_lamports bigint,
    mev_rewards_sol double, mev_commission_bps bigint, priority_fee_rewards_lamports bigint,
    priority_fee_rewards_sol double, running_jito boolean, running_bam boolean,
    active_stake_sol double, total_network_mev_lamports bigint, total_network_mev_sol double
"""

MEV_HISTORY_SCHEMA = """
    epoch bigint, total_mev_sol double, jito_validator_count bigint, mev_top_10_pct double,
    mev_top_50_pct double
"""

POLLS_SCHEMA = """
    polled_at timestamp, vote_pubkey string, status string, commission bigint,
    client_version string, activated_stake_lamports bigint
"""

PRICES_SCHEMA = "date string, sol_price_usd double"

RESPONSES_SCHEMA = "response_id bigint, fetched_at timestamp, body string"

RESPONSES_BY_EPOCH_SCHEMA = (
    "response_id bigint, fetched_at timestamp, epoch bigint, body string"
)

TEXT_LINES_SCHEMA = "line_no bigint, line_text string"

# Fee export columns: series name, timestamp in Unix milliseconds and amount in SOL.
FEE_EXPORT_SCHEMA = "Series string, Date bigint, Value double"

LANDING_TABLE_SCHEMAS = {
    "block_rewards": REWARDS_SCHEMA,
    "chain_blocks": BLOCKS_SCHEMA,
    "validator_snapshots": SNAPSHOTS_SCHEMA,
    "validator_mev": MEV_SCHEMA,
    "validator_polls": POLLS_SCHEMA,
    "sol_prices": PRICES_SCHEMA,
    "price_responses": RESPONSES_SCHEMA,
    "epoch_responses": RESPONSES_SCHEMA,
    "vote_account_responses": RESPONSES_SCHEMA,
    "mev_validator_responses": RESPONSES_BY_EPOCH_SCHEMA,
    "mev_network_responses": RESPONSES_BY_EPOCH_SCHEMA,
    "fee_export_lines": TEXT_LINES_SCHEMA,
}
