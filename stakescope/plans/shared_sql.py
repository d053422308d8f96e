"""Shared DuckDB SQL fragments. Amounts remain 128-bit integers until the final output."""

VOTE_COST_LAMPORTS = 1_100_000_000


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def round_half_up_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers and rounds half up (ties away from zero)."""
    dividend = f"(({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    abs_quotient = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"((sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DOUBLE / {10**digits})"


def round_half_even_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers and rounds half to even."""
    dividend = f"(({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    is_odd = f"abs({dividend}) // abs({divisor}) % 2"
    abs_quotient = (
        f"(2 * abs({dividend}) + abs({divisor}) - 1 + {is_odd}) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({abs_quotient}))::DOUBLE / {10**digits})"


def rank_rows_sql(relation: str, period: str, amount: str) -> str:
    """Return SQL that adds a rank (``place``), ``running`` sum and ``total`` within each period."""
    return f"""(
        SELECT *, row_number() OVER descending AS place, sum({amount}) OVER descending AS running,
               sum({amount}) OVER (PARTITION BY {period}) AS total
        FROM {relation}
        WINDOW descending AS (
            PARTITION BY {period} ORDER BY {amount} DESC NULLS LAST ROWS UNBOUNDED PRECEDING)
    )"""


def earnings_tier_sql(lamports: str, days: str) -> str:
    """Return SQL that assigns an earnings tier based on average lamports per day."""
    return f"""CASE WHEN {lamports} >= 10000000000 * {days} THEN 'whale'
                    WHEN {lamports} >= 2000000000 * {days} THEN 'medium'
                    WHEN {lamports} >= {VOTE_COST_LAMPORTS} * {days} THEN 'small_profitable'
                    ELSE 'underwater' END"""


BLOCK_DATE = f"{to_utc_sql('block_timestamp')}::DATE"

VOTING_REWARDS = f"""(
    SELECT *, {BLOCK_DATE} AS reward_date FROM block_rewards
    WHERE reward_type = 'Voting' AND pubkey IS NOT NULL
)"""

COMPLETE_VOTING_REWARDS = f"(SELECT * FROM {VOTING_REWARDS} WHERE reward_date IS NOT NULL AND lamports IS NOT NULL)"

DAILY_TOTALS = f"(SELECT pubkey, reward_date, sum(lamports) AS lamports FROM {VOTING_REWARDS} GROUP BY ALL)"

COMPLETE_DAILY_TOTALS = f"(SELECT * FROM {DAILY_TOTALS} WHERE reward_date IS NOT NULL AND lamports IS NOT NULL)"

LIFETIME_TOTALS = f"""(
    SELECT pubkey, count(reward_date) AS active_days, nullif(count(lamports), 0) AS days,
           sum(lamports) AS earned
    FROM {DAILY_TOTALS} GROUP BY pubkey
)"""

DAILY_PRICES = """(
    SELECT date::DATE AS price_date, max(sol_price_usd) AS sol_price_usd FROM sol_prices GROUP BY 1
)"""

LATEST_PRICE = f"(SELECT arg_max(sol_price_usd, price_date) FROM {DAILY_PRICES})"

LATEST_SNAPSHOT = """(
    SELECT * FROM validator_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM validator_snapshots)
)"""

ACTIVE_SNAPSHOT = """(
    SELECT * FROM validator_snapshots WHERE snapshot_date = '2026-04-02' AND status = 'current'
)"""

COMPLETED_EPOCH_MEV = """(
    SELECT vote_account, sum(round(mev_rewards_sol * 1e6)::HUGEINT) AS micro_sol
    FROM validator_mev WHERE epoch < 950 GROUP BY vote_account
)"""
