"""DuckDB SQL equivalents of the ``refresh`` queries."""

from stakescope.plans import (
    blocks_sql,
    concentration_sql,
    economics_sql,
    ingest_sql,
    mev_sql,
    revenue_sql,
    rewards_sql,
)
from stakescope.plans.shared_sql import BLOCK_DATE, LATEST_SNAPSHOT, DAILY_TOTALS

_MARTS = {
    "fct_validator_profitability": economics_sql.VALIDATOR_PROFITABILITY,
    "fct_validator_economics": economics_sql.VALIDATOR_ECONOMICS,
    "fct_network_risk": economics_sql.NETWORK_RISK,
    "fct_reward_concentration": concentration_sql.REWARD_CONCENTRATION,
}


def with_weekly_load_sql(query: str) -> str:
    """Wrap a query in CTEs that shadow the four raw tables with the data the weekly run loads."""
    return f"""
    WITH loaded_rewards AS ({ingest_sql.EXTRACT_REWARDS_TO_LAKE}),
         loaded_blocks AS ({ingest_sql.EXTRACT_BLOCKS_TO_LAKE}),
         loaded_prices AS ({ingest_sql.INGEST_PRICES}),
         loaded_snapshots AS ({ingest_sql.SNAPSHOT_DAY_UPSERT})
    SELECT * FROM (
        WITH block_rewards AS (FROM loaded_rewards), chain_blocks AS (FROM loaded_blocks),
             sol_prices AS (FROM loaded_prices), validator_snapshots AS (FROM loaded_snapshots)
        SELECT * FROM ({query})
    )
    """


def _control_totals_sql(
    label_column: str, table_specs: list[tuple[str, str, str]]
) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS {label_column}, count(*) AS row_count,
               coalesce(sum({column}), 0)::DOUBLE AS control_total
        FROM ({query})
        """ for name, query, column in table_specs)


def _mart_spec(name: str, column: str) -> tuple[str, str, str]:
    return name, _MARTS[name], column


WEEKLY_REFRESH = with_weekly_load_sql(
    _control_totals_sql(
        "table_name",
        [
            ("raw_block_rewards", "FROM block_rewards", "lamports"),
            ("raw_blocks", "FROM chain_blocks", "leader_reward"),
            ("raw_sol_price", "FROM sol_prices", "sol_price_usd"),
            (
                "raw_validator_snapshots",
                "FROM validator_snapshots",
                "activated_stake_sol",
            ),
            _mart_spec("fct_validator_profitability", "total_earned_sol"),
            _mart_spec("fct_validator_economics", "net_daily_usd"),
            _mart_spec("fct_network_risk", "validators_fully_profitable"),
            _mart_spec("fct_reward_concentration", "nakamoto_coefficient"),
        ],
    )
)

_VIEWS = [
    ("stg_block_rewards", rewards_sql.STAGE_REWARDS, "pubkey"),
    ("stg_blocks", blocks_sql.STAGE_BLOCKS, "slot"),
    ("stg_sol_price", economics_sql.STAGE_PRICES, "price_date"),
    ("int_validator_daily_rewards", rewards_sql.VALIDATOR_DAILY_REWARDS, "pubkey"),
    ("int_validator_summary", rewards_sql.VALIDATOR_SUMMARY, "pubkey"),
    (
        "int_daily_network_stats",
        f"SELECT DISTINCT reward_date FROM {DAILY_TOTALS}",
        "reward_date",
    ),
]

BUILD_MODELS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model, '{"table" if name in _MARTS else "view"}' AS kind,
           count(*) AS row_count, count(DISTINCT {key_column}) AS distinct_keys
    FROM ({query})
    """
    for name, query, key_column in [
        *_VIEWS,
        _mart_spec("fct_validator_profitability", "pubkey"),
        _mart_spec("fct_validator_economics", "vote_pubkey"),
        _mart_spec("fct_network_risk", "reward_date"),
        _mart_spec("fct_reward_concentration", "reward_date"),
    ]
)

MART_KEY_CHECKS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model, '{key_column}' AS column_name, count(*) AS rows_checked,
           count(*) - count({key_column}) AS null_rows, count(*) = count({key_column}) AS passed
    FROM ({query})
    """
    for name, query, key_column in [
        _mart_spec("fct_validator_profitability", "pubkey"),
        _mart_spec("fct_network_risk", "reward_date"),
        _mart_spec("fct_reward_concentration", "reward_date"),
    ]
)

DASHBOARD_REFRESH = _control_totals_sql(
    "dataset",
    [
        ("headline_metrics", revenue_sql.HEADLINE_METRICS, "profitable"),
        ("net_revenue_curve", revenue_sql.NET_REVENUE_CURVE, "positive"),
        ("vote_cost_sweep", revenue_sql.VOTE_COST_SWEEP, "profitable"),
        ("validator_count_history", rewards_sql.VALIDATOR_COUNT_HISTORY, "validators"),
        ("nakamoto_series", concentration_sql.NAKAMOTO_SERIES, "nakamoto_coefficient"),
        ("revenue_mix", revenue_sql.REVENUE_MIX, "total"),
        ("block_share_bands", concentration_sql.BLOCK_SHARE_BANDS, "total_blocks"),
        ("mev_share_bands", concentration_sql.MEV_SHARE_BANDS, "total_mev_sol"),
        ("reward_flow", concentration_sql.REWARD_FLOW, "pct"),
        ("mev_adoption_series", mev_sql.MEV_ADOPTION_SERIES, "jito_validator_count"),
    ],
)


def _measured_fees_sql(series: str, default_weight: float) -> str:
    weight = (
        f"(SELECT block_fee_weight FROM ({mev_sql.FEE_MIX}) WHERE series = '{series}')"
    )
    return f"round(avg(led / led_days) / 1e9 * coalesce({weight}, {default_weight}), 4)"


_MEASURED_MIX = revenue_sql.revenue_mix_sql(
    revenue_sql.revenue_by_tier_sql(
        _measured_fees_sql("Base & Vote Fees", 0.218),
        _measured_fees_sql("Priority Fees", 0.782),
    )
)

_COLUMN_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, column_name, row_count, control_total
    FROM (
        SELECT count(*) AS row_count, coalesce(sum(COLUMNS(*)), 0)::DOUBLE AS "\\0"
        FROM (SELECT * {excluded_columns and f"EXCLUDE ({excluded_columns})"} FROM ({query}))
    ) UNPIVOT (control_total FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    """
    for name, query, excluded_columns in [
        ("headline_metrics", revenue_sql.HEADLINE_METRICS, ""),
        ("net_revenue_curve", revenue_sql.NET_REVENUE_CURVE, "vote_pubkey"),
        ("vote_cost_sweep", revenue_sql.VOTE_COST_SWEEP, ""),
        ("validator_count_history", "FROM all_time_counts", "day"),
        ("nakamoto_series", concentration_sql.NAKAMOTO_SERIES, "reward_date"),
        ("revenue_mix", _MEASURED_MIX, "tier_name"),
        ("block_share_bands", concentration_sql.BLOCK_SHARE_BANDS, "group_name"),
        ("mev_share_bands", concentration_sql.MEV_SHARE_BANDS, "group_name"),
        ("reward_flow", concentration_sql.REWARD_FLOW, "source, target"),
        ("mev_adoption_series", mev_sql.MEV_ADOPTION_SERIES, "approx_date"),
    ]
)

# The queries hard-code a snapshot date and epoch, so remap the loaded values to match.
_AS_OF_LOAD_CTES = f"""
WITH newest AS (SELECT * REPLACE ('2026-04-02' AS snapshot_date) FROM {LATEST_SNAPSHOT}),
     validator_mev AS (
         SELECT * REPLACE (epoch - {ingest_sql.CURRENT_EPOCH} + 950 AS epoch)
         FROM ({ingest_sql.INGEST_RECENT_MEV}))
SELECT * FROM (WITH validator_snapshots AS (FROM newest) SELECT * FROM ({_COLUMN_TOTALS}))
"""

WAREHOUSE_REPORT = f"""
WITH all_time_counts AS ({rewards_sql.VALIDATOR_COUNT_HISTORY})
SELECT * FROM ({with_weekly_load_sql(_AS_OF_LOAD_CTES)})
"""


def _row_count_after_load_sql(query: str, run_date: str) -> str:
    in_window = f"DATE '{run_date}' - {BLOCK_DATE} BETWEEN 1 AND 90"
    return f"""(
        WITH loaded_rewards AS (FROM block_rewards WHERE {in_window}),
             loaded_blocks AS (FROM chain_blocks WHERE {in_window})
        SELECT count(*) FROM (
            WITH block_rewards AS (FROM loaded_rewards), chain_blocks AS (FROM loaded_blocks)
            SELECT * FROM ({query})
        )
    )"""


def _catalog_entry_sql(
    name: str, kind: str, query: str, last_refresh_date: str, month_count: str = "NULL"
) -> str:
    return f"""
    SELECT '{name}' AS object_name, '{kind}' AS kind,
           {_row_count_after_load_sql(query, "2026-04-02")} AS rows_before,
           {_row_count_after_load_sql(query, last_refresh_date)} AS rows_after, {month_count}::BIGINT AS months
    """


def _monthly_catalog_entry_sql(name: str, source_table: str) -> str:
    months_query = (
        f"SELECT DISTINCT date_trunc('month', {BLOCK_DATE}) FROM {source_table}"
    )
    month_count = _row_count_after_load_sql(months_query, "2026-04-09")
    return _catalog_entry_sql(
        name, "table", f"FROM {source_table}", "2026-04-09", month_count
    )


_UNCHANGED_TABLES = _MARTS | {
    "raw_sol_price": "FROM sol_prices",
    "raw_validator_snapshots": "FROM validator_snapshots",
    "raw_jito_mev": "FROM validator_mev",
    "validator_daily_block_fees": revenue_sql.DAILY_BLOCK_FEES,
    "validator_daily_voting_rewards": revenue_sql.DAILY_VOTING_REWARDS,
}

WAREHOUSE_CATALOG = " UNION ALL ".join(
    [
        _monthly_catalog_entry_sql("raw_block_rewards", "block_rewards"),
        _monthly_catalog_entry_sql("raw_blocks", "chain_blocks"),
        *[
            _catalog_entry_sql(name, "view", query, "2026-04-09")
            for name, query, _ in _VIEWS
        ],
        *[
            _catalog_entry_sql(name, "table", query, "2026-04-02")
            for name, query in _UNCHANGED_TABLES.items()
        ],
    ]
)

MONTHLY_REVENUE_LEDGER = f"""
WITH listings AS (
    SELECT node_pubkey, snapshot_date::DATE AS listed_on, list(DISTINCT vote_pubkey) AS holders
    FROM validator_snapshots WHERE vote_pubkey IS NOT NULL GROUP BY ALL
),
bookings AS (
    SELECT {BLOCK_DATE} AS day, pubkey AS vote_pubkey, lamports AS voting, 0 AS fee, 1 AS sharers
    FROM block_rewards WHERE reward_type = 'Voting'
    UNION ALL
    SELECT day, unnest(coalesce(holders, [NULL])), 0, leader_reward, coalesce(len(holders), 1)
    FROM (SELECT *, {BLOCK_DATE} AS day FROM chain_blocks)
    ASOF LEFT JOIN listings ON leader = node_pubkey AND day >= listed_on
)
SELECT strftime(day, '%Y-%m') AS ledger_month, vote_pubkey,
       coalesce(sum(voting), 0) / 1e9 AS voting_sol,
       coalesce(sum(fee::HUGEINT * 1000000000000 // sharers), 0) / 1e21 AS block_fees_sol,
       voting_sol + block_fees_sol AS revenue_sol
FROM bookings WHERE day IS NOT NULL GROUP BY 1, 2
"""
