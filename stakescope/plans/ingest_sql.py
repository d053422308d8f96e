"""DuckDB SQL equivalents of the ``ingest`` queries."""

from stakescope.plans.shared_sql import (
    BLOCK_DATE,
    DAILY_PRICES,
    round_half_even_sql,
    rank_rows_sql,
    to_utc_sql,
)

_IN_WINDOW = f"{BLOCK_DATE} BETWEEN DATE '2026-01-09' AND DATE '2026-04-08'"

EXTRACT_REWARDS_TO_LAKE = f"SELECT * FROM block_rewards WHERE {_IN_WINDOW}"

EXTRACT_BLOCKS_TO_LAKE = f"SELECT * FROM chain_blocks WHERE {_IN_WINDOW}"

CLUSTERED_CHAIN_LAYOUT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, strftime({BLOCK_DATE}, '%Y-%m') AS block_month,
           count(*) AS row_count, count(DISTINCT {key_column}) AS distinct_keys,
           sum({amount_column}) / 1e9 AS amount_sol
    FROM {table} GROUP BY 2
    """
    for table, key_column, amount_column in [
        ("block_rewards", "pubkey", "lamports"),
        ("chain_blocks", "leader", "leader_reward"),
    ]
)


def _json_value_sql(document: str, path: str, json_types: str, sql_type: str) -> str:
    value_expr = f"try_cast(json_extract_string({document}, '{path}') AS {sql_type})"
    return f"if(json_type({document}, '{path}') IN ({json_types}), {value_expr}, NULL)"


def json_integer_sql(document: str, path: str) -> str:
    """Return SQL that extracts a JSON integer, or null for any other type."""
    return _json_value_sql(document, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def number(document: str, path: str) -> str:
    """Return SQL that extracts a JSON number, or null for any other type."""
    return _json_value_sql(
        document, path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(28,12)"
    )


def text(document: str, path: str) -> str:
    """Return SQL that extracts a JSON string, or null for any other type."""
    return _json_value_sql(document, path, "'VARCHAR'", "VARCHAR")


def boolean(document: str, path: str) -> str:
    """Return SQL that extracts a JSON boolean, or null for any other type."""
    return _json_value_sql(document, path, "'BOOLEAN'", "BOOLEAN")


def documents(table: str) -> str:
    """Return SQL that parses ``body`` into a ``document`` column, null unless a JSON object."""
    json_expr = "try_cast(body AS JSON)"
    return f"(SELECT *, if(json_type({json_expr}) = 'OBJECT', {json_expr}, NULL) AS document FROM {table})"


def _validate_responses_sql(
    table: str, array_paths: list[str], is_valid_entry: str
) -> str:
    has_arrays = " AND ".join(
        f"json_type(document, '{path}') = 'ARRAY'" for path in array_paths
    )
    entries = " || ".join(
        f"json_extract(document, '{path}[*]')" for path in array_paths
    )
    return rf"""(
        SELECT *, {entries} AS entries,
               CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
                    WHEN document IS NULL THEN 'not_json'
                    WHEN ({has_arrays}) IS NOT TRUE THEN 'missing_list'
                    WHEN len([1 FOR entry IN {entries} IF ({is_valid_entry}) IS NOT TRUE]) > 0
                    THEN 'bad_entry' END AS reason
        FROM {documents(table)}
    )"""


def _all_not_null_sql(*exprs: str) -> str:
    return " AND ".join(f"{expr} IS NOT NULL" for expr in exprs)


_CHARTS = _validate_responses_sql(
    "price_responses",
    ["$.prices"],
    "json_array_length(entry) = 2 AND "
    + _all_not_null_sql(number("entry", "$[0]"), number("entry", "$[1]")),
)

VOTE_ACCOUNT_PAGES = _validate_responses_sql(
    "vote_account_responses",
    ["$.result.current", "$.result.delinquent"],
    _all_not_null_sql(json_integer_sql("entry", "$.activatedStake")),
)

_MEV_PAGES = _validate_responses_sql(
    "mev_validator_responses",
    ["$.validators"],
    _all_not_null_sql(
        text("entry", "$.vote_account"),
        json_integer_sql("entry", "$.mev_rewards"),
        json_integer_sql("entry", "$.active_stake"),
    ),
)

RESPONSE_QUARANTINE = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, response_id, fetched_at, reason
    FROM {validated_sql} WHERE reason IS NOT NULL
    """
    for source, validated_sql in [
        ("price_responses", _CHARTS),
        ("vote_account_responses", VOTE_ACCOUNT_PAGES),
        ("mev_validator_responses", _MEV_PAGES),
    ]
)

_VALID_CHARTS = f"(SELECT * FROM {_CHARTS} WHERE reason IS NULL)"
_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC"


def _chart_points_sql(charts: str) -> str:
    picodollars = f"replace({number('entry', '$[1]')}::VARCHAR, '.', '')"
    return f"""(
        SELECT fetched_at, response_id, {number("entry", "$[0]")} AS millis,
               epoch_ms(floor(millis)::BIGINT)::DATE AS price_date,
               {round_half_even_sql(picodollars, "1000000000000", 2)} AS sol_price_usd
        FROM (SELECT *, unnest(entries) AS entry FROM {charts})
    )"""


INGEST_PRICES = f"""
SELECT price_date::VARCHAR AS date, sol_price_usd
FROM {_chart_points_sql(f"(SELECT * FROM {_VALID_CHARTS} {_ORDER_BY_LATEST} LIMIT 1)")}
"""

PRICE_DAILY_UPSERT = f"""
WITH fetched AS (
    SELECT DISTINCT ON (price_date) price_date, sol_price_usd, 'response' AS origin
    FROM {_chart_points_sql(_VALID_CHARTS)}
    ORDER BY millis DESC, fetched_at DESC, response_id DESC, sol_price_usd DESC
)
SELECT * FROM fetched
UNION ALL
SELECT *, 'stored' FROM {DAILY_PRICES} ANTI JOIN fetched USING (price_date)
"""

VOTE_ACCOUNT_ENTRIES = f"""(
    SELECT *, if(place <= json_array_length(document, '$.result.current'), 'current', 'delinquent')
              AS status
    FROM (
        SELECT fetched_at, response_id, document, unnest(entries) AS entry,
               generate_subscripts(entries, 1) AS place
        FROM {VOTE_ACCOUNT_PAGES} WHERE reason IS NULL
    )
)"""

_VALID_RUNS = f"""(
    SELECT fetched_at, strftime({to_utc_sql("fetched_at")}, '%Y-%m-%d') AS snapshot_date
    FROM {VOTE_ACCOUNT_PAGES} GROUP BY fetched_at HAVING count(reason) = 0
)"""

_LATEST_RUNS = f"(SELECT max(fetched_at) AS fetched_at, snapshot_date FROM {_VALID_RUNS} GROUP BY 2)"


def _snapshot_rows_sql(runs: str) -> str:
    return f"""
    SELECT snapshot_date,
           strftime({to_utc_sql("fetched_at")}, '%Y-%m-%dT%H:%M:%S.%f') AS snapshot_timestamp,
           {text("entry", "$.votePubkey")} AS vote_pubkey,
           {text("entry", "$.nodePubkey")} AS node_pubkey,
           {json_integer_sql("entry", "$.activatedStake")} AS activated_stake_lamports,
           {round_half_even_sql("activated_stake_lamports", "1000000000", 2)} AS activated_stake_sol,
           {json_integer_sql("entry", "$.commission")} AS commission,
           {json_integer_sql("entry", "$.lastVote")} AS last_vote,
           {json_integer_sql("entry", "$.rootSlot")} AS root_slot,
           {boolean("entry", "$.epochVoteAccount")} AS epoch_vote_account, status,
           replace({_json_value_sql("entry", "$.epochCredits", "'ARRAY'", "VARCHAR")}, ',', ', ')
               AS epoch_credits
    FROM {VOTE_ACCOUNT_ENTRIES} JOIN {runs} USING (fetched_at)
    """


INGEST_VALIDATOR_SNAPSHOTS = f"""
SELECT * FROM validator_snapshots UNION ALL {_snapshot_rows_sql(_VALID_RUNS)}
"""

SNAPSHOT_DAY_UPSERT = f"""
SELECT * FROM validator_snapshots ANTI JOIN {_LATEST_RUNS} USING (snapshot_date)
UNION ALL {_snapshot_rows_sql(_LATEST_RUNS)}
"""

CURRENT_EPOCH = f"""(
    SELECT {json_integer_sql("document", "$.result.epoch")} AS epoch FROM {documents("epoch_responses")}
    WHERE epoch IS NOT NULL {_ORDER_BY_LATEST} LIMIT 1
)"""

_NETWORK_TOTALS = f"""(
    SELECT epoch, coalesce({json_integer_sql("document", "$.total_network_mev_lamports")}, 0) AS network
    FROM (SELECT DISTINCT ON (epoch) * FROM {documents("mev_network_responses")} {_ORDER_BY_LATEST})
    WHERE document IS NOT NULL
)"""

INGEST_RECENT_MEV = f"""
WITH pages AS (
    SELECT * FROM {_MEV_PAGES} WHERE {CURRENT_EPOCH} - epoch BETWEEN 0 AND 4
    QUALIFY count(reason) OVER (PARTITION BY epoch) = 0
)
SELECT epoch, {text("entry", "$.vote_account")} AS vote_account,
       coalesce({text("entry", "$.identity_account")}, '') AS identity_account,
       {json_integer_sql("entry", "$.mev_rewards")} AS mev_rewards_lamports,
       {round_half_even_sql("mev_rewards_lamports", "1000000000", 6)} AS mev_rewards_sol,
       {json_integer_sql("entry", "$.mev_commission_bps")} AS mev_commission_bps,
       coalesce({json_integer_sql("entry", "$.priority_fee_rewards")}, 0) AS priority_fee_rewards_lamports,
       {round_half_even_sql("priority_fee_rewards_lamports", "1000000000", 6)} AS priority_fee_rewards_sol,
       {boolean("entry", "$.running_jito")} AS running_jito,
       coalesce({boolean("entry", "$.running_bam")}, false) AS running_bam,
       {round_half_even_sql(json_integer_sql("entry", "$.active_stake"), "1000000000", 2)} AS active_stake_sol,
       network AS total_network_mev_lamports,
       {round_half_even_sql("network", "1000000000", 4)} AS total_network_mev_sol
FROM (SELECT epoch, unnest(entries) AS entry FROM pages) JOIN {_NETWORK_TOTALS} USING (epoch)
"""

_HISTORY_ENTRIES = f"""(
    SELECT epoch, {json_integer_sql("entry", "$.mev_rewards")} AS amount
    FROM (SELECT epoch, unnest(entries) AS entry FROM {_MEV_PAGES})
)"""


def _top_share_sql(top_n: int) -> str:
    share = round_half_even_sql(
        f"100 * sum(amount) FILTER (WHERE place <= {top_n})", "max(total)", 1
    )
    return f"if(max(total) > 0, {share}, 0)"


INGEST_MEV_HISTORY = f"""
WITH epochs AS (
    SELECT epoch FROM {documents("mev_validator_responses")}
    WHERE epoch = {CURRENT_EPOCH} OR epoch IN (SELECT unnest(range(400, {CURRENT_EPOCH}, 10)))
    GROUP BY epoch HAVING count(document) = count(*)
)
SELECT epoch, {round_half_even_sql("network", "1000000000", 4)} AS total_mev_sol,
       count(place) AS jito_validator_count, {_top_share_sql(10)} AS mev_top_10_pct,
       {_top_share_sql(50)} AS mev_top_50_pct
FROM epochs JOIN {_NETWORK_TOTALS} USING (epoch)
LEFT JOIN {rank_rows_sql(_HISTORY_ENTRIES, "epoch", "amount")} USING (epoch)
GROUP BY epoch, network HAVING count(place) = count(amount)
"""


def _deduplicate_mev_sql(relation: str) -> str:
    return f"""(
        SELECT DISTINCT ON (epoch, vote_account)
               epoch, vote_account, mev_rewards_lamports, active_stake_sol
        FROM {relation} WHERE vote_account IS NOT NULL
        ORDER BY mev_rewards_lamports DESC, active_stake_sol DESC
    )"""


MEV_EPOCH_UPSERT = f"""
SELECT epoch, vote_account,
       coalesce(incoming.mev_rewards_lamports, kept.mev_rewards_lamports) AS mev_rewards_lamports,
       coalesce(incoming.active_stake_sol, kept.active_stake_sol) AS active_stake_sol,
       CASE WHEN incoming.epoch IS NULL THEN 'kept' WHEN kept.epoch IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM {_deduplicate_mev_sql(f"({INGEST_RECENT_MEV})")} incoming
FULL JOIN {_deduplicate_mev_sql("validator_mev")} kept USING (epoch, vote_account)
"""

INGEST_FEE_SERIES = r"""
WITH fields AS (
    SELECT regexp_extract(
        line_text, '^("[^"]+"|[^",]+),("[^"]*"|[^",]*),("[^"]*"|[^",]*)$', ['name', 'time', 'sol']
    ) AS line FROM fee_export_lines
),
bare AS (
    SELECT trim(line.name, '"') AS series, trim(line.time, '"') AS time, trim(line.sol, '"') AS sol
    FROM fields
)
SELECT series, make_timestamptz(try_cast(time AS BIGINT) * 1000) AS observed_at,
       epoch_ms(try_cast(time AS BIGINT))::DATE AS fee_date, try_cast(sol AS DOUBLE) AS value_sol
FROM bare
WHERE regexp_full_match(time, '[+-]?\d+') AND regexp_full_match(sol, '[\d.eE+-]+')
  AND isfinite(value_sol)
"""
