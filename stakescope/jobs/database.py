"""Register the warehouse as a catalog database so later sessions can query its tables by name."""

from functools import partial

from pyspark.sql import SparkSession

from stakescope.functions.amounts import LAMPORTS_TYPE
from stakescope.functions.dates import SECONDS_PER_DAY
from stakescope.jobs import chain, fees, ledger, mev, models, prices, report, snapshots
from stakescope.session import run_concurrently
from stakescope.settings import LAMPORTS_PER_SOL
from stakescope.sources.stores import TableStore

# Base tables of the views, overwritten on every load.
LOADED_TABLES = (chain.REWARDS.raw, chain.BLOCKS.raw, prices.RAW_PRICES)
TABLES = (
    *LOADED_TABLES,
    snapshots.HISTORY,
    mev.RECENT_MEV,
    mev.MEV_HISTORY,
    fees.FEE_SERIES,
    *models.MART_KEYS,
    report.VOTING_RATES,
    report.BLOCK_FEE_RATES,
    report.VALIDATOR_COUNTS,
    *report.DATA_SETS,
    ledger.LEDGER,
)

_SOL = f"{LAMPORTS_PER_SOL}D"
_UTC_DATE = f"date_from_unix_date(int(floor(unix_seconds(block_timestamp) / {SECONDS_PER_DAY})))"
_DAILY_TOTALS = f"""(
    SELECT pubkey, reward_date, count(*) AS reward_events, count(lamports) AS paid_events,
           sum(CAST(lamports AS {LAMPORTS_TYPE})) AS lamports
    FROM {{database}}.stg_block_rewards GROUP BY pubkey, reward_date
)"""

# The catalog stores views as SQL text, so these duplicate the logic of ``models.publish_views``.
VIEWS = {
    "stg_block_rewards": f"""
        SELECT block_slot, block_hash, block_timestamp, pubkey, reward_type, lamports,
               lamports / {_SOL} AS reward_sol, post_balance / {_SOL} AS post_balance_sol,
               commission, {_UTC_DATE} AS reward_date
        FROM {{database}}.raw_block_rewards WHERE pubkey IS NOT NULL AND reward_type = 'Voting'
    """,
    "stg_blocks": f"""
        SELECT * EXCEPT (block_month), {_UTC_DATE} AS block_date FROM {{database}}.raw_blocks
    """,
    "stg_sol_price": """
        SELECT to_date(date, 'yyyy-MM-dd') AS price_date, sol_price_usd
        FROM {database}.raw_sol_price
    """,
    "int_validator_daily_rewards": f"""
        SELECT pubkey, reward_date, reward_events, lamports / {_SOL} AS total_reward_sol,
               try_divide(double(lamports), paid_events) / {_SOL} AS avg_reward_sol
        FROM {_DAILY_TOTALS}
    """,
    "int_validator_summary": f"""
        SELECT pubkey, count(reward_date) AS active_days,
               sum(lamports) / {_SOL} AS total_earned_sol,
               try_divide(double(sum(lamports)), count(lamports)) / {_SOL} AS avg_daily_reward_sol,
               min(lamports) / {_SOL} AS min_daily_reward_sol,
               max(lamports) / {_SOL} AS max_daily_reward_sol,
               min(reward_date) AS first_seen, max(reward_date) AS last_seen
        FROM {_DAILY_TOTALS} GROUP BY pubkey
    """,
    "int_daily_network_stats": f"""
        SELECT reward_date, count(*) AS active_validators,
               sum(lamports) / {_SOL} AS total_network_rewards_sol,
               try_divide(double(sum(lamports)), count(lamports)) / {_SOL}
                   AS avg_validator_reward_sol,
               percentile_approx(lamports / {_SOL}, 0.5) AS median_validator_reward_sol,
               percentile_approx(lamports / {_SOL}, 0.25) AS p25_validator_reward_sol,
               percentile_approx(lamports / {_SOL}, 0.75) AS p75_validator_reward_sol
        FROM {_DAILY_TOTALS} GROUP BY reward_date
    """,
}


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def publish(warehouse: TableStore, database: str) -> None:
    """Register every fully written table, and create the views if all their base tables exist."""
    for name in filter(warehouse.has, TABLES):
        warehouse.register(name, database)
    if all(map(warehouse.has, LOADED_TABLES)):
        for name, query in VIEWS.items():
            statement = f"CREATE OR REPLACE VIEW {{database}}.{name} AS {query}"
            warehouse.spark.sql(statement.format(database=_quote_identifier(database)))


def sync_catalog_partitions(warehouse: TableStore, database: str) -> None:
    """Refresh the catalog's monthly partitions after a load so the views reflect the new data."""
    for name in LOADED_TABLES:
        warehouse.register(name, database)


def get_catalog_stats(
    spark: SparkSession, database: str
) -> dict[str, tuple[str, int, int | None]]:
    """Return the type, row count and partition count of each table and view, via a new session."""
    session = spark.newSession()

    def get_table_stats(name: str, is_view: bool) -> tuple[str, int, int | None]:
        qualified_name = f"{_quote_identifier(database)}.{name}"
        df = session.table(qualified_name)
        partition_count = None
        if "block_month" in df.columns:
            partition_count = session.sql(f"SHOW PARTITIONS {qualified_name}").count()
        return "view" if is_view else "table", df.count(), partition_count

    tables = [
        table
        for table in session.catalog.listTables(_quote_identifier(database))
        if not table.isTemporary
    ]
    tasks = [
        partial(get_table_stats, table.name, table.tableType == "VIEW")
        for table in tables
    ]
    return dict(
        zip((table.name for table in tables), run_concurrently(session, *tasks))
    )
