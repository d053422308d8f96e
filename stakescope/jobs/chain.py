"""Extract rewards and blocks to the data lake and load them into month-partitioned tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from stakescope.functions.amounts import exact_sum, to_sol
from stakescope.operators.staging import filter_by_extract_window
from stakescope.settings import ExtractWindow
from stakescope.sources import schemas
from stakescope.sources.landed import LandingReader
from stakescope.sources.monthly import write_by_month
from stakescope.sources.stores import Workspace


@dataclass(frozen=True)
class ChainTable:
    """Event table config: source and raw names, schema, and key, amount and clustering columns."""

    source: str
    raw: str
    schema: str
    key: str
    amount: str
    cluster_by: tuple[str, ...]


REWARDS = ChainTable(
    source="block_rewards",
    raw="raw_block_rewards",
    schema=schemas.REWARDS_SCHEMA,
    key="pubkey",
    amount="lamports",
    cluster_by=("pubkey", "block_slot"),
)
BLOCKS = ChainTable(
    source="chain_blocks",
    raw="raw_blocks",
    schema=schemas.BLOCKS_SCHEMA,
    key="leader",
    amount="leader_reward",
    cluster_by=("block_timestamp", "slot"),
)


def extract(
    landed: LandingReader,
    workspace: Workspace,
    table: ChainTable,
    window: ExtractWindow,
) -> int:
    """Overwrite the staging table with the window's rows, then overwrite the lake export from it.

    The full window is re-extracted on each run to capture late-arriving rows.
    """
    staged_df = workspace.staging.publish(
        table.raw, filter_by_extract_window(landed.table(table.source), window)
    )
    return workspace.lake.replace(table.raw, staged_df)


def load(workspace: Workspace, table: ChainTable) -> int:
    """Overwrite the raw warehouse table with all lake export shards, partitioned by month."""
    export_df = workspace.lake.read(table.raw, table.schema)
    return write_by_month(workspace.warehouse, table.raw, export_df, table.cluster_by)


def store_by_month(
    landed: LandingReader, workspace: Workspace, table: ChainTable
) -> DataFrame:
    """Write the full table to clustered monthly partitions and read it back."""
    table_name = f"{table.source}_by_month"
    write_by_month(
        workspace.warehouse, table_name, landed.table(table.source), table.cluster_by
    )
    return workspace.warehouse.read(table_name)


def summarize_months(monthly_df: DataFrame, table: ChainTable) -> DataFrame:
    """Return the row count, distinct key count and total SOL for each monthly partition."""
    return monthly_df.groupBy("block_month").agg(
        expr("count(*) AS row_count"),
        count_distinct(table.key).alias("distinct_keys"),
        to_sol(exact_sum(table.amount)).alias("amount_sol"),
    )
