"""Queries that run a single extract, load or upsert and return the stored result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakescope.jobs import chain, mev, prices, snapshots
from stakescope.jobs.fees import ingest_fee_export
from stakescope.jobs.quarantine import quarantine_responses
from stakescope.operators.quality import union_with_label
from stakescope.session import run_concurrently
from stakescope.settings import ExtractWindow
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import Workspace


def extract_rewards_to_lake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: ExtractWindow = ExtractWindow(),
) -> DataFrame:
    """Stage the extract window's reward events, export them to the lake and read them back."""
    workspace = Workspace(spark, output)
    chain.extract(LandingReader(spark, data_dir), workspace, chain.REWARDS, window)
    return workspace.lake.read(chain.REWARDS.raw)


def extract_blocks_to_lake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: ExtractWindow = ExtractWindow(),
) -> DataFrame:
    """Stage the extract window's blocks, export them to the lake and read them back."""
    workspace = Workspace(spark, output)
    chain.extract(LandingReader(spark, data_dir), workspace, chain.BLOCKS, window)
    return workspace.lake.read(chain.BLOCKS.raw)


def clustered_chain_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rewards and blocks clustered and partitioned by month, and summarize each month."""
    write_table = partial(
        chain.store_by_month, LandingReader(spark, data_dir), Workspace(spark, output)
    )
    tables = (chain.REWARDS, chain.BLOCKS)
    stored_dfs = run_concurrently(
        spark, *[partial(write_table, table) for table in tables]
    )
    summaries = {
        table.source: chain.summarize_months(df, table)
        for table, df in zip(tables, stored_dfs)
    }
    return union_with_label(summaries, "table_name")


def ingest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest valid price chart into the raw price table via the lake and return it."""
    workspace = Workspace(spark, output)
    prices.extract(LandingReader(spark, data_dir).table("price_responses"), workspace)
    prices.load(workspace)
    return workspace.warehouse.read(prices.RAW_PRICES)


def price_daily_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the raw prices with all valid price charts and return one price per day."""
    reader = LandingReader(spark, data_dir)
    return prices.upsert_daily(
        reader.table("price_responses"), reader.prices, Workspace(spark, output)
    )


def _extract_snapshots(
    reader: LandingReader, workspace: Workspace
) -> snapshots.SnapshotRuns:
    runs, _ = run_concurrently(
        reader.spark,
        lambda: snapshots.extract(reader.pages("vote_account_responses"), workspace),
        lambda: snapshots.adopt_history(reader.snapshots, workspace),
    )
    return runs


def ingest_validator_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every valid run of vote account responses and return the snapshot history."""
    workspace = Workspace(spark, output)
    runs = _extract_snapshots(LandingReader(spark, data_dir), workspace)
    snapshots.append_runs(runs, workspace)
    return snapshots.read_history(workspace)


def snapshot_day_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each fetched date with its latest valid run and return the snapshot history."""
    workspace = Workspace(spark, output)
    runs = _extract_snapshots(LandingReader(spark, data_dir), workspace)
    snapshots.overwrite_dates(runs.rows_per_date, workspace)
    return snapshots.read_history(workspace)


def ingest_recent_mev(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and return per-validator MEV for the last five epochs, skipping failed epochs."""
    return mev.ingest_recent(LandingReader(spark, data_dir), Workspace(spark, output))


def ingest_mev_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and return network MEV, validator counts and top-N shares for every tenth epoch."""
    return mev.ingest_history(LandingReader(spark, data_dir), Workspace(spark, output))


def mev_epoch_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the fetched epochs and return MEV per epoch and account with its merge action."""
    reader = LandingReader(spark, data_dir)
    merged_df = mev.upsert_epochs(
        mev.read_recent(reader).rows, reader.mev, Workspace(spark, output)
    )
    return merged_df.select(
        "epoch", "vote_account", "mev_rewards_lamports", "active_stake_sol", "action"
    )


def ingest_fee_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and return daily network fees from the CSV export, quarantining malformed lines."""
    lines_df = LandingReader(spark, data_dir).table("fee_export_lines")
    return ingest_fee_export(lines_df, Workspace(spark, output))


def response_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid API responses and return them with their rejection reasons."""
    validated_df = quarantine_responses(
        LandingReader(spark, data_dir), Workspace(spark, output)
    )
    rejected_df = validated_df.filter("verdict = 'rejected'")
    return rejected_df.select("source", "response_id", "fetched_at", "reason")
