"""Block queries, and completeness and consistency checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stakescope.operators import blocks, quality, staging
from stakescope.sources.landed import LandingReader


def stage_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all blocks with their UTC date."""
    return staging.stage_blocks(LandingReader(spark, data_dir).blocks)


def dedupe_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate blocks by slot, counting each slot's records and distinct versions."""
    return blocks.dedupe_blocks(LandingReader(spark, data_dir).blocks)


def missing_block_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the block height ranges that are missing from the export and need a backfill."""
    return blocks.find_missing_block_ranges(LandingReader(spark, data_dir).blocks)


def chain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the exported blocks into contiguous chain segments linked by parent hash."""
    return blocks.find_chain_segments(LandingReader(spark, data_dir).blocks)


def fee_reward_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots where the block's leader reward does not match its fee reward events."""
    reader = LandingReader(spark, data_dir)
    return blocks.reconcile_fee_rewards(reader.blocks, reader.rewards)


def block_fee_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose fees are outliers far above the daily median."""
    return blocks.flag_fee_spikes(LandingReader(spark, data_dir).blocks)


def blocks_vs_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's block count with the count expected from its stake at the time."""
    reader = LandingReader(spark, data_dir)
    return blocks.blocks_vs_stake(reader.blocks, reader.snapshots)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates and null keys in the five raw tables, by day or epoch and category."""
    reader = LandingReader(spark, data_dir)
    return quality.audit_raw_tables(
        reader.rewards, reader.blocks, reader.snapshots, reader.mev, reader.prices
    )
