"""Queries on MEV, MEV client adoption and the network's fee mix."""

from pyspark.sql import DataFrame, SparkSession

from stakescope.jobs.mev import read_history
from stakescope.operators import fees, mev, rewards, trends
from stakescope.plans.shared import totals
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader


def client_dominance(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return the number of active validators on the MEV client and their share of all blocks."""
    reader = LandingReader(spark, data_dir)
    return mev.compute_client_dominance(
        reader.snapshots, reader.mev, reader.blocks, scope
    )


def client_adoption_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validators that adopt or drop the MEV client between consecutive landed epochs."""
    return mev.compute_client_adoption_flows(
        LandingReader(spark, data_dir).pages("mev_validator_responses")
    )


def mev_adoption_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network MEV and the number of validators on the MEV client, by epoch and date."""
    return trends.mev_adoption_series(
        read_history(LandingReader(spark, data_dir)).rows
    ).orderBy("epoch")


def peak_to_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the peak and latest values of the validator count and of network MEV."""
    reader = LandingReader(spark, data_dir)
    return trends.compare_peak_to_latest(
        rewards.validator_count_history(totals(reader)),
        trends.mev_adoption_series(read_history(reader).rows),
    )


def mev_per_block_by_stake(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return MEV per block by stake decile, to show whether large validators extract more."""
    reader = LandingReader(spark, data_dir)
    return mev.compute_mev_per_block_by_stake(
        reader.snapshots, reader.blocks, reader.mev, scope
    )


def mev_commission_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each epoch's MEV into validator commission and staker rewards."""
    return mev.compute_mev_commission_split(LandingReader(spark, data_dir).mev)


def mev_stake_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of MEV on stake for each epoch."""
    return mev.fit_mev_stake_elasticity(LandingReader(spark, data_dir).mev)


def fee_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down network block revenue into base fees, priority fees and tips."""
    lines_df = LandingReader(spark, data_dir).table("fee_export_lines")
    return fees.compute_fee_mix(fees.build_fee_series(fees.parse_fee_lines(lines_df)))
