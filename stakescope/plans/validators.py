"""Validator set queries: membership, churn, history, performance and ownership."""

from pyspark.sql import DataFrame, SparkSession

from stakescope.operators import ownership, snapshots, staging
from stakescope.settings import ReportScope
from stakescope.sources.landed import LandingReader


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the latest snapshot date, including delinquent validators."""
    return staging.get_latest_snapshot(LandingReader(spark, data_dir).snapshots)


def active_validators(
    spark: SparkSession, data_dir: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return snapshot rows for validators that were voting on the report's snapshot date."""
    return staging.active_validators(
        LandingReader(spark, data_dir).snapshots, scope.snapshot_date
    )


def validator_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joined, returned and departed counts and departed stake between snapshots."""
    return snapshots.compute_validator_churn(LandingReader(spark, data_dir).snapshots)


def validator_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each validator's status, node key and commission."""
    return snapshots.build_attribute_history(LandingReader(spark, data_dir).snapshots)


def vote_credit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each validator's vote credits per epoch as a percentage of the epoch maximum."""
    return snapshots.vote_credit_performance(LandingReader(spark, data_dir).snapshots)


def operator_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vote keys into operators, linking those that ever used the same node key."""
    return ownership.build_operator_clusters(LandingReader(spark, data_dir).snapshots)
