"""Attribute each voting reward and block fee exactly once to the validator that earned it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from stakescope.functions.amounts import exact_mean, exact_sum, to_sol
from stakescope.functions.dates import utc_date, utc_month
from stakescope.operators.joins import join_null_safe, union_all
from stakescope.operators.staging import stage_snapshots


def _allocate_fees_to_vote_keys(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Split each node's fees equally among the vote keys in its latest snapshot as of that day.

    Blocks and snapshots are first aggregated to one row per node and day, so the number of days
    bounds the size of the forward-fill window. Fees with no matching snapshot get a null vote key.
    """
    node_vote_keys = (
        stage_snapshots(
            snapshots.filter("vote_pubkey IS NOT NULL AND node_pubkey IS NOT NULL")
        )
        .selectExpr(
            "node_pubkey AS leader", "snapshot_date AS listed_on", "vote_pubkey"
        )
        .distinct()
    )
    vote_key_counts = node_vote_keys.groupBy("leader", expr("listed_on AS day")).agg(
        expr("struct(listed_on, count(*) AS holders) AS listing")
    )
    daily_fees = blocks.groupBy(
        "leader",
        utc_date("block_timestamp").alias("day"),
        utc_month("block_timestamp").alias("ledger_month"),
    ).agg(exact_sum("leader_reward").alias("lamports"))
    as_of_window = Window.partitionBy("leader").orderBy("day")
    fees_by_snapshot = (
        union_all([daily_fees, vote_key_counts])
        .withColumn("listing", F.max("listing").over(as_of_window))
        .filter("ledger_month IS NOT NULL")
        .groupBy("leader", "ledger_month", "listing.listed_on", "listing.holders")
        .agg(expr("sum(lamports) AS lamports"))
    )
    fee_share = exact_mean(col("lamports"), expr("coalesce(holders, 1)"))
    return join_null_safe(
        fees_by_snapshot, node_vote_keys, ["leader", "listed_on"], "left"
    ).select("ledger_month", "vote_pubkey", fee_share.alias("fees"))


def build_monthly_ledger(
    rewards: DataFrame, blocks: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Sum voting rewards and block fees per vote key and month, excluding null timestamps.

    Unattributed amounts get a null vote key, so monthly totals reconcile with the source data.
    """
    voting_rewards = (
        rewards.filter("reward_type = 'Voting' AND block_timestamp IS NOT NULL")
        .groupBy(
            utc_month("block_timestamp").alias("ledger_month"),
            expr("pubkey AS vote_pubkey"),
        )
        .agg(exact_sum("lamports").alias("voting"))
    )
    fees = _allocate_fees_to_vote_keys(
        blocks.filter("block_timestamp IS NOT NULL"), snapshots
    )
    return (
        union_all([voting_rewards, fees])
        .groupBy("ledger_month", "vote_pubkey")
        .agg(
            zeroifnull(to_sol(F.sum("voting"))).alias("voting_sol"),
            zeroifnull(to_sol(F.sum("fees"))).alias("block_fees_sol"),
        )
        .withColumn("revenue_sol", expr("voting_sol + block_fees_sol"))
    )
