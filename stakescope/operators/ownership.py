"""Infer validator operators by clustering vote keys that share node keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from stakescope.functions.amounts import percent
from stakescope.operators.components import connected_components
from stakescope.operators.concentration import when_total_positive
from stakescope.operators.distribution import (
    compute_distribution_metrics,
    nakamoto,
    top_n_sum,
)
from stakescope.operators.joins import join_null_safe, lookup, union_all
from stakescope.operators.periods import broadcast_calendar
from stakescope.scratch import checkpoint


def _get_key_pairs(snapshots: DataFrame) -> DataFrame:
    """Return distinct vote/node key pairs, with the node's minimum vote key as ``least_user``.

    Linking each vote key to that minimum needs only one edge per pair, regardless of how many
    vote keys share the node.
    """
    pairs = (
        snapshots.filter("vote_pubkey IS NOT NULL")
        .selectExpr("vote_pubkey", "nullif(node_pubkey, '') AS node_pubkey")
        .distinct()
    )
    pairs = checkpoint(pairs)
    min_vote_keys = pairs.groupBy("node_pubkey").agg(
        expr("min(vote_pubkey) AS least_user")
    )
    return lookup(pairs, min_vote_keys, "node_pubkey")


def _find_key_components(pairs: DataFrame) -> DataFrame:
    return connected_components(pairs.select("vote_pubkey", "least_user"))


def find_linked_vote_keys(snapshots: DataFrame) -> DataFrame:
    """Label vote keys transitively linked by shared node keys with their connected component."""
    return _find_key_components(_get_key_pairs(snapshots))


def with_operator(
    df: DataFrame, linked_keys: DataFrame, vote_key_col: str
) -> DataFrame:
    """Add ``operator`` from ``find_linked_vote_keys``, defaulting to the vote key if unlinked."""
    labelled = lookup(df, linked_keys.toDF(vote_key_col, "operator"), vote_key_col)
    return labelled.withColumn("operator", coalesce("operator", vote_key_col))


def build_operator_clusters(snapshots: DataFrame) -> DataFrame:
    """Map each vote key to its operator ID (the cluster's minimum vote key) and cluster size."""
    pairs = _get_key_pairs(snapshots)
    # Attribute each node key to its minimum vote key so that it is counted once per operator.
    node_counts = pairs.groupBy("vote_pubkey").agg(
        expr("count_if(vote_pubkey = least_user) AS nodes")
    )
    members = checkpoint(
        with_operator(node_counts, _find_key_components(pairs), "vote_pubkey")
    )
    operators = members.groupBy("operator").agg(
        expr("min(vote_pubkey) AS operator_id"),
        expr("count(*) AS vote_keys"),
        expr("sum(nodes) AS node_keys"),
    )
    return lookup(members, operators, "operator").drop("operator", "nodes")


def compute_operator_reward_concentration(
    daily_totals: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute the daily Nakamoto coefficient of rewards by vote key and by operator."""
    rewards = daily_totals.select("pubkey", "reward_date", "lamports")
    linked_keys = find_linked_vote_keys(snapshots).toDF("pubkey", "operator")
    by_key = checkpoint(lookup(rewards, linked_keys, "pubkey").drop("pubkey"))
    # Most keys are unlinked and do not need a second aggregation.
    linked_totals = (
        by_key.filter("operator IS NOT NULL")
        .groupBy("reward_date", "operator")
        .agg(expr("sum(lamports) AS lamports"))
    )
    by_operator = union_all([by_key.filter("operator IS NULL"), linked_totals])

    key_metrics = compute_distribution_metrics(
        by_key, "reward_date", "lamports", fewest=nakamoto()
    ).selectExpr(
        "reward_date", "all_members AS validators", "fewest AS fewest_validators"
    )
    operator_metrics = compute_distribution_metrics(
        by_operator, "reward_date", "lamports", fewest=nakamoto(), top=top_n_sum(1)
    )
    return join_null_safe(
        operator_metrics, broadcast_calendar(key_metrics), ["reward_date"]
    ).select(
        "reward_date",
        "validators",
        expr("all_members AS operators"),
        when_total_positive(col("fewest_validators")).alias("validator_nakamoto"),
        when_total_positive(col("fewest")).alias("operator_nakamoto"),
        when_total_positive(percent(col("top"), col("total"))).alias(
            "top_operator_pct"
        ),
    )
