"""Predict a block's fees from its transaction count and leader.

Log fee is regressed on log transaction count, with a per-leader offset that captures how well
each leader packs its blocks. Fitting in log space predicts a typical fee and is robust to rare
spikes. Both steps have closed-form solutions, so training takes one grouped pass over the blocks.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, least, lit, ln, when, zeroifnull

from stakescope.functions.amounts import LAMPORT_DIGITS, to_sol
from stakescope.functions.dates import day_start
from stakescope.operators.joins import lookup
from stakescope.scratch import checkpoint

# Shrinkage strength for leader offsets, as a pseudo-count of blocks with zero residual.
PRIOR_BLOCKS = 2

# The slope is set to 0 unless the variance of the log transaction counts exceeds this.
MIN_VARIANCE = 1e-9


def score_block_fees(blocks: DataFrame, train_before: date) -> DataFrame:
    """Train on the blocks before ``train_before`` and predict the fee of every later block.

    Unseen leaders get an offset of 0. Without training data, all predictions are 0.
    """
    is_training = col("block_timestamp") < day_start(train_before)
    slots = checkpoint(
        blocks.dropna(subset=["block_timestamp", "transaction_count", "leader_reward"])
        .groupBy("slot")
        .agg(
            to_sol(F.max(when(is_training, col("leader_reward")))).alias(
                "training_fee"
            ),
            expr("max(transaction_count) AS transaction_count"),
            to_sol(F.max("leader_reward")).alias("fee_sol"),
            # Hash the leader key to keep rows narrow in the aggregation and the shuffle.
            expr("min(if(leader IS NULL, NULL, xxhash64(leader))) AS leader_id"),
        )
        .withColumn("x", expr("log1p(greatest(transaction_count, 0))"))
    )
    moments = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    leader_stats = checkpoint(
        slots.filter("training_fee > 0")
        .withColumn("y", ln("training_fee"))
        .groupBy("leader_id")
        .agg(
            expr("max(training_fee) AS highest"),
            *[expr(f"sum({term}) AS sum_{name}") for name, term in moments.items()],
        )
    )
    stats = leader_stats.agg(
        expr("max(highest) AS highest"),
        *[expr(f"sum(sum_{name}) / sum(sum_n) AS {name}") for name in moments],
    ).first()

    holdout = slots.filter("training_fee IS NULL")
    predicted = lit(0.0)
    if stats.highest is not None:
        variance = stats.xx - stats.x**2
        slope = (
            (stats.xy - stats.x * stats.y) / variance
            if variance > MIN_VARIANCE
            else 0.0
        )
        intercept = stats.y - slope * stats.x
        residual_sum = col("sum_y") - slope * col("sum_x") - intercept * col("sum_n")
        offset = (residual_sum / (col("sum_n") + PRIOR_BLOCKS)).alias("offset")
        holdout = lookup(holdout, leader_stats.select("leader_id", offset), "leader_id")
        fitted = exp(intercept + slope * col("x") + zeroifnull("offset"))
        predicted = F.round(least(fitted, lit(stats.highest)), LAMPORT_DIGITS)
    return holdout.select(
        "slot", "transaction_count", "fee_sol", predicted.alias("predicted_fee_sol")
    )
