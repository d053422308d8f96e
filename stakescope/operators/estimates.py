"""Approximate metrics with documented error bounds, from bounded-size sketches and histograms."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lit,
    xxhash64,
)

from stakescope.functions.amounts import exact_sum, to_sol
from stakescope.operators.distribution import (
    aggregate_bucket_spans,
    assign_buckets,
    crosses_share_threshold,
)
from stakescope.operators.staging import stage_blocks
from stakescope.settings import NAKAMOTO_PERCENT

# A HyperLogLog sketch of 2 ** 15 registers takes at most 32 KB and has a standard error of 0.6%.
SKETCH_BITS = 15

# At this resolution buckets are 0.54% wide, which bounds the error of the Nakamoto estimate.
FINE_BUCKETS_PER_DOUBLING = 128


def daily_validator_sketches(staged_rewards: DataFrame) -> DataFrame:
    """Aggregate rewards into a daily event count and a mergeable HyperLogLog sketch of pubkeys."""
    # Hash the keys first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("pubkey"), SKETCH_BITS)
    return (
        staged_rewards.filter("block_timestamp IS NOT NULL")
        .groupBy("reward_date")
        .agg(expr("count(*) AS reward_events"), sketch.alias("sketch"))
    )


def estimate_rolling_active_validators(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct validator count per trailing window by merging daily sketches."""
    return (
        sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("age", expr("explode(sequence(0, window_days - 1))"))
        .groupBy(
            expr("date_add(reward_date, age) AS reward_date"),
            expr("bigint(window_days) AS window_days"),
        )
        .agg(
            expr("sum(reward_events) AS reward_events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_validators"),
            expr("min(age) = 0 AS has_own_rewards"),
        )
        .filter("has_own_rewards")
        .drop("has_own_rewards")
    )


def estimate_block_fee_quantiles(
    blocks: DataFrame, sketch_size: int = 8_000
) -> DataFrame:
    """Estimate p50, p90 and p99 block fees per day and overall, in a single pass.

    The KLL sketch samples fees as 64-bit integers, so each estimate is an observed value. At the
    default size, the normalized rank error is below 0.04% with 99% confidence.
    """
    sketch = kll_sketch_agg_bigint("leader_reward", sketch_size)
    return (
        stage_blocks(
            blocks.filter("block_timestamp IS NOT NULL AND leader_reward IS NOT NULL")
        )
        .rollup("block_date")
        .agg(
            expr("count(*) AS block_count"),
            sketch.alias("sketch"),
            expr("max(leader_reward) AS max_lamports"),
        )
        .filter("block_count > 0")
        .selectExpr(
            "coalesce(string(block_date), 'all') AS period",
            "block_count",
            *[
                f"kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) AS p{percentile}_lamports"
                for percentile in (50, 90, 99)
            ],
            "max_lamports",
        )
    )


def find_top_earners(
    staged_rewards: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Find the validators with at least ``min_share`` of all positive voting rewards.

    No sketch is needed: partial aggregation already reduces the events to one sum per key and
    task, so the totals are exact.
    """
    earnings = (
        staged_rewards.filter("lamports > 0")
        .groupBy("pubkey")
        .agg(exact_sum("lamports").alias("lamports"))
    )
    return (
        earnings.withColumn("network", earnings.agg(F.sum("lamports")).scalar())
        .filter(col("lamports") >= col("network") * min_share)
        .select(
            "pubkey",
            to_sol("lamports").alias("estimated_sol"),
            to_sol("network").alias("network_total_sol"),
        )
    )


def estimate_nakamoto_coefficient(
    daily_totals: DataFrame, threshold_pct: int = NAKAMOTO_PERCENT
) -> DataFrame:
    """Estimate each day's Nakamoto coefficient from a histogram of its positive totals.

    Values in the bucket that crosses the threshold are approximated by the bucket mean. The
    result never underestimates, and overestimates by at most 0.55%, rounded up.
    """
    positive_totals = daily_totals.filter("lamports > 0")
    bucketed_df = assign_buckets(
        positive_totals, "reward_date", "lamports", FINE_BUCKETS_PER_DOUBLING
    )
    shortfall = f"({threshold_pct} * total - 100 * amount_above)"
    estimate = expr(
        f"members_above + ({shortfall} * members - 1) div (100 * amount) + 1"
    )
    return (
        aggregate_bucket_spans(bucketed_df, "reward_date")
        .filter(crosses_share_threshold(threshold_pct))
        .select(
            "reward_date",
            expr("all_members AS validators"),
            to_sol("total").alias("total_rewards_sol"),
            estimate.alias("approx_nakamoto"),
        )
    )
