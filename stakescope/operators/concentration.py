"""Concentration metrics for validator rewards, stake, block production and MEV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, lit, posexplode, when

from stakescope.functions.amounts import (
    LAMPORTS_TYPE,
    percent,
    ratio,
    rounded_percent,
    rounded_ratio,
    rounded_sol,
    to_sol,
)
from stakescope.functions.dates import day_start, week_start
from stakescope.functions.labels import decentralization_status
from stakescope.operators.distribution import (
    compute_distribution_metrics,
    nakamoto,
    quantile,
    sum_of_pairwise_differences,
    sum_of_squares,
    top_n_sum,
)
from stakescope.operators.mev import sum_completed_mev_per_account
from stakescope.operators.periods import calendar_window
from stakescope.operators.ranking import compute_top_n_totals, rank_rows
from stakescope.operators.staging import (
    filter_by_time_range,
    stage_complete_blocks,
    stage_snapshots,
)
from stakescope.settings import (
    VALIDATOR_COUNT_SANITY_LIMIT,
    NAKAMOTO_PERCENT,
    ReportScope,
)

# Values of N for which the top-N validators' share of daily rewards is reported.
TOP_COUNTS = (10, 50, 100)

# Lookback from the latest date, in days, for averaging the top-N shares.
FLOW_DAYS = 30

# Inclusive upper rank of each band of leaders or MEV accounts; remaining ranks form a final band.
BAND_EDGES = (10, 20, 50, 100)
LAST_BAND = "Remaining"


def _band_names(edges: tuple[int, ...]) -> list[str]:
    middle_bands = [
        f"Top {lower + 1}-{upper}" for lower, upper in zip(edges, edges[1:])
    ]
    return [f"Top {edges[0]}", *middle_bands, LAST_BAND]


def when_total_positive(metric: Column) -> Column:
    """Return ``metric`` where the period's ``total`` is positive, and null otherwise."""
    return when(expr("total > 0"), metric)


def reward_concentration(
    daily_totals: DataFrame,
    top_counts: Sequence[int] = TOP_COUNTS,
    share: int | None = NAKAMOTO_PERCENT,
) -> DataFrame:
    """Compute daily top-N voting reward shares, Nakamoto coefficient and decentralization status.

    The coefficient and status are omitted if no ``share`` threshold is set.
    """
    top_n_measures = {f"top_{count}": top_n_sum(count) for count in top_counts}
    nakamoto_measures = {"nakamoto_coefficient": nakamoto(share)} if share else {}
    status = decentralization_status(col("nakamoto_coefficient")).alias(
        "decentralization_status"
    )
    total = col("total")
    return compute_distribution_metrics(
        daily_totals, "reward_date", "lamports", **nakamoto_measures, **top_n_measures
    ).select(
        "reward_date",
        expr("all_members AS total_validators"),
        rounded_sol(total, 2).alias("total_rewards_sol"),
        *[
            rounded_percent(col(name), total).alias(f"pct_rewards_{name}")
            for name in top_n_measures
        ],
        *([*nakamoto_measures, status] if share else []),
    )


def nakamoto_series(
    concentration: DataFrame, validator_limit: int = VALIDATOR_COUNT_SANITY_LIMIT
) -> DataFrame:
    """Return the daily Nakamoto coefficient, excluding days with an implausible validator count."""
    return concentration.filter(col("total_validators") < validator_limit).select(
        "reward_date", "nakamoto_coefficient", "total_validators"
    )


def reward_flow(
    concentration: DataFrame,
    lookback_days: int = FLOW_DAYS,
    validator_limit: int = VALIDATOR_COUNT_SANITY_LIMIT,
) -> DataFrame:
    """Break down recent rewards by rank band, using the mean of the daily top-N shares.

    The window covers the latest date and the ``lookback_days`` before it. Days at or above
    ``validator_limit`` are excluded from the means but can still determine the latest date.
    """
    unbounded_window = calendar_window("reward_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    avg_shares = [
        expr(f"round(avg(cast(pct_rewards_top_{count} AS decimal(24,6))), 1)")
        for count in TOP_COUNTS
    ]
    total_share = expr(f"if(count(pct_rewards_top_{TOP_COUNTS[0]}) > 0, 100, NULL)")
    return (
        concentration.withColumn("newest", F.max("reward_date").over(unbounded_window))
        .filter(
            f"datediff(newest, reward_date) <= {lookback_days} AND total_validators < {validator_limit}"
        )
        .agg(array(*avg_shares, total_share).alias("reached"))
        .select(
            "reached", posexplode(lit(_band_names(TOP_COUNTS))).alias("band", "target")
        )
        .selectExpr(
            "'Total Network Rewards' AS source",
            "target",
            "double(reached[band] - coalesce(get(reached, band - 1), 0)) AS pct",
            "double(reached[band]) AS cumulative_pct",
        )
    )


def rank_daily_rewards(daily_totals: DataFrame) -> DataFrame:
    """Rank validators by reward within each day and add the cumulative share of the daily total."""
    rewards = daily_totals.select("reward_date", "pubkey", "lamports")
    order_by = [desc("lamports"), "pubkey"]
    return rank_rows(rewards, order_by, period="reward_date", amount="lamports").select(
        "reward_date",
        "pubkey",
        to_sol("lamports").alias("total_reward_sol"),
        expr("rank AS reward_rank"),
        to_sol("total_amount").alias("daily_total_rewards"),
        percent(col("running_amount"), col("total_amount")).alias("cumulative_pct"),
    )


def reward_inequality(daily_totals: DataFrame) -> DataFrame:
    """Compute exact quartiles and the Gini coefficient per day. Expects non-null amounts."""
    quartiles = {
        "p25_sol": quantile(25),
        "median_sol": quantile(50),
        "p75_sol": quantile(75),
    }
    daily_metrics = compute_distribution_metrics(
        daily_totals,
        "reward_date",
        "lamports",
        differences=sum_of_pairwise_differences(),
        **quartiles,
    )
    return daily_metrics.select(
        "reward_date",
        expr("all_members AS validators"),
        *[to_sol(name).alias(name) for name in quartiles],
        when_total_positive(
            ratio(col("differences"), expr("all_members * total"))
        ).alias("gini"),
    )


def _voting_stakes(snapshots: DataFrame) -> DataFrame:
    """Return each voting validator's stake per snapshot date, deduplicated to the maximum."""
    return (
        stage_snapshots(
            snapshots.filter("status = 'current' AND vote_pubkey IS NOT NULL")
        )
        .groupBy("snapshot_date", "vote_pubkey")
        .agg(F.max("activated_stake_lamports").cast(LAMPORTS_TYPE).alias("lamports"))
    )


def superminority_members(snapshots: DataFrame) -> DataFrame:
    """Return the top validators that make up the stake-based Nakamoto coefficient on each date."""
    order_by = [desc("lamports"), "vote_pubkey"]
    return (
        rank_rows(
            _voting_stakes(snapshots),
            order_by,
            period="snapshot_date",
            amount="lamports",
        )
        .filter("total_amount > 0")
        .filter(
            f"100 * (running_amount - lamports) < {NAKAMOTO_PERCENT} * total_amount"
        )
        .select(
            "snapshot_date",
            expr("rank AS stake_rank"),
            "vote_pubkey",
            to_sol("lamports").alias("stake_sol"),
            percent(col("running_amount"), col("total_amount")).alias("cumulative_pct"),
        )
    )


def stake_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute stake concentration among voting validators for each snapshot date."""
    stakes = _voting_stakes(snapshots)
    top_n_measures = {"top_10_pct": top_n_sum(10), "top_100_pct": top_n_sum(100)}
    return compute_distribution_metrics(
        stakes, "snapshot_date", "lamports", fewest=nakamoto(), **top_n_measures
    ).select(
        "snapshot_date",
        expr("all_members AS validators"),
        to_sol("total").alias("total_stake_sol"),
        *[
            when_total_positive(percent(col(name), col("total"))).alias(name)
            for name in top_n_measures
        ],
        when_total_positive(col("fewest")).alias("nakamoto_coefficient"),
    )


def weekly_leader_concentration(blocks: DataFrame) -> DataFrame:
    """Compute weekly leader concentration by distinct slots; ``hhi`` is the Herfindahl index."""
    block_counts = (
        stage_complete_blocks(blocks)
        .groupBy(week_start("block_date").alias("week_start"), "leader")
        .agg(expr("count(DISTINCT slot) AS blocks"))
    )
    weekly_metrics = compute_distribution_metrics(
        block_counts,
        "week_start",
        "blocks",
        top_10=top_n_sum(10),
        squares=sum_of_squares(),
        nakamoto_coefficient=nakamoto(),
    )
    return weekly_metrics.select(
        "week_start",
        expr("all_members AS leaders"),
        expr("bigint(total) AS total_blocks"),
        percent(col("top_10"), col("total")).alias("top_10_pct"),
        ratio(col("squares"), expr("total * total")).alias("hhi"),
        "nakamoto_coefficient",
    )


def _blocks_by_rank(blocks: DataFrame, scope: ReportScope) -> DataFrame:
    recent_blocks = filter_by_time_range(blocks, day_start(scope.first_block_date))
    blocks_per_leader = recent_blocks.groupBy("leader").agg(expr("count(*) AS blocks"))
    return compute_top_n_totals(blocks_per_leader, "blocks", BAND_EDGES)


def _mev_by_rank(mev: DataFrame, scope: ReportScope) -> DataFrame:
    return compute_top_n_totals(
        sum_completed_mev_per_account(mev, scope), "mev_sol", BAND_EDGES
    )


def _aggregate_bands(top_n_totals: DataFrame) -> DataFrame:
    """Unpivot cumulative top-N totals into one row per non-empty rank band."""
    cumulative_exprs = ["0", *(f"top_{edge}" for edge in BAND_EDGES), "total"]
    bands = [
        expr(
            f"struct({index + 1}L AS band_order, '{name}' AS group_name, {rank_offset} AS skipped,"
            f" {cumulative_exprs[index + 1]} - {cumulative_exprs[index]} AS amount)"
        )
        for index, (name, rank_offset) in enumerate(
            zip(_band_names(BAND_EDGES), (0, *BAND_EDGES))
        )
    ]
    return top_n_totals.select("members", "total", inline(array(*bands))).filter(
        "members > skipped"
    )


def block_share_bands(
    blocks: DataFrame, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute block count and share per leader rank band; null leaders are grouped as one."""
    return _aggregate_bands(_blocks_by_rank(blocks, scope)).select(
        "band_order",
        "group_name",
        expr("amount AS total_blocks"),
        rounded_percent(col("amount"), col("total")).alias("pct_of_blocks"),
    )


def mev_share_bands(mev: DataFrame, scope: ReportScope = ReportScope()) -> DataFrame:
    """Compute MEV total and share per account rank band; null accounts are grouped as one."""
    return _aggregate_bands(_mev_by_rank(mev, scope)).select(
        "band_order",
        "group_name",
        rounded_ratio(col("amount"), lit(1), 2).alias("total_mev_sol"),
        rounded_percent(col("amount"), col("total")).alias("pct_of_mev"),
    )


def block_vs_mev_share(
    blocks: DataFrame, mev: DataFrame, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compare the top-N leaders' share of blocks with the top-N accounts' share of MEV."""

    def compute_shares(top_n_totals: DataFrame, output_col: str) -> DataFrame:
        top_n_structs = [
            expr(f"struct({edge}L AS top_n, top_{edge} AS amount)")
            for edge in BAND_EDGES
        ]
        return top_n_totals.select("total", inline(array(*top_n_structs))).select(
            "top_n", rounded_percent(col("amount"), col("total")).alias(output_col)
        )

    return (
        compute_shares(_blocks_by_rank(blocks, scope), "block_pct")
        .join(compute_shares(_mev_by_rank(mev, scope), "mev_pct"), "top_n")
        .withColumn("gap_points", expr("round(mev_pct - block_pct, 1)"))
    )
