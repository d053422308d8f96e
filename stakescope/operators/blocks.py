"""Block checks: duplicates, gaps, chain breaks, fee spikes, fee mismatches and production rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    lag,
    lead,
    shiftright,
    struct,
    try_divide,
)

from stakescope.functions.amounts import LAMPORTS_TYPE, exact_sum, ratio, to_sol
from stakescope.operators.components import connected_components
from stakescope.operators.distribution import (
    doubled_median,
    compute_distribution_metrics,
)
from stakescope.operators.periods import join_as_of, broadcast_calendar
from stakescope.operators.ranking import (
    repartition_by_slice,
    rank_rows,
    assign_range_slices,
)
from stakescope.operators.staging import (
    stage_blocks,
    stage_complete_blocks,
    stage_snapshots,
)
from stakescope.scratch import checkpoint, materialize_to_parquet

# Adjacent heights are compared within buckets of 2 ** 12 heights.
_HEIGHT_BUCKET_BITS = 12


def dedupe_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by slot, keeping the row with the most non-null values.

    Ties are broken by the highest fee, then by the other columns in descending order. ``copies``
    is the slot's total row count and ``versions`` is its distinct row count.
    """
    blocks = blocks.drop("block_month")
    value_cols = [name for name in blocks.columns if name != "slot"]
    non_null_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in value_cols) + " AS filled"
    )
    sort_key = struct(
        non_null_count,
        "leader_reward",
        *[c for c in value_cols if c != "leader_reward"],
    )
    return (
        blocks.groupBy(blocks.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy("slot")
        .agg(
            F.max(sort_key).alias("best"),
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
        )
        .select("slot", *[f"best.{name}" for name in value_cols], "copies", "versions")
    )


def reconcile_fee_rewards(blocks: DataFrame, rewards: DataFrame) -> DataFrame:
    """Return the slots where the block fee does not match the sum of its distinct fee rewards."""
    block_fees = blocks.groupBy("slot").agg(
        expr("max(leader_reward) AS block_lamports"), expr("true AS has_block")
    )
    fee_rewards = (
        rewards.filter("reward_type = 'Fee'")
        .distinct()
        .groupBy(expr("block_slot AS slot"))
        .agg(exact_sum("lamports").alias("paid_lamports"), expr("true AS has_reward"))
    )
    return (
        block_fees.join(fee_rewards, "slot", "full")
        .selectExpr(
            "slot",
            "block_lamports",
            "try_cast(paid_lamports AS bigint) AS fee_lamports",
            """
            CASE
                WHEN has_block IS NULL THEN 'no_block'
                WHEN has_reward IS NULL THEN 'no_fee_reward'
                WHEN block_lamports IS NULL OR paid_lamports IS NULL THEN 'unknown_amount'
                WHEN block_lamports <> paid_lamports THEN 'amount_differs'
            END AS issue
            """,
        )
        .filter("issue IS NOT NULL")
    )


def find_missing_block_ranges(blocks: DataFrame) -> DataFrame:
    """Return the ranges of block heights that are missing between exported blocks.

    Heights with both neighbours present are filtered out within each bucket. Once the remaining
    rows are ranked, the two boundaries of any gap have consecutive ranks, regardless of its size.
    """
    bucket_window = Window.partitionBy("stretch").orderBy("height")
    is_inner = equal_null(lag("height").over(bucket_window) + 1, "height") & equal_null(
        lead("height").over(bucket_window) - 1, "height"
    )
    run_boundaries = (
        blocks.filter("height IS NOT NULL")
        .groupBy("height")
        .agg(expr("min(slot) AS first_slot"), expr("max(slot) AS last_slot"))
        .withColumn("stretch", shiftright("height", _HEIGHT_BUCKET_BITS))
        .withColumns(
            {"is_inner": is_inner, "next_height": lead("height").over(bucket_window)}
        )
        .filter("NOT is_inner")
    )
    gap_bounds_expr = expr("""
        stack(2, rank, struct(height, last_slot, next_height), NULL,
                 rank - 1, NULL, struct(height, first_slot)) AS (gap, below, above)
        """)
    return (
        rank_rows(run_boundaries, ["height"])
        .select(gap_bounds_expr)
        .groupBy("gap")
        .agg(expr("max(below) AS below"), expr("max(above) AS above"))
        .filter("above IS NOT NULL")
        .filter("coalesce(below.next_height, above.height) > try_add(below.height, 1)")
        .selectExpr(
            "below.height + 1 AS first_missing",
            "above.height - 1 AS last_missing",
            "try_subtract(above.height - 1, below.height) AS missing_blocks",
            "below.last_slot AS slot_before",
            "above.first_slot AS slot_after",
        )
    )


def _assign_block_runs(blocks: DataFrame) -> DataFrame:
    """Assign a run id to each sequence of blocks that are chained consecutively in slot order.

    Returns each row's ``block_hash``, ``slot`` and ``run``. If a parent does not immediately
    precede its child, its hash is also emitted under the child's run, with a null slot.
    """
    sort_cols = ("slot", "block_hash", "previous_block_hash")
    slice_window = Window.partitionBy("slice").orderBy(*sort_cols)
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_index = expr("count_if(NOT follows_parent AND NOT block_hash <=> before)").over(
        cumulative_window
    )
    return (
        repartition_by_slice(
            assign_range_slices(
                blocks.filter("block_hash IS NOT NULL").select(*sort_cols), *sort_cols
            )
        )
        .withColumn("before", lag("block_hash").over(slice_window))
        .withColumn("follows_parent", expr("(previous_block_hash = before) IS TRUE"))
        .withColumn("run", expr("shiftleft(bigint(slice), 32)") + run_index)
        .selectExpr(
            "run",
            "stack(2, block_hash, slot, if(follows_parent, NULL, previous_block_hash), NULL)"
            " AS (block_hash, slot)",
        )
        .filter("block_hash IS NOT NULL")
    )


def find_chain_segments(blocks: DataFrame) -> DataFrame:
    """Group blocks into chain segments, treating parent hash references as undirected edges.

    In slot order nearly every block follows its parent, so a window function first contracts each
    such run to one node. Connected components then only processes the edges between runs. Slot
    order is only an optimisation: any order produces the same segments.
    """
    block_runs = checkpoint(_assign_block_runs(blocks))
    # A block that belongs to several runs is counted once, under its lowest run id (``home``).
    primary_runs = checkpoint(
        block_runs.groupBy("block_hash")
        .agg(
            expr("min(run) FILTER (WHERE slot IS NOT NULL) AS home"),
            expr("min(run) < max(run) AS joins_runs"),
            expr("min(slot) AS first_slot"),
            expr("max(slot) AS last_slot"),
        )
        .filter("home IS NOT NULL")
    )
    multi_run_blocks = materialize_to_parquet(
        primary_runs.filter("joins_runs").select("block_hash", "home")
    )
    segments = connected_components(
        block_runs.join(multi_run_blocks, "block_hash").select("run", "home")
    )

    slot_range_aggs = [
        expr("min(first_slot) AS first_slot"),
        expr("max(last_slot) AS last_slot"),
    ]
    return (
        primary_runs.groupBy(expr("home AS node"))
        .agg(
            expr("min(block_hash) AS segment_id"),
            expr("count(*) AS block_count"),
            *slot_range_aggs,
        )
        .join(segments, "node", "left")
        .groupBy(expr("coalesce(component, node) AS segment"))
        .agg(
            expr("min(segment_id) AS segment_id"),
            expr("sum(block_count) AS block_count"),
            *slot_range_aggs,
        )
        .drop("segment")
    )


def flag_fee_spikes(blocks: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Flag blocks whose fee exceeds the daily median by more than ``mad_threshold`` MADs.

    The median of integers can be a multiple of 1/2 and the median absolute deviation (MAD) a
    multiple of 1/4, so they are scaled by 2 and 4 to keep the arithmetic in integers.
    """

    def with_doubled_median(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        daily_metrics = compute_distribution_metrics(
            df, "block_date", value_col, **{output_col: doubled_median()}
        )
        medians = checkpoint(daily_metrics.select("block_date", output_col))
        return df.join(broadcast_calendar(medians), "block_date")

    fees = checkpoint(
        stage_blocks(
            blocks.filter("block_timestamp IS NOT NULL AND leader_reward IS NOT NULL")
        )
        .groupBy("block_date", "slot")
        .agg(expr("max(leader_reward) AS fee"))
    )
    deviations = (
        with_doubled_median(fees, "fee", "median_x2")
        .withColumn("excess_x2", col("fee").cast(LAMPORTS_TYPE) * 2 - col("median_x2"))
        .withColumn("distance_x2", F.abs("excess_x2"))
    )
    return (
        with_doubled_median(deviations, "distance_x2", "deviation_x4")
        .filter(f"deviation_x4 > 0 AND 2 * excess_x2 > {mad_threshold} * deviation_x4")
        .select(
            "block_date",
            "slot",
            to_sol("fee").alias("fee_sol"),
            (to_sol("median_x2") / 2).alias("median_sol"),
            (to_sol("deviation_x4") / 4).alias("mad_sol"),
            ratio(expr("2 * excess_x2"), col("deviation_x4")).alias("score"),
        )
    )


def blocks_vs_stake(blocks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each node's actual and stake-weighted expected block counts per as-of snapshot."""
    staged_snapshots = stage_snapshots(snapshots)
    snapshot_dates = checkpoint(staged_snapshots.select("snapshot_date").distinct())
    block_counts = (
        join_as_of(
            stage_complete_blocks(blocks), "block_date", snapshot_dates, "snapshot_date"
        )
        .filter("snapshot_date IS NOT NULL")
        .groupBy("snapshot_date", expr("leader AS node_pubkey"))
        .agg(expr("count(DISTINCT slot) AS blocks_made"))
    )
    node_stakes = (
        staged_snapshots.filter("node_pubkey IS NOT NULL AND vote_pubkey IS NOT NULL")
        .groupBy("snapshot_date", "node_pubkey", "vote_pubkey")
        .agg(expr("max(activated_stake_sol) AS stake_sol"))
        .groupBy("snapshot_date", "node_pubkey")
        .agg(expr("sum(stake_sol) AS stake_sol"))
    )
    nodes = checkpoint(
        node_stakes.join(block_counts, ["snapshot_date", "node_pubkey"], "full").fillna(
            0
        )
    )
    production_rates = nodes.groupBy("snapshot_date").agg(
        expr("try_divide(sum(blocks_made), sum(stake_sol)) AS blocks_per_sol")
    )
    return (
        nodes.join(broadcast_calendar(production_rates), "snapshot_date")
        .withColumn("expected_blocks", expr("stake_sol * blocks_per_sol"))
        .withColumn("production_ratio", try_divide("blocks_made", "expected_blocks"))
        .drop("blocks_per_sol")
    )
