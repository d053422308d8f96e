"""Streaming jobs for blocks: the top leader's share, and fees confirmed by reward events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, timestamp_seconds, unix_seconds

from stakescope.functions.amounts import exact_sum, percent, to_sol
from stakescope.functions.dates import unix_day, utc_date, week_start
from stakescope.operators.joins import filter_by_keys
from stakescope.operators.periods import broadcast_calendar
from stakescope.operators.staging import stage_complete_blocks
from stakescope.scratch import checkpoint
from stakescope.sources.merged import AppendOnlyTable, MergedTable
from stakescope.streaming.base import StreamJob


class LeaderShareJob(StreamJob):
    """Maintains the top leader's share of blocks over sliding windows.

    Time is divided into panes of one slide interval, numbered from the Unix epoch, and each window
    is identified by its first pane. Individual slots are stored per pane so that a slot received
    more than once can be deduplicated.
    """

    SIGHTINGS_SCHEMA = "pane bigint, leader string, slot bigint, block_week date"
    WINDOWS_SCHEMA = """
        window_start timestamp, total_blocks bigint, leaders bigint, top_leader string,
        top_leader_pct double
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide_hours: int = 6,
        panes_per_window: int = 4,
    ):
        super().__init__(spark, folder)
        self.pane_seconds = slide_hours * 3600
        self.panes_per_window = panes_per_window
        self.sightings = AppendOnlyTable(
            spark, f"{folder}/slots", self.SIGHTINGS_SCHEMA, "block_week"
        )
        self.windows = MergedTable(spark, f"{folder}/leader_share", self.WINDOWS_SCHEMA)

    def prepare(self, blocks_df: DataFrame) -> DataFrame:
        pane = floor(unix_seconds("block_timestamp") / self.pane_seconds)
        return stage_complete_blocks(blocks_df).select(
            pane.alias("pane"), "leader", "slot"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.append(
            batch_df.withColumn("block_week", self._week("pane")), batch_id
        )
        # Map each affected window to all of its panes. This is only a few rows per day.
        max_offset = self.panes_per_window - 1
        window_panes_df = checkpoint(
            batch_df.select("pane")
            .distinct()
            .selectExpr(f"explode(sequence(pane - {max_offset}, pane)) AS first_pane")
            .distinct()
            .withColumn(
                "pane",
                expr(f"explode(sequence(first_pane, first_pane + {max_offset}))"),
            )
            .withColumn("block_week", self._week("pane"))
        )
        slots_df = self.sightings.read(around=window_panes_df)
        self.windows.upsert(
            self._measure(slots_df, window_panes_df), ["window_start"], batch_id
        )

    def _measure(self, slots_df: DataFrame, window_panes_df: DataFrame) -> DataFrame:
        windows_by_pane_df = window_panes_df.groupBy("pane").agg(
            expr("collect_set(first_pane) AS windows")
        )
        # Deduplicate slots before exploding them into windows, so each is shuffled only once.
        leader_counts_df = (
            slots_df.join(broadcast_calendar(windows_by_pane_df), "pane")
            .groupBy("leader", "slot")
            .agg(expr("array_distinct(flatten(collect_set(windows))) AS windows"))
            .selectExpr("leader", "explode(windows) AS first_pane")
            .groupBy("first_pane", "leader")
            .agg(expr("count(*) AS blocks"))
        )
        window_start = timestamp_seconds(col("first_pane") * self.pane_seconds)
        return leader_counts_df.groupBy(window_start.alias("window_start")).agg(
            expr("sum(blocks) AS total_blocks"),
            expr("count(*) AS leaders"),
            expr("min(struct(-blocks, leader)).leader AS top_leader"),
            percent(F.max("blocks"), F.sum("blocks")).alias("top_leader_pct"),
        )

    def _week(self, pane_col: str) -> Column:
        return week_start(unix_day(col(pane_col) * self.pane_seconds))

    def result(self) -> DataFrame:
        return self.windows.read()


class FeeConfirmationJob(StreamJob):
    """Joins the block and reward streams, and stores each block that has a matching fee reward.

    Either side may arrive first, with unbounded delay. When a micro-batch contains a previously
    unseen side of a payment, the payment's combined state is appended. Each matched payment
    therefore has exactly one row with both sides, written by the batch that completes the match.
    """

    PAYMENT = ("slot", "block_timestamp", "leader", "lamports")
    SCHEMA = """
        slot bigint, block_timestamp timestamp, leader string, lamports bigint, has_block boolean,
        has_reward boolean, block_week date
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.payments = AppendOnlyTable(
            spark, f"{folder}/payments", self.SCHEMA, "block_week"
        )

    def prepare(self, blocks_df: DataFrame, rewards_df: DataFrame) -> DataFrame:
        block_fees_df = blocks_df.selectExpr(
            "slot", "block_timestamp", "leader", "leader_reward", "true", "false"
        )
        fee_rewards_df = rewards_df.filter("reward_type = 'Fee'").selectExpr(
            "block_slot", "block_timestamp", "pubkey", "lamports", "false", "true"
        )
        return (
            block_fees_df.union(fee_rewards_df)
            .toDF(*self.PAYMENT, "has_block", "has_reward")
            .dropna()
            .withColumn("block_week", week_start(utc_date("block_timestamp")))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.payments.read(before=batch_id, around=batch_df)
        existing_df = filter_by_keys(history_df, batch_df, "slot").withColumn(
            "sides_before", expr("int(has_block) + int(has_reward)")
        )
        updates_df = (
            existing_df.unionByName(batch_df.withColumn("sides_before", lit(0)))
            .groupBy(*self.PAYMENT, "block_week")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("has_block", "has_reward", "sides_before")
                ]
            )
            .filter("int(has_block) + int(has_reward) > sides_before")
        )
        self.payments.append(updates_df, batch_id)

    def confirmed_blocks(self) -> DataFrame:
        return (
            self.payments.read()
            .filter("has_block AND has_reward")
            .select(*self.PAYMENT)
        )

    def result(self) -> DataFrame:
        return (
            self.confirmed_blocks()
            .groupBy("leader", utc_date("block_timestamp").alias("block_date"))
            .agg(
                expr("count(*) AS confirmed_blocks"),
                to_sol(exact_sum("lamports")).alias("confirmed_fees_sol"),
            )
        )
