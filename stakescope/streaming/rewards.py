"""Streaming jobs for reward events: lake ingestion, daily totals, concentration and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from stakescope.functions.amounts import LAMPORTS_TYPE, exact_sum, to_sol
from stakescope.functions.dates import utc_month
from stakescope.jobs.daily_totals import TOTALS_SCHEMA, add_up, aggregate_daily_totals
from stakescope.operators.concentration import reward_concentration
from stakescope.operators.economics import with_daily_value
from stakescope.operators.joins import filter_by_keys
from stakescope.operators.staging import stage_complete_rewards, stage_prices
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.settings import DAYS_PER_EPOCH, OperatingCosts
from stakescope.sources import schemas
from stakescope.sources.merged import (
    NUM_KEY_BUCKETS,
    AppendOnlyTable,
    MergedTable,
    build_partition_filter,
    key_bucket,
)
from stakescope.streaming.base import StreamJob


class RewardLakeJob(StreamJob):
    """Deduplicates reward events and appends them to a lake table partitioned by month.

    A duplicate has the same timestamp and slot as the original, so only the batch's time range is
    read from the lake, and only rows for the batch's slots are shuffled. Events with a null
    timestamp are quarantined in ``undated``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lake_schema = f"{schemas.REWARDS_SCHEMA}, block_month string"
        self.lake = AppendOnlyTable(
            spark, f"{folder}/rewards", lake_schema, "block_month"
        )
        self.undated = AppendOnlyTable(
            spark, f"{folder}/undated", schemas.REWARDS_SCHEMA, None
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.undated.append(
                batch_df.filter("block_timestamp IS NULL"), batch_id
            ),
            lambda: self.lake.append(self._unseen(batch_df, batch_id), batch_id),
        )

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        valid_df = batch_df.filter("block_timestamp IS NOT NULL")
        valid_df = valid_df.withColumn("block_month", utc_month("block_timestamp"))
        micros = unix_micros("block_timestamp")
        bounds = valid_df.agg(F.min(micros), F.max(micros)).first()
        min_ts, max_ts = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        history_df = self.lake.read(before=batch_id, around=valid_df)
        in_range_df = history_df.filter(col("block_timestamp").between(min_ts, max_ts))
        existing_df = filter_by_keys(in_range_df, valid_df, "block_slot")
        # A single aggregation deduplicates both within the batch and against the lake.
        return (
            valid_df.unionByName(
                existing_df.withColumn("is_stored", lit(True)), allowMissingColumns=True
            )
            .groupBy(valid_df.columns)
            .agg(expr("count(is_stored) AS stored_copies"))
            .filter("stored_copies = 0")
        )

    def result(self) -> DataFrame:
        return self.lake.read().drop("block_month")


class DailyRewardsJob(StreamJob):
    """Maintains each validator's daily voting rewards and their USD value."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_prices: DataFrame,
        costs: OperatingCosts = OperatingCosts(),
    ):
        super().__init__(spark, folder)
        self.prices = stage_prices(raw_prices)
        self.costs = costs
        valuation_schema = (
            "total_reward_sol double, covers_vote_cost boolean, reward_usd double"
        )
        self.table = MergedTable(
            spark,
            f"{folder}/daily_rewards",
            f"{TOTALS_SCHEMA}, {valuation_schema}",
            "reward_week",
        )

    def prepare(self, rewards_df: DataFrame) -> DataFrame:
        return stage_complete_rewards(rewards_df).select(
            "pubkey", "reward_date", "lamports"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            aggregate_daily_totals(batch_df), self._add_and_value, batch_id
        )

    def _add_and_value(self, totals_df: DataFrame) -> DataFrame:
        return with_daily_value(add_up(totals_df), self.prices, self.costs)

    def result(self) -> DataFrame:
        return self.table.read().drop("paid_events", "lamports", "reward_week")


class RewardConcentrationJob(StreamJob):
    """Maintains the daily concentration mart, recomputing the dates affected by each batch."""

    MART_SCHEMA = """
        reward_date date, total_validators bigint, total_rewards_sol double,
        pct_rewards_top_10 double, pct_rewards_top_50 double, pct_rewards_top_100 double,
        nakamoto_coefficient bigint, decentralization_status string
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = MergedTable(
            spark, f"{folder}/daily_totals", TOTALS_SCHEMA, "reward_week"
        )
        self.mart = MergedTable(
            spark, f"{folder}/reward_concentration", self.MART_SCHEMA
        )

    def prepare(self, rewards_df: DataFrame) -> DataFrame:
        return stage_complete_rewards(rewards_df).select(
            "pubkey", "reward_date", "lamports"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = checkpoint(aggregate_daily_totals(batch_df))
        self.totals.merge(batch_totals_df, add_up, batch_id)
        is_affected = build_partition_filter(
            batch_totals_df, "reward_week", "reward_date"
        )
        affected_df = self.totals.read().filter(is_affected)
        self.mart.upsert(reward_concentration(affected_df), ["reward_date"], batch_id)

    def result(self) -> DataFrame:
        return self.mart.read()


class RewardSessionJob(StreamJob):
    """Sessionizes each validator's rewards, splitting on inactivity longer than ``gap``.

    Each batch is pre-aggregated to one interval per validator and tumbling window of length
    ``gap``, which cannot contain a session break. The number of intervals to sort and merge with
    the stored sessions is therefore bounded by the time range, regardless of event count. The
    table is hash-partitioned by key, and a batch rewrites only the partitions containing its keys.
    """

    SCHEMA = f"""
        pubkey string, session_start timestamp, session_end timestamp, reward_events bigint,
        lamports {LAMPORTS_TYPE}, key_bucket int
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(days=2 * DAYS_PER_EPOCH),
        num_buckets: int = NUM_KEY_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.gap_micros = gap // timedelta(microseconds=1)
        self.bucket = key_bucket("pubkey", num_buckets).alias("key_bucket")
        self.table = MergedTable(spark, f"{folder}/sessions", self.SCHEMA, "key_bucket")

    def prepare(self, rewards_df: DataFrame) -> DataFrame:
        return stage_complete_rewards(rewards_df).select(
            "pubkey", "block_timestamp", "lamports"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        micros = unix_micros("block_timestamp")
        window_start = (micros - pmod(micros, self.gap_micros)).alias("stretch")
        intervals_df = batch_df.groupBy("pubkey", self.bucket, window_start).agg(
            expr("min(block_timestamp) AS session_start"),
            expr("max(block_timestamp) AS session_end"),
            expr("count(*) AS reward_events"),
            exact_sum("lamports").alias("lamports"),
        )
        self.table.merge(intervals_df.drop("stretch"), self._join_spans, batch_id)

    def _join_spans(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("pubkey").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = unix_micros("session_start") - unix_micros(max_previous_end)
        return (
            intervals_df.withColumn("is_break", idle_micros > self.gap_micros)
            .withColumn("session", count_if("is_break").over(window_spec))
            .groupBy("pubkey", "key_bucket", "session")
            .agg(
                expr("min(session_start) AS session_start"),
                expr("max(session_end) AS session_end"),
                expr("sum(reward_events) AS reward_events"),
                expr("sum(lamports) AS lamports"),
            )
        )

    def result(self) -> DataFrame:
        sessions_df = self.table.read().withColumn(
            "total_reward_sol", to_sol("lamports")
        )
        return sessions_df.drop("lamports", "key_bucket")
