"""Incrementally maintained daily reward totals, with no cutoff for late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.amounts import LAMPORTS_TYPE
from stakescope.functions.dates import week_start
from stakescope.operators.rewards import daily_totals
from stakescope.sources.merged import MergedTable

TOTALS_SCHEMA = f"""
    pubkey string, reward_date date, reward_events bigint, paid_events bigint, lamports {LAMPORTS_TYPE},
    reward_week date
"""


def aggregate_daily_totals(staged_df: DataFrame) -> DataFrame:
    """Aggregate a batch of staged rewards to daily totals and add the week partition column."""
    return daily_totals(staged_df).withColumn("reward_week", week_start("reward_date"))


def add_up(totals: DataFrame) -> DataFrame:
    """Sum partial totals per validator and day; exact lamports make this order-independent."""
    return totals.groupBy("pubkey", "reward_date", "reward_week").agg(
        *[
            F.sum(col_name).alias(col_name)
            for col_name in ("reward_events", "paid_events", "lamports")
        ]
    )


class DailyTotals:
    """Daily totals table. Each batch rewrites only the weekly partitions it affects."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, TOTALS_SCHEMA, "reward_week")

    def apply(self, staged_df: DataFrame, batch_id: int | str) -> None:
        """Merge a batch of staged rewards, skipping it if ``batch_id`` was already applied."""
        self._table.merge(aggregate_daily_totals(staged_df), add_up, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
