"""Staging transformations for the raw tables: filtering, unit conversion and date parsing."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    format_string,
    raise_error,
    to_date,
    when,
)

from stakescope.functions.amounts import to_sol
from stakescope.functions.dates import day_start, utc_date
from stakescope.settings import ExtractWindow


def filter_by_time_range(
    events: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter rewards or blocks to the UTC range ``[start, end)``, dropping null timestamps.

    If the table is partitioned by ``block_month``, that column is used for partition pruning and
    then dropped.
    """
    timestamp = col("block_timestamp")
    month = col("block_month")
    predicates = [(timestamp >= start, month >= f"{start:%Y-%m}")]
    if end:
        predicates.append(
            (timestamp < end, month <= f"{end - datetime.resolution:%Y-%m}")
        )
    for time_filter, partition_filter in predicates:
        events = events.filter(
            time_filter & partition_filter
            if "block_month" in events.columns
            else time_filter
        )
    return events.drop("block_month")


def filter_by_extract_window(events: DataFrame, window: ExtractWindow) -> DataFrame:
    """Filter rewards or blocks to the dates in the extract window."""
    return filter_by_time_range(
        events, day_start(window.first_date), day_start(window.run_date)
    )


def stage_rewards(rewards: DataFrame) -> DataFrame:
    """Select voting rewards with a non-null ``pubkey``, adding SOL amounts and the UTC date."""
    return rewards.filter("pubkey IS NOT NULL AND reward_type = 'Voting'").select(
        "block_slot",
        "block_hash",
        "block_timestamp",
        "pubkey",
        "reward_type",
        "lamports",
        to_sol("lamports").alias("reward_sol"),
        to_sol("post_balance").alias("post_balance_sol"),
        "commission",
        utc_date("block_timestamp").alias("reward_date"),
    )


def stage_complete_rewards(rewards: DataFrame) -> DataFrame:
    """Stage only voting rewards with a non-null timestamp and amount."""
    return stage_rewards(
        rewards.filter("block_timestamp IS NOT NULL AND lamports IS NOT NULL")
    )


def stage_recent_rewards(rewards: DataFrame, days: int) -> DataFrame:
    """Stage voting rewards for the latest reward date and the preceding ``days`` days.

    The latest date is collected first so the bound is a literal that is pushed down to the scan.
    """
    (latest_date,) = (
        stage_rewards(rewards).agg(utc_date(F.max("block_timestamp"))).first()
    )
    if latest_date is None:
        return stage_rewards(rewards).limit(0)
    return stage_rewards(
        filter_by_time_range(rewards, day_start(latest_date - timedelta(days=days)))
    )


def stage_blocks(blocks: DataFrame) -> DataFrame:
    """Add each block's UTC date. No rows are filtered, and fees stay in lamports."""
    return blocks.drop("block_month").withColumn(
        "block_date", utc_date("block_timestamp")
    )


def stage_complete_blocks(blocks: DataFrame) -> DataFrame:
    """Stage only blocks with a non-null leader and timestamp."""
    return stage_blocks(
        blocks.filter("leader IS NOT NULL AND block_timestamp IS NOT NULL")
    )


def stage_prices(prices: DataFrame) -> DataFrame:
    """Parse ``yyyy-MM-dd`` price dates. Any other string fails the job, regardless of ANSI mode."""
    parsed_date = col("date").try_cast("date")
    parse_error = raise_error(format_string("Not a valid price date: '%s'", "date"))
    price_date = when(
        equal_null(parsed_date.cast("string"), "date"), parsed_date
    ).otherwise(parse_error)
    return prices.select(price_date.alias("price_date"), "sol_price_usd")


def stage_snapshots(snapshots: DataFrame) -> DataFrame:
    """Cast ``snapshot_date`` from string to date."""
    return snapshots.withColumn("snapshot_date", to_date("snapshot_date"))


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return all rows for the latest snapshot date, including delinquent validators."""
    return snapshots.filter(
        col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )


def active_validators(snapshots: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the rows for validators that were voting on the given snapshot date."""
    return snapshots.filter(
        f"snapshot_date = '{snapshot_date:%Y-%m-%d}' AND status = 'current'"
    )
