"""Transformations on calendar tables, which hold one row per date or epoch.

A calendar table grows by at most 366 rows a year regardless of network size, so it is safe to
broadcast and to sort in an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    date_sub,
    equal_null,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    least,
    sequence,
    unix_date,
    when,
    zeroifnull,
)


def calendar_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window for a calendar table. Never use it on validators or events."""
    return Window.orderBy(period_col)


def broadcast_calendar(calendar_df: DataFrame) -> DataFrame:
    """Broadcast a table guaranteed to have a small, fixed number of rows per date or epoch."""
    return broadcast(calendar_df)


def join_as_of(
    df: DataFrame, date_col: str, calendar_df: DataFrame, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest calendar row with ``valid_from_col`` on or before ``date_col``.

    Rows with a null date or a date before the first calendar row get nulls. The calendar table
    is forward-filled to one row per day, which turns the range join into a broadcast equi-join
    and avoids shuffling ``df``.
    """
    last_day = coalesce(
        date_sub(lead(valid_from_col).over(calendar_window(valid_from_col)), 1),
        valid_from_col,
    )
    effective_days = sequence(unix_date(valid_from_col), unix_date("last_day"))
    forward_filled = (
        calendar_df.withColumn("last_day", last_day)
        .withColumn("lookup_day", explode(effective_days))
        .drop("last_day")
    )
    latest_date = calendar_df.agg(F.max(valid_from_col)).scalar()
    lookup_day = when(isnotnull(date_col), unix_date(least(date_col, latest_date)))
    return (
        df.withColumn("lookup_day", lookup_day)
        .join(broadcast_calendar(forward_filled), "lookup_day", "left")
        .drop("lookup_day")
    )


def compute_membership_flows(memberships: DataFrame, periods: DataFrame) -> DataFrame:
    """Count active, new, returning and churned members for each period.

    ``memberships`` has one row per ``member`` and ``period``, with a ``weight``. ``periods`` is
    the calendar table of every ``period``, including those without members. The result has one
    row per period with ``previous_period``, the member counts ``present``, ``first_time``,
    ``returned`` and ``departed``, and the churned members' total ``departed_weight``.
    """
    period_window = calendar_window("period")
    timeline = periods.withColumns(
        {
            "previous_period": lag("period").over(period_window),
            "next_period": lead("period").over(period_window),
        }
    )
    member_window = Window.partitionBy("member").orderBy("period")
    counts = (
        memberships.withColumns(
            {
                "last_present": lag("period").over(member_window),
                "next_present": lead("period").over(member_window),
            }
        )
        .join(broadcast_calendar(timeline), "period")
        .withColumn("leaves", ~equal_null("next_present", "next_period"))
        .groupBy("period")
        .agg(
            expr("count(*) AS present"),
            expr("count_if(last_present IS NULL) AS first_time"),
            expr("count_if(last_present < previous_period) AS returned"),
            expr("count_if(leaves) AS leaving"),
            expr("sum(weight) FILTER (WHERE leaves) AS leaving_weight"),
        )
    )
    return timeline.join(counts, "period", "left").select(
        "period",
        "previous_period",
        *[
            zeroifnull(name).alias(name)
            for name in ("present", "first_time", "returned")
        ],
        zeroifnull(lag("leaving").over(period_window)).alias("departed"),
        zeroifnull(lag("leaving_weight").over(period_window)).alias("departed_weight"),
    )
