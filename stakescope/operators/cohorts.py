"""Cohort analysis of validators by earnings tier."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, trunc, zeroifnull

from stakescope.functions.amounts import exact_mean, percent
from stakescope.functions.labels import EARNINGS_TIERS, earnings_tier
from stakescope.operators.periods import broadcast_calendar
from stakescope.operators.staging import stage_snapshots
from stakescope.scratch import checkpoint
from stakescope.settings import OperatingCosts

ABSENT = "absent"


def _assign_tiers(
    totals: DataFrame, costs: OperatingCosts, *group_cols: str
) -> DataFrame:
    mean_lamports = exact_mean(F.sum("lamports"), count("lamports"))
    return totals.groupBy(*group_cols).agg(
        earnings_tier(mean_lamports, costs).alias("validator_tier")
    )


def survival_by_tier(
    cohort_totals: DataFrame,
    snapshots: DataFrame,
    since: date,
    costs: OperatingCosts = OperatingCosts(),
) -> DataFrame:
    """Count a cohort's active validators per tier at each snapshot on or after ``since``.

    The cohort is every validator in ``cohort_totals``, assigned a tier by the mean of its totals.
    """
    cohort = _assign_tiers(cohort_totals, costs, "pubkey")
    cohort_sizes = cohort.groupBy("validator_tier").agg(expr("count(*) AS cohort_size"))
    staged_snapshots = stage_snapshots(
        snapshots.filter(col("snapshot_date") >= since.isoformat())
    )
    active_counts = (
        staged_snapshots.filter("status = 'current'")
        .selectExpr("snapshot_date", "vote_pubkey AS pubkey")
        .distinct()
        .join(cohort, "pubkey")
        .groupBy("validator_tier", "snapshot_date")
        .agg(expr("count(*) AS still_active"))
    )
    return (
        staged_snapshots.select("snapshot_date")
        .distinct()
        .withColumn("validator_tier", explode(lit(list(EARNINGS_TIERS))))
        .join(broadcast_calendar(cohort_sizes), "validator_tier")
        .join(
            broadcast_calendar(active_counts),
            ["validator_tier", "snapshot_date"],
            "left",
        )
        .withColumn("still_active", zeroifnull("still_active"))
        .withColumn("survival_pct", percent(col("still_active"), col("cohort_size")))
    )


def tier_transitions(
    totals: DataFrame, costs: OperatingCosts = OperatingCosts()
) -> DataFrame:
    """Count month-over-month validator tier transitions, including entries and exits."""
    totals_with_month = totals.withColumn("month", trunc("reward_date", "month"))
    # Emit each tier twice: as ``to_tier`` for its own month and as ``from_tier`` for the next.
    transition_expr = expr("""
        stack(2, month, NULL, validator_tier, add_months(month, 1), validator_tier, NULL)
            AS (month_start, from_tier, to_tier)
        """)
    transitions = checkpoint(
        _assign_tiers(totals_with_month, costs, "pubkey", "month")
        .select("pubkey", transition_expr)
        .groupBy("pubkey", "month_start")
        .agg(expr("max(from_tier) AS from_tier"), expr("max(to_tier) AS to_tier"))
        .fillna(ABSENT)
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(expr("count(*) AS validators"))
    )
    # Exclude the first month (entries only) and the month after the last (exits only).
    month = col("month_start")
    min_month = transitions.agg(F.min(month)).scalar()
    max_month = transitions.agg(F.max(month)).scalar()
    from_tier_total = F.sum("validators").over(
        Window.partitionBy("month_start", "from_tier")
    )
    return transitions.filter((month > min_month) & (month < max_month)).withColumn(
        "pct_of_from_tier", percent(col("validators"), from_tier_total)
    )
