"""Forecast each validator's voting income for an upcoming month.

Rewards are paid once per epoch, so scaling the previous month by its length miscounts the payouts
and carries outliers, pauses and exits forward. The forecast instead uses a validator's typical
income per epoch and its *state*: time since its last payout, whether its income is falling, and
its payout frequency. Backtests on the previous month estimate the retention rate for each state:
the fraction of their typical income that validators in that state went on to earn.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from stakescope.functions.amounts import exact_sum, to_sol
from stakescope.functions.dates import (
    SECONDS_PER_EPOCH,
    epoch_of,
    epoch_start,
    day_start,
    next_month,
    seconds_into_epoch,
)
from stakescope.scratch import checkpoint

# The number of completed epochs used for a validator's features, and the number of most recent
# paid epochs among them whose median is its typical income.
LOOKBACK_EPOCHS = 12
TYPICAL_PAYOUT_WINDOW = 4

# The number of backtests, each starting one epoch earlier than the previous one.
BACKTESTS = 3

# The prior retention rate is 0 for validators that are long unpaid or have falling income, and 1
# otherwise. The prior has the weight of this many backtest observations.
PRIOR_CASES = 5

_STATE_COLUMNS = ["silence", "is_falling", "cadence"]


def forecast_month(staged_rewards: DataFrame, month: date) -> DataFrame:
    """Forecast income for the month starting on ``month``, using only earlier rewards.

    Returns ``forecast_sol`` along with ``baseline_sol`` (the previous month's income scaled to
    the same length) and ``actual_sol`` (the income actually earned).
    """
    prev_month = (month - timedelta(days=1)).replace(day=1)
    end = next_month(month)

    def sum_income(start_date: date, end_date: date) -> Column:
        is_in_range = (col("reward_date") >= start_date) & (
            col("reward_date") < end_date
        )
        return zeroifnull(to_sol(exact_sum(when(is_in_range, col("lamports")))))

    monthly_income = (
        staged_rewards.filter(col("block_timestamp") < day_start(end))
        .groupBy("pubkey")
        .agg(
            expr("min(reward_date) AS first_seen"),
            (
                sum_income(prev_month, month) * ((end - month) / (month - prev_month))
            ).alias("baseline_sol"),
            sum_income(month, end).alias("actual_sol"),
        )
        .filter(col("first_seen") < month)
    )
    return monthly_income.join(
        forecast_income(staged_rewards, month, end), "pubkey", "left"
    ).select(
        "pubkey",
        "baseline_sol",
        zeroifnull("forecast_sol").alias("forecast_sol"),
        "actual_sol",
    )


def forecast_income(staged_rewards: DataFrame, start: date, end: date) -> DataFrame:
    """Forecast each recently paid validator's SOL income from ``start`` to ``end`` (exclusive)."""
    epoch_length = timedelta(seconds=SECONDS_PER_EPOCH)
    current_epoch = (day_start(start) - epoch_start(0)) // epoch_length
    horizon, end_offset = divmod(
        day_start(end) - epoch_start(current_epoch), epoch_length
    )
    if horizon < 1:
        raise ValueError("A forecast has to reach into the next epoch")

    paid_at = col("block_timestamp")
    min_epoch = current_epoch - horizon - BACKTESTS - LOOKBACK_EPOCHS
    epoch_income = checkpoint(
        staged_rewards.filter(
            (paid_at >= epoch_start(min_epoch)) & (paid_at < day_start(start))
        )
        .groupBy("pubkey", (current_epoch - epoch_of(paid_at)).alias("age"))
        .agg(
            greatest(to_sol(exact_sum("lamports")), lit(0.0)).alias("sol"),
            expr("count(*) AS payouts"),
            count_if(seconds_into_epoch(paid_at) < end_offset.total_seconds()).alias(
                "early"
            ),
        )
    )
    states = checkpoint(_build_state_features(epoch_income, horizon))
    # One row for each of the 18 states. Rates are capped at 1 because spikes are not expected to
    # recur, and rounded to whole percents to limit the distinct values the exact median buffers.
    retention_rates = (
        states.filter("shift > 0 AND usual > 0")
        .groupBy(_STATE_COLUMNS)
        .agg(
            expr(f"median(round(least(later / usual / {horizon}, 1), 2)) AS kept"),
            expr("count(*) AS cases"),
        )
    )
    # Weight the final, partial epoch by the historical share of payouts made before ``end_offset``.
    early_share = (
        epoch_income.filter("age > 0").agg(expr("sum(early) / sum(payouts)")).scalar()
    )
    backtest_weight = f"cases / (cases + {PRIOR_CASES})"
    return (
        states.filter("shift = 0")
        .join(broadcast(retention_rates), _STATE_COLUMNS, "left")
        .withColumn("prior", expr("if(silence = 'long' OR is_falling, 0, 1)"))
        .withColumn(
            "kept", expr(f"prior + coalesce((kept - prior) * {backtest_weight}, 0)")
        )
        .withColumns(
            {
                "expected": expr("coalesce(usual, later) * kept"),
                "epochs_ahead": horizon - 1 + zeroifnull(early_share),
            }
        )
        .selectExpr(
            "pubkey",
            "expected * epochs_ahead + greatest(expected - later, 0) AS forecast_sol",
        )
    )


def _median_sql(array_sql: str) -> str:
    middle = [
        f"get(array_sort({array_sql}), int((size({array_sql}) - {i}) div 2))"
        for i in (0, 1)
    ]
    return f"({middle[0]} + {middle[1]}) / 2"


def _build_state_features(epoch_income: DataFrame, horizon: int) -> DataFrame:
    """Compute each validator's state at the forecast start (``shift`` 0) and each backtest start.

    ``later`` is the income observed from that point on, up to the horizon.
    """
    shifts = [0, *range(horizon, horizon + BACKTESTS)]
    return (
        epoch_income.withColumn("shift", explode(lit(shifts)))
        .withColumn("age", expr("age - shift"))
        .filter(col("age").between(1 - horizon, LOOKBACK_EPOCHS))
        .groupBy("pubkey", "shift")
        .agg(
            expr(
                "sort_array(collect_list(struct(age, sol)) FILTER (WHERE age > 0)) AS past"
            ),
            expr("avg(payouts) FILTER (WHERE age > 0) AS payouts_per_epoch"),
            expr("coalesce(sum(sol) FILTER (WHERE age <= 0), 0) AS later"),
        )
        .selectExpr(
            "pubkey",
            "shift",
            "later",
            f"{_median_sql(f'slice(past.sol, 1, {TYPICAL_PAYOUT_WINDOW})')} AS usual",
            """
            CASE
                WHEN array_min(past.age) <= 2 THEN 'none'
                WHEN array_min(past.age) <= 7 THEN 'short'
                WHEN size(past) > 0 THEN 'long'
            END AS silence
            """,
            f"array_max(slice(past.sol, 1, 2)) < 0.8 * {_median_sql('past.sol')} AS is_falling",
            """
            CASE
                WHEN size(past) < 0.6 * (array_max(past.age) - array_min(past.age) + 1)
                    THEN 'sporadic'
                WHEN payouts_per_epoch >= 5 THEN 'continuous'
                ELSE 'each_epoch'
            END AS cadence
            """,
        )
    )
