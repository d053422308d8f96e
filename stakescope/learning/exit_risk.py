"""Predict which active validators will have stopped voting in a few weeks.

Delegators withdraw from a validator before it shuts down, so most of the signal is in its recent
stake trend. The model is a logistic regression trained on earlier snapshots whose outcome is
already known.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    exp,
    expr,
    first,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    unix_date,
    zeroifnull,
)

from stakescope.operators.periods import broadcast_calendar
from stakescope.operators.staging import active_validators, stage_snapshots
from stakescope.scratch import checkpoint

# A change in log stake between two snapshots below this counts as a drop, not normal drift.
STAKE_DROP = -0.2

# Probabilities are rounded to this many decimals; further digits depend on summation order.
DECIMALS = 6


def score_exit_risk(
    snapshots: DataFrame, as_of: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each validator active on ``as_of`` is inactive at the horizon.

    The model only uses snapshots up to ``as_of``. ``exited`` is the actual outcome, included for
    evaluation.
    """
    history = snapshots.filter(col("snapshot_date") <= as_of.isoformat())
    examples = checkpoint(_build_examples(stage_snapshots(history), horizon_days))
    scored = _score(
        examples.filter("label IS NOT NULL"),
        examples.filter(col("snapshot_date") == as_of),
    )

    active_at_horizon = active_validators(
        snapshots, as_of + timedelta(days=horizon_days)
    )
    retained = active_at_horizon.selectExpr("vote_pubkey", "true AS stayed").distinct()
    return scored.join(retained, "vote_pubkey", "left").select(
        "vote_pubkey",
        F.round("exit_probability", DECIMALS).alias("exit_probability"),
        expr("stayed IS NULL AS exited"),
    )


def _build_examples(snapshots: DataFrame, horizon_days: int) -> DataFrame:
    """Build features per active validator and date, with a ``label`` where the outcome is known."""
    window = Window.partitionBy("vote_pubkey").orderBy("day_number")

    def stake_change(periods: int) -> Column:
        change = col("log_stake") - first("log_stake").over(
            window.rowsBetween(-periods, 0)
        )
        return greatest(least(change, lit(0.5)), lit(-2.0))

    features = [
        col("log_stake"),
        stake_change(1),
        stake_change(3),
        stake_change(1) < STAKE_DROP,
        stake_change(3) < STAKE_DROP,
        expr("count_if(NOT is_active)").over(window.rowsBetween(-3, 0)),
        isnull(lag("day_number").over(window)),
        zeroifnull("commission"),
    ]
    is_retained = (
        count_if("is_active").over(window.rangeBetween(horizon_days, horizon_days)) > 0
    )
    labelled_dates = (
        snapshots.select(date_sub("snapshot_date", horizon_days).alias("snapshot_date"))
        .distinct()
        .withColumn("is_decided", lit(True))
    )
    return (
        snapshots.filter("vote_pubkey IS NOT NULL")
        .groupBy("vote_pubkey", "snapshot_date")
        .agg(
            expr("bool_or(status = 'current') AS is_active"),
            expr("log1p(greatest(max(activated_stake_sol), 0)) AS log_stake"),
            expr("max(commission) AS commission"),
        )
        .withColumn("day_number", unix_date("snapshot_date"))
        .withColumns(
            {
                "inputs": array(*[c.cast("double") for c in features]),
                "stays": is_retained,
            }
        )
        .filter("is_active")
        .join(broadcast_calendar(labelled_dates), "snapshot_date", "left")
        .select(
            "vote_pubkey",
            "snapshot_date",
            "inputs",
            expr("if(is_decided, double(NOT stays), NULL) AS label"),
        )
    )


def _score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    example_count, exit_count = train_df.agg(
        count("*"), expr("count_if(label = 1)")
    ).first()
    if exit_count in (0, example_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "exit_probability", lit((exit_count + 1) / (example_count + 2))
        )
    regression = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-5)
    model = regression.fit(
        train_df.select(array_to_vector("inputs").alias("features"), "label")
    )
    weights = model.coefficients.toArray().tolist()
    terms = (get("inputs", i) * weight for i, weight in enumerate(weights))
    log_odds = sum(terms, lit(model.intercept))
    return scoring_df.withColumn("exit_probability", 1 / (1 + exp(-log_odds)))
