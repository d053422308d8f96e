"""Build validator snapshots from vote account responses, and derive churn and history from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from stakescope.functions.amounts import percent, rounded_sol
from stakescope.functions.dates import utc_date, utc_text
from stakescope.operators.periods import broadcast_calendar, compute_membership_flows
from stakescope.operators.staging import stage_snapshots

# Regex for stored vote credits: a JSON array of [epoch, credits, previous_credits] integer triples.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = rf"{_WHITESPACE_PATTERN}-?(?:0|[1-9][0-9]*+){_WHITESPACE_PATTERN}"
_TRIPLE_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN}\]{_WHITESPACE_PATTERN}"
_CREDIT_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_TRIPLE_PATTERN}(?:,{_TRIPLE_PATTERN})*+\]{_WHITESPACE_PATTERN}\z"


def snapshot_runs(pages: DataFrame) -> DataFrame:
    """Summarize parsed pages per run (``fetched_at``). A run fails if any of its pages failed.

    ``is_latest_good`` flags the latest successful run for each snapshot date.
    """
    runs = pages.groupBy("fetched_at").agg(
        expr("count(*) AS pages"),
        expr("count(reason) AS failed_pages"),
        expr("min(reason) AS reason"),
        *[
            expr(
                f"coalesce(sum(array_size(filter(entries.status, it -> it = '{status}'))), 0)"
                f" AS {status}_validators"
            )
            for status in ("current", "delinquent")
        ],
    )
    latest_success_at = expr("max(if(reason IS NULL, fetched_at, NULL))").over(
        Window.partitionBy("snapshot_date")
    )
    return runs.withColumn(
        "snapshot_date", utc_date("fetched_at").cast("string")
    ).withColumn("is_latest_good", equal_null("fetched_at", latest_success_at))


def build_snapshot_rows(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Flatten the parsed pages of the given runs to one snapshot row per entry."""
    return (
        pages.join(runs, "fetched_at", "left_semi")
        .select(
            utc_date("fetched_at").cast("string").alias("snapshot_date"),
            utc_text("fetched_at").alias("snapshot_timestamp"),
            "entries",
        )
        .select("snapshot_date", "snapshot_timestamp", inline("entries"))
        .withColumn(
            "activated_stake_sol", rounded_sol(col("activatedStake"), 2, half_even=True)
        )
        .selectExpr(
            "snapshot_date",
            "snapshot_timestamp",
            "votePubkey AS vote_pubkey",
            "nodePubkey AS node_pubkey",
            "activatedStake AS activated_stake_lamports",
            "activated_stake_sol",
            "commission",
            "lastVote AS last_vote",
            "rootSlot AS root_slot",
            "epochVoteAccount AS epoch_vote_account",
            "status",
            "epochCredits AS epoch_credits",
        )
    )


def compute_validator_churn(snapshots: DataFrame) -> DataFrame:
    """Count the validators that joined, returned and left at each snapshot after the first."""
    snapshot_members = stage_snapshots(snapshots).selectExpr(
        "snapshot_date AS period", "vote_pubkey AS member", "activated_stake_sol"
    )
    membership = (
        snapshot_members.filter("member IS NOT NULL")
        .groupBy("period", "member")
        .agg(expr("max(activated_stake_sol) AS weight"))
    )
    return (
        compute_membership_flows(
            membership, snapshot_members.select("period").distinct()
        )
        .filter("previous_period IS NOT NULL")
        .selectExpr(
            "period AS snapshot_date",
            "previous_period AS previous_date",
            "present AS listed",
            "first_time AS joined",
            "returned",
            "departed",
            "departed_weight AS departed_stake_sol",
        )
    )


def build_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each validator's status, node and commission.

    Uses the latest row per validator and date. Absence from a snapshot does not close an interval.
    """
    tracked_columns = ("status", "node_pubkey", "commission")
    # Spark pushes the top-1 limit below the shuffle, so duplicates cannot skew a partition.
    dedup_window = Window.partitionBy("vote_pubkey", "snapshot_date").orderBy(
        desc("snapshot_timestamp"), *[asc_nulls_last(name) for name in tracked_columns]
    )
    validator_window = Window.partitionBy("vote_pubkey").orderBy("snapshot_date")
    is_change = ~equal_null("state", lag("state").over(validator_window))
    return (
        stage_snapshots(snapshots.filter("vote_pubkey IS NOT NULL"))
        .withColumn("preference", row_number().over(dedup_window))
        .filter("preference = 1")
        .withColumn("state", struct(*tracked_columns))
        .withColumns(
            {
                "is_change": is_change,
                "next_date": lead("snapshot_date").over(validator_window),
            }
        )
        .withColumn("version", count_if("is_change").over(validator_window))
        .groupBy("vote_pubkey", "version", *tracked_columns)
        .agg(
            expr("min(snapshot_date) AS valid_from"),
            expr("max_by(next_date, snapshot_date) AS valid_to"),
            expr("max(snapshot_date) AS last_seen"),
        )
    )


def vote_credit_performance(snapshots: DataFrame) -> DataFrame:
    """Compute each validator's vote credits per epoch as a percentage of the epoch maximum."""
    is_well_formed = col("epoch_credits").rlike(_CREDIT_LIST_PATTERN)
    earned_credits = (
        snapshots.filter(isnotnull("vote_pubkey") & is_well_formed)
        .select(
            "vote_pubkey",
            explode(from_json("epoch_credits", "array<array<bigint>>")).alias("triple"),
        )
        .filter("triple[0] IS NOT NULL")
        .groupBy("vote_pubkey", expr("triple[0] AS epoch"))
        .agg(expr("max(try_subtract(triple[1], triple[2])) AS credits_earned"))
    )
    max_credits = earned_credits.groupBy("epoch").agg(
        expr("max(credits_earned) AS best_credits")
    )
    pct_of_best = percent(col("credits_earned"), col("best_credits"))
    return earned_credits.join(broadcast_calendar(max_credits), "epoch").select(
        *earned_credits.columns,
        "best_credits",
        when(expr("best_credits > 0"), pct_of_best).alias("pct_of_best"),
    )
