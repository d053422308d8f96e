"""MEV client adoption metrics, and MEV relative to stake and block production."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, ln, try_divide

from stakescope.functions.amounts import (
    PRICE_TYPE,
    LAMPORTS_TYPE,
    percent,
    rounded_percent,
    to_sol,
)
from stakescope.functions.dates import epoch_start
from stakescope.operators.joins import lookup, union_all
from stakescope.operators.periods import broadcast_calendar, compute_membership_flows
from stakescope.operators.ranking import rank_rows
from stakescope.operators.staging import active_validators, filter_by_time_range
from stakescope.scratch import checkpoint
from stakescope.settings import ReportScope
from stakescope.sources.responses import parse_mev_validators


def sum_completed_mev_per_account(mev: DataFrame, scope: ReportScope) -> DataFrame:
    """Sum each account's MEV before the current epoch into a decimal ``mev_sol`` column."""
    return (
        mev.filter(col("epoch") < scope.current_epoch)
        .groupBy("vote_account")
        .agg(F.sum(col("mev_rewards_sol").cast(PRICE_TYPE)).alias("mev_sol"))
    )


def compute_client_dominance(
    snapshots: DataFrame,
    mev: DataFrame,
    blocks: DataFrame,
    scope: ReportScope = ReportScope(),
) -> DataFrame:
    """Count the active validators running the MEV client and the blocks their nodes produced."""
    client_users = (
        mev.filter(f"epoch = {scope.current_epoch} AND running_jito")
        .selectExpr("vote_account AS vote_pubkey", "true AS on_client")
        .distinct()
    )
    key_pairs = (
        active_validators(snapshots, scope.snapshot_date)
        .filter("vote_pubkey IS NOT NULL")
        .selectExpr("vote_pubkey", "node_pubkey AS leader")
        .distinct()
    )
    flagged_pairs = checkpoint(lookup(key_pairs, client_users, "vote_pubkey"))
    validators = flagged_pairs.selectExpr("vote_pubkey", "on_client").distinct()
    client_nodes = (
        flagged_pairs.filter("on_client").select("leader", "on_client").distinct()
    )
    block_counts = blocks.groupBy("leader").agg(expr("count(*) AS blocks"))

    counts = union_all(
        [validators, block_counts.join(client_nodes, "leader", "left")]
    ).agg(
        expr("count(vote_pubkey) AS active_validators"),
        expr("count(vote_pubkey) FILTER (WHERE on_client) AS client_validators"),
        expr("coalesce(sum(blocks), 0) AS total_blocks"),
        expr("coalesce(sum(blocks) FILTER (WHERE on_client), 0) AS client_blocks"),
    )
    validator_share = rounded_percent(
        col("client_validators"), col("active_validators")
    )
    return counts.select(
        "active_validators",
        "client_validators",
        validator_share.alias("validator_pct"),
        "total_blocks",
        "client_blocks",
        rounded_percent(col("client_blocks"), col("total_blocks")).alias("block_pct"),
    )


def compute_client_adoption_flows(validator_responses: DataFrame) -> DataFrame:
    """Count the validators that adopt or drop the MEV client between ingested epochs.

    Epochs with a failed page are excluded, since that page's users would be miscounted as churn.
    """
    parsed = parse_mev_validators(
        validator_responses, ("vote_account", "running_jito"), ()
    )
    client_users = expr(
        "filter(entries, entry -> entry.running_jito).vote_account AS users"
    )
    pages = checkpoint(parsed.select(expr("epoch AS period"), "reason", client_users))
    valid_epochs = (
        pages.groupBy("period")
        .agg(expr("count(reason) AS failed"))
        .filter("failed = 0")
    )
    epochs = checkpoint(valid_epochs.select("period"))
    memberships = (
        pages.join(broadcast_calendar(epochs), "period")
        .selectExpr("period", "explode(array_compact(users)) AS member", "1 AS weight")
        .distinct()
    )
    return compute_membership_flows(memberships, epochs).selectExpr(
        "period AS epoch",
        "previous_period AS previous_epoch",
        "present AS users",
        "first_time + returned AS adopted",
        "first_time",
        "departed AS dropped",
    )


def compute_mev_per_block_by_stake(
    snapshots: DataFrame,
    blocks: DataFrame,
    mev: DataFrame,
    scope: ReportScope = ReportScope(),
) -> DataFrame:
    """Compute MEV per block over the completed epochs for each validator stake decile."""
    first_epoch = scope.current_epoch - scope.finished_epochs
    validators = (
        active_validators(snapshots, scope.snapshot_date)
        .filter("vote_pubkey IS NOT NULL")
        .groupBy("vote_pubkey")
        .agg(
            expr("max(activated_stake_lamports) AS stake"),
            expr("min(node_pubkey) AS leader"),
        )
    )
    block_counts = (
        filter_by_time_range(
            blocks, epoch_start(first_epoch), epoch_start(scope.current_epoch)
        )
        .groupBy("leader")
        .agg(expr("count(DISTINCT slot) AS blocks"))
    )
    mev_totals = (
        mev.filter(col("epoch").between(first_epoch, scope.current_epoch - 1))
        .groupBy(expr("vote_account AS vote_pubkey"), "epoch")
        .agg(expr("max(mev_rewards_sol) AS mev_sol"))
        .groupBy("vote_pubkey")
        .agg(expr("sum(mev_sol) AS mev_sol"))
    )
    ranked = rank_rows(validators, [desc("stake"), "vote_pubkey"])
    return (
        lookup(ranked, block_counts, "leader")
        .join(mev_totals, "vote_pubkey", "left")
        .groupBy(expr("(rank - 1) * 10 div ranked_rows + 1 AS stake_decile"))
        .agg(
            expr("count(*) AS validators"),
            expr("coalesce(sum(blocks), 0) AS total_blocks"),
            expr("coalesce(sum(mev_sol), 0) AS mev_sol"),
        )
        .withColumn("mev_per_block_sol", try_divide("mev_sol", "total_blocks"))
    )


def compute_mev_commission_split(mev: DataFrame) -> DataFrame:
    """Split each epoch's MEV into validator commission and the amount distributed to stakers.

    The revenue reports attribute all MEV to the validator; this shows how much that overstates
    revenue. Accounts are deduplicated per epoch using their maximum amount and commission. MEV
    without a valid commission is reported as ``unknown_sol`` and excluded from ``kept_pct``.
    """
    accounts = (
        mev.filter("vote_account IS NOT NULL")
        .groupBy("epoch", "vote_account")
        .agg(
            F.max("mev_rewards_lamports").cast(LAMPORTS_TYPE).alias("lamports"),
            expr("max(mev_commission_bps) AS basis_points"),
        )
        .withColumn("is_known", expr("(basis_points BETWEEN 0 AND 10000) IS TRUE"))
    )
    epoch_totals = accounts.groupBy("epoch").agg(
        expr("count(*) AS validators"),
        expr("sum(if(is_known, lamports * basis_points, 0)) / 10000 AS kept"),
        expr("sum(if(is_known, lamports, 0)) AS known"),
        expr("sum(if(is_known, 0, lamports)) AS not_known"),
    )
    return epoch_totals.select(
        "epoch",
        "validators",
        to_sol("kept").alias("kept_sol"),
        to_sol(expr("known - kept")).alias("passed_on_sol"),
        to_sol("not_known").alias("unknown_sol"),
        percent(col("kept"), col("known")).alias("kept_pct"),
    )


def fit_mev_stake_elasticity(mev: DataFrame) -> DataFrame:
    """Regress log MEV on log stake per epoch; a slope above 1 favours large validators."""
    log_points = (
        mev.filter(
            "vote_account IS NOT NULL AND mev_rewards_lamports > 0 AND active_stake_sol > 0"
        )
        .groupBy("epoch", "vote_account")
        .agg(
            ln(F.max("active_stake_sol")).alias("x"),
            ln(to_sol(F.max("mev_rewards_lamports"))).alias("y"),
        )
    )
    return log_points.groupBy("epoch").agg(
        expr("count(*) AS validators"),
        expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
        expr("if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        expr(
            "if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"
        ),
    )
