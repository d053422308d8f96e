"""Parse MEV provider responses into per-epoch rows. Failed epochs are skipped entirely."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, inline, least, lit, pmod, zeroifnull

from stakescope.functions.amounts import rounded_percent, rounded_sol
from stakescope.functions.json_values import json_integer, member, with_parsed_document
from stakescope.operators.distribution import compute_distribution_metrics, top_n_sum
from stakescope.operators.joins import union_all
from stakescope.operators.periods import broadcast_calendar
from stakescope.scratch import checkpoint
from stakescope.sources.responses import parse_mev_validators

RECENT_EPOCHS = 5
FIRST_HISTORY_EPOCH = 400
HISTORY_STEP = 10


@dataclass(frozen=True)
class EpochLoadResult:
    """The ``rows`` of successfully loaded epochs, and the ``skipped`` epochs with their reasons."""

    rows: DataFrame
    skipped: DataFrame
    current_epoch: int | None


@dataclass(frozen=True)
class EpochRange:
    """Every ``step``-th epoch from ``first``, ending with ``current``; empty if that is None.

    ``current`` comes from an API response, so the range is never materialised on the driver.
    """

    current: int | None
    first: int
    step: int

    def includes(self) -> Column:
        epoch = col("epoch")
        current = lit(self.current).cast("long")
        on_step = (epoch >= self.first) & (
            pmod(epoch, self.step) == self.first % self.step
        )
        # Keep the range as a separate predicate so that it is pushed down to the scan.
        in_range = epoch.between(least(lit(self.first), current), current)
        return in_range & (on_step | (epoch == current))

    def table(self, spark: SparkSession) -> DataFrame:
        previous_df = spark.range(self.first, self.current or 0, self.step)
        current_df = spark.range(1, numPartitions=1).select(lit(self.current))
        return previous_df.union(current_df).toDF("epoch").filter(self.includes())


def current_epoch(poll_responses: DataFrame) -> int | None:
    """Return the epoch from the latest poll response that contains one, or None."""
    latest_row = (
        with_parsed_document(poll_responses)
        .withColumn("epoch", json_integer(member("document", "$.result.epoch")))
        .filter("epoch IS NOT NULL")
        .orderBy(desc("fetched_at"), desc("response_id"))
        .select("epoch")
        .first()
    )
    return latest_row.epoch if latest_row else None


def select_recent_epochs(current: int | None) -> EpochRange:
    """Return the last ``RECENT_EPOCHS`` epochs, including the current one."""
    return EpochRange(current, first=(current or 0) - RECENT_EPOCHS + 1, step=1)


def select_history_epochs(current: int | None) -> EpochRange:
    """Return the evenly spaced epochs sampled for long-term history, plus the current one."""
    return EpochRange(current, FIRST_HISTORY_EPOCH, HISTORY_STEP)


def validator_mev(
    validator_responses: DataFrame, network_responses: DataFrame, epochs: EpochRange
) -> EpochLoadResult:
    """Flatten responses to one row per epoch and listed validator, with the network MEV total."""
    parsed = parse_mev_validators(validator_responses.filter(epochs.includes()))
    pages = checkpoint(parsed.select("epoch", "reason", "entries"))
    epoch_status = _validate_epochs(pages, network_responses, epochs)

    def to_sol_column(lamports_col: str, scale: int, alias: str):
        return rounded_sol(col(lamports_col), scale, half_even=True).alias(alias)

    rows = (
        pages.drop("reason")
        .join(broadcast_calendar(epoch_status.filter("reason IS NULL")), "epoch")
        .select("epoch", "total_network_mev_lamports", inline("entries"))
        .fillna(
            {"identity_account": "", "priority_fee_rewards": 0, "running_bam": False}
        )
        .select(
            "epoch",
            "vote_account",
            "identity_account",
            expr("mev_rewards AS mev_rewards_lamports"),
            to_sol_column("mev_rewards", 6, "mev_rewards_sol"),
            "mev_commission_bps",
            expr("priority_fee_rewards AS priority_fee_rewards_lamports"),
            to_sol_column("priority_fee_rewards", 6, "priority_fee_rewards_sol"),
            "running_jito",
            "running_bam",
            to_sol_column("active_stake", 2, "active_stake_sol"),
            "total_network_mev_lamports",
            to_sol_column("total_network_mev_lamports", 4, "total_network_mev_sol"),
        )
    )
    return _build_load_result(rows, epoch_status, epochs)


def mev_history(
    validator_responses: DataFrame, network_responses: DataFrame, epochs: EpochRange
) -> EpochLoadResult:
    """Summarise network MEV, validator count and top-N MEV shares for each requested epoch.

    Shares are relative to the listed validators' sum, which can differ greatly from the network
    total. A page with no validator list is treated as empty, because the earliest epochs have
    no validators.
    """
    filtered_responses = validator_responses.filter(epochs.includes())
    pages = checkpoint(
        parse_mev_validators(
            filtered_responses, fields=(), required=("mev_rewards",)
        ).selectExpr(
            "epoch",
            "nullif(reason, 'missing_list') AS reason",
            "entries.mev_rewards AS amounts",
        )
    )
    epoch_status = _validate_epochs(pages, network_responses, epochs)

    top_n_metrics = {"mev_top_10_pct": top_n_sum(10), "mev_top_50_pct": top_n_sum(50)}
    amounts = pages.selectExpr("epoch", "explode(amounts) AS lamports")
    positive_total = expr("if(total > 0, total, NULL)")
    network_sol = rounded_sol(col("total_network_mev_lamports"), 4, half_even=True)
    rows = (
        epoch_status.filter("reason IS NULL")
        .join(
            broadcast_calendar(
                compute_distribution_metrics(
                    amounts, "epoch", "lamports", **top_n_metrics
                )
            ),
            "epoch",
            "left",
        )
        .select(
            "epoch",
            network_sol.alias("total_mev_sol"),
            zeroifnull("all_members").alias("jito_validator_count"),
            *[
                zeroifnull(
                    rounded_percent(col(name), positive_total, half_even=True)
                ).alias(name)
                for name in top_n_metrics
            ],
        )
    )
    return _build_load_result(rows, epoch_status, epochs)


def _validate_epochs(
    pages: DataFrame, network_responses: DataFrame, epochs: EpochRange
) -> DataFrame:
    """Return the latest network total and any skip reason for each epoch that has a response."""
    network_totals = (
        with_parsed_document(network_responses.filter(epochs.includes()))
        .withColumn(
            "lamports", json_integer(member("document", "$.total_network_mev_lamports"))
        )
        .selectExpr(
            "epoch",
            "struct(fetched_at, response_id, document IS NULL AS failed, lamports) AS network",
        )
    )
    responses = union_all(
        [pages.selectExpr("epoch", "reason", "true AS is_page"), network_totals]
    )
    per_epoch = responses.groupBy("epoch").agg(
        expr("count(is_page) AS pages"),
        expr("min(reason) AS page_reason"),
        expr("max(network) AS network"),
    )
    return checkpoint(
        per_epoch.selectExpr(
            "epoch",
            "coalesce(network.lamports, 0) AS total_network_mev_lamports",
            """
            CASE
                WHEN pages = 0 THEN 'no_validator_response'
                WHEN page_reason IS NOT NULL THEN 'validator_response_' || page_reason
                WHEN network IS NULL THEN 'no_network_response'
                WHEN network.failed THEN 'network_response_not_json'
            END AS reason
            """,
        )
    )


def _build_load_result(
    rows: DataFrame, epoch_status: DataFrame, epochs: EpochRange
) -> EpochLoadResult:
    missing_epochs = epochs.table(rows.sparkSession).join(
        epoch_status, "epoch", "left_anti"
    )
    skipped = epoch_status.filter("reason IS NOT NULL").select("epoch", "reason")
    skipped = skipped.union(
        missing_epochs.withColumn("reason", lit("no_validator_response"))
    )
    return EpochLoadResult(rows, skipped, epochs.current)
