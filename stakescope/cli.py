"""Command-line interface for running scheduled jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stakescope.jobs import database, ledger, mev, report, weekly
from stakescope.jobs.fees import ingest_fee_export
from stakescope.plans.catalog import get_named_queries
from stakescope.session import build_session
from stakescope.settings import (
    VALIDATOR_COUNT_SANITY_LIMIT,
    OperatingCosts,
    ExtractWindow,
    FeeSplit,
)
from stakescope.sources.landed import LandingReader, read_text_lines
from stakescope.sources.stores import Workspace
from stakescope.streaming.blocks import FeeConfirmationJob, LeaderShareJob
from stakescope.streaming.rewards import (
    DailyRewardsJob,
    RewardConcentrationJob,
    RewardLakeJob,
    RewardSessionJob,
)
from stakescope.streaming.validators import ValidatorAlertJob, ValidatorStateJob

# Stream name -> (job class, streaming source tables, static tables).
STREAMS = {
    "reward-lake": (RewardLakeJob, ["block_rewards"], []),
    "daily-rewards": (DailyRewardsJob, ["block_rewards"], ["sol_prices"]),
    "reward-concentration": (RewardConcentrationJob, ["block_rewards"], []),
    "reward-sessions": (RewardSessionJob, ["block_rewards"], []),
    "leader-share": (LeaderShareJob, ["chain_blocks"], []),
    "fee-confirmations": (FeeConfirmationJob, ["chain_blocks", "block_rewards"], []),
    "validator-state": (ValidatorStateJob, ["vote_account_responses"], []),
    "validator-alerts": (ValidatorAlertJob, ["validator_snapshots"], []),
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run_weekly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract, load and rebuild the marts. An interrupted run resumes where it stopped."""
    workspace = Workspace(spark, args.output)
    window = ExtractWindow(args.run_date, args.days)
    costs = OperatingCosts(args.vote_cost)
    weekly_run = weekly.WeeklyRun(
        LandingReader(spark, args.data), workspace, window, args.retry_seconds, costs
    )
    if args.rerun:
        weekly_run.start_over()
    weekly_run.run()
    weekly_run.build_summaries()
    return weekly.table_report(workspace.warehouse)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the report datasets from the tables loaded by weekly, recent-mev and mev-history."""
    warehouse = Workspace(spark, args.output).warehouse
    scope_args = args.snapshot_date, args.current_epoch, args.first_block_date
    report.refresh(
        report.Sources.in_warehouse(warehouse),
        warehouse,
        report.resolve_report_scope(warehouse, *scope_args),
        OperatingCosts(args.vote_cost),
        report.compute_fee_split(warehouse) if args.measured_split else FeeSplit(),
        args.validator_limit,
    )
    return report.data_set_report(warehouse)


def _run_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the revenue ledger for all months or a single month."""
    warehouse = Workspace(spark, args.output).warehouse
    return ledger.rebuild_ledger(LandingReader(spark, args.data), warehouse, args.month)


def _load_recent_mev(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load per-validator MEV for the last five epochs."""
    loaded_df = mev.ingest_recent(
        LandingReader(spark, args.data), Workspace(spark, args.output)
    )
    return loaded_df.groupBy("epoch").count().orderBy("epoch")


def _load_mev_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load network MEV and its concentration for every tenth epoch."""
    loaded_df = mev.ingest_history(
        LandingReader(spark, args.data), Workspace(spark, args.output)
    )
    return loaded_df.orderBy("epoch")


def _load_fees(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a CSV export of network-wide fees; --data is the file path."""
    return ingest_fee_export(
        read_text_lines(spark, args.data), Workspace(spark, args.output)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as new files arrive."""
    job_class, streaming_tables, static_tables = STREAMS[args.name]
    landed = LandingReader(spark, args.data)
    job = job_class(
        spark, f"{args.output}/streams/{args.name}", *map(landed.table, static_tables)
    )
    streams = [
        landed.stream(table, args.files_per_delivery) for table in streaming_tables
    ]
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query; with --output, also write the result to that warehouse."""
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.output:
        return Workspace(spark, args.output).warehouse.publish(args.name, result_df)
    return result_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stakescope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, needs_data: bool = True, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, database=None)
        if needs_data:
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
        subparser.add_argument(
            "--output", required=needs_output, help="location to write to"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        return subparser

    def add_job_command(
        name: str, handler: Command, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, needs_data)
        subparser.add_argument(
            "--database", help="catalog database to publish the warehouse in"
        )
        return subparser

    vote_cost_kwargs = {
        "type": Decimal,
        "default": OperatingCosts.vote_sol,
        "help": "SOL a day that votes cost",
    }
    subparser = add_job_command("weekly", _run_weekly)
    today = datetime.now(timezone.utc).date()
    subparser.add_argument("--run-date", type=date.fromisoformat, default=today)
    subparser.add_argument(
        "--days", type=int, default=ExtractWindow.days, help="days to extract"
    )
    subparser.add_argument(
        "--retry-seconds", type=float, default=300, help="wait before a retry"
    )
    subparser.add_argument(
        "--rerun", action="store_true", help="redo the finished tasks too"
    )
    subparser.add_argument("--vote-cost", **vote_cost_kwargs)

    subparser = add_job_command("report", _run_report, needs_data=False)
    subparser.add_argument(
        "--snapshot-date", type=date.fromisoformat, help="default: the newest"
    )
    subparser.add_argument(
        "--current-epoch", type=int, help="default: that of the last MEV load"
    )
    subparser.add_argument("--first-block-date", type=date.fromisoformat, required=True)
    subparser.add_argument(
        "--validator-limit",
        type=int,
        default=VALIDATOR_COUNT_SANITY_LIMIT,
        help="leave out days with this many rewarded keys or more",
    )
    subparser.add_argument(
        "--measured-split", action="store_true", help="use the loaded fee export"
    )
    subparser.add_argument("--vote-cost", **vote_cost_kwargs)

    add_job_command("recent-mev", _load_recent_mev)
    add_job_command("mev-history", _load_mev_history)
    add_job_command("fees", _load_fees)
    add_job_command("ledger", _run_ledger).add_argument(
        "--month", type=date.fromisoformat, help="any day of it"
    )

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--every", help="keep running and look for files, such as '5 minutes'"
    )
    subparser.add_argument("--files-per-delivery", type=int)

    subparser = add_command("query", _run_query, needs_output=False)
    subparser.add_argument("name", choices=get_named_queries(), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stakescope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = args.run(spark, args)
    if args.database:
        database.publish(Workspace(spark, args.output).warehouse, args.database)
    result_df.show(args.show, truncate=False)
