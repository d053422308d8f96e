"""Queries that run an end-to-end refresh and return a report on the published output."""

import uuid
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakescope.jobs import (
    chain,
    database,
    fees,
    ledger,
    mev,
    models,
    prices,
    report,
    weekly,
)
from stakescope.jobs.snapshots import adopt_history
from stakescope.session import run_concurrently
from stakescope.settings import VALIDATOR_COUNT_SANITY_LIMIT, ExtractWindow, ReportScope
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import Workspace


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: ExtractWindow = ExtractWindow(),
) -> DataFrame:
    """Run the weekly job and return row counts and control totals for raw tables and marts."""
    workspace = Workspace(spark, output)
    weekly.WeeklyRun(LandingReader(spark, data_dir), workspace, window).run()
    return weekly.table_report(workspace.warehouse)


def build_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ten models on the full tables; return their kind, row and distinct key counts."""
    raw_tables = models.RawTables.of(LandingReader(spark, data_dir))
    return models.summarize_models(
        models.build(raw_tables, Workspace(spark, output).warehouse)
    )


def mart_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null checks on the marts' key columns and return the results."""
    reader = LandingReader(spark, data_dir)
    totals = models.compute_shared_totals(reader.rewards)
    return models.check_keys(models.build_reward_marts(totals, reader.prices))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: ReportScope = ReportScope(),
) -> DataFrame:
    """Refresh the ten dashboard datasets and return their row counts and control totals."""
    warehouse = Workspace(spark, output).warehouse
    report.refresh(
        report.Sources.from_landed(LandingReader(spark, data_dir), warehouse),
        warehouse,
        scope,
    )
    return report.data_set_report(warehouse)


def warehouse_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshot_date: date | None = None,
    current_epoch: int | None = None,
    first_block_date: date = ReportScope.first_block_date,
    validator_limit: int = VALIDATOR_COUNT_SANITY_LIMIT,
) -> DataFrame:
    """Load the warehouse, build the dashboard datasets from it and return their column totals."""
    reader = LandingReader(spark, data_dir)
    workspace = Workspace(spark, output)
    weekly_run = weekly.WeeklyRun(reader, workspace)
    warehouse = workspace.warehouse
    run_concurrently(
        spark,
        weekly_run.run,
        partial(mev.ingest_recent, reader, workspace),
        partial(mev.ingest_history, reader, workspace),
        partial(fees.ingest_fee_export, reader.table("fee_export_lines"), workspace),
    )
    weekly_run.build_summaries()
    report.refresh(
        report.Sources.in_warehouse(warehouse),
        warehouse,
        report.resolve_report_scope(
            warehouse, snapshot_date, current_epoch, first_block_date
        ),
        split=report.compute_fee_split(warehouse),
        validator_limit=validator_limit,
    )
    return report.column_report(warehouse)


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str | None = None,
    window: ExtractWindow = ExtractWindow(),
) -> DataFrame:
    """Return row counts for each published table and view, before and after a weekly load."""
    reader = LandingReader(spark, data_dir)
    workspace = Workspace(spark, output)
    name, warehouse = name or f"stakescope_{uuid.uuid4().hex}", workspace.warehouse

    def load_window(extract_window: ExtractWindow) -> None:
        run_concurrently(
            spark,
            partial(chain.extract, reader, workspace, chain.REWARDS, extract_window),
            partial(chain.extract, reader, workspace, chain.BLOCKS, extract_window),
            partial(
                workspace.lake.replace_json_array, prices.RAW_PRICES, reader.prices
            ),
        )
        weekly.load_exports(workspace)
        database.sync_catalog_partitions(warehouse, name)

    run_concurrently(
        spark,
        partial(
            load_window, replace(window, run_date=window.run_date - timedelta(weeks=1))
        ),
        partial(adopt_history, reader.snapshots, workspace),
        partial(warehouse.replace, mev.RECENT_MEV, reader.mev),
    )
    run_concurrently(
        spark,
        partial(models.rebuild_marts, weekly.read_raw_tables(workspace), warehouse),
        partial(report.store_loaded_rates, warehouse),
    )
    database.publish(warehouse, name)
    stats_before = database.get_catalog_stats(spark, name)
    load_window(window)
    rows = [
        (object_name, kind, stats_before[object_name][1], row_count, month_count)
        for object_name, (kind, row_count, month_count) in database.get_catalog_stats(
            spark, name
        ).items()
    ]
    schema = "object_name string, kind string, rows_before long, rows_after long, months long"
    return spark.createDataFrame(rows, schema)


def monthly_revenue_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: date | None = None,
) -> DataFrame:
    """Rebuild monthly rewards and block fees per vote key, using point-in-time node ownership."""
    return ledger.rebuild_ledger(
        LandingReader(spark, data_dir), Workspace(spark, output).warehouse, month
    )
