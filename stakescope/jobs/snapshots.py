"""Load vote account responses into the date-partitioned snapshot history table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stakescope.operators.snapshots import build_snapshot_rows, snapshot_runs
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.sources import schemas
from stakescope.sources.responses import get_rejected_responses, parse_vote_accounts
from stakescope.sources.stores import TableStore, Workspace

HISTORY = "raw_validator_snapshots"
RUNS = "snapshot_runs"
FAILED_RESPONSES = "failed_vote_account_responses"


@dataclass(frozen=True)
class SnapshotRuns:
    """Parsed response ``pages`` and per-run validation results (``verdicts``) for snapshot runs."""

    pages: DataFrame
    verdicts: DataFrame

    def good_rows(self) -> DataFrame:
        return build_snapshot_rows(self.pages, self.verdicts.filter("reason IS NULL"))

    def latest_rows(self) -> DataFrame:
        """Return the rows of the latest valid run for each date."""
        return build_snapshot_rows(self.pages, self.verdicts.filter("is_latest_good"))

    @cached_property
    def rows_per_date(self) -> dict[str, int]:
        """Row count of the latest valid run, for each date that has one."""
        return {
            run.snapshot_date: run.current_validators + run.delinquent_validators
            for run in self.verdicts.filter("is_latest_good").collect()
        }


def adopt_history(earlier: DataFrame, workspace: Workspace) -> None:
    """Seed the history table from existing snapshots, unless the table already exists.

    The rows are not shuffled: each task writes one file for every date that it reads.
    """
    if not workspace.warehouse.has(HISTORY):
        conformed = earlier.to(StructType.fromDDL(schemas.SNAPSHOTS_SCHEMA))
        workspace.warehouse.replace(HISTORY, conformed, "snapshot_date")


def read_history(workspace: Workspace) -> DataFrame:
    return workspace.warehouse.read(HISTORY, schemas.SNAPSHOTS_SCHEMA)


def extract(responses: DataFrame, workspace: Workspace) -> SnapshotRuns:
    """Export each date's latest valid run to the lake, and record all runs and failed pages."""
    pages = checkpoint(parse_vote_accounts(responses).drop("body"))
    runs = SnapshotRuns(pages, checkpoint(snapshot_runs(pages)))
    latest = _repartition_by_date(runs.latest_rows())
    run_concurrently(
        workspace.spark,
        lambda: workspace.lake.replace_partitions(
            HISTORY, latest, "snapshot_date", form="json"
        ),
        lambda: workspace.reports.replace(RUNS, runs.verdicts, form="json"),
        lambda: workspace.set_aside(FAILED_RESPONSES, get_rejected_responses(pages)),
    )
    _clear_empty_dates(runs.rows_per_date, workspace.lake)
    return runs


def overwrite_dates(rows_per_date: Mapping[str, int], workspace: Workspace) -> int:
    """Idempotently overwrite the given date partitions of the history from the lake export."""
    exported = workspace.lake.read(HISTORY, schemas.SNAPSHOTS_SCHEMA)
    rows = exported.filter(col("snapshot_date").isin(*rows_per_date))
    rows_written = workspace.warehouse.replace_partitions(
        HISTORY, rows, "snapshot_date"
    )
    _clear_empty_dates(rows_per_date, workspace.warehouse)
    return rows_written


def append_runs(runs: SnapshotRuns, workspace: Workspace) -> int:
    """Append every valid run to the history, even several per date. Reruns create duplicates."""
    return workspace.warehouse.append(
        HISTORY, _repartition_by_date(runs.good_rows()), "snapshot_date"
    )


def _clear_empty_dates(rows_per_date: Mapping[str, int], store: TableStore) -> None:
    """Clear the partition of each date whose latest valid run has no validators."""
    for snapshot_date, row_count in rows_per_date.items():
        if not row_count:
            store.empty_partition(HISTORY, snapshot_date)


def _repartition_by_date(df: DataFrame) -> DataFrame:
    """Apply the snapshot schema and rebalance by date to minimize the number of output files."""
    return df.to(StructType.fromDDL(schemas.SNAPSHOTS_SCHEMA)).hint(
        "rebalance", "snapshot_date"
    )
