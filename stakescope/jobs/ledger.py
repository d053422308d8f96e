"""Build the monthly validator revenue ledger."""

from datetime import date

from pyspark.sql import DataFrame

from stakescope.functions.dates import day_start, next_month
from stakescope.operators.ledger import build_monthly_ledger
from stakescope.operators.staging import filter_by_time_range
from stakescope.sources.landed import LandingReader
from stakescope.sources.stores import TableStore

LEDGER = "monthly_revenue_ledger"


def rebuild_ledger(
    landed: LandingReader, warehouse: TableStore, month: date | None = None
) -> DataFrame:
    """Overwrite the full ledger, or only the partition for ``month``, and read the table back."""
    event_dfs = landed.rewards, landed.blocks
    if month:
        month_bounds = day_start(month.replace(day=1)), day_start(next_month(month))
        event_dfs = [filter_by_time_range(df, *month_bounds) for df in event_dfs]
    ledger_df = build_monthly_ledger(*event_dfs, landed.snapshots).hint(
        "rebalance", "ledger_month"
    )
    if not month:
        warehouse.replace(LEDGER, ledger_df, "ledger_month")
    elif not warehouse.replace_partitions(LEDGER, ledger_df, "ledger_month"):
        warehouse.empty_partition(LEDGER, f"{month:%Y-%m}")
    return warehouse.read(LEDGER)
