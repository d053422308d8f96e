"""Load the CSV export of network-wide fees."""

from pyspark.sql import DataFrame

from stakescope.operators.fees import (
    build_fee_series,
    parse_fee_lines,
    rejected_fee_lines,
)
from stakescope.session import run_concurrently
from stakescope.sources.stores import Workspace

FEE_SERIES = "raw_fee_series"
REJECTED_LINES = "rejected_fee_lines"


def ingest_fee_export(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the fee table with the export's valid lines and quarantine the rejected ones."""
    parsed_df = parse_fee_lines(lines)
    run_concurrently(
        workspace.spark,
        lambda: workspace.warehouse.replace(FEE_SERIES, build_fee_series(parsed_df)),
        lambda: workspace.set_aside(REJECTED_LINES, rejected_fee_lines(parsed_df)),
    )
    return workspace.warehouse.read(FEE_SERIES)
