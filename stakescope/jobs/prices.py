"""Load SOL prices, either as the latest raw chart or as daily prices merged from all charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stakescope.operators.prices import explode_chart_points, get_latest_chart_prices
from stakescope.operators.staging import stage_prices
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.sources import schemas
from stakescope.sources.merged import MergedTable
from stakescope.sources.responses import get_rejected_responses, parse_price_charts
from stakescope.sources.stores import Workspace

RAW_PRICES = "raw_sol_price"
DAILY_PRICES = "sol_price_daily"
FAILED_RESPONSES = "failed_price_responses"

# Store lineage columns with each price so that an older chart merged later cannot overwrite it.
_DAILY_SCHEMA = """
    price_date date, sol_price_usd double, point_millis double, fetched_at timestamp,
    response_id bigint
"""


def extract(responses_df: DataFrame, workspace: Workspace) -> None:
    """Export the latest valid chart to the lake as a JSON array and quarantine failed responses."""
    charts_df = checkpoint(parse_price_charts(responses_df).drop("body"))
    run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside(
            FAILED_RESPONSES, get_rejected_responses(charts_df)
        ),
        lambda: workspace.lake.replace_json_array(
            RAW_PRICES, get_latest_chart_prices(charts_df)
        ),
    )


def load(workspace: Workspace) -> int:
    """Overwrite the raw price table with the lake export."""
    return workspace.warehouse.replace(
        RAW_PRICES, workspace.lake.read(RAW_PRICES, schemas.PRICES_SCHEMA)
    )


def upsert_daily(
    responses_df: DataFrame, raw_prices: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert all valid charts into the daily price table, keeping the latest data point per day.

    Days not covered by any chart fall back to that day's highest price in ``raw_prices``.
    """
    charts_df = checkpoint(parse_price_charts(responses_df).drop("body"))
    points = explode_chart_points(charts_df).unionByName(
        stage_prices(raw_prices), allowMissingColumns=True
    )
    table = MergedTable(
        workspace.spark, workspace.warehouse.path(DAILY_PRICES), _DAILY_SCHEMA
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside(
            FAILED_RESPONSES, get_rejected_responses(charts_df)
        ),
        lambda: table.merge(points, _get_latest_price_per_day),
    )
    return table.read().selectExpr(
        "price_date",
        "sol_price_usd",
        "if(response_id IS NULL, 'stored', 'response') AS origin",
    )


def _get_latest_price_per_day(points: DataFrame) -> DataFrame:
    latest_point = F.max(
        struct("point_millis", "fetched_at", "response_id", "sol_price_usd")
    )
    return (
        points.groupBy("price_date")
        .agg(latest_point.alias("last"))
        .select("price_date", "last.*")
    )
