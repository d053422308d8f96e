"""Flatten SOL price charts and select daily and latest prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, inline

from stakescope.functions.dates import unix_day


def explode_chart_points(charts: DataFrame) -> DataFrame:
    """Flatten successfully parsed charts to one row per data point."""
    return (
        charts.filter("reason IS NULL")
        .select("response_id", "fetched_at", inline("entries"))
        .select(
            unix_day(col("millis") / 1000).alias("price_date"),
            expr("usd AS sol_price_usd"),
            expr("millis AS point_millis"),
            "fetched_at",
            "response_id",
        )
    )


def get_latest_chart_prices(charts: DataFrame) -> DataFrame:
    """Return raw price rows from the latest valid chart, without deduplicating by date."""
    sorted_charts = charts.filter("reason IS NULL").orderBy(
        desc("fetched_at"), desc("response_id")
    )
    return explode_chart_points(sorted_charts.limit(1)).selectExpr(
        "string(price_date) AS date", "sol_price_usd"
    )


def aggregate_daily_prices(prices: DataFrame) -> DataFrame:
    """Aggregate staged prices into a calendar table with the maximum price per date."""
    return prices.groupBy("price_date").agg(expr("max(sol_price_usd) AS sol_price_usd"))


def get_latest_price(prices: DataFrame) -> Column:
    """Return the latest date's maximum price as a scalar subquery; null if there are no prices."""
    return prices.agg(
        expr("max(struct(price_date, sol_price_usd)).sol_price_usd")
    ).scalar()
