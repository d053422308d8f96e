"""Long-term network time series and their change from peak."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stakescope.functions.dates import epoch_date
from stakescope.operators.joins import union_all


def mev_adoption_series(mev_history: DataFrame) -> DataFrame:
    """Return the epochs with at least one Jito validator, adding an approximate date to each."""
    return mev_history.filter("jito_validator_count > 0").select(
        "epoch",
        "total_mev_sol",
        "jito_validator_count",
        epoch_date(col("epoch")).alias("approx_date"),
    )


def compare_peak_to_latest(
    validator_counts: DataFrame, mev_adoption: DataFrame
) -> DataFrame:
    """Compare the earliest peak with the latest value, for validator count and network MEV."""
    validator_series = validator_counts.selectExpr(
        "'validators' AS series", "day", "double(validators) AS value"
    )
    mev_series = mev_adoption.selectExpr(
        "'mev' AS series",
        "approx_date AS day",
        "total_mev_sol AS value",
        "jito_validator_count AS adoption",
    )
    return (
        union_all([validator_series, mev_series])
        .groupBy("series")
        .agg(
            expr("min_by(struct(day, value, adoption), struct(-value, day)) AS peak"),
            expr("max(struct(day, value, adoption)) AS latest"),
        )
        .selectExpr(
            "series",
            "peak.day AS peak_date",
            "peak.value AS peak_value",
            "latest.day AS latest_date",
            "latest.value AS latest_value",
            "try_divide(100 * (latest.value - peak.value), peak.value) AS change_pct",
            "peak.adoption AS adoption_at_peak",
            "latest.adoption AS adoption_latest",
        )
    )
