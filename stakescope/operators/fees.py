"""Parse the network-wide fee CSV export and derive the block revenue split from it."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    from_csv,
    timestamp_millis,
    try_divide,
    when,
)

from stakescope.functions.amounts import percent
from stakescope.functions.dates import utc_date
from stakescope.operators.joins import join_null_safe
from stakescope.operators.periods import broadcast_calendar
from stakescope.scratch import checkpoint
from stakescope.settings import FeeSplit
from stakescope.sources.schemas import FEE_EXPORT_SCHEMA

# The two series of the export that together make up a leader's block fees.
BLOCK_FEE_SERIES = ("Base & Vote Fees", "Priority Fees")

# Regexes for validating export lines. Any field may be double-quoted, and a header may start
# with a byte order mark.
_NAME_PATTERN = r'(?:"(?:[^"]|"")++"|[^",][^,]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_RECORD_PATTERN = (
    rf'\A{_NAME_PATTERN},("?){_INTEGER_PATTERN}\1,("?){_NUMBER_PATTERN}\2\z'
)
_HEADER_OR_EMPTY_PATTERN = r'\A(?:\x{FEFF}?"?Series"?,"?Date"?,"?Value"?)?\z'

# Largest epoch millisecond value that does not overflow a 64-bit microsecond timestamp.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def parse_fee_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as CSV into a ``record`` struct, which is null for invalid lines.

    Empty lines and header lines are dropped, regardless of their position.
    """
    line_text = col("line_text")
    record = when(
        line_text.rlike(_RECORD_PATTERN),
        from_csv(line_text, FEE_EXPORT_SCHEMA, {"escape": '"'}),
    )
    in_range = expr(
        f"record.Date BETWEEN {-_MAX_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}"
        " AND abs(record.Value) < double('infinity')"
    )
    return (
        lines.filter(~line_text.rlike(_HEADER_OR_EMPTY_PATTERN))
        .withColumn("record", record)
        .withColumn("record", when(in_range, col("record")))
    )


def rejected_fee_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed parsing or validation."""
    return parsed_lines.filter("record IS NULL").drop("record")


def build_fee_series(parsed_lines: DataFrame) -> DataFrame:
    """Convert valid records to timestamped observations, without deduplicating."""
    return (
        parsed_lines.filter("record IS NOT NULL")
        .withColumn("observed_at", timestamp_millis("record.Date"))
        .select(
            expr("record.Series AS series"),
            "observed_at",
            utc_date("observed_at").alias("fee_date"),
            expr("record.Value AS value_sol"),
        )
    )


def compute_fee_mix(fee_series: DataFrame) -> DataFrame:
    """Compute each series' daily mean, mean daily share and block fee weight.

    Shares are computed per day and then averaged, so that a single outlier day cannot dominate.
    """
    daily_fees = fee_series.groupBy("series", "fee_date").agg(
        expr("sum(value_sol) AS sol"), expr("sum(abs(value_sol)) AS turnover")
    )
    # Amounts that cancel out leave floating-point error, so treat near-zero totals as zero.
    daily_totals = daily_fees.groupBy("fee_date").agg(
        expr("if(abs(sum(sol)) > 1e-13 * sum(turnover), sum(sol), 0) AS day_sol")
    )
    series_means = checkpoint(
        join_null_safe(daily_fees, broadcast_calendar(daily_totals), ["fee_date"])
        .groupBy("series")
        .agg(
            expr("count(*) AS days"),
            expr("avg(sol) AS avg_daily_sol"),
            avg(percent(col("sol"), col("day_sol"))).alias("avg_share_pct"),
        )
    )
    is_block_fee = col("series").isin(*BLOCK_FEE_SERIES)
    total_block_fee_share = series_means.filter(is_block_fee).agg(
        when(count("avg_share_pct") == len(BLOCK_FEE_SERIES), F.sum("avg_share_pct"))
    )
    weight = try_divide("avg_share_pct", total_block_fee_share.scalar())
    return series_means.withColumn("block_fee_weight", when(is_block_fee, weight))


def measured_split(fee_mix: DataFrame) -> FeeSplit:
    """Collect the ``compute_fee_mix`` weights for the tier reports, or return the default split."""
    weights_df = fee_mix.filter("block_fee_weight IS NOT NULL").select(
        "series", "block_fee_weight"
    )
    weights = dict(weights_df.take(len(BLOCK_FEE_SERIES)))
    if not weights:
        return FeeSplit()
    return FeeSplit(
        *(Decimal(f"{weights[series]:.16f}") for series in BLOCK_FEE_SERIES)
    )
