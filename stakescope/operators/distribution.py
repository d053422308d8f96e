"""Exact top-N shares, Nakamoto coefficients and quantiles per period, without a full sort.

A window partitioned by day would send all of that day's rows to one task. Instead, amounts are
first aggregated into logarithmic buckets. A day has at most a few thousand buckets, so they can
be sorted to find the ones a metric needs. Those are split into sub-buckets (*strips*), and within
the relevant strips, rows with equal amounts are grouped into one *level*. A bucket covering a
range of r integers gets sqrt(r) strips of width sqrt(r), so regardless of skew, no window
partition has more rows than that: about 5,000 for amounts of 1 SOL.

Buckets, strips and levels are all *spans* (contiguous ranges) of the descending ranking, and
share these columns:

* ``members``, ``amount``: row count and sum of the span;
* ``members_above``, ``amount_above``: row count and sum of all preceding spans;
* ``all_members``, ``total``: row count and sum of the whole period.

A level also has the ``value`` shared by its rows. Null amounts rank last.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from stakescope.functions.amounts import LAMPORTS_TYPE
from stakescope.operators.joins import join_null_safe
from stakescope.operators.periods import broadcast_calendar
from stakescope.settings import NAKAMOTO_PERCENT

BUCKETS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Measure:
    """A distribution metric: the sum of ``term`` over levels matching the ``lies_in`` predicate.

    ``lies_in`` must also match each such level's parent bucket. If None, all levels are included.
    """

    term: Column
    lies_in: Column | None = None

    def aggregate(self) -> Column:
        return F.sum(
            self.term if self.lies_in is None else when(self.lies_in, self.term)
        )


def _contains_rank_sql(rank: str) -> str:
    return f"{rank} BETWEEN members_above + 1 AND members_above + members"


def top_n_sum(n: int) -> Measure:
    """The sum of the ``n`` largest amounts, or of all amounts if there are fewer than ``n``."""
    rank = f"least({n}, all_members)"
    return Measure(
        expr(f"amount_above + coalesce(value * ({rank} - members_above), 0)"),
        expr(_contains_rank_sql(rank)),
    )


def crosses_share_threshold(threshold_pct: int) -> Column:
    """Whether the cumulative share of the total reaches ``threshold_pct`` within the span."""
    shortfall = f"({threshold_pct} * total - 100 * amount_above)"
    return expr(
        f"total > 0 AND {shortfall} > 0 AND {shortfall} <= 100 * amount"
        f" OR total < 0 AND {shortfall} < 0 AND {shortfall} >= 100 * amount"
    )


def nakamoto(threshold_pct: int = NAKAMOTO_PERCENT) -> Measure:
    """The number of top amounts needed to reach ``threshold_pct`` of the total; null if it is 0."""
    shortfall = f"abs({threshold_pct} * total - 100 * amount_above)"
    return Measure(
        expr(f"members_above + ({shortfall} - 1) div abs(100 * value) + 1"),
        crosses_share_threshold(threshold_pct),
    )


def quantile(percentile: int) -> Measure:
    """The amount at ascending rank ``ceil(percentile / 100 * n)``, without interpolation."""
    rank = f"all_members + 1 - ({percentile} * all_members + 99) div 100"
    return Measure(col("value"), expr(_contains_rank_sql(rank)))


def doubled_median() -> Measure:
    """Twice the median, which unlike the median is always an integer."""
    upper = _contains_rank_sql("(all_members + 1) div 2")
    lower = _contains_rank_sql("all_members div 2 + 1")
    return Measure(
        expr(f"value * (int({upper}) + int({lower}))"), expr(f"{upper} OR {lower}")
    )


def sum_of_squares() -> Measure:
    """The sum of squared amounts, used to compute the Herfindahl index."""
    return Measure(expr("value * amount"))


def sum_of_pairwise_differences() -> Measure:
    """The sum of absolute pairwise differences, used to compute the Gini coefficient."""
    return Measure(expr("amount * (all_members - 2 * members_above - members)"))


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def assign_buckets(
    df: DataFrame,
    period: str,
    amount: str,
    buckets_per_doubling: int = BUCKETS_PER_DOUBLING,
) -> DataFrame:
    """Select the period and integer ``value``, and add a monotonic log-scale ``bucket``."""
    return df.select(period, col(amount).cast(LAMPORTS_TYPE).alias("value")).withColumn(
        "bucket",
        expr(
            f"floor(sign(value) * log2(abs(double(value)) + 1) * {buckets_per_doubling})"
        ),
    )


def aggregate_bucket_spans(bucketed_df: DataFrame, period: str) -> DataFrame:
    """Aggregate ``assign_buckets`` output to one span per period and bucket, with strip width."""
    desc_window = Window.partitionBy(period).orderBy(desc("bucket"))
    period_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed_df.groupBy(period, "bucket")
        .agg(
            expr("count(*) AS members"),
            expr("sum(value) AS amount"),
            expr("sqrt(max(double(value)) - min(double(value)) + 1) AS strip_width"),
        )
        .withColumns(
            {
                "members_above": _sum_preceding("members", desc_window),
                "amount_above": _sum_preceding("amount", desc_window),
                "all_members": F.sum("members").over(period_window),
                "total": F.sum("amount").over(period_window),
            }
        )
    )


def _add_cumulative_offsets(
    sub_spans: DataFrame, parent_keys: list[str], order_col: str
) -> DataFrame:
    """Add the totals of preceding sub-spans within the same parent to the ``*_above`` columns."""
    desc_window = Window.partitionBy(*parent_keys).orderBy(desc(order_col))
    return sub_spans.withColumns(
        {
            "members_above": col("members_above")
            + _sum_preceding("members", desc_window),
            "amount_above": col("amount_above") + _sum_preceding("amount", desc_window),
        }
    )


def compute_value_levels(
    df: DataFrame, period: str, amount: str, span_filter: Column | None = None
) -> DataFrame:
    """Return each period's levels, optionally limited to the strips matching ``span_filter``.

    ``span_filter`` must match only a few spans per period, as they are broadcast. Buckets are safe
    to broadcast unfiltered: a period has at most ``BUCKETS_PER_DOUBLING`` per bit of an amount.
    """
    bucketed_df = assign_buckets(df, period, amount)
    buckets = aggregate_bucket_spans(bucketed_df, period).filter(
        lit(True) if span_filter is None else span_filter
    )
    bucket_keys = [period, "bucket"]
    strip_keys = [period, "bucket", "strip"]
    inherited_cols = ["members_above", "amount_above", "all_members", "total"]
    value_counts = (
        join_null_safe(bucketed_df, broadcast_calendar(buckets), bucket_keys)
        .withColumn("strip", expr("rint(double(value) / strip_width)"))
        .groupBy(*strip_keys, *inherited_cols, "value")
        .agg(expr("count(*) AS members"), expr("value * count(*) AS amount"))
    )
    strips = value_counts.groupBy(*strip_keys, *inherited_cols).agg(
        expr("sum(members) AS members"), expr("sum(amount) AS amount")
    )
    strips = _add_cumulative_offsets(strips, bucket_keys, "strip")
    value_counts = value_counts.drop(*inherited_cols)
    if span_filter is None:
        levels = join_null_safe(
            value_counts, strips.drop("members", "amount"), strip_keys
        )
    else:
        selected_strips = broadcast_calendar(
            strips.filter(span_filter).drop("members", "amount")
        )
        levels = join_null_safe(value_counts, selected_strips, strip_keys).repartition(
            period
        )
    return _add_cumulative_offsets(levels, strip_keys, "value")


def compute_distribution_metrics(
    df: DataFrame, period: str, amount: str, **measures: Measure
) -> DataFrame:
    """Return one row per period with ``all_members``, ``total`` and the named measures.

    ``df`` has one row per period and member. ``amount`` is an integer column, and ``period``
    is a date or epoch column; null periods form their own group.
    """
    predicates = [measure.lies_in for measure in measures.values()]
    span_filter = None
    if all(predicate is not None for predicate in predicates):
        # Always include the first span so a period is kept even if no measure is defined for it.
        # Each measure selects at most two more spans per period.
        span_filter = reduce(operator.or_, predicates, expr("members_above = 0"))
    return (
        compute_value_levels(df, period, amount, span_filter)
        .groupBy(period, "all_members", "total")
        .agg(*[measure.aggregate().alias(name) for name, measure in measures.items()])
    )
