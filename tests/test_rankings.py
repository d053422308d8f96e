"""Tests comparing distributed rankings with results computed from sorted Python lists."""

from itertools import accumulate
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from stakescope.operators import distribution
from stakescope.operators.ranking import (
    compute_top_n_totals,
    rank_rows,
    assign_range_slices,
)
from tests.comparison import brute_force_nakamoto_coefficient
from tests.rows import frame

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = Random(3)
AMOUNTS_BY_PERIOD = {
    None: [5],
    1: [7] * 101,
    2: [0, 0],
    3: [4, -1, -1, -9],
    4: [3, -3],
    5: [2**63 - 1 - n for n in range(30)],
    6: [10**12 + RNG.randrange(50) for _ in range(400)],
    7: [int(RNG.paretovariate(0.7) * 1000) for _ in range(401)],
    8: [RNG.randrange(-20, 40) for _ in range(250)],
}


@pytest.fixture
def members(spark):
    rows = [
        (period, f"k{index}", amount)
        for period, amounts in AMOUNTS_BY_PERIOD.items()
        for index, amount in enumerate(amounts)
    ]
    return frame(spark, rows, "period bigint, key string, amount bigint")


@pytest.mark.parametrize("opens_every_bucket", [False, True])
def test_distribution_metrics_match_sorted_list_reference(members, opens_every_bucket):
    metrics = {
        "top": distribution.top_n_sum(10),
        "third": distribution.nakamoto(),
        "most": distribution.nakamoto(90),
        "quartile": distribution.quantile(25),
        "median_x2": distribution.doubled_median(),
    }
    if opens_every_bucket:
        metrics["differences"] = distribution.sum_of_pairwise_differences()
    rows = distribution.compute_distribution_metrics(
        members, "period", "amount", **metrics
    ).collect()

    assert len(rows) == len(AMOUNTS_BY_PERIOD)
    for row in rows:
        amounts = sorted(AMOUNTS_BY_PERIOD[row.period])
        assert (row.all_members, row.total) == (len(amounts), sum(amounts))
        assert row.top == sum(amounts[-10:])
        assert (row.third, row.most) == (
            brute_force_nakamoto_coefficient(amounts, 33),
            brute_force_nakamoto_coefficient(amounts, 90),
        )
        assert row.quartile == amounts[(len(amounts) - 1) // 4]
        assert row.median_x2 == median_low(amounts) + median_high(amounts)
        if opens_every_bucket:
            assert row.differences == sum(
                a - b for a in amounts for b in amounts if a > b
            )


@pytest.mark.parametrize("opens_every_bucket", [False, True])
def test_skewed_bucket_yields_exact_metrics_without_partition_skew(
    spark, opens_every_bucket
):
    amounts = range(1_100_000_000, 1_105_000_000, 10)
    period_df = spark.range(amounts.start, amounts.stop, amounts.step).selectExpr(
        "1 AS period", "id"
    )
    metrics = {"third": distribution.nakamoto(), "top": distribution.top_n_sum(100)}
    bucket_filter = metrics["third"].lies_in | metrics["top"].lies_in
    if opens_every_bucket:
        metrics["differences"], bucket_filter = (
            distribution.sum_of_pairwise_differences(),
            None,
        )

    row = distribution.compute_distribution_metrics(
        period_df, "period", "id", **metrics
    ).first()
    assert (row.third, row.top) == (
        brute_force_nakamoto_coefficient(amounts, 33),
        sum(amounts[-100:]),
    )
    if opens_every_bucket:
        weights = range(1 - len(amounts), len(amounts), 2)
        assert row.differences == sum(
            amount * weight for amount, weight in zip(amounts, weights)
        )

    levels_df = distribution.compute_value_levels(
        period_df, "period", "id", bucket_filter
    )
    partition_stats_df = levels_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("members_above")
    )
    assert (
        max(row_count for _, row_count, _ in partition_stats_df.collect())
        < len(amounts) / 5
    )


def test_ranks_and_running_sums_continue_across_slices(members):
    decimal_df = members.withColumn("amount", col("amount").cast("decimal(38,0)"))
    rows = rank_rows(decimal_df, [desc("amount"), "key"], "period", "amount").collect()
    for period, amounts in AMOUNTS_BY_PERIOD.items():
        ranked = sorted(
            (r for r in rows if r.period == period), key=lambda r: (-r.amount, r.key)
        )
        assert [row.rank for row in ranked] == list(range(1, len(amounts) + 1))
        assert [row.running_amount for row in ranked] == list(
            accumulate(sorted(amounts)[::-1])
        )
        assert {(r.ranked_rows, r.total_amount) for r in ranked} == {
            (len(amounts), sum(amounts))
        }


def test_duplicate_rows_are_spread_across_slices_and_ranked_consecutively(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(lit("same").alias("key"))
    slice_sizes = (
        assign_range_slices(duplicates_df, "key").groupBy("slice").count().collect()
    )
    assert max(size for _, size in slice_sizes) <= 200
    assert sorted(
        row.rank for row in rank_rows(duplicates_df, ["key"]).collect()
    ) == list(range(1, 801))


def test_compute_top_n_totals(members):
    amounts = sorted(AMOUNTS_BY_PERIOD[8], reverse=True)
    actual = compute_top_n_totals(
        members.filter("period = 8"), "amount", (10, 1000)
    ).first()
    assert actual == (len(amounts), sum(amounts), sum(amounts[:10]), sum(amounts))
