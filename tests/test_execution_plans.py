"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from stakescope.operators.joins import lookup, filter_by_keys
from stakescope.operators.mev_epochs import select_history_epochs
from stakescope.operators.staging import filter_by_extract_window
from stakescope.plans.catalog import get_named_queries
from stakescope.settings import ExtractWindow
from stakescope.sources.landed import LandingReader


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def get_executed_plan(df) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "reward_concentration",
        "reward_flow",
        "reward_inequality",
        "network_risk",
        "calendar_day_profitability",
        "earnings_gap",
        "approx_top_earners",
    ],
)
def test_rewards_are_scanned_once_with_column_pruning_and_pushdown(
    spark, sample_dir, name
):
    plan = get_executed_plan(get_named_queries()[name](spark, sample_dir))
    (scan,) = find_file_scans(plan, "block_rewards")
    assert "EqualTo(reward_type,Voting)" in scan
    assert "block_hash" not in scan and "post_balance" not in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_block_share_bands_scans_blocks_once_and_sorts_only_top_n(spark, sample_dir):
    plan = get_executed_plan(
        get_named_queries()["block_share_bands"](spark, sample_dir)
    )
    (scan,) = find_file_scans(plan, "chain_blocks")
    assert "GreaterThanOrEqual(block_timestamp" in scan
    assert "TakeOrderedAndProject(limit=100" in plan


def test_extract_window_filter_is_pushed_down(spark, sample_dir):
    plan = get_executed_plan(
        filter_by_extract_window(
            LandingReader(spark, sample_dir).blocks, ExtractWindow()
        )
    )
    assert (
        "GreaterThanOrEqual(block_timestamp" in plan
        and "LessThan(block_timestamp" in plan
    )


def test_snapshots_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        get_named_queries()["validator_attribute_history"](spark, sample_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_filter_by_keys_broadcasts_small_key_set(spark):
    stored_df = spark.range(10_000_000)
    keys_df = spark.range(6).selectExpr("id % 3 AS id")
    filtered_df = filter_by_keys(stored_df, keys_df, "id")
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 2]
    assert re.search(
        r"BroadcastHashJoin .*\n.*Range \(0, 10000000", get_executed_plan(filtered_df)
    )


def test_reward_flow_scans_only_last_month(spark, sample_dir):
    plan = get_executed_plan(get_named_queries()["reward_flow"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(block_timestamp"
        in find_file_scans(plan, "block_rewards")[0]
    )


def test_max_credits_per_epoch_are_broadcast_regardless_of_threshold(
    spark, sample_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        get_named_queries()["vote_credit_performance"](spark, sample_dir)
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_epoch_selection_uses_range_predicate_instead_of_in_list(spark, sample_dir):
    responses_df = (
        LandingReader(spark, sample_dir).table("mev_network_responses").select("epoch")
    )
    selected_df = responses_df.filter(select_history_epochs(300_000_001).includes())
    (scan,) = find_file_scans(get_executed_plan(selected_df), "mev_network_responses")
    assert "LessThanOrEqual(epoch,300000001)" in scan and "In(" not in scan
    assert selected_df.collect() == [
        row for row in responses_df.collect() if row.epoch in range(400, 999, 10)
    ]
    assert sorted(select_history_epochs(425).table(spark).collect()) == [
        (400,),
        (410,),
        (420,),
        (425,),
    ]


def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key", "xxhash64(id) AS payload"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max("payload"), F.sum("count"))
    )
