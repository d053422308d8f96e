"""Tests for the fitted models: holdout accuracy, absence of data leakage and edge cases."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stakescope.functions.dates import epoch_start
from stakescope.learning.block_fees import score_block_fees
from stakescope.learning.exit_risk import score_exit_risk
from stakescope.learning.forecast import forecast_month
from stakescope.learning.hidden_operators import (
    find_hidden_operator_groups,
    build_incident_histories,
    score_candidate_pairs,
)
from stakescope.learning.segments import FEATURE_COLUMNS, segment_validators
from stakescope.operators.ownership import find_linked_vote_keys
from stakescope.operators.staging import stage_complete_rewards
from stakescope.plans import estimates
from stakescope.sources.landed import LandingReader
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.rows import at, block, frame, make_mev_row, make_reward, make_snapshot

MARCH_START = date(2026, 3, 1)


def perturb_from_march(df, column):
    is_holdout = col("block_timestamp") >= at("2026-03-01")
    return df.withColumn(
        column, when(is_holdout, col(column) % 7).otherwise(col(column))
    )


def test_exit_risk_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scores = estimates.exit_risk_model(spark, large_dir).toPandas()
    n_exited = scores.exited.sum()
    n_retained = (~scores.exited).sum()
    mann_whitney_u = (
        scores.exit_probability.rank()[scores.exited].sum()
        - n_exited * (n_exited + 1) / 2
    )
    assert mann_whitney_u / (n_exited * n_retained) >= 0.75
    assert scores.exit_probability.mean() == pytest.approx(
        scores.exited.mean(), abs=0.03
    )


def test_exit_risk_learns_that_stake_withdrawal_precedes_exit(spark, land):
    # Each validator halves its stake in each of its last four weeks. Scoring uses week 10.
    last_week_by_key = {f"v{n}": 5 + n % 40 for n in range(200)}
    rows = [
        make_snapshot(
            key,
            day=str(date(2025, 12, 25) + timedelta(weeks=week)),
            stake=1000 * 2 ** min(last_week - week, 4),
        )
        for key, last_week in last_week_by_key.items()
        for week in range(min(last_week, 14) + 1)
    ]
    landed = land(
        validator_snapshots=rows + rows[:50] + [make_snapshot(None, day="2026-03-05")]
    )
    scores = estimates.exit_risk_model(spark, landed.folder).toPandas()
    assert scores.exited.sum() == 20
    by_outcome = scores.groupby("exited").exit_probability
    assert by_outcome.min()[True] > 0.5 > by_outcome.max()[False]


def test_exit_risk_does_not_leak_future_snapshots(spark, awkward_dir):
    snapshots_df = LandingReader(spark, awkward_dir).snapshots
    as_of = date(2026, 3, 5)
    scores = score_exit_risk(snapshots_df, as_of).collect()
    past_only_scores = score_exit_risk(
        snapshots_df.where("snapshot_date <= '2026-03-05'"), as_of
    ).collect()
    assert_same_rows([row[:2] for row in scores], [row[:2] for row in past_only_scores])
    assert all(0 <= row.exit_probability <= 1 for row in scores)

    labels_sql = """
        SELECT vote_pubkey, NOT bool_or(snapshot_date = '2026-04-02') FROM validator_snapshots
        WHERE status = 'current' AND vote_pubkey NOTNULL
        GROUP BY 1 HAVING bool_or(snapshot_date = '2026-03-05')
    """
    assert_same_rows(
        [row[::2] for row in scores], fetch_sql_rows(labels_sql, awkward_dir)
    )


def test_exit_risk_defaults_to_one_half_without_training_labels(spark, land):
    landed = land(validator_snapshots=[make_snapshot("a", day="2026-03-05")])
    assert estimates.exit_risk_model(spark, landed.folder).collect() == [
        ("a", 0.5, True)
    ]


def test_segments_are_compact_and_ordered_by_stake(spark, large_dir):
    result = estimates.validator_segments(spark, large_dir).toPandas()
    log_features = np.log1p(result[list(FEATURE_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment - 1]

    assert list(centroids.index) == [1, 2, 3, 4] and result.vote_pubkey.is_unique
    assert result.groupby("segment").activated_stake_sol.mean().is_monotonic_decreasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.5 * (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_assigns_one_segment_per_point_with_few_distinct_points(spark, distinct_points):
    stakes = [1.0] * 300 + [10.0**n for n in range(distinct_points)]
    rows = [(f"v{n}", stake, 1.0, -2.0, 0.0) for n, stake in enumerate(stakes)]
    schema = ", ".join(
        ["vote_pubkey string", *(f"{name} double" for name in FEATURE_COLUMNS)]
    )
    result = segment_validators(
        frame(spark, [*rows, (None, 7.0, 7.0, 7.0, 7.0)], schema)
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.segment == distinct_points - math.log10(row.activated_stake_sol)
        for row in result
    )


def test_block_fee_model_outperforms_median_baseline(spark, large_dir):
    predictions = estimates.block_fee_model(spark, large_dir).toPandas()
    training_clause = (
        "FROM chain_blocks WHERE block_timestamp < '2026-03-01 00:00:00+00'"
    )
    [(median_fee,)] = fetch_sql_rows(
        f"SELECT median(leader_reward) / 1e9 {training_clause}", large_dir
    )
    mae = (predictions.predicted_fee_sol - predictions.fee_sol).abs().mean()
    assert mae <= 0.75 * (median_fee - predictions.fee_sol).abs().mean()


def test_block_fee_model_learns_fee_per_transaction_by_leader(land):
    fee_rates = {"thrifty": 0.001, "greedy": 0.004, "unseen": 0.002, None: 0.002}

    def make_leader_block(slot, day, leader):
        transaction_count = 100 + slot // 2 % 50 * 20
        fee = round(fee_rates[leader] * transaction_count, 9)
        return block(slot, day, leader, fee, transaction_count=transaction_count)

    train_blocks = [
        make_leader_block(slot, "2026-02-01", list(fee_rates)[slot % 2])
        for slot in range(400)
    ]
    holdout_blocks = [
        make_leader_block(400 + slot, "2026-03-01", list(fee_rates)[slot % 4])
        for slot in range(40)
    ]
    predictions = score_block_fees(
        land(chain_blocks=train_blocks + holdout_blocks * 2).blocks, MARCH_START
    ).collect()
    assert len(predictions) == len(holdout_blocks)
    assert all(
        row.predicted_fee_sol == pytest.approx(row.fee_sol, rel=0.02)
        for row in predictions
    )


def test_block_fee_model_does_not_leak_holdout_fees(spark, awkward_dir):
    blocks_df = LandingReader(spark, awkward_dir).blocks
    original, perturbed = (
        score_block_fees(df, MARCH_START).select("slot", "predicted_fee_sol").collect()
        for df in (blocks_df, perturb_from_march(blocks_df, "leader_reward"))
    )
    assert_same_rows(original, perturbed)
    assert original and all(0 <= fee < math.inf for _, fee in original)


def test_block_fee_model_predicts_zero_without_training_data(land):
    blocks_df = land(
        chain_blocks=[block(1, "2026-03-01", None, 2, transaction_count=3)]
    ).blocks
    assert score_block_fees(blocks_df, MARCH_START).collect() == [(1, 3, 2.0, 0.0)]


def test_forecast_outperforms_scaled_previous_month_baseline(spark, large_dir):
    result = estimates.validator_reward_forecast(spark, large_dir).toPandas()
    total_abs_error = (result.forecast_sol - result.actual_sol).abs().sum()
    assert total_abs_error < 0.9 * (result.baseline_sol - result.actual_sol).abs().sum()


def test_forecast_does_not_leak_target_month(spark, awkward_dir):
    rewards_df = LandingReader(spark, awkward_dir).rewards
    original, perturbed = (
        forecast_month(stage_complete_rewards(df), MARCH_START)
        .drop("actual_sol")
        .collect()
        for df in (rewards_df, perturb_from_march(rewards_df, "lamports"))
    )
    assert_same_rows(original, perturbed)
    assert original and all(0 <= row.forecast_sol < math.inf for row in original)


def make_epoch_reward(key, epoch, sol):
    return make_reward(key, None, sol, block_timestamp=epoch_start(epoch))


def test_forecast_for_always_paid_validator_is_not_biased_by_others_missed_payouts(
    spark, land
):
    rows = [
        make_epoch_reward("hot", epoch, 1)
        for epoch in range(900, 952)
        for _ in range(10)
    ]
    rows += [
        make_epoch_reward(f"v{n}", epoch, 1)
        for epoch in range(900, 952)
        for n in range(30)
        if (epoch + n) % 3
    ]
    result = estimates.validator_reward_forecast(
        spark, land(block_rewards=rows).folder
    ).collect()
    assert all(
        row.forecast_sol == pytest.approx(row.actual_sol, rel=0.15) for row in result
    )


def test_forecast_uses_payout_count_and_is_robust_to_outliers(spark, land):
    rows = [
        make_epoch_reward("steady", epoch, 50 if epoch == 935 else 2)
        for epoch in range(900, 952)
    ]
    rows += [make_epoch_reward("gone", 900, 2), make_epoch_reward("new", 940, 2)]
    forecast_df = estimates.validator_reward_forecast(
        spark, land(block_rewards=rows).folder
    )
    expected = [("steady", 72 * 31 / 28, 24.0, 24.0), ("gone", 0.0, 0.0, 0.0)]
    assert_same_rows(forecast_df.collect(), expected)


def test_pair_evidence_matches_brute_force(spark):
    rng, num_validators = Random(2), 40

    def make_random_event():
        return rng.choice([0, 7, 15, 30, 31, 50, 70]), rng.choice("aabbcdef")

    events_by_key = {
        f"v{n}": sorted({make_random_event() for _ in range(n % 14)})
        for n in range(num_validators)
    }
    event_counts = Counter(
        event for events in events_by_key.values() for event in events
    )
    event_probs = {
        event: (count - 1) / (num_validators - 1)
        for event, count in event_counts.items()
    }
    histories = {}
    for key, events in events_by_key.items():
        incidents, last_hour = [], -99
        for hour, kind in (event for event in events if 0 < event_probs[event] <= 0.25):
            scored_event = event_probs[hour, kind], (hour, kind)
            incidents.append(
                scored_event
                if hour - last_hour > 7
                else min(scored_event, incidents.pop())
            )
            last_hour = hour
        histories[key] = {event for _, event in incidents}

    expected = {}
    for (key, history), (partner, partner_history) in permutations(
        histories.items(), 2
    ):
        if len(history & partner_history) >= 3:
            linked_likelihood = (
                1
                / (len(history) + 1)
                / math.comb(len(history), len(history & partner_history))
            )
            independent_probs = [
                (
                    event_probs[event]
                    if event in partner_history
                    else 1 - event_probs[event]
                )
                for event in history
            ]
            expected[key, partner] = math.log(
                linked_likelihood / math.prod(independent_probs)
            )

    rows = [
        (key, hour, 7, kind)
        for key, events in events_by_key.items()
        for hour, kind in events
    ]
    events_df = frame(
        spark, rows, "vote_pubkey string, hour long, echo int, kind string"
    )
    actual = score_candidate_pairs(
        build_incident_histories(events_df, num_validators)
    ).collect()
    assert expected and {row.vote_pubkey for row in actual} == {
        key for key, _ in expected
    }
    assert all(row.evidence == pytest.approx(expected[row[:2]]) for row in actual)


def test_fingerprint_shuffle_omits_vote_keys_and_pair_shuffles_omit_history(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(key, hour, 7, "outage") for key in "ab" for hour in (0, 10, 30)]
    events_df = frame(
        spark, rows, "vote_pubkey string, hour long, echo int, kind string"
    )
    pairs_df = score_candidate_pairs(build_incident_histories(events_df, 40))
    pairs_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )

    (fingerprint_input,) = [
        columns for columns in shuffle_inputs if "fingerprint" in columns
    ]
    assert "vote_pubkey" not in fingerprint_input
    pair_inputs = [columns for columns in shuffle_inputs if "partner" in columns]
    assert pair_inputs and not any("history" in columns for columns in pair_inputs)
    shared_events = (
        "1970-01-01 00:00 outage; 1970-01-01 10:00 outage; 1970-01-02 06:00 outage"
    )
    actual = pairs_df.select("vote_pubkey", "partner", "shared_events").collect()
    assert sorted(actual) == [("a", "b", shared_events), ("b", "a", shared_events)]


def test_grouping_tolerates_noisy_incidents_with_few_false_positives(spark, land):
    rng, hours = Random(1), range(0, 3_000, 10)
    outages = {f"solo{n}": rng.sample(hours, 9) for n in range(400)}
    for group in range(12):
        shared_hours = rng.sample(hours, 9)
        for member in range(2 + group % 4):
            outages[f"group{group}-{member}"] = [
                *rng.sample(shared_hours, 8),
                rng.choice(hours),
            ]
    start = epoch_start(800)
    polls = [
        {
            "vote_pubkey": key,
            "polled_at": start + timedelta(hours=hour + offset),
            "status": status,
        }
        for key, outage_hours in outages.items()
        for hour in outage_hours
        for offset, status in enumerate(["current", "delinquent", "current"])
    ]
    landed = land(
        validator_snapshots=[make_snapshot(key) for key in outages],
        validator_polls=polls,
    )

    groups = defaultdict(set)
    for row in estimates.hidden_operator_groups(spark, landed.folder).collect():
        groups[row.group_id].add(row.vote_pubkey)
    expected_groups = [
        {key for key in outages if key.startswith(f"group{n}-")} for n in range(12)
    ]
    assert all(members in groups.values() for members in expected_groups)
    assert (
        sum(
            len(members)
            for members in groups.values()
            if len(members) > 1 and members not in expected_groups
        )
        <= 4
    )


def test_groups_validators_sharing_a_node_when_node_keys_are_masked(spark, large_dir):
    landed = LandingReader(spark, large_dir)
    polls_df = landed.table("validator_polls")
    null_node_key = lit(None).cast("string")
    snapshots_df = landed.snapshots.withColumn("node_pubkey", null_node_key)
    predicted_df = find_hidden_operator_groups(
        snapshots_df, landed.rewards, landed.mev, polls_df
    )
    ground_truth_df = find_linked_vote_keys(landed.snapshots).toDF(
        "vote_pubkey", "operator"
    )
    rows = (
        ground_truth_df.join(polls_df, "vote_pubkey", "semi")
        .join(predicted_df, "vote_pubkey")
        .collect()
    )
    outcomes = [
        (a.operator == b.operator, a.group_id == b.group_id)
        for a, b in permutations(rows, 2)
    ]
    assert outcomes.count((True, True)) > 10 * outcomes.count((True, False))
    assert outcomes.count((False, False)) > 50 * outcomes.count((False, True))


def test_detects_synthetic_hidden_operators_without_false_positives(spark, land):
    """Exclude keys already linked by a node; two outages and one change are insufficient evidence."""
    rng = Random(0)
    profiles = {
        f"solo{n}": (
            rng.sample(range(1, 20), 3),
            rng.randrange(1, 20),
            rng.randrange(99),
        )
        for n in range(200)
    }
    profiles |= {f"hidden{n}": ([2, 7, 8, 15], 18, 48) for n in (1, 2, 3)}
    profiles |= {f"open{n}": ([3, 4, 11, 17], 5, 16) for n in (1, 2)}
    profiles |= {f"faint{n}": ([5, 12], 9, 30) for n in (1, 2, 3)}
    snapshot_rows, mev_rows = [], []
    for key, (outage_weeks, change_week, new_commission) in profiles.items():
        for week in range(20):
            snapshot_rows.append(
                make_snapshot(
                    key,
                    "shared" if key.startswith("open") else f"node-{key}",
                    str(date(2025, 11, 6) + timedelta(weeks=week)),
                    status="delinquent" if week in outage_weeks else "current",
                    commission=new_commission if week >= change_week else 100,
                )
            )
        mev_rows += [
            make_mev_row(key, epoch, 1, running_jito=epoch > 947)
            for epoch in (947, 948)
        ]
    landed = land(
        validator_snapshots=snapshot_rows * 2 + [make_snapshot(None)],
        validator_mev=mev_rows,
    )

    result = estimates.hidden_operator_groups(spark, landed.folder).collect()
    assert sorted(row.vote_pubkey for row in result) == sorted(profiles)
    grouped_rows = [row for row in result if row.group_size > 1]
    expected = [(f"hidden{n}", "hidden1", 3, 3) for n in (1, 2, 3)]
    assert sorted(row[:4] for row in grouped_rows) == expected
    assert all(
        "outage" in row.shared_events and row.chance_of_match < 0.01
        for row in grouped_rows
    )
