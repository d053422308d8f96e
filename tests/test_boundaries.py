"""Boundary condition tests for each query, with hand-computed expected results."""

from datetime import date

from stakescope.plans import (
    blocks,
    concentration,
    economics,
    estimates,
    mev,
    revenue,
    rewards,
    validators,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    block,
    make_mev_entry,
    make_mev_row,
    make_price,
    response,
    make_reward,
    make_snapshot,
)


def january_date(day: int) -> date:
    return date(2026, 1, day)


def test_tier_lower_bounds_are_inclusive_and_empty_months_count(spark, land):
    reward_rows = [
        make_reward("a", "2026-01-01", 9),
        make_reward("a", "2026-01-31T23:59", 11),
        make_reward("a", "2026-02-01", 2),
        make_reward("b", "2026-01-05", 10),
        *[make_reward("c", "2026-01-05", 0.55)] * 2,
        make_reward("c", "2026-02-05", 1.099999999),
        make_reward("c", "2026-04-05", 1.999999999),
    ]
    february, march, april = (date(2026, month, 1) for month in (2, 3, 4))
    assert_same_rows(
        rewards.tier_transitions(
            spark, land(block_rewards=reward_rows).folder
        ).collect(),
        [
            (february, "whale", "medium", 1, 50.0),
            (february, "whale", "absent", 1, 50.0),
            (february, "small_profitable", "underwater", 1, 100.0),
            (march, "medium", "absent", 1, 100.0),
            (march, "underwater", "absent", 1, 100.0),
            (april, "absent", "small_profitable", 1, 100.0),
        ],
    )


def test_unprofitable_streak_ends_only_when_vote_cost_is_covered(spark, land):
    daily_rewards = [(1, 1), (9, 0.6), (10, 0.55), (10, 0.55), (11, 0), (12, None)]
    landing = land(
        block_rewards=[
            make_reward("a", str(january_date(day)), sol) for day, sol in daily_rewards
        ]
    )
    assert_same_rows(
        rewards.underwater_streaks(spark, landing.folder).collect(),
        [
            ("a", january_date(1), january_date(9), 2, 0.6, False),
            ("a", january_date(11), january_date(11), 1, 1.1, True),
        ],
    )


def test_churn_distinguishes_new_from_returning_validators_and_deduplicates(
    spark, land
):
    snapshots = [
        (1, "a", 1),
        (1, "b", 5),
        (1, "b", 7),
        (8, "a", 2),
        (8, "c", 3),
        (15, "b", 9),
    ]
    rows = [
        make_snapshot(key, day=str(january_date(day)), stake=sol)
        for day, key, sol in snapshots
    ]
    landing = land(validator_snapshots=[*rows, make_snapshot(None, day="2026-01-22")])
    assert_same_rows(
        validators.validator_churn(spark, landing.folder).collect(),
        [
            (january_date(8), january_date(1), 2, 1, 0, 1, 7.0),
            (january_date(15), january_date(8), 1, 0, 1, 2, 5.0),
            (january_date(22), january_date(15), 0, 0, 0, 1, 9.0),
        ],
    )


def test_blocks_are_compared_with_stake_as_of_latest_snapshot(spark, land):
    stakes = [
        ("a", "n", 10),
        ("a", "n", 20),
        ("b", "n", 10),
        ("c", "m", 10),
        (None, "m", 99),
    ]
    produced_blocks = [
        (1, "07T23:59", "n"),
        (2, "08", "n"),
        (2, "09", "n"),
        (3, "14", "x"),
        (4, "15", "n"),
    ]
    landing = land(
        validator_snapshots=[
            make_snapshot(key, node, "2026-01-08", sol) for key, node, sol in stakes
        ]
        + [make_snapshot("a", "n", "2026-01-15", 0)],
        chain_blocks=[
            block(slot, f"2026-01-{time}", leader)
            for slot, time, leader in produced_blocks
        ],
    )
    assert_same_rows(
        blocks.blocks_vs_stake(spark, landing.folder).collect(),
        [
            (january_date(8), "n", 30.0, 1, 1.5, 2 / 3),
            (january_date(8), "m", 10.0, 0, 0.5, 0.0),
            (january_date(8), "x", 0.0, 1, 0.0, None),
            (january_date(15), "n", 0.0, 1, None, None),
        ],
    )


def test_fee_spike_must_exceed_ten_median_absolute_deviations(spark, land):
    # Day one has median 3.5 and median absolute deviation 2, so the threshold is 23.5.
    fees_by_day = {"2026-01-01": [1, 2, 3, 4, 23.5, 24], "2026-01-02": [5, 5, 5, 900]}
    rows = [
        block(n, day, "n", sol)
        for day, fees in fees_by_day.items()
        for n, sol in enumerate(fees)
    ]
    landing = land(chain_blocks=[*rows, block(5, "2026-01-01", "n", 0)])
    spikes = blocks.block_fee_spikes(spark, landing.folder).collect()
    assert_same_rows(spikes, [(january_date(1), 5, 24.0, 3.5, 2.0, 10.25)])


def test_fee_quantiles_return_observed_values_beyond_double_precision(spark, land):
    fees = [2**53 + 1 + 2 * n for n in range(100)]
    landing = land(
        chain_blocks=[block(1, "2026-01-01", leader_reward=fee) for fee in fees]
    )
    assert_same_rows(
        estimates.approx_block_fee_quantiles(spark, landing.folder).collect(),
        [
            (period, 100, fees[49], fees[89], fees[98], fees[99])
            for period in ("2026-01-01", "all")
        ],
    )


def test_reports_height_gaps_of_any_size_with_adjacent_slots(spark, land):
    heights = [(1, 10), (2, 11), (3, 11), (7, 13), (5, 13), (8, None), (9, 10**12)]
    landing = land(
        chain_blocks=[block(slot, height=height) for slot, height in heights]
    )
    assert_same_rows(
        blocks.missing_block_ranges(spark, landing.folder).collect(),
        [(12, 12, 1, 3, 5), (14, 10**12 - 1, 10**12 - 14, 7, 9)],
    )


def test_adoption_skips_malformed_epochs_and_keeps_empty_epochs(spark, land):
    def make_validators_body(keys, running=True):
        return {
            "validators": [make_mev_entry(key, running_jito=running) for key in keys]
        }

    # All responses, including the malformed one, are synthetic.
    pages = [
        (1, make_validators_body("aab")),
        (2, make_validators_body("z")),
        (2, "<html>"),
        (3, make_validators_body("bc")),
        (4, make_validators_body("")),
    ]
    pages += [(3, make_validators_body("d", "true")), (9, make_validators_body("az"))]
    responses = [
        response(n, body, epoch=epoch) for n, (epoch, body) in enumerate(pages)
    ]
    assert_same_rows(
        mev.client_adoption_flows(
            spark, land(mev_validator_responses=responses).folder
        ).collect(),
        [
            (1, None, 2, 2, 2, 0),
            (3, 1, 2, 1, 1, 1),
            (4, 3, 0, 0, 0, 2),
            (9, 4, 2, 2, 1, 0),
        ],
    )


def test_latest_snapshot_includes_delinquents_and_active_set_excludes_them(spark, land):
    data_dir = land(
        validator_snapshots=[
            *[make_snapshot("voting")] * 2,
            make_snapshot("down", status="delinquent"),
            make_snapshot("later", day="2026-04-03", status="delinquent"),
        ]
    ).folder
    latest_df = validators.latest_snapshot(spark, data_dir)
    active_df = validators.active_validators(spark, data_dir)
    assert [row.vote_pubkey for row in latest_df.collect()] == ["later"]
    assert [row.vote_pubkey for row in active_df.collect()] == ["voting", "voting"]


def test_rewards_are_valued_at_highest_same_day_price(spark, land):
    landing = land(
        block_rewards=[
            *[make_reward("a", "2026-01-01", 0.55)] * 2,
            make_reward("a", "2026-01-02", 1.09),
        ],
        sol_prices=[make_price("2026-01-01", 10), make_price("2026-01-01", 20)],
    )
    assert_same_rows(
        economics.daily_reward_value(spark, landing.folder).collect(),
        [
            ("a", january_date(1), 2, 1.1, True, 22.0),
            ("a", january_date(2), 1, 1.09, False, None),
        ],
    )


def test_profitability_includes_all_revenue_sources_and_break_even_requires_surplus(
    spark, land
):
    landing = land(
        validator_snapshots=[make_snapshot("a", "n"), make_snapshot("b")],
        block_rewards=[make_reward(key, "2026-03-01", 1.1) for key in "ab"],
        chain_blocks=[block(1, "2026-03-01", "n", 1.5)],
        validator_mev=[make_mev_row("a", 949, 5), make_mev_row("a", 950, 99)],
        sol_prices=[make_price("2026-03-01", 500), make_price("2026-04-02", 50)],
    )
    assert_same_rows(
        revenue.full_cost_profitability(spark, landing.folder).collect(),
        [("a", 1000.0, 60.0, 1000.0, 2000 / 60), ("b", 1000.0, 0.0, -2000.0, None)],
    )


def test_superminority_ends_when_cumulative_stake_reaches_33_percent(spark, land):
    stakes = {"a": 17, "c": 16, "b": 16, "d": 15, "e": 12, "f": 12, "g": 12}
    rows = [
        make_snapshot(key, day="2026-01-01", stake=sol) for key, sol in stakes.items()
    ]
    rows += [rows[0], make_snapshot("down", day="2026-01-01", status="delinquent")]
    assert_same_rows(
        concentration.superminority_members(
            spark, land(validator_snapshots=rows).folder
        ).collect(),
        [(january_date(1), 1, "a", 17.0, 17.0), (january_date(1), 2, "b", 16.0, 33.0)],
    )


def test_mev_without_valid_commission_is_excluded_from_validator_and_staker_shares(
    spark, land
):
    mev_records = [
        ("a", 10, 800),
        ("a", 1, 0),
        ("b", 2, 10_000),
        ("c", 8, 0),
        ("d", 3, 10_001),
    ]
    rows = [
        make_mev_row(key, 9, sol, mev_commission_bps=bps)
        for key, sol, bps in mev_records
    ]
    landing = land(
        validator_mev=[*rows, make_mev_row("e", 9, 4), make_mev_row(None, 9, 99)]
    )
    commission_split = mev.mev_commission_split(spark, landing.folder).collect()
    assert_same_rows(commission_split, [(9, 5, 2.8, 17.2, 7.0, 14.0)])
