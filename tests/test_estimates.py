"""Check that approximate queries stay within their error bounds of brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from stakescope.plans import estimates
from stakescope.plans.rewards import daily_network_stats
from stakescope.plans.shared_sql import (
    BLOCK_DATE,
    COMPLETE_DAILY_TOTALS,
    DAILY_TOTALS,
    VOTING_REWARDS,
)
from tests.comparison import brute_force_nakamoto_coefficient, fetch_sql_rows
from tests.rows import block, make_reward, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with enough keys and blocks per day that the sketches become approximate."""
    rng = Random(5)
    samplers_by_day = {
        "2026-01-01": lambda: 1,
        "2026-01-02": lambda: round(rng.uniform(1, 1.01), 9),
        "2026-01-09": lambda: round(rng.paretovariate(2), 9),
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        block_rewards=[
            make_reward(f"v{rng.randrange(10**5)}", day, sample_amount())
            for day, sample_amount in samplers_by_day.items()
            for _ in range(25_000)
        ],
        chain_blocks=[
            block(n, "2026-01-01", "n", samplers_by_day["2026-01-09"]())
            for n in range(60_000)
        ],
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_grouped_values(sql, data_dir):
    groups = defaultdict(list)
    for key, value in fetch_sql_rows(sql, data_dir):
        groups[key].append(value)
    return groups


def assert_near_quantile(estimate, sorted_values, fraction, tolerance):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= fraction * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_daily_network_stats(spark, data_dir):
    totals_by_day = fetch_grouped_values(
        f"SELECT reward_date, lamports / 1e9 FROM {DAILY_TOTALS}", data_dir
    )
    rows = daily_network_stats(spark, data_dir).collect()
    assert len(rows) == len(totals_by_day)
    for day, validator_count, total, mean, *quartiles in rows:
        totals = sorted(sol for sol in totals_by_day[day] if sol is not None)
        assert validator_count == len(totals_by_day[day])
        if not totals:
            assert [total, mean, *quartiles] == [None] * 5
            continue
        assert (total, mean) == pytest.approx((sum(totals), sum(totals) / len(totals)))
        for estimate, fraction in zip(quartiles, (0.5, 0.25, 0.75)):
            assert_near_quantile(estimate, totals, fraction, 0.001)


def test_block_fee_quantiles(spark, data_dir):
    fees_by_period = fetch_grouped_values(
        f"SELECT unnest([{BLOCK_DATE}::VARCHAR, 'all']), leader_reward FROM chain_blocks"
        " WHERE block_timestamp NOTNULL AND leader_reward NOTNULL ORDER BY 2",
        data_dir,
    )
    rows = estimates.approx_block_fee_quantiles(spark, data_dir).collect()
    assert len(rows) == len(fees_by_period)
    for period, block_count, *quantiles, max_fee in rows:
        assert (block_count, max_fee) == (
            len(fees_by_period[period]),
            fees_by_period[period][-1],
        )
        for estimate, fraction in zip(quantiles, (0.5, 0.9, 0.99)):
            assert_near_quantile(estimate, fees_by_period[period], fraction, 0.001)


def test_rolling_active_validators(spark, data_dir):
    keys_by_day = fetch_grouped_values(
        f"SELECT reward_date, pubkey FROM {VOTING_REWARDS} WHERE reward_date NOTNULL",
        data_dir,
    )
    rows = estimates.approx_rolling_active_validators(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (day, n) for day in sorted(keys_by_day) for n in (1, 7, 30)
    ]
    for window_end, window_days, event_count, estimate in rows:
        keys = [
            key
            for day in keys_by_day
            if 0 <= (window_end - day).days < window_days
            for key in keys_by_day[day]
        ]
        assert event_count == len(keys)
        assert estimate == pytest.approx(len(set(keys)), rel=0.03)


def test_top_earners(spark, awkward_dir):
    sql = f"SELECT pubkey, sum(lamports) FROM {VOTING_REWARDS} WHERE lamports > 0 GROUP BY 1"
    lamports_by_key = dict(fetch_sql_rows(sql, awkward_dir))
    total = sum(lamports_by_key.values())
    expected = {
        key: amount / 1e9
        for key, amount in lamports_by_key.items()
        if 1000 * amount >= total
    }
    rows = estimates.approx_top_earners(spark, awkward_dir).collect()
    assert {row.pubkey: row.estimated_sol for row in rows} == pytest.approx(expected)
    assert rows[0].network_total_sol == pytest.approx(total / 1e9)


def test_top_earner_threshold_is_inclusive(spark, land):
    amounts = {"at": 1, "below": 0.999999999, "rest": 998.000000001, "fined": -5}
    landing = land(
        block_rewards=[make_reward(key, None, sol) for key, sol in amounts.items()]
    )
    rows = estimates.approx_top_earners(spark, landing.folder).collect()
    assert sorted(row.pubkey for row in rows) == ["at", "rest"]


def test_approximate_nakamoto(spark, data_dir):
    sql = (
        f"SELECT reward_date, lamports FROM {COMPLETE_DAILY_TOTALS} WHERE lamports > 0"
    )
    totals_by_day = fetch_grouped_values(sql, data_dir)
    rows = estimates.approx_nakamoto_coefficient(spark, data_dir).collect()
    assert len(rows) == len(totals_by_day)
    for day, validator_count, total, estimate in rows:
        assert (validator_count, total) == pytest.approx(
            (len(totals_by_day[day]), sum(totals_by_day[day]) / 1e9)
        )
        exact = brute_force_nakamoto_coefficient(totals_by_day[day], 33)
        assert exact <= estimate <= min(exact * 1.0055 + 1, validator_count)
