"""Tests against hand-calculated results, covering both sides of every threshold."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stakescope.operators import economics as economics_operators
from stakescope.operators.fees import measured_split
from stakescope.operators.revenue import revenue_by_tier
from stakescope.plans import concentration, economics, mev, revenue, shared
from stakescope.settings import OperatingCosts, ReportScope
from stakescope.sources.landed import LandingReader
from tests.comparison import assert_same_rows
from tests.rows import (
    block,
    make_mev_row,
    make_price,
    make_reward,
    make_snapshot,
    write_tables,
)

FIRST, SECOND = "2026-03-01", "2026-03-02"


def day(offset: int) -> str:
    return str(date(2026, 1, 1) + timedelta(days=offset))


def assert_column_values(df, columns: str, expected) -> None:
    assert_same_rows(df.select(columns.split()).collect(), expected)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Write tables for five validators: whale, medium, break-even, below vote cost, and idle."""
    return write_tables(
        tmp_path_factory.mktemp("network"),
        block_rewards=[
            *[
                make_reward("A", FIRST, 6),
                make_reward("A", FIRST, 6),
                make_reward("A", SECOND, 8),
            ],
            *[make_reward("B", FIRST, 2), make_reward("C", FIRST, 1.1)],
            *[make_reward("D", FIRST, 0.5), make_reward("D", SECOND, 0.3)],
            *[
                make_reward(None, FIRST, 50),
                make_reward("A", FIRST, 50, reward_type="Fee"),
            ],
        ],
        chain_blocks=[block(1, FIRST, "nA", 1), block(2, FIRST, "nB", 0.5)],
        validator_snapshots=[
            make_snapshot("A", "nA", stake=2_000_000),
            make_snapshot("B", "nB", stake=100_000),
            make_snapshot("C", "nC", stake=50_000),
            make_snapshot("D", "nD", stake=10_000, status="delinquent"),
            make_snapshot("E", "nE", stake=0),
            make_snapshot("A", "nA", "2026-03-26"),
        ],
        validator_mev=[
            make_mev_row("A", 948, 8),
            make_mev_row("A", 949, 12),
            make_mev_row("A", 950, 99),
        ],
        sol_prices=[make_price(FIRST, 100)],
    )


def test_break_even_validator_covers_vote_cost_but_is_unprofitable(spark, network):
    assert_column_values(
        economics.validator_profitability(spark, network),
        "pubkey breakeven_sol_price_mid_cost sol_profitability_status validator_tier",
        [
            ("A", 7.49, "profitable_in_sol", "whale"),
            ("B", 74.07, "profitable_in_sol", "medium"),
            ("C", None, "unprofitable_in_sol", "small_profitable"),
            ("D", None, "unprofitable_in_sol", "underwater"),
        ],
    )


def test_economics_include_delinquent_and_idle_validators_from_snapshot(spark, network):
    assert_column_values(
        economics.validator_economics(spark, network),
        "vote_pubkey annual_return_pct net_daily_usd",
        [
            ("A", 0.1624, 890.0),
            ("B", 0.3285, 90.0),
            ("C", 0.0, 0.0),
            ("D", -2.555, -70.0),
            ("E", None, -110.0),
        ],
    )


def test_missing_price_is_critical_risk_unless_forward_filled(spark, network):
    columns = "total_validators validators_covering_votes pct_fully_profitable network_risk_level"
    first_day_row = (4, 3, 50.0, "moderate_risk")
    unfilled_df = economics.network_risk(spark, network)
    assert_column_values(
        unfilled_df, columns, [first_day_row, (2, 1, 0.0, "critical_risk")]
    )
    forward_filled_df = economics.network_risk_carried_price(spark, network)
    assert_column_values(
        forward_filled_df, columns, [first_day_row, (2, 1, 50.0, "moderate_risk")]
    )


def test_revenue_reports(spark, network):
    assert_column_values(
        revenue.net_revenue_curve(spark, network),
        "rank vote_pubkey net_daily_sol",
        [(1, "A", 11.9), (2, "B", 1.4), (3, "C", 0.0), (4, "E", -1.1)],
    )
    assert_same_rows(
        revenue.headline_metrics(spark, network).collect(), [(4, 3, 1, 100.0, 110.0)]
    )
    sweep = revenue.vote_cost_sweep(spark, network).collect()
    assert [row.profitable for row in sweep] == [3] * 11 + [2]
    assert_column_values(
        revenue.revenue_mix(spark, network),
        "tier_name total mev_pct",
        [
            ("Top tier (1M+ SOL)", 13.0, 21.4),
            ("Mid tier (100k-1M)", 2.5, 15.6),
            ("Small profitable", 1.1, 0.0),
            ("Underwater", 0.0, 0.0),
        ],
    )


def test_costs_and_scope_are_configurable(spark, network):
    low_costs = OperatingCosts(vote_sol=Decimal("0.2"), mid_hardware_usd=600)
    lifetime_df = shared.load_lifetime_totals(LandingReader(spark, network)).filter(
        "pubkey = 'D'"
    )
    assert_column_values(
        economics_operators.compute_validator_profitability(lifetime_df, low_costs),
        "breakeven_sol_price_mid_cost validator_tier",
        [(100.0, "small_profitable")],
    )
    earlier_scope = ReportScope(date(2026, 3, 26), current_epoch=949, finished_epochs=1)
    revenue_df = revenue.validator_revenue(spark, network, earlier_scope)
    assert_column_values(revenue_df, "vote_pubkey mev_sol", [("A", 3.2)])


def test_daily_averages_sum_to_vote_cost_without_rounding_error(spark, land):
    landing = land(
        block_rewards=[
            make_reward("A", day(n), sol) for n, sol in enumerate([1, 0, 0])
        ],
        chain_blocks=[block(n, day(n), "nA", sol) for n, sol in enumerate([2.3, 0, 0])],
        validator_snapshots=[make_snapshot("A", "nA")],
    )
    assert revenue.net_revenue_curve(spark, landing.folder).first().net_daily_sol == 0


def test_decentralization_status_boundaries(spark, land):
    network_sizes = [27, 28, 57, 58, 87, 88, 100]
    rows = [
        make_reward(f"v{n}", day(size), 1)
        for size in network_sizes
        for n in range(size)
    ]
    landing = land(block_rewards=rows)
    assert_column_values(
        concentration.reward_concentration(spark, landing.folder),
        "total_validators nakamoto_coefficient decentralization_status",
        [
            (27, 9, "critical"),
            (28, 10, "concerning"),
            (57, 19, "concerning"),
            (58, 20, "moderate"),
            (87, 29, "moderate"),
            (88, 30, "healthy"),
            (100, 33, "healthy"),
        ],
    )


def test_risk_level_boundaries(spark, land):
    levels = {
        8: "low",
        7: "moderate",
        5: "moderate",
        4: "high",
        3: "high",
        2: "critical",
    }
    landing = land(
        block_rewards=[
            make_reward(f"v{n}", day(num_profitable), 5 if n < num_profitable else 1)
            for num_profitable in levels
            for n in range(10)
        ],
        sol_prices=[make_price(day(num_profitable), 100) for num_profitable in levels],
    )
    assert_column_values(
        economics.network_risk(spark, landing.folder),
        "validators_fully_profitable network_risk_level",
        [(num_profitable, f"{level}_risk") for num_profitable, level in levels.items()],
    )


def test_block_share_bands_with_tied_leaders(spark, land):
    landing = land(chain_blocks=[block(n, FIRST, f"n{n}") for n in range(120)])
    bands = concentration.block_share_bands(spark, landing.folder).collect()
    assert [band.pct_of_blocks for band in bands] == [8.3, 8.3, 25.0, 41.7, 16.7]


def test_outlier_day_sets_reward_flow_window_end_but_is_excluded_from_shares(
    spark, land
):
    validator_count_by_day = {0: 1, 1: 20, 30: 40, 31: 10_000}
    landing = land(
        block_rewards=[
            make_reward(f"v{n}", day(offset), 1)
            for offset, validator_count in validator_count_by_day.items()
            for n in range(validator_count)
        ]
    )
    assert_column_values(
        concentration.reward_flow(spark, landing.folder),
        "target pct",
        [
            ("Top 10", 37.5),
            ("Top 11-50", 62.5),
            ("Top 51-100", 0.0),
            ("Remaining", 0.0),
        ],
    )
    series = concentration.nakamoto_series(spark, landing.folder).collect()
    assert [row.total_validators for row in series] == [1, 20, 40]


def test_fee_mix_averages_daily_shares_rather_than_totals(spark, land, network):
    amounts_by_series = {
        "Base & Vote Fees": (1, 1),
        "Priority Fees": (2, 8),
        "Jito Tips": (1, 1),
    }
    lines = [
        f"{series},{offset * 86_400_000},{sol}"
        for series, daily_amounts in amounts_by_series.items()
        for offset, sol in enumerate(daily_amounts)
    ]
    landing = land(
        fee_export_lines=[
            {"line_no": n, "line_text": line} for n, line in enumerate(lines)
        ]
    )
    fee_mix_df = mev.fee_mix(spark, landing.folder)
    assert_column_values(
        fee_mix_df,
        "series avg_share_pct block_fee_weight",
        [
            ("Base & Vote Fees", 17.5, 17.5 / 82.5),
            ("Priority Fees", 65.0, 65 / 82.5),
            ("Jito Tips", 17.5, None),
        ],
    )

    revenue_df = shared.load_validator_revenue(
        LandingReader(spark, network), ReportScope()
    ).filter("vote_pubkey = 'A'")
    tiers_df = revenue_by_tier(revenue_df, split=measured_split(fee_mix_df))
    assert_column_values(
        tiers_df, "avg_base_fees avg_priority_fees", [(0.2121, 0.7879)]
    )
