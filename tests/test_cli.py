"""End-to-end tests for the CLI commands."""

import pytest

from stakescope import cli
from stakescope.plans.catalog import get_named_queries
from tests.rows import make_price, make_reward


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_query_with_one_line_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert list(descriptions) == list(get_named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_result_to_warehouse(run, awkward_dir, workspace):
    assert "daily_mev" in run(
        f"query daily_mev --data {awkward_dir} --output {workspace.location}"
    )
    assert workspace.warehouse.has("daily_mev")


def test_weekly_run_applies_date_window_and_registers_tables(
    run, spark, land, workspace
):
    landing = land(
        block_rewards=[make_reward("a", f"2030-01-0{day}", 1) for day in range(1, 6)]
    )
    path_args = f"--data {landing.folder} --output {workspace.location}"
    run(
        f"weekly {path_args} --run-date 2030-01-05 --days 2 --retry-seconds 0 --database weekly"
    )
    risk_rows = spark.table("weekly.fct_network_risk").collect()
    assert sorted(row.reward_date.day for row in risk_rows) == [3, 4]
    assert (
        spark.newSession().table("weekly.int_validator_summary").first().active_days
        == 2
    )


@pytest.mark.parametrize(
    "command, table",
    [
        ("recent-mev", "raw_jito_mev"),
        ("mev-history", "raw_mev_history"),
        ("ledger --month 2026-03-01", "monthly_revenue_ledger"),
    ],
)
def test_job_writes_output_table(run, awkward_dir, workspace, command, table):
    run(f"{command} --data {awkward_dir} --output {workspace.location}")
    assert not workspace.warehouse.read(table).isEmpty()


def test_report_reflects_data_loaded_by_weekly_jobs(
    run, spark, sample_dir, workspace, tmp_path
):
    output_arg = f"--output {workspace.location}"
    read_table = workspace.warehouse.read
    for job in (
        "weekly --run-date 2026-04-09 --retry-seconds 0",
        "recent-mev",
        "mev-history",
    ):
        run(f"{job} --data {sample_dir} {output_arg}")
    # Synthetic export in which all block fees are base fees.
    (tmp_path / "fees.csv").write_text("Base & Vote Fees,0,5\nPriority Fees,0,0\n")
    run(f"fees --data {tmp_path / 'fees.csv'} {output_arg}")

    report_command = f"report {output_arg} --first-block-date 2026-03-01"
    with pytest.raises(ValueError, match="no validator snapshot of 2026-04-10"):
        run(f"{report_command} --snapshot-date 2026-04-10")
    run(f"{report_command} --measured-split --validator-limit 100 --database page")
    headline = spark.table("page.headline_metrics").first()
    assert (headline.total, headline.sol_price_usd) == (174, 61.01)
    assert read_table("net_revenue_curve").count() == 174
    assert {row.pct_priority for row in read_table("revenue_mix").collect()} == {0}
    assert (
        max(row.total_validators for row in read_table("nakamoto_series").collect())
        < 100
    )


def test_stream_processes_available_data_and_stops(run, land, workspace):
    day = "2026-01-01"
    landing = land(
        block_rewards=[make_reward("a", day, 2)], sol_prices=[make_price(day, 61)]
    )
    path_args = f"--data {landing.folder} --output {workspace.location}"
    for _ in range(2):
        assert "122.0" in run(f"stream daily-rewards {path_args}")
