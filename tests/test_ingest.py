"""Tests for the ingest jobs: reporting, quarantine of invalid input and idempotent reruns.

All responses and CSV lines here, including the malformed ones, are synthetic test data.
"""

from pathlib import Path

from stakescope.jobs import fees, mev, prices, snapshots
from stakescope.jobs.daily_totals import DailyTotals
from stakescope.jobs.quarantine import quarantine_responses
from stakescope.operators.rewards import daily_rewards
from stakescope.operators.staging import stage_rewards
from stakescope.plans import ingest
from stakescope.plans.rewards_sql import VALIDATOR_DAILY_REWARDS
from stakescope.sources.landed import LandingReader, read_text_lines
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.faults import get_file_mtimes
from tests.rows import (
    at,
    make_mev_row,
    make_price,
    response,
    make_snapshot,
    vote_account,
    make_vote_accounts_body,
)


def report(workspace, name, *columns):
    return workspace.reports.read(name).select(*columns).collect()


def test_price_ingest_loads_latest_valid_response_and_reports_failures(
    spark, land, workspace
):
    landed = land(
        price_responses=[
            response(1, {"prices": [[0, 1]]}),
            response(
                2, '{"prices": [[0, 2.675], [86399999, 2.665], [86400000, 2.66501]]}'
            ),
            response(3, {"prices": [[0, None]]}),
            response(4, " "),
        ]
    )
    for _ in range(2):
        loaded_df = ingest.ingest_prices(spark, landed.folder, workspace.location)
    expected = [("1970-01-01", 2.68), ("1970-01-01", 2.66), ("1970-01-02", 2.67)]
    assert_same_rows(loaded_df.collect(), expected)
    failures = report(workspace, prices.FAILED_RESPONSES, "response_id", "reason")
    assert_same_rows(failures, [(3, "bad_entry"), (4, "empty")])


def test_price_upsert_does_not_overwrite_newer_price_with_late_response(
    spark, land, workspace
):
    for response_id, price_point in [(2, [9, 20]), (1, [5, 10])]:
        landed = land(
            price_responses=[response(response_id, {"prices": [price_point]})],
            sol_prices=[
                make_price("1970-01-01", 99),
                make_price("1970-01-03", 7),
                make_price("1970-01-03", 8),
            ],
        )
        merged_df = ingest.price_daily_upsert(spark, landed.folder, workspace.location)
    assert_same_rows(
        merged_df.drop("price_date").collect(), [(20.0, "response"), (8.0, "stored")]
    )


def test_snapshot_rerun_overwrites_only_its_date_partition(spark, land, workspace):
    current_body = make_vote_accounts_body([vote_account("a")])
    delinquent_body = make_vote_accounts_body([], [vote_account("b")] * 2)
    landed = land(
        validator_snapshots=[
            make_snapshot("old", day="2026-03-26"),
            make_snapshot("replaced"),
        ],
        vote_account_responses=[
            response(1, current_body, "2026-04-02T10:00"),
            response(2, delinquent_body, "2026-04-02T11:00"),
            response(3, current_body, "2026-04-02T12:00"),
            response(4, "<html>", "2026-04-02T12:00"),
        ],
    )
    ingest.snapshot_day_upsert(spark, landed.folder, workspace.location)
    other_partition = (
        Path(workspace.warehouse.path(snapshots.HISTORY)) / "snapshot_date=2026-03-26"
    )
    mtimes_before = get_file_mtimes(other_partition)
    history_df = ingest.snapshot_day_upsert(spark, landed.folder, workspace.location)

    assert sorted(row.vote_pubkey for row in history_df.collect()) == ["b", "b", "old"]
    assert get_file_mtimes(other_partition) == mtimes_before
    exported_rows = workspace.lake.read(snapshots.HISTORY).collect()
    assert [row.vote_pubkey for row in exported_rows] == ["b", "b"]
    counts = report(
        workspace, snapshots.RUNS, "current_validators", "delinquent_validators"
    )
    assert_same_rows(counts, [(1, 0), (0, 2), (1, 0)])
    failures = report(
        workspace, snapshots.FAILED_RESPONSES, "response_id", "fetched_at", "reason"
    )
    assert_same_rows(failures, [(4, at("2026-04-02T12:00"), "not_json")])


def test_valid_empty_snapshot_overwrites_its_date_partition(spark, land, workspace):
    for accounts in ([vote_account("a")], []):
        landed = land(
            validator_snapshots=[
                make_snapshot("old", day="2026-03-26"),
                make_snapshot("replaced"),
            ],
            vote_account_responses=[
                response(1, make_vote_accounts_body(accounts), "2026-04-02T10:00")
            ],
        )
        history_df = ingest.snapshot_day_upsert(
            spark, landed.folder, workspace.location
        )
    assert [row.vote_pubkey for row in history_df.collect()] == ["old"]
    assert workspace.lake.read(snapshots.HISTORY).isEmpty()


def test_skipped_mev_epochs_are_reported_with_reasons(spark, awkward_dir, workspace):
    landed = LandingReader(spark, awkward_dir)
    mev.ingest_recent(landed, workspace)
    assert dict(report(workspace, f"{mev.RECENT_MEV}_skipped_epochs", "*")) == {
        951: "validator_response_bad_entry",
        952: "no_validator_response",
    }
    assert dict(report(workspace, f"{mev.RECENT_MEV}_rows", "*")) == {
        949: 70,
        950: 70,
        953: 70,
    }

    skipped_epochs = mev.read_history(landed).skipped.filter("epoch < 490").collect()
    assert dict(skipped_epochs) == {
        430: "validator_response_not_json",
        450: "validator_response_bad_entry",
        470: "network_response_not_json",
        480: "no_network_response",
    }


def test_mev_upsert_rerun_preserves_amounts_and_other_partitions(land, workspace):
    existing_df = land(
        validator_mev=[
            make_mev_row("a", 1, 5),
            make_mev_row("a", 2, 9),
            make_mev_row("b", 2, 1),
        ]
    ).mev
    incoming_rows = [
        make_mev_row("a", 2, 3),
        make_mev_row("a", 2, 4),
        make_mev_row("c", 2, 2),
        make_mev_row(None, 2, 7),
    ]
    incoming_df = land(validator_mev=incoming_rows).mev

    def run_upsert():
        merged_df = mev.upsert_epochs(incoming_df, existing_df, workspace)
        assert set(merged_df.columns) == {*incoming_df.columns, "action"}
        return merged_df.select(
            "epoch", "vote_account", "mev_rewards_sol", "action"
        ).collect()

    common_rows = [
        (1, "a", 5.0, "kept"),
        (2, "a", 4.0, "updated"),
        (2, "b", 1.0, "kept"),
    ]
    assert_same_rows(run_upsert(), [*common_rows, (2, "c", 2.0, "inserted")])
    other_partition = Path(workspace.warehouse.path(mev.MERGED_MEV)) / "epoch=1"
    mtimes_before = get_file_mtimes(other_partition)
    assert_same_rows(run_upsert(), [*common_rows, (2, "c", 2.0, "updated")])
    assert get_file_mtimes(other_partition) == mtimes_before
    assert report(workspace, f"{mev.MERGED_MEV}_keyless", "mev_rewards_sol") == [(7.0,)]


def test_each_response_is_accepted_or_quarantined_exactly_once(
    spark, awkward_dir, workspace
):
    landed = LandingReader(spark, awkward_dir)
    classified_rows = quarantine_responses(landed, workspace).collect()
    assert all(
        (row.verdict == "accepted") == (row.reason is None) for row in classified_rows
    )
    sources = ("price_responses", "vote_account_responses", "mev_validator_responses")
    assert_same_rows(
        [(row.source, row.response_id, row.body) for row in classified_rows],
        [
            (source, row.response_id, row.body)
            for source in sources
            for row in landed.table(source).collect()
        ],
    )


def test_fee_export_loads_valid_lines_and_reports_rejected_lines(
    spark, tmp_path, workspace
):
    invalid_lines = [
        "Tips,soon,1",
        "Tips,1,n/a",
        "Tips,1",
        'Tips,1,"2',
        '"",1,2',
        f"Tips,{10**17},2",
        " ",
    ]
    lines = [
        "Series,Date,Value",
        '"say ""hi"", twice",1,2.5',
        "",
        *invalid_lines,
        '"Series","Date","Value"',
    ]
    (tmp_path / "fees.csv").write_text("\r\n".join(lines))
    loaded_df = fees.ingest_fee_export(
        read_text_lines(spark, str(tmp_path / "fees.csv")), workspace
    )
    assert loaded_df.select("series", "value_sol").collect() == [
        ('say "hi", twice', 2.5)
    ]
    assert_same_rows(
        report(workspace, fees.REJECTED_LINES, "line_text"),
        [(line,) for line in invalid_lines],
    )


def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, awkward_dir, tmp_path
):
    staged_df = stage_rewards(LandingReader(spark, awkward_dir).rewards)
    batch_filters = {
        "early": "block_slot < 200",
        "late": "block_slot >= 200",
        "empty": "false",
    }
    for batch_id in ("empty", "late", "early", "late"):
        totals = DailyTotals(spark, str(tmp_path / "totals"))
        totals.apply(staged_df.filter(batch_filters[batch_id]), batch_id)
    expected = fetch_sql_rows(VALIDATOR_DAILY_REWARDS, awkward_dir)
    assert_same_rows(daily_rewards(totals.read()).collect(), expected)


def test_duplicate_json_keys_are_accepted_and_last_value_is_used(
    spark, land, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    account_json = '{"votePubkey": "a", "activatedStake": "bad", "activatedStake": 7}'
    validator_json = (
        '{"vote_account": "a", "active_stake": 1, "mev_rewards": 1, "mev_rewards": 8}'
    )
    network_json = (
        '{"total_network_mev_lamports": 1, "total_network_mev_lamports": 9000000000}'
    )
    data_dir = land(
        price_responses=[
            response(1, '{"prices": null, "prices": [[1, 1e18]], "x": 1, "x": 2}')
        ],
        vote_account_responses=[
            response(
                1, f'{{"result": {{"current": [{account_json}], "delinquent": []}}}}'
            )
        ],
        epoch_responses=[response(1, '{"result": {"epoch": 5, "epoch": 400}}')],
        mev_validator_responses=[
            response(1, f'{{"validators": [{validator_json}]}}', epoch=400)
        ],
        mev_network_responses=[response(1, network_json, epoch=400)],
    ).folder
    assert ingest.response_quarantine(spark, data_dir).collect() == []
    assert ingest.ingest_prices(spark, data_dir).collect() == [("1970-01-01", 1e18)]
    assert (
        ingest.ingest_validator_snapshots(spark, data_dir)
        .first()
        .activated_stake_lamports
        == 7
    )
    assert ingest.ingest_recent_mev(spark, data_dir).first().mev_rewards_lamports == 8
    assert ingest.ingest_mev_history(spark, data_dir).first()[:3] == (400, 9.0, 1)
