"""Tests for the streaming jobs: late data, duplicates, and restarts after a failure."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stakescope.sources import schemas
from stakescope.sources.landed import LandingReader
from stakescope.sources.merged import NUM_KEY_BUCKETS
from stakescope.streaming.blocks import FeeConfirmationJob, LeaderShareJob
from stakescope.streaming.rewards import (
    DailyRewardsJob,
    RewardConcentrationJob,
    RewardLakeJob,
    RewardSessionJob,
)
from stakescope.streaming.validators import ValidatorAlertJob, ValidatorStateJob
from tests.comparison import assert_same_rows
from tests.faults import Stopped, get_file_mtimes
from tests.rows import (
    at,
    block,
    frame,
    response,
    make_reward,
    make_snapshot,
    vote_account,
    make_vote_accounts_body,
    write_table,
)

FIRST, SECOND = "2026-01-31", "2026-02-02"


class MicroBatchFeeder:
    """Feeds micro-batches to a job. Each is processed, interrupted before commit, and replayed."""

    def __init__(self, spark, base_dir, job_factory, *tables):
        self.inbox = LandingReader(spark, str(base_dir))
        self.make_job = partial(job_factory, spark, str(base_dir / "job"))
        self.tables = tables
        self.deliveries = 0

    def deliver(self, *rows_per_table):
        self.deliveries += 1
        for name, rows in zip(self.tables, rows_per_table):
            table_dir = Path(self.inbox.path(name))
            table_dir.mkdir(exist_ok=True)
            write_table(table_dir / f"{self.deliveries}.parquet", name, rows)
        streams = [self.inbox.stream(name) for name in self.tables]

        failing_job = self.make_job()
        process_batch = failing_job.absorb

        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise Stopped

        failing_job.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="Stopped"):
            failing_job.catch_up(*streams)
        return self.make_job().catch_up(*streams).collect()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(MicroBatchFeeder, spark, tmp_path)


def test_reward_lake_deduplicates_redelivered_events(feed, tmp_path):
    feeder = feed(RewardLakeJob, "block_rewards")
    event = make_reward("a", FIRST, 1)
    null_key_event = make_reward(None, SECOND, None)
    feeder.deliver([event, event, null_key_event, make_reward("undated", None, 1)])
    result = feeder.deliver([null_key_event, event, make_reward("A", FIRST, 1)])

    assert_same_rows([(row.pubkey,) for row in result], [("a",), ("A",), (None,)])
    partitions = sorted(
        path.name for path in (tmp_path / "job" / "rewards").glob("block_month=*")
    )
    assert partitions == ["block_month=2026-01", "block_month=2026-02"]
    assert [row.pubkey for row in feeder.make_job().undated.read().collect()] == [
        "undated"
    ]


def test_late_reward_updates_daily_total_and_usd_value(spark, feed):
    prices_df = frame(
        spark, [(FIRST, 10.0), (FIRST, 20.0), (FIRST, 20.0)], schemas.PRICES_SCHEMA
    )
    feeder = feed(partial(DailyRewardsJob, raw_prices=prices_df), "block_rewards")
    unpriced_row = ("a", date(2026, 2, 2), 1, 2.0, True, None)
    result = feeder.deliver(
        [make_reward("a", FIRST, 0.55), make_reward("a", SECOND, 2)]
    )
    assert_same_rows(
        result, [("a", date(2026, 1, 31), 1, 0.55, False, 11.0), unpriced_row]
    )
    result = feeder.deliver(
        [make_reward("a", FIRST, 0.55), make_reward("a", FIRST, None)]
    )
    assert_same_rows(
        result, [("a", date(2026, 1, 31), 2, 1.1, True, 22.0), unpriced_row]
    )


def test_late_reward_updates_daily_concentration(feed):
    feeder = feed(RewardConcentrationJob, "block_rewards")
    result = feeder.deliver(
        [make_reward(f"v{n}", day, 1) for day in (FIRST, SECOND) for n in range(30)]
    )
    assert [row.nakamoto_coefficient for row in sorted(result)] == [10, 10]
    result = feeder.deliver([make_reward("v0", FIRST, 20)])
    assert [
        (row.total_rewards_sol, row.nakamoto_coefficient) for row in sorted(result)
    ] == [
        (50, 1),
        (30, 10),
    ]


def test_late_reward_merges_two_sessions(feed):
    feeder = feed(RewardSessionJob, "block_rewards")
    just_past_gap = "2026-01-16T00:00:00.000001"
    timestamps = ("2026-01-01", "2026-01-11", just_past_gap)
    assert len(feeder.deliver([make_reward("a", ts, 1) for ts in timestamps])) == 3
    assert_same_rows(
        feeder.deliver(
            [make_reward("a", "2026-01-06", 1), make_reward("a", "2026-01-01", 1)]
        ),
        [
            ("a", at("2026-01-01"), at("2026-01-11"), 4, 4.0),
            ("a", at(just_past_gap), at(just_past_gap), 1, 1.0),
        ],
    )


def test_slot_is_counted_once_per_sliding_window(feed):
    feeder = feed(LeaderShareJob, "chain_blocks")
    sunday_night = "2026-02-01T23:59"
    monday = "2026-02-02T00:00"
    assert (
        len(feeder.deliver([block(1, sunday_night, "b"), block(9, monday, None)])) == 4
    )
    assert_same_rows(
        feeder.deliver([block(1, monday, "b"), block(2, monday, "a")]),
        [(at("2026-02-01T00:00"), 1, 1, "b", 100.0), (at(monday), 2, 2, "a", 50.0)]
        + [
            (at(f"2026-02-01T{hour}:00"), 2, 2, "a", 50.0)
            for hour in ("06", "12", "18")
        ],
    )


def test_block_is_confirmed_once_regardless_of_arrival_order(feed):
    feeder = feed(FeeConfirmationJob, "chain_blocks", "block_rewards")
    blocks = [block(slot, FIRST, "n", slot) for slot in range(5)]
    fees = [
        make_reward("n", FIRST, slot, block_slot=slot, reward_type="Fee")
        for slot in range(5)
    ]
    result = feeder.deliver([blocks[1], blocks[2], blocks[4]], [fees[1], fees[3]])
    assert_same_rows(result, [("n", date(2026, 1, 31), 1, 1.0)])
    result = feeder.deliver(
        [blocks[1], blocks[3]], [fees[1], fees[2], fees[4] | {"lamports": 1}]
    )
    assert_same_rows(result, [("n", date(2026, 1, 31), 3, 6.0)])


def test_older_response_does_not_overwrite_newer_state(feed):
    # All responses, including the malformed one, are synthetic.
    feeder = feed(ValidatorStateJob, "vote_account_responses")
    duplicate_key_body = make_vote_accounts_body(
        [vote_account("a", 1, commission=5)], [vote_account("a", 2)]
    )
    feeder.deliver(
        [response(2, duplicate_key_body, SECOND), response(3, "<html>", SECOND)]
    )
    older_body = make_vote_accounts_body(
        [vote_account("a", 9), vote_account("gone", 3)]
    )
    assert_same_rows(
        feeder.deliver([response(1, older_body, FIRST)]),
        [
            ("a", None, 2, None, "delinquent", at(FIRST), at(SECOND)),
            ("gone", None, 3, None, "current", at(FIRST), at(FIRST)),
        ],
    )
    rejected_df = feeder.make_job().rejected.read().select("body", "reason")
    assert rejected_df.collect() == [("<html>", "not_json")]


def test_late_snapshot_updates_and_retracts_alerts(feed):
    feeder = feed(ValidatorAlertJob, "validator_snapshots")

    def feed_and_get_alerts(*rows):
        return sorted(
            (row.snapshot_timestamp[:10], row.alert)
            for row in feeder.deliver(list(rows))
        )

    assert feed_and_get_alerts(
        make_snapshot("a", day="2026-01-01", commission=5),
        make_snapshot("a", day="2026-03-01", commission=7, status="delinquent"),
    ) == [("2026-03-01", "commission_raised"), ("2026-03-01", "went_delinquent")]
    assert feed_and_get_alerts(
        make_snapshot("a", day="2026-02-01", status="delinquent"),
        make_snapshot("a", day="2026-04-01"),
    ) == [("2026-02-01", "went_delinquent"), ("2026-04-01", "recovered")]


def rewards_of(keys, day):
    return [make_reward(key, day, 1) for key in keys]


def responses_of(keys, day):
    return [response(len(keys), make_vote_accounts_body(map(vote_account, keys)), day)]


def snapshots_of(keys, day):
    return [make_snapshot(key, day=day) for key in keys]


@pytest.mark.parametrize(
    "make_job, table, rows_of",
    [
        (RewardSessionJob, "block_rewards", rewards_of),
        (ValidatorStateJob, "vote_account_responses", responses_of),
        (ValidatorAlertJob, "validator_snapshots", snapshots_of),
    ],
)
def test_single_row_batch_accesses_only_its_key_bucket(
    spark, land, tmp_path, make_job, table, rows_of
):
    job = make_job(spark, str(tmp_path))

    def process_batch(batch_id, keys, day):
        job.absorb(
            job.prepare(land(**{table: rows_of(keys, day)}).table(table)), batch_id
        )

    process_batch(0, [f"v{n}" for n in range(200)], FIRST)
    (bucket,) = [row.key_bucket for row in job.table.read().collect() if row[0] == "v0"]
    other_files = [
        path
        for path in get_file_mtimes(job.table.folder)
        if f"key_bucket={bucket}" not in path.parts
    ]
    assert len(other_files) == NUM_KEY_BUCKETS - 1
    # Corrupt the other partitions so that the test fails if any of them is read.
    for path in other_files:
        path.write_text("spoiled")
    mtimes_before = get_file_mtimes(job.table.folder)

    process_batch(1, ["v0"], SECOND)
    mtimes_after = get_file_mtimes(job.table.folder)
    assert mtimes_after != mtimes_before and all(
        mtimes_after[path] == mtimes_before[path] for path in other_files
    )
