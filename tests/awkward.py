"""Small synthetic input tables that cover edge cases, including malformed text.

They include ties, rounding and threshold boundaries, negative amounts, sums that overflow 64 bits,
timestamps on day boundaries, keys that differ only in case or sort differently in UTF-16, and
nulls in every nullable column.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.rows import (
    at,
    block,
    make_mev_entry,
    make_mev_row,
    make_price,
    response,
    make_reward,
    make_snapshot,
    vote_account,
    make_vote_accounts_body,
)

VOTE_PUBKEYS = [
    "",
    "a",
    "A",
    "a ",
    "～",
    "\U0001f600",
    *(f"vote{n}" for n in range(130)),
]
NODE_PUBKEYS = ["", "a", *(f"node{n}" for n in range(300))]
DAYS = [
    *(
        "2025-11-30",
        "2026-01-02",
        "2026-01-08",
        "2026-01-09",
        "2026-01-14",
        "2026-01-31",
    ),
    *(
        "2026-02-01",
        "2026-02-28",
        "2026-03-01",
        "2026-03-08",
        "2026-03-09",
        "2026-03-10",
    ),
    *("2026-03-23", "2026-04-01", "2026-04-02", "2026-04-08", "2026-04-09"),
]
CLOCK_TIMES = ["00:00:00", "02:30:00", "06:00:00", "23:59:59.999999"]
MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>",
    "[]",
    "3",
    '{"a": 1} x',
    '{"a": [',
    '{"error": {}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    blocks = _generate_blocks(rng)
    return {
        "block_rewards": _add_duplicates(rng, _generate_rewards(rng, blocks)),
        "chain_blocks": _add_duplicates(rng, blocks),
        "validator_snapshots": _add_duplicates(rng, _generate_snapshots(rng)),
        "validator_mev": _add_duplicates(rng, _generate_mev_rows(rng)),
        "sol_prices": [
            make_price(rng.choice(DAYS[2:-1]), rng.choice([0, 80, 66.67]))
            for _ in range(14)
        ],
        "price_responses": _generate_price_responses(rng),
        "vote_account_responses": _generate_vote_account_responses(rng),
        "mev_validator_responses": _generate_mev_validator_responses(rng),
        "mev_network_responses": _generate_mev_network_responses(rng),
        "epoch_responses": [
            response(1, {"result": {"epoch": 952}}),
            response(2, {"result": {"epoch": 953}}),
            response(3, {"result": {"epoch": "954"}}),
            response(4, {"result": {"epoch": 900}}, "2026-04-01"),
        ],
        "fee_export_lines": _generate_fee_lines(rng),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _random_timestamp(rng, days=DAYS):
    return _maybe_null(rng, f"{rng.choice(days)}T{rng.choice(CLOCK_TIMES)}")


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _generate_rewards(rng, blocks):
    def random_amount():
        return rng.choice([0, 0.005, 0.55, 1.1, 2, 10, -3, round(rng.uniform(0, 4), 9)])

    rows = [
        make_reward(
            _maybe_null(rng, rng.choice(VOTE_PUBKEYS)),
            _random_timestamp(rng),
            _maybe_null(rng, random_amount()),
            block_slot=rng.randrange(-5, 500),
            reward_type=rng.choice(
                ["Voting"] * 20 + ["voting", "Voting ", "", "Rent", None]
            ),
            post_balance=_maybe_null(rng, rng.randrange(10**12)),
        )
        for _ in range(1500)
    ]
    rows += [make_reward(key, "2026-03-15", 1.1) for key in VOTE_PUBKEYS]
    rows += [
        make_reward(key, "2026-03-16", round(rng.paretovariate(1), 6))
        for key in VOTE_PUBKEYS
    ]
    rows += [make_reward(key, "2026-03-17", 0) for key in VOTE_PUBKEYS[:5]]
    rows += [
        make_reward(key, "2026-03-18", sol)
        for key, sol in zip(VOTE_PUBKEYS, [2, -1, -1, -1, -5])
    ]
    rows += [
        make_reward(key, "2026-03-19", sol) for key, sol in zip(VOTE_PUBKEYS, [2, -2])
    ]
    rows += [make_reward("unpaid", "2026-03-20", None), make_reward("undated", None, 3)]
    rows += [
        make_reward("huge", "2026-03-21", 4_000_000_000, block_slot=n) for n in range(3)
    ]
    rows += [
        make_reward("thirds", day, sol) for day, sol in zip(DAYS[3:], [1.0, 1.1, 1.2])
    ]
    for block_row in rng.choices(blocks, k=len(blocks)):
        fee_reward = {
            "block_slot": block_row["slot"],
            "block_timestamp": block_row["block_timestamp"],
            "lamports": rng.choice([block_row["leader_reward"]] * 8 + [7, None]),
            "pubkey": block_row["leader"],
            "reward_type": "Fee",
        }
        rows.append(fee_reward)
    return rows + [make_reward("node1", None, 1, block_slot=10**6, reward_type="Fee")]


def _generate_blocks(rng):
    def random_block(slot):
        parent_slot = rng.choice([slot - 1] * 25 + [slot, slot + 3, rng.randrange(700)])
        return block(
            slot,
            _random_timestamp(rng, DAYS[6:]),
            _maybe_null(rng, rng.choice(NODE_PUBKEYS[: rng.choice([3, 200])])),
            _maybe_null(
                rng, rng.choice([0, 0.1, 0.11, 0.120000001, 0.13, 0.14, 0.15, 9])
            ),
            block_hash=_maybe_null(rng, f"hash{slot}"),
            previous_block_hash=_maybe_null(rng, f"hash{parent_slot}"),
            height=_maybe_null(
                rng, rng.choice([65_300 + slot] * 50 + [-slot, slot * 10**12])
            ),
            transaction_count=_maybe_null(rng, rng.randrange(-1, 50)),
        )

    return [
        random_block(slot)
        for slot in range(700)
        for _ in range(rng.choice([0] + [1] * 12 + [2, 3]))
    ]


def _generate_snapshots(rng):
    def random_epoch_credits():
        triples = [
            [rng.randrange(3), rng.randrange(9), rng.randrange(5)] for _ in range(2)
        ]
        valid = [json.dumps(triples), json.dumps(triples, indent=1), "[[7, 1, 2]]"]
        invalid = [
            "[]",
            "[[8, 2]]",
            '[[8, "2", 1]]',
            "[[8, 2.5, 1]]",
            "[[8, 2, 1]] x",
            "{}",
            None,
        ]
        return rng.choice(valid + invalid)

    days = [
        date(2026, 1, 8) + timedelta(weeks=week) for week in (0, 1, 3, 4, 5, 8, 11, 12)
    ]
    rows = [
        make_snapshot(
            _maybe_null(rng, key),
            _maybe_null(
                rng, rng.choice([NODE_PUBKEYS[index]] * 12 + [rng.choice(NODE_PUBKEYS)])
            ),
            str(day),
            rng.choice(
                [0, 0.01, 100_000, 1_000_000, 9_000_000_000, rng.randrange(10**6)]
            ),
            snapshot_timestamp=f"{day}T{rng.choice(['09', '21'])}:00:00.000000",
            status=rng.choice(["current"] * 8 + ["delinquent", "Current"]),
            commission=_maybe_null(rng, rng.choice([0, 5, 5, 5, 100])),
            epoch_credits=random_epoch_credits(),
        )
        for day in days
        for index, key in enumerate(
            [*VOTE_PUBKEYS, "huge", "thirds", "unpaid", "undated", "idle"]
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
    ]
    return rows + [make_snapshot(None, "node1", "2026-02-20")]


def _generate_mev_rows(rng):
    return [
        make_mev_row(
            _maybe_null(rng, rng.choice(VOTE_PUBKEYS)),
            rng.randrange(945, 952),
            rng.choice([0, 0.0005, 0.0015, -0.0025, round(rng.uniform(0, 9), 6)]),
            running_jito=rng.choice([True, True, False, None]),
            mev_commission_bps=rng.choice([0, 333, 800, 10_000, 10_001, None]),
            active_stake_sol=rng.choice([0.0, 10.0, 5000.25]),
        )
        for _ in range(600)
    ] + [
        make_mev_row("a", 940, 1),
        make_mev_row("b", 940, 2),
        make_mev_row("a", 941, 1),
    ]


def _make_numbered_responses(bodies, **fields):
    return [response(index, body, **fields) for index, body in enumerate(bodies, 100)]


def _generate_price_responses(rng):
    def random_chart():
        timestamps = [
            at(f"{rng.choice(DAYS[3:])}T{rng.choice(CLOCK_TIMES[:2])}")
            for _ in range(20)
        ]
        usd_prices = [2.675, 80.125, 80.135, 80.1250001, 90, 1e2]
        return {
            "prices": [
                [int(ts.timestamp() * 1000), rng.choice(usd_prices)]
                for ts in timestamps
            ]
        }

    invalid_prices = [[[1, None]], [[1]], [[1, 2, 3]], [["1", 2]], [5], {}, None]
    invalid_bodies = [{"prices": prices} for prices in invalid_prices] + [
        {"Prices": []}
    ]
    return _make_numbered_responses(
        [
            random_chart(),
            random_chart(),
            random_chart(),
            *invalid_bodies,
            *MALFORMED_BODIES,
        ]
    )


def _generate_vote_account_responses(rng):
    def random_account():
        return vote_account(
            rng.choice([*VOTE_PUBKEYS[:12], None, 5]),
            rng.choice([0, 5_000_000, 15_000_000, -25_000_000, 2**62]),
            nodePubkey=rng.choice([*NODE_PUBKEYS[:3], None, ["node"]]),
            commission=rng.choice([0, 7, None, "7", 7.5, True]),
            lastVote=rng.randrange(99),
            epochVoteAccount=rng.choice([True, False, "true", 1]),
            epochCredits=rng.choice([[], [[1, 2, 3], [4, 5, 6]], None, "[]"]),
        )

    def random_page():
        return make_vote_accounts_body(
            [random_account() for _ in range(9)], [random_account() for _ in range(3)]
        )

    invalid_bodies = [
        {"result": {"current": []}},
        make_vote_accounts_body([None]),
        *MALFORMED_BODIES,
    ]
    invalid_bodies += [
        make_vote_accounts_body([], [vote_account("a", stake)])
        for stake in ("1", 1.0, None)
    ]
    bodies_by_run = {
        "2026-03-08T02:30:00.000007": [random_page()],
        "2026-04-02T00:00": [random_page(), random_page()],
        "2026-04-02T23:59:59.999999": [random_page(), make_vote_accounts_body()],
        "2026-04-05T08:00": [random_page()],
        "2026-04-05T09:00": [random_page(), *invalid_bodies],
        "2026-04-07T09:00": [random_page(), ""],
    }
    pages = [
        (run_time, body)
        for run_time, bodies in bodies_by_run.items()
        for body in bodies
    ]
    return [
        response(index, body, run_time) for index, (run_time, body) in enumerate(pages)
    ]


def _generate_mev_validator_responses(rng):
    def random_entry():
        return make_mev_entry(
            rng.choice(VOTE_PUBKEYS),
            rng.choice([0, 500, 1500, -2500, rng.randrange(10**10)]),
            identity_account=rng.choice(["node1", None, 3]),
            priority_fee_rewards=rng.choice([2500, None, "1"]),
            running_jito=rng.choice([True, True, False, None, "true"]),
            running_bam=rng.choice([True, None, 1]),
        )

    def random_page(*extra_entries):
        return {"validators": [random_entry() for _ in range(35)] + list(extra_entries)}

    bodies_by_epoch = {
        390: [random_page()],
        400: [{"validators": []}],
        410: [{"error": {}}, random_page()],
        420: [{"validators": [make_mev_entry("a", 0)]}],
        430: [random_page(), "<html>"],
        440: [
            random_page(
                {"mev_rewards": 2**62}, {"mev_rewards": 2**62, "running_jito": True}
            )
        ],
        450: [random_page(make_mev_entry("a", "1"))],
        460: [{"validators": [make_mev_entry("a", 1), make_mev_entry("b", -5)]}],
        **{
            epoch: [random_page(), random_page()]
            for epoch in (455, 470, 480, 948, 949, 950, 953)
        },
        951: [random_page(), random_page(make_mev_entry(7))],
    }
    pages = [
        (epoch, body) for epoch, bodies in bodies_by_epoch.items() for body in bodies
    ]
    return [
        response(index, body, epoch=epoch) for index, (epoch, body) in enumerate(pages)
    ]


def _generate_mev_network_responses(rng):
    def random_body():
        return {
            "total_network_mev_lamports": rng.choice(
                [50_000, 150_000, 10**12, None, "9"]
            )
        }

    bodies = [
        (epoch, random_body()) for epoch in [*range(390, 480, 10), *range(948, 954)] * 2
    ]
    bodies.append((470, "<html>"))
    return [
        response(index, body, epoch=epoch) for index, (epoch, body) in enumerate(bodies)
    ]


def _generate_fee_lines(rng):
    series_names = [
        "Base & Vote Fees",
        '"Priority Fees"',
        "Jito Tips",
        " spaced ",
        '"with, comma"',
    ]
    lines = [
        f"{rng.choice(series_names)},{rng.randrange(-2, 6) * 43_200_000},{rng.randrange(1, 900) / 8}"
        for _ in range(30)
    ]
    lines += ["a,999999999,0.1", "b,999999999,0.2", "c,999999999,-0.3", '"q","5","1e2"']
    lines += [
        "Series,Date,Value",
        "",
        ",1,2",
        "a,1",
        "a,1,2,3",
        "a,1.5,2",
        "a,1,NaN",
        "a,1,1e999",
    ]
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]
