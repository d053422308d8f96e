"""Helpers for building small test tables. All keys, amounts and API responses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakescope.sources.schemas import LANDING_TABLE_SCHEMAS


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow to avoid the Python worker that a list of rows would start."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the landing table's schema; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(LANDING_TABLE_SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= LANDING_TABLE_SCHEMAS.keys()
    for name in LANDING_TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def lamports(sol: float | None) -> int | None:
    return None if sol is None else int(Decimal(str(sol)) * 10**9)


def make_reward(pubkey, timestamp, sol, **fields) -> dict:
    return {
        "block_slot": 1,
        "block_timestamp": at(timestamp),
        "lamports": lamports(sol),
        "pubkey": pubkey,
        "reward_type": "Voting",
    } | fields


def block(slot, timestamp=None, leader=None, sol=None, **fields) -> dict:
    return {
        "slot": slot,
        "block_timestamp": at(timestamp),
        "leader": leader,
        "leader_reward": lamports(sol),
    } | fields


def make_snapshot(
    vote_key, node_key=None, day="2026-04-02", stake=1000, **fields
) -> dict:
    return {
        "snapshot_date": day,
        "snapshot_timestamp": f"{day}T09:00:00.000000",
        "vote_pubkey": vote_key,
        "node_pubkey": node_key,
        "activated_stake_lamports": lamports(stake),
        "activated_stake_sol": float(stake),
        "status": "current",
    } | fields


def make_mev_row(account, epoch, sol, **fields) -> dict:
    return {
        "epoch": epoch,
        "vote_account": account,
        "mev_rewards_lamports": lamports(sol),
        "mev_rewards_sol": float(sol),
        "priority_fee_rewards_lamports": 0,
        "priority_fee_rewards_sol": 0.0,
        "active_stake_sol": 1000.0,
        "total_network_mev_lamports": 0,
        "total_network_mev_sol": 0.0,
    } | fields


def make_price(day, usd) -> dict:
    return {"date": day, "sol_price_usd": float(usd)}


def response(row_id, body, timestamp="2026-04-09T12:00", **fields) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"response_id": row_id, "fetched_at": at(timestamp), "body": text} | fields


def make_vote_accounts_body(current=(), delinquent=()) -> dict:
    return {"result": {"current": list(current), "delinquent": list(delinquent)}}


def vote_account(key, stake=1, **fields) -> dict:
    return {"votePubkey": key, "activatedStake": stake} | fields


def make_mev_entry(account, amount=1, **fields) -> dict:
    return {
        "vote_account": account,
        "mev_rewards": amount,
        "active_stake": 10**9,
    } | fields
