"""Load the MEV tables from the provider's API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stakescope.operators import mev_epochs
from stakescope.operators.mev_epochs import EpochLoadResult
from stakescope.scratch import checkpoint
from stakescope.session import run_concurrently
from stakescope.sources import schemas
from stakescope.sources.landed import LandingReader
from stakescope.sources.markers import MarkerFile
from stakescope.sources.merged import MergedTable, build_partition_filter
from stakescope.sources.stores import TableStore, Workspace

RECENT_MEV = "raw_jito_mev"
MEV_HISTORY = "raw_mev_history"
MERGED_MEV = "validator_mev_by_epoch"

_MERGE_KEY = ["epoch", "vote_account"]


def read_recent(landed: LandingReader) -> EpochLoadResult:
    """Flatten the responses for the current epoch and the previous four."""
    return mev_epochs.validator_mev(
        landed.pages("mev_validator_responses"),
        landed.table("mev_network_responses"),
        mev_epochs.select_recent_epochs(
            mev_epochs.current_epoch(landed.table("epoch_responses"))
        ),
    )


def read_history(landed: LandingReader) -> EpochLoadResult:
    """Aggregate the responses for every tenth epoch and the current epoch."""
    return mev_epochs.mev_history(
        landed.pages("mev_validator_responses"),
        landed.table("mev_network_responses"),
        mev_epochs.select_history_epochs(
            mev_epochs.current_epoch(landed.table("epoch_responses"))
        ),
    )


def ingest_recent(landed: LandingReader, workspace: Workspace) -> DataFrame:
    """Overwrite the per-validator MEV table and write a report of row counts per epoch."""
    load_result = read_recent(landed)
    loaded_df = _ingest(load_result, RECENT_MEV, schemas.MEV_SCHEMA, workspace)
    _running_epoch_marker(workspace.warehouse).write(epoch=load_result.current_epoch)
    workspace.reports.replace(
        f"{RECENT_MEV}_rows", loaded_df.groupBy("epoch").count(), form="json"
    )
    return loaded_df


def get_loaded_epoch(warehouse: TableStore) -> int | None:
    """Return the current epoch as of the last per-validator MEV load."""
    return (_running_epoch_marker(warehouse).read() or {}).get("epoch")


def _running_epoch_marker(warehouse: TableStore) -> MarkerFile:
    return MarkerFile(warehouse.spark, f"{warehouse.path(RECENT_MEV)}/_RUNNING_EPOCH")


def ingest_history(landed: LandingReader, workspace: Workspace) -> DataFrame:
    """Overwrite the per-epoch MEV history table."""
    return _ingest(
        read_history(landed), MEV_HISTORY, schemas.MEV_HISTORY_SCHEMA, workspace
    )


def _ingest(
    load_result: EpochLoadResult, table_name: str, schema: str, workspace: Workspace
) -> DataFrame:
    run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside(
            f"{table_name}_skipped_epochs", load_result.skipped
        ),
        lambda: workspace.lake.replace(table_name, load_result.rows, form="json"),
    )
    return workspace.warehouse.publish(
        table_name, workspace.lake.read(table_name, schema)
    )


def upsert_epochs(
    incoming_df: DataFrame, seed_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert incoming rows into the epoch-partitioned table, rewriting only affected partitions.

    The table is initialized from ``seed_df`` on the first run. Rows with a null vote account are
    quarantined. Returns all stored rows, each with the ``action`` this merge applied to it.
    """
    table = MergedTable(
        workspace.spark,
        workspace.warehouse.path(MERGED_MEV),
        schemas.MEV_SCHEMA,
        "epoch",
    )
    is_first_run = not table.exists()
    null_key_df = (
        incoming_df.unionByName(seed_df) if is_first_run else incoming_df
    ).filter("vote_account IS NULL")

    def prepare_table() -> None:
        workspace.set_aside(f"{MERGED_MEV}_keyless", null_key_df)
        if is_first_run:
            table.upsert(_deduplicate_by_key(seed_df), _MERGE_KEY)

    _, changes_df = run_concurrently(
        workspace.spark,
        prepare_table,
        lambda: checkpoint(_deduplicate_by_key(incoming_df)),
    )
    existing_df = table.read().filter(build_partition_filter(changes_df, "epoch"))
    updates_df = existing_df.selectExpr(*_MERGE_KEY, "'updated' AS action")
    actions_df = (
        changes_df.select(_MERGE_KEY)
        .join(updates_df, _MERGE_KEY, "left")
        .fillna({"action": "inserted"})
    )
    actions_df = workspace.reports.publish(f"{MERGED_MEV}_actions", actions_df)
    table.upsert(changes_df, _MERGE_KEY)
    return table.read().join(actions_df, _MERGE_KEY, "left").fillna({"action": "kept"})


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the row with the highest MEV per merge key, breaking ties by highest stake."""
    order_cols = ["mev_rewards_lamports", "active_stake_sol"]
    other_cols = [
        col_name for col_name in df.columns if col_name not in _MERGE_KEY + order_cols
    ]
    return (
        df.filter("vote_account IS NOT NULL")
        .groupBy(_MERGE_KEY)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("best"))
        .select(*_MERGE_KEY, "best.*")
    )
