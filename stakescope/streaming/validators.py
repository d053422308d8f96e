"""Streaming jobs for validators: the latest record per validator, and alerts on changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lag,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from stakescope.operators.joins import filter_by_keys, union_all
from stakescope.session import run_concurrently
from stakescope.sources import schemas
from stakescope.sources.merged import (
    NUM_KEY_BUCKETS,
    AppendOnlyTable,
    MergedTable,
    build_partition_filter,
    key_bucket,
)
from stakescope.sources.responses import parse_vote_accounts
from stakescope.streaming.base import StreamJob


class ValidatorStateJob(StreamJob):
    """Maintains the latest record per validator from possibly out-of-order vote account responses.

    Each record stores its source response and its position in that response, so an older response
    cannot overwrite it. Responses are validated independently, and invalid ones are quarantined
    in ``rejected``. The table is hash-partitioned by key, and a batch rewrites only the partitions
    containing its keys.
    """

    SCHEMA = """
        vote_pubkey string, node_pubkey string, activated_stake_lamports bigint, commission bigint,
        status string, first_seen timestamp, last_seen timestamp, response_id bigint, place int,
        key_bucket int
    """
    RECENCY = ("last_seen", "response_id", "place")

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = NUM_KEY_BUCKETS
    ):
        super().__init__(spark, folder)
        self.bucket = key_bucket("vote_pubkey", num_buckets)
        self.table = MergedTable(
            spark, f"{folder}/validator_state", self.SCHEMA, "key_bucket"
        )
        rejected_schema = f"{schemas.RESPONSES_SCHEMA}, reason string"
        self.rejected = AppendOnlyTable(
            spark, f"{folder}/rejected", rejected_schema, None
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        parsed_df = parse_vote_accounts(
            responses_df, ("votePubkey", "nodePubkey", "commission")
        )
        return parsed_df.withColumn("body", expr("if(reason IS NULL, NULL, body)"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = (
            batch_df.filter("reason IS NULL")
            .selectExpr(
                "response_id", "fetched_at", "posexplode(entries) AS (place, entry)"
            )
            .filter("entry.votePubkey IS NOT NULL")
            .selectExpr(
                "entry.votePubkey AS vote_pubkey",
                "entry.nodePubkey AS node_pubkey",
                "entry.activatedStake AS activated_stake_lamports",
                "entry.commission",
                "entry.status",
                "fetched_at AS first_seen",
                "fetched_at AS last_seen",
                "response_id",
                "place",
            )
            .withColumn("key_bucket", self.bucket)
        )
        run_concurrently(
            self.spark,
            lambda: self.rejected.append(
                batch_df.filter("reason IS NOT NULL"), batch_id
            ),
            lambda: self.table.merge(records_df, self._newest, batch_id),
        )

    def _newest(self, records_df: DataFrame) -> DataFrame:
        record = struct(
            *self.RECENCY,
            "node_pubkey",
            "activated_stake_lamports",
            "commission",
            "status",
        )
        return (
            records_df.groupBy("vote_pubkey", "key_bucket")
            .agg(expr("min(first_seen) AS first_seen"), F.max(record).alias("newest"))
            .select("vote_pubkey", "key_bucket", "first_seen", "newest.*")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("response_id", "place", "key_bucket")


class ValidatorAlertJob(StreamJob):
    """Generates alerts when a validator becomes delinquent, recovers or raises its commission.

    The table has one row per validator and snapshot run, with an array of alerts. A late-arriving
    row updates both its own snapshot and the next, so it can retract an alert as well as raise
    one. The table is partitioned by key hash and month. Only partitions containing the batch's
    keys are read, and only the affected months are rewritten.
    """

    KEY = ("vote_pubkey", "snapshot_timestamp")
    SCHEMA = """
        vote_pubkey string, snapshot_timestamp string, is_delinquent boolean, commission bigint,
        previous_timestamp string, previous_commission bigint, alerts array<string>,
        key_bucket int, snapshot_month string
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = NUM_KEY_BUCKETS
    ):
        super().__init__(spark, folder)
        self.bucket = key_bucket("vote_pubkey", num_buckets)
        partition_cols = "key_bucket", "snapshot_month"
        self.table = MergedTable(
            spark, f"{folder}/alerts", self.SCHEMA, *partition_cols
        )

    def prepare(self, snapshots_df: DataFrame) -> DataFrame:
        return snapshots_df.filter("vote_pubkey IS NOT NULL").selectExpr(
            *self.KEY, "status = 'delinquent' AS is_delinquent", "commission"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._stored_around(batch_df).withColumn(
            "is_delivered", lit(False)
        )
        window_spec = Window.partitionBy("vote_pubkey").orderBy("snapshot_timestamp")
        alerts = array(
            when(expr("is_delinquent AND NOT was_delinquent"), "went_delinquent"),
            when(expr("was_delinquent AND NOT is_delinquent"), "recovered"),
            when(expr("commission > previous_commission"), "commission_raised"),
        )
        updates_df = (
            existing_df.unionByName(batch_df.withColumn("is_delivered", lit(True)))
            .groupBy(*self.KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("is_delinquent", "commission", "is_delivered")
                ]
            )
            .withColumns(
                {
                    "previous_timestamp": lag("snapshot_timestamp").over(window_spec),
                    "previous_commission": lag("commission").over(window_spec),
                    "was_delinquent": lag("is_delinquent").over(window_spec),
                    "follows_delivered": lag("is_delivered").over(window_spec),
                }
            )
            .filter("is_delivered OR follows_delivered")
            .withColumn("alerts", array_compact(alerts))
            .withColumn("key_bucket", self.bucket)
            .withColumn("snapshot_month", substring("snapshot_timestamp", 1, 7))
        )
        self.table.upsert(updates_df, self.KEY, batch_id)

    def _stored_around(self, batch_df: DataFrame) -> DataFrame:
        """Return each batch key's stored rows within, just before and just after the time range."""
        snapshot_ts = col("snapshot_timestamp")
        min_ts, max_ts = batch_df.agg(F.min(snapshot_ts), F.max(snapshot_ts)).first()
        is_affected = build_partition_filter(
            batch_df.withColumn("key_bucket", self.bucket), "key_bucket"
        )
        affected_df = self.table.read().filter(is_affected).select(batch_df.columns)
        existing_df = filter_by_keys(affected_df, batch_df, "vote_pubkey")

        def get_nearest_rows(condition: Column, order_by: Column) -> DataFrame:
            row_num = row_number().over(
                Window.partitionBy("vote_pubkey").orderBy(order_by)
            )
            return (
                existing_df.filter(condition)
                .withColumn("place", row_num)
                .filter("place = 1")
                .drop("place")
            )

        before_df = get_nearest_rows(snapshot_ts < min_ts, snapshot_ts.desc())
        after_df = get_nearest_rows(snapshot_ts > max_ts, snapshot_ts.asc())
        return union_all(
            [
                before_df,
                existing_df.filter(snapshot_ts.between(min_ts, max_ts)),
                after_df,
            ]
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.KEY,
            "explode(alerts) AS alert",
            "previous_timestamp",
            "previous_commission",
            "commission",
        )
