"""Parquet tables that apply each batch exactly once, even if a run is interrupted."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stakescope.operators.joins import join_null_safe, union_all
from stakescope.scratch import checkpoint
from stakescope.sources.markers import (
    MarkerFile,
    claim_table_dir,
    exists,
    get_partition_path,
)

# Number of hash partitions for tables keyed by validator. Must not change once a table exists.
NUM_KEY_BUCKETS = 16


def key_bucket(key: str, num_buckets: int) -> Column:
    """Return the bucket number for a table that is hash-partitioned by ``key``."""
    return pmod(xxhash64(key), num_buckets).cast("int")


def collect_partition_values(df: DataFrame, *columns: str) -> dict[str, set]:
    """Collect the distinct values of each partition column in ``df``.

    Values are dates, weeks, months, epochs or key buckets, so the result size is bounded by the
    date range and the bucket count.
    """
    distinct_rows = df.select(*columns).distinct().collect()
    return {column: {row[column] for row in distinct_rows} for column in columns}


def build_partition_filter(df: DataFrame, *columns: str) -> Column:
    """Build a filter on the partition values in ``df``, using literals for static pruning."""

    def isin_null_safe(column: str, values: set) -> Column:
        matches_non_null = col(column).isin(sorted(values - {None}))
        return matches_non_null | isnull(column) if None in values else matches_non_null

    return reduce(
        operator.and_,
        starmap(isin_null_safe, collect_partition_values(df, *columns).items()),
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _read_or_empty(
    spark: SparkSession, table_dir: str, schema: StructType, created_marker: MarkerFile
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been created yet."""
    if created_marker.is_set():
        return spark.read.schema(schema).parquet(table_dir).select(schema.names)
    return _create_empty_df(spark, schema)


class MergedTable:
    """A table that is updated by rewriting only the affected partitions.

    Rewriting in place is unsafe: an interrupted write loses rows and a retry duplicates them.
    Merged partitions are therefore fully staged before being copied into the table. The copy is
    idempotent, and the next merge completes an interrupted one. Requires a single writer.

    Data is stored as plain Parquet in ``table_dir``; staged data and markers are stored in
    ``<table_dir>_merge``.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: str, *partition_by: str
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._staged = f"{table_dir}_merge/staged"
        self._staged_in_full = MarkerFile(spark, f"{table_dir}_merge/to_copy")
        self._created = MarkerFile(spark, f"{table_dir}_merge/created")

    def exists(self) -> bool:
        return self._created.is_set() or self._staged_in_full.is_set()

    def read(self) -> DataFrame:
        """Read the table, including any merge that is fully staged but not yet copied."""
        if not self._staged_in_full.is_set():
            return _read_or_empty(self.spark, self.folder, self.schema, self._created)
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        if not self.partition_by:
            return staged_df
        existing_df = _read_or_empty(
            self.spark, self.folder, self.schema, self._created
        )
        is_staged = build_partition_filter(staged_df, *self.partition_by).eqNullSafe(
            True
        )
        return existing_df.filter(~is_staged).unionByName(staged_df)

    def merge(
        self,
        updates_df: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | str | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``combine_fn`` to existing rows plus updates.

        ``combine_fn`` must return at least one row per partition. The merge is skipped if
        ``batch_id`` has already been applied.
        """
        self._rewrite(
            updates_df,
            lambda existing_df, new_df: combine_fn(union_all([existing_df, new_df])),
            batch_id,
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        batch_id: int | str | None = None,
    ) -> None:
        """Insert ``updates_df``, replacing existing rows that match on ``keys``."""

        def replace_matching_rows(
            existing_df: DataFrame, new_df: DataFrame
        ) -> DataFrame:
            new_df = checkpoint(new_df)
            return union_all(
                [
                    join_null_safe(
                        existing_df, new_df.select(*keys), keys, "left_anti"
                    ),
                    new_df,
                ]
            )

        self._rewrite(updates_df, replace_matching_rows, batch_id)

    def _rewrite(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | str | None,
    ) -> None:
        self._copy_staged()
        if batch_id is not None and self._applied(batch_id).is_set():
            return
        claim_table_dir(self.spark, self.folder)
        claim_table_dir(self.spark, self._staged)
        existing_df = self.read()
        if self.partition_by:
            updates_df = checkpoint(updates_df)
            existing_df = existing_df.filter(
                build_partition_filter(updates_df, *self.partition_by)
            )
        merged_df = merge_fn(existing_df, updates_df).to(self.schema)
        if self.partition_by:
            # Rebalance so that tasks do not each write a small file to every partition.
            merged_df = merged_df.hint("rebalance", *self.partition_by)
        merged_df.write.mode("overwrite").parquet(self._staged)
        self._staged_in_full.write(delivery=batch_id)
        self._copy_staged()

    def _copy_staged(self) -> None:
        pending_merge = self._staged_in_full.read()
        if pending_merge is None:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
        writer = staged_df.write.partitionBy(*self.partition_by)
        if self.partition_by:
            writer = writer.options(partitionOverwriteMode="dynamic")
        writer.mode("overwrite").parquet(self.folder)
        if not self._created.is_set():
            self._created.write()
        if pending_merge["delivery"] is not None:
            self._applied(pending_merge["delivery"]).write()
        self._staged_in_full.unset()

    def _applied(self, batch_id: int | str) -> MarkerFile:
        marker_name = quote(f"delivery-{batch_id}", safe="")
        return MarkerFile(self.spark, f"{self.folder}_merge/applied/{marker_name}")


class AppendOnlyTable:
    """An append-only table, partitioned by period and then by batch ID (``delivery``).

    Appends are idempotent: replaying a batch overwrites its own files instead of duplicating rows.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: str, partition_by: str | None
    ):
        self.spark = spark
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema)
        self.periods = [partition_by] if partition_by else []
        self._created = MarkerFile(spark, f"{table_dir}/_CREATED")

    def append(self, df: DataFrame, batch_id: int) -> None:
        claim_table_dir(self.spark, self.folder)
        (
            df.to(self.schema)
            .withColumn("delivery", lit(batch_id))
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic")
            .partitionBy(*self.periods, "delivery")
            .parquet(self.folder)
        )
        if not self._created.is_set():
            self._created.write()

    def read(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs less than ``before``.

        If ``around`` is given, only the period partitions present in it are listed and read.
        """
        paths = [self.folder]
        if around is not None:
            ((period_col, values),) = collect_partition_values(
                around, *self.periods
            ).items()
            paths = [
                get_partition_path(self.folder, period_col, value) for value in values
            ]
        paths = [path for path in paths if exists(self.spark, path)]
        if not (paths and self._created.is_set()):
            return _create_empty_df(self.spark, self.schema)
        read_schema = StructType(list(self.schema)).add("delivery", "long")
        df = (
            self.spark.read.schema(read_schema)
            .options(basePath=self.folder)
            .parquet(*paths)
        )
        if before is not None:
            df = df.filter(col("delivery") < before)
        return df.select(self.schema.names)
