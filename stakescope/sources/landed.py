"""Readers for the landing zone, where each table is a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stakescope.sources.schemas import LANDING_TABLE_SCHEMAS


@dataclass(frozen=True)
class LandingReader:
    """Batch and streaming reader for landing tables, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDING_TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def pages(self, name: str) -> DataFrame:
        """Read a table of paginated API responses, repartitioning to use all cores.

        JSON compresses so well that a table too small to be split can still be slow to parse.
        The shuffle is skipped if there is already at least one file per core.
        """
        responses_df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if len(responses_df.inputFiles()) >= parallelism:
            return responses_df
        return responses_df.repartition(parallelism, "response_id")

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(LANDING_TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Use a glob so the path can also match a single file, which yields one micro-batch.
        return reader.parquet(self.path(f"{{{name}}}"))

    @property
    def rewards(self) -> DataFrame:
        return self.table("block_rewards")

    @property
    def blocks(self) -> DataFrame:
        return self.table("chain_blocks")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("validator_snapshots")

    @property
    def mev(self) -> DataFrame:
        return self.table("validator_mev")

    @property
    def prices(self) -> DataFrame:
        return self.table("sol_prices")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, such as a downloaded fee export, into a single ``line_text`` column."""
    return spark.read.text(path).toDF("line_text")
