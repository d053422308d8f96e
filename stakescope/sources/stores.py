"""Table stores for job output: staging, data lake exports, warehouse and reports."""

import logging
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, count, sort_array, struct, to_json
from pyspark.sql.types import StructType

from stakescope.scratch import new_scratch_path
from stakescope.sources.markers import MarkerFile, claim_table_dir, get_partition_path

log = logging.getLogger(__name__)

# Read and write options per format. JSON preserves null fields and fails on malformed records.
# Keys and hashes are high-entropy strings, which Zstandard compresses by 25% and Snappy not at all.
_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
}

# Table property that identifies the catalog entries created by this library.
_LAYOUT_METADATA_KEY = "stakescope.layout"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or only partially written."""


class TableStore:
    """A directory of named tables, each a plain directory of Parquet or JSON Lines files.

    A completion marker holding the table's layout is written after a successful write.
    Overwriting a table removes the marker first, so a partially written table is never read as
    complete. Parquet and JSON Lines writes log and return their row count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return self._marker(name).is_set()

    def is_laid_out_as(
        self, name: str, schema: StructType, partition_by: str, sort_by: Sequence[str]
    ) -> bool:
        """Check that a table is complete with exactly this schema, partitioning and sort order."""
        layout = self._marker(name).read() or {}
        stored_layout = [
            layout.get(key) for key in ("schema", "partition_by", "sort_by")
        ]
        return stored_layout == [schema.jsonValue(), partition_by, list(sort_by)]

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        form: str = "parquet",
        sort_by: Sequence[str] = (),
    ) -> int:
        """Overwrite the whole table, sorting the rows within each file by ``sort_by``."""
        self._marker(name).unset()
        return self._write(name, df, partition_by, form, "overwrite", "static", sort_by)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, form: str = "parquet"
    ) -> int:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        return self._write(name, df, partition_by, form, "overwrite", "dynamic")

    def revise(
        self, name: str, df: DataFrame, partition_by: str, sort_by: Sequence[str]
    ) -> int:
        """Overwrite the partitions in ``df``, marking the table incomplete during the write."""
        self._marker(name).unset()
        return self._write(
            name, df, partition_by, "parquet", "overwrite", "dynamic", sort_by
        )

    def empty_partition(self, name: str, partition_value: str) -> None:
        """Truncate one partition, which the dynamic overwrite in ``replace_partitions`` cannot."""
        layout = self._layout(name)
        empty_df = self.read(name).drop(layout["partition_by"]).limit(0)
        partition_path = get_partition_path(
            self.path(name), layout["partition_by"], partition_value
        )
        empty_df.write.save(partition_path, layout["form"], "overwrite")

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Append rows to a Parquet table."""
        return self._write(name, df, partition_by, "parquet", "append", "static")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        self.replace(name, df)
        return self.read(name)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a complete table using ``schema``, defaulting to the schema it was written with."""
        layout = self._layout(name)
        read_schema = (
            StructType.fromDDL(schema)
            if schema
            else StructType.fromJson(layout["schema"])
        )
        reader = self.spark.read.format(layout["form"]).options(**layout["options"])
        return (
            reader.schema(read_schema).load(self.path(name)).select(read_schema.names)
        )

    def replace_json_array(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with a single file containing one JSON array.

        The write runs in a single task, so use it only for small tables whose size is bounded by
        the date range, such as prices.
        """
        claim_table_dir(self.spark, self.path(name))
        self._marker(name).unset()
        records = sort_array(collect_list(struct(*df.columns)))
        json_df = df.agg(to_json(records, {"ignoreNullFields": "false"}))
        json_df.write.mode("overwrite").text(self.path(name))
        self._finish(name, df, None, "json", multiLine="true")

    def register(self, name: str, database: str) -> None:
        """Register a complete Parquet table in the catalog and sync its partitions.

        The table is external. An entry this library created with a different location or layout
        is recreated without deleting any files. Any other table with the same name is an error.
        """
        layout = self._layout(name)
        sql_args = {"name": f"{database}.{name}"}
        partition_clause = (
            layout["partition_by"] and f"PARTITIONED BY ({layout['partition_by']})"
        )
        schema_ddl = self.read(name).schema.toDDL()
        checksum = str(
            zlib.crc32(f"{self.path(name)} {schema_ddl} {partition_clause}".encode())
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        if self.spark.catalog.tableExists(sql_args["name"]):
            properties = self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:name)", sql_args
            ).collect()
            existing_checksum = dict(properties).get(_LAYOUT_METADATA_KEY)
            if existing_checksum is None:
                raise RuntimeError(
                    f"The catalog already has another table {sql_args['name']}"
                )
            if existing_checksum != checksum:
                self.spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) USING parquet"
            f" {partition_clause or ''} LOCATION :path TBLPROPERTIES ('{_LAYOUT_METADATA_KEY}' = '{checksum}')",
            sql_args | {"path": self.path(name)},
        )
        if partition_clause:
            self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)
        self.spark.catalog.refreshTable(sql_args["name"])

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        form: str,
        mode: str,
        overwrite_mode: str,
        sort_by: Sequence[str] = (),
    ) -> int:
        claim_table_dir(self.spark, self.path(name))
        partition_cols = [partition_by] if partition_by else []
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if sort_by:
            df = df.sortWithinPartitions(*partition_cols, *sort_by)
        (
            df.write.format(form)
            .options(partitionOverwriteMode=overwrite_mode, **_FORMAT_OPTIONS[form])
            .partitionBy(*partition_cols)
            .save(self.path(name), mode=mode)
        )
        self._finish(name, df, partition_by, form, sort_by)
        row_count = observation.get["rows"]
        log.info("Wrote %d rows to %s", row_count, self.path(name))
        return row_count

    def _marker(self, name: str) -> MarkerFile:
        return MarkerFile(self.spark, f"{self.path(name)}/_FINISHED")

    def _finish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        form: str,
        sort_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        if not self.has(name):
            self._marker(name).write(
                form=form,
                options={**_FORMAT_OPTIONS[form], **options},
                partition_by=partition_by,
                sort_by=list(sort_by),
                schema=df.schema.jsonValue(),
            )

    def _layout(self, name: str) -> dict:
        layout = self._marker(name).read()
        if layout is None:
            raise IncompleteTableError(f"{self.path(name)} is missing or half-written")
        return layout


class Workspace:
    """The table stores under one output location, by default a new shared scratch subdirectory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "output")
        self.staging = TableStore(spark, f"{self.location}/staging")
        self.lake = TableStore(spark, f"{self.location}/lake")
        self.warehouse = TableStore(spark, f"{self.location}/warehouse")
        self.reports = TableStore(spark, f"{self.location}/reports")

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rejected rows in the reports store, and log a warning if there are any."""
        if row_count := self.reports.replace(name, rejected_df, form="json"):
            log.warning(
                "%d rows were set aside in %s", row_count, self.reports.path(name)
            )
