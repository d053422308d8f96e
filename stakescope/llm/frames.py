"""DataFrame utilities shared by the corpus operators."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    equal_null,
    floor,
    lit,
    log2,
    struct,
    transform,
    xxhash64,
)

from stakescope.llm.arrays import Batches, with_memory_release
from stakescope.scratch import new_scratch_path, materialize_to_parquet
from stakescope.sources.markers import write_file

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _iter_source_files(
    directory: Traversable, name: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()


def supply_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("stakescope"), "stakescope"
        ):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'package')}.zip"
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""
    supply_package(df.sparkSession)
    return df.mapInArrow(lambda batches: with_memory_release(func(batches)), schema)


def count_keys(df: DataFrame, count: Callable[[Batches], Batches]) -> DataFrame:
    """Apply ``count`` to each partition, sum the partial counts by ``key`` and materialize them."""
    partial_counts_df = map_batches(df, count, "key long, count long")
    return materialize_to_parquet(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files once its result is materialized."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its ``DOCUMENT_KEY`` to avoid name collisions."""
    return docs_df.select(struct("*").alias("row"), document_id(), text_hash())


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false for null."""
    return equal_null(crc32(col("doc_id").cast("string")) % num_folds, lit(fold))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows uniformly from ``df``."""
    return df.sample(min(1.0, max_rows / max(df.count(), 1)), seed=0).limit(max_rows)


def most_frequent_filter(counts_df: DataFrame, max_rows: int) -> Column:
    """Return a predicate that selects at most ``max_rows`` rows with the highest ``count``.

    The cutoff comes from a log-scale histogram of at most about 500 buckets, which avoids a global
    sort and keeps or drops tied rows together.
    """
    bucket_col = floor(8 * log2("count"))
    histogram = counts_df.groupBy(bucket_col.alias("level")).count().collect()
    cumulative_rows = 0
    for bucket, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return bucket_col > bucket
    return lit(True)


def collect_most_frequent(counts_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows that pass ``most_frequent_filter``; ``counts_df`` is scanned twice."""
    return counts_df.filter(most_frequent_filter(counts_df, max_rows)).toArrow()


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, which may use it many times or inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
