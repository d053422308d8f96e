"""Month-partitioned, clustered layout for fast date range and validator lookups on chain tables."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, xxhash64

from stakescope.functions.amounts import exact_sum
from stakescope.functions.dates import utc_month
from stakescope.operators.ranking import assign_range_slices
from stakescope.sources.stores import TableStore

log = logging.getLogger(__name__)


def write_by_month(
    store: TableStore, name: str, df: DataFrame, cluster_by: Sequence[str]
) -> int:
    """Overwrite a table with ``df``, partitioned by ``block_month`` and sorted within partitions.

    Each month's files cover separate ranges of ``cluster_by``, so lookups can skip most files
    using Parquet statistics. A hot key spans several files instead of skewing one task. Rows with
    a null timestamp get their own partition. Reads include ``block_month``, which time filters use
    for partition pruning and downstream models do not expose.

    Unchanged months are not rewritten, so advancing the window by a week does not re-sort the
    whole table. Returns the table's total row count.
    """
    monthly_df = df.withColumn("block_month", utc_month("block_timestamp"))
    layout_matches = store.is_laid_out_as(
        name, monthly_df.schema, "block_month", cluster_by
    )
    unchanged_months = (
        _find_unchanged_months(store, name, monthly_df) if layout_matches else {}
    )
    if unchanged_months:
        monthly_df = monthly_df.filter(
            isnull("block_month") | ~col("block_month").isin(*unchanged_months)
        )
    clustered_df = assign_range_slices(monthly_df, "block_month", *cluster_by).drop(
        "slice"
    )
    write_fn = store.revise if unchanged_months else store.replace
    return write_fn(name, clustered_df, "block_month", sort_by=cluster_by) + sum(
        unchanged_months.values()
    )


def _find_unchanged_months(
    store: TableStore, name: str, monthly_df: DataFrame
) -> dict[str, int]:
    """Return the row count of each non-null month whose stored rows match the new data.

    Returns an empty dict if any stored month must be dropped, since that needs a full overwrite.
    """
    try:
        existing_checksums = _compute_monthly_checksums(store.read(name))
    except (Py4JJavaError, PySparkException):
        log.warning("%s cannot be read and is written anew", store.path(name))
        return {}
    new_checksums = _compute_monthly_checksums(monthly_df)
    if existing_checksums.keys() - new_checksums.keys():
        return {}
    return {
        month: digest[0]
        for month, digest in existing_checksums.items()
        if month and digest == new_checksums[month]
    }


def _compute_monthly_checksums(monthly_df: DataFrame) -> dict[str | None, tuple]:
    """Return the row count and an order-independent checksum for each month."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*monthly_df.columns, *map(isnull, monthly_df.columns))
    hashed_df = monthly_df.select("block_month", row_hash.alias("row_hash"))
    checksums_df = hashed_df.groupBy("block_month").agg(
        count("*"), exact_sum("row_hash")
    )
    return {
        month: (row_count, checksum)
        for month, row_count, checksum in checksums_df.collect()
    }
