"""Distributed ranks and running sums that avoid moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from stakescope.operators.joins import join_null_safe
from stakescope.scratch import checkpoint


def assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition rows into evenly sized slices and add the partition ID as ``slice``.

    The source partition ID is the final tiebreaker, so even identical rows are spread across
    slices. Range boundaries are resampled on each evaluation, so checkpoint the result before
    reusing it.
    """
    return (
        df.withColumn("slice", spark_partition_id())
        .repartitionByRange(*order_by, "slice")
        .withColumn("slice", spark_partition_id())
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each slice in its own partition for windowing by ``slice``, avoiding hash collisions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "slice")


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    period: str | None = None,
    amount: str | None = None,
) -> DataFrame:
    """Add a 1-based row number as ``rank`` and the row count as ``ranked_rows``.

    If ``period`` is set, each date or epoch is ranked separately. If ``amount`` is set, also add
    ``running_amount`` (including the current row) and ``total_amount``; nulls are ignored.
    Each slice is ranked locally, then offset by the counts and sums of the preceding slices.
    """
    group_cols = [period] if period else []
    sliced = checkpoint(assign_range_slices(df, *group_cols, *order_by))
    amount_expr = col(amount) if amount else lit(0)

    slice_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Slices are contiguous, so this has fewer rows than the period count plus the partition count.
    offsets = (
        sliced.groupBy(*group_cols, "slice")
        .agg(count("*").alias("slice_rows"), F.sum(amount_expr).alias("slice_amount"))
        .select(
            *group_cols,
            "slice",
            F.sum("slice_rows").over(preceding_window).alias("rows_before"),
            F.sum("slice_amount").over(preceding_window).alias("amount_before"),
            F.sum("slice_rows").over(full_window).alias("ranked_rows"),
            F.sum("slice_amount").over(full_window).alias("total_amount"),
        )
    )

    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = join_null_safe(
        repartition_by_slice(sliced), broadcast(offsets), [*group_cols, "slice"]
    )
    ranked = with_offsets.withColumns(
        {
            "rank": zeroifnull("rows_before") + row_number().over(running_window),
            "running_amount": zeroifnull("amount_before")
            + zeroifnull(F.sum(amount_expr).over(running_window)),
        }
    )
    sum_cols = ["running_amount", "total_amount"] if amount else []
    return ranked.select(*df.columns, "rank", "ranked_rows", *sum_cols)


def compute_top_n_totals(
    df: DataFrame, amount: str, n_values: Sequence[int]
) -> DataFrame:
    """Return one row with ``members``, their ``total``, and ``top_<n>`` for each of ``n_values``.

    ``top_<n>`` sums the n largest amounts, or all if there are fewer. Only the top rows of each
    partition are shuffled.
    """
    top_rows = (
        df.select(amount)
        .orderBy(desc(amount))
        .limit(max(n_values))
        .withColumn("rank", row_number().over(Window.orderBy(desc(amount))))
    )
    # The top rows appear twice in the union: once ranked, and once with a null rank from the input.
    return top_rows.unionByName(df.select(amount), allowMissingColumns=True).agg(
        expr("count_if(rank IS NULL) AS members"),
        expr(f"sum({amount}) FILTER (WHERE rank IS NULL) AS total"),
        *[
            expr(f"sum({amount}) FILTER (WHERE rank <= {n}) AS top_{n}")
            for n in n_values
        ],
    )
