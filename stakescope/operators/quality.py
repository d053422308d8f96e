"""Raw table audits, data quality checks on published tables, and control totals for jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    zeroifnull,
)

from stakescope.functions.amounts import exact_sum
from stakescope.functions.dates import utc_date
from stakescope.operators.joins import union_all

# Maps a table name to its DataFrame and the column to check.
TableColumns = Mapping[str, tuple[DataFrame, str]]


def audit_table(
    df: DataFrame, batch: Column | str, key_col: str, category_col: str | None = None
) -> DataFrame:
    """Count a table's rows, duplicate rows, null keys and distinct keys per batch and category.

    Aggregates by full row, then by key, then by group. Each stage uses partial aggregation, so
    a skewed row or key is shuffled at most once per input task.
    """
    batch = col(batch) if isinstance(batch, str) else batch
    return (
        df.groupBy(df.columns)
        .agg(expr("count(*) AS copies"))
        .groupBy(
            batch.cast("string").alias("batch"),
            (col(category_col) if category_col else lit("all")).alias("category"),
            col(key_col).alias("key"),
        )
        .agg(expr("sum(copies) AS copies"), expr("count(*) AS versions"))
        .groupBy("batch", "category")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - versions) AS repeated_rows"),
            expr("sum(if(key IS NULL, copies, 0)) AS null_keys"),
            expr("count(key) AS distinct_keys"),
        )
    )


def audit_raw_tables(
    rewards: DataFrame,
    blocks: DataFrame,
    snapshots: DataFrame,
    mev: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Audit the five raw tables per day or epoch, and per reward type or validator status."""
    block_date = utc_date("block_timestamp")
    audits = {
        "block_rewards": audit_table(rewards, block_date, "pubkey", "reward_type"),
        "chain_blocks": audit_table(blocks, block_date, "leader"),
        "validator_snapshots": audit_table(
            snapshots, "snapshot_date", "vote_pubkey", "status"
        ),
        "validator_mev": audit_table(mev, "epoch", "vote_account"),
        "sol_prices": audit_table(prices, "date", "date"),
    }
    return union_with_label(audits, "table_name")


def union_with_label(results: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in results.items()
    )


def run_not_null_checks(models: TableColumns) -> DataFrame:
    """Run a not-null check on one column per model. Failures are returned as rows, not raised."""
    checks = {
        name: df.agg(
            lit(column).alias("column_name"),
            expr("count(*) AS rows_checked"),
            count_if(isnull(column)).alias("null_rows"),
        )
        for name, (df, column) in models.items()
    }
    return union_with_label(checks, "model").withColumn("passed", expr("null_rows = 0"))


def count_rows_and_keys(models: TableColumns) -> DataFrame:
    """Count the rows and distinct keys of each model."""
    row_count = expr("count(*) AS row_count")
    counts = {
        name: df.agg(row_count, count_distinct(key_col).alias("distinct_keys"))
        for name, (df, key_col) in models.items()
    }
    return union_with_label(counts, "model")


def _control_total(df: DataFrame, column: str) -> Column:
    total = exact_sum(column) if dict(df.dtypes)[column] == "bigint" else F.sum(column)
    return zeroifnull(total.cast("double"))


def compute_control_totals(tables: TableColumns, label_col: str) -> DataFrame:
    """Count each table's rows and sum one of its columns, for reconciliation across runs."""

    def summarise(df: DataFrame, column: str) -> DataFrame:
        total = _control_total(df, column).alias("control_total")
        return df.agg(expr("count(*) AS row_count"), total)

    return union_with_label(
        {name: summarise(*df_and_col) for name, df_and_col in tables.items()}, label_col
    )


def compute_column_totals(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Count each table's rows and sum each of its bigint and double columns, in one pass."""

    def summarise(df: DataFrame) -> DataFrame:
        numeric_cols = [
            name for name, dtype in df.dtypes if dtype in ("bigint", "double")
        ]
        totals = [_control_total(df, name).alias(name) for name in numeric_cols]
        return (
            df.agg(expr("count(*) AS row_count"), *totals)
            .unpivot("row_count", numeric_cols, "column_name", "control_total")
            .select("column_name", "row_count", "control_total")
        )

    return union_with_label(
        {name: summarise(df) for name, df in tables.items()}, label_col
    )
