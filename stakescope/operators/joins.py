"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnotnull


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_key_aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        equal_null(key, alias) for key, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, to ``df``, whose keys may be skewed.

    Null keys never match. Adaptive query execution broadcasts the lookup table if it is small and
    otherwise splits the skewed partition, but only when both sides read directly from a shuffle.
    A table just grouped by the join key would skip its shuffle; null-safe equality hashes
    differently, which forces one.
    """
    return join_null_safe(df, lookup_df.filter(isnotnull(key)), [key], "left")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose key appears in ``keys_df``, using a null-safe semi join.

    If Spark knows ``keys_df`` is small, it broadcasts the keys and ``df`` is not shuffled.
    """
    return join_null_safe(df, keys_df.select(key).distinct(), [key], "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
