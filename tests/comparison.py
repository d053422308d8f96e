"""Helpers for comparing Spark results with DuckDB queries and brute-force implementations."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from fractions import Fraction
from functools import partial
from itertools import accumulate

import duckdb
from pyspark.sql import SparkSession

from stakescope.plans.catalog import Query
from stakescope.session import run_concurrently
from stakescope.sources.schemas import LANDING_TABLE_SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table in ``data_dir``."""
    connection = duckdb.connect()
    for name in LANDING_TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(
    spark: SparkSession, query: Query, statement: str, *data_dirs: str
) -> None:
    """Assert that a query matches the SQL statement's schema and rows for each data directory."""

    def check_dataset(data_dir: str) -> None:
        try:
            actual_df = query(spark, data_dir)
            with connect_duckdb(data_dir) as connection:
                expected = connection.sql(statement)
                expected_types = [
                    DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types
                ]
                assert actual_df.dtypes == list(zip(expected.columns, expected_types))
                assert_same_rows(actual_df.collect(), expected.fetchall())
        except Exception as exc:
            exc.add_note(f"On the tables in {data_dir}")
            raise

    run_concurrently(
        spark, *[partial(check_dataset, data_dir) for data_dir in data_dirs]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles use a relative tolerance, so 0 must be exact."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def brute_force_nakamoto_coefficient(
    amounts: Sequence[int], percent: int
) -> int | None:
    """Return the smallest k for which the top k amounts reach ``percent`` of the total."""
    total = sum(amounts)
    running_totals = enumerate(accumulate(sorted(amounts, reverse=True)), 1)
    return next(
        (
            k
            for k, top_k_sum in running_totals
            if total and Fraction(100 * top_k_sum, total) >= percent
        ),
        None,
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def normalize(value):
        return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize, row)) for row in rows), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-10)
    return found == wanted
