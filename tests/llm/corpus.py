"""Helpers for building small test corpora. All text defined here is synthetic."""

import re
import string
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï çödé 北京 😀 ΟΔΟΣ İ é  wide　space \x85 end",
    "nul\0byte \x1f it's 123,45  two  spaces \n\n next\n",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash node label size count key site line removed words rule n_words n_lines kept"
    " rejected_by spans seeds score slice token_ids host document row_id rare set"
).split()


def generate_random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return (id, text) rows with edge-case and long texts, duplicate rows and ids, and null ids."""
    rng = Random(9)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 30_000),
                generate_random_text(rng, 60),
            ],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_random_text(rng, 70)),
        (None, generate_random_text(rng, 80)),
        (None, None),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of id, text and ``extra_columns`` (strings) in up to three partitions.

    The result also has columns whose names conflict with the operators' internal columns.
    """
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return add_conflicting_columns(frame(spark, rows, schema).coalesce(3))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet").select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert exact row equality in any order. The diff is truncated because texts can be long."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    extra, missing = (
        [row[:200] for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"Found {extra} instead of {missing}"
