"""Tests for cross-site line removal, covering worked examples and sketch approximation error."""

import pytest

from stakescope.llm.line_spread import remove_widespread_lines, find_widespread_lines
from tests.llm.corpus import assert_rows_equal, documents, make_edge_case_rows


def collect_cleaned_rows(spark, rows, **options):
    result = remove_widespread_lines(
        documents(spark, rows, "source"), least_sites=3, **options
    )
    return result.select(
        "doc_id", "text", "n_lines", "n_removed", "site", "row"
    ).collect()


def test_counts_only_distinct_non_empty_sites(spark):
    rows = [
        (1, "notice\nown\n\ntwo sites\n notice\r", "a"),
        (2, "\ntwo sites\nnotice", "b"),
        (3, "notice", "c"),
        (4, "two sites\nnotice\nNotice", None),
        (5, "two sites\n", ""),
        (None, "own\nnotice", "a"),
        (None, "notice\nother\n", "c"),
        *[(6, "own\nnotice\nown", "a")] * 4,
    ]
    expected = [
        (1, "own\n\ntwo sites", 5, 2),
        (2, "\ntwo sites", 3, 1),
        (3, "", 1, 1),
        (4, "two sites\nNotice", 3, 1),
        (5, "two sites\n", 2, 0),
        (None, "own", 2, 1),
        (None, "other\n", 3, 1),
        *[(6, "own\nown", 3, 1)] * 4,
    ]
    assert_rows_equal(
        collect_cleaned_rows(spark, rows),
        [(*row, "extra", "extra") for row in expected],
    )


@pytest.mark.parametrize("broadcast_lines", [0, 1, 2])
def test_removes_lines_regardless_of_broadcast_limit(spark, broadcast_lines):
    rows = [
        (n, f"everywhere\nown {n}" + "\nhere and there" * (n < 3), f"s{n}")
        for n in range(9)
    ]
    actual = [
        row[:4]
        for row in collect_cleaned_rows(
            spark, rows * 2, broadcast_lines=broadcast_lines
        )
    ]
    assert_rows_equal(
        actual, [(n, f"own {n}", 2 + (n < 3), 1 + (n < 3)) for n in range(9)] * 2
    )


def test_edge_case_rows_without_boilerplate_are_unchanged(spark):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [row[:4] for row in collect_cleaned_rows(spark, [(*row, "a") for row in rows])],
        expected,
    )
    assert collect_cleaned_rows(spark, []) == []


def test_uses_exact_counts_near_threshold(spark):
    occurrences_df = spark.range(1, 500).selectExpr(
        "id AS line_hash",
        "explode(transform(sequence(1, id), n -> id || '.' || n)) AS site",
    )
    widespread_lines = find_widespread_lines(
        occurrences_df, least_sites=200, precision=7
    ).collect()
    assert sorted(row.line_hash for row in widespread_lines) == list(range(200, 500))
    assert all(row.n_sites == row.line_hash for row in widespread_lines if row.is_exact)
    assert any(
        row.n_sites != row.line_hash for row in widespread_lines if not row.is_exact
    )
